"""Publish the dashboard tables together, and only if they agree with the event log.

The new tables are stored apart from the published ones and checked as stored.
One small table lists the published folders. Replacing it, in a single commit,
switches readers of all tables over at once, so they never see two runs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import week_start
from playtally.plans.common import in_scope_rows
from playtally.plans.refresh import build_marts
from playtally.sources.warehouse import TableStore, new_run_id

PUBLISHED = "published"


def published_tables(store: TableStore) -> dict[str, DataFrame]:
    """All published tables by name, of one and the same run; none before the first publication."""
    if not store.exists(PUBLISHED):
        return {}
    return {r.table_name: store.spark.read.parquet(r.folder) for r in store.read(PUBLISHED).collect()}


def check_marts(events: DataFrame, tables: dict[str, DataFrame], scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """(check_name, expected, actual, passed): whether the tables fit each other and the event log."""
    weekly = in_scope_rows(events, scope).groupBy("user_id", week_start("event_time").alias("week")).agg(F.count(F.lit(1)).alias("n"))
    log = weekly.agg(
        F.count_distinct("user_id").alias("all_users"), F.count(F.lit(1)).alias("weeks"), F.coalesce(F.sum("n"), F.lit(0)).alias("hours")
    )
    users = tables["user_data"].agg(F.count_distinct("user_id").alias("unique_users"), F.count(F.lit(1)).alias("rows"))

    def total(name: str, column: str, rows: str = "true") -> DataFrame:
        return tables[name].filter(rows).agg(F.coalesce(F.sum(column), F.lit(0)))

    def check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        sides = [
            side.toDF("value").select(F.lit(name).alias("check_name"), F.lit(k).alias("side"), F.col("value").cast("bigint"))
            for k, side in (("expected", expected), ("actual", actual))
        ]
        return sides[0].unionByName(sides[1])

    checks = [
        check("unique_users", users.select("unique_users"), users.select("rows")),
        check("all_users", log.select("all_users"), users.select("rows")),
        check("retention", users.select("rows"), total("retention_dashboard", "retained_users", "day = 0")),
        check("battles", users.select("rows"), total("battles_progression", "users", "battle_number = 0")),
        check("weeks", log.select("weeks"), total("wau_dashboard", "wau")),
        check("hours", log.select("hours"), total("hourly_tech_monitor", "total_events")),
    ]
    found = checks[0]
    for other in checks[1:]:
        found = found.unionByName(other)
    values = [F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in ("expected", "actual")]
    return found.groupBy("check_name").agg(*values).withColumn("passed", F.col("expected") == F.col("actual"))


def publish_marts(spark: SparkSession, events: DataFrame, store: TableStore, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build all tables from stored typed events, check them, and publish them if every check passes.

    Returns the checks. If one fails, the tables published before stay.
    """
    run_id = new_run_id()
    written = build_marts(spark, events, store, run_id, scope)
    tables = {name: spark.read.parquet(folder) for name, folder in written.items()}
    checks = spark.read.parquet(store.write("checks", check_marts(events, tables, scope).coalesce(1), run_id))
    if checks.filter("not passed").isEmpty():
        store.write(PUBLISHED, spark.createDataFrame(list(written.items()), "table_name string, folder string").coalesce(1), run_id)
    return checks
