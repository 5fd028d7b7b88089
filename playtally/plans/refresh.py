"""The hourly refresh: rebuild the user dimension and the fourteen dashboard
tables from one fixed state of the event log, which is parsed once and kept.

Order follows the data, not a fixed chain: ``user_data`` is committed first
and read back from storage by every mart; ``sticky_factor_dashboard`` is
computed from the stored ``dau_dashboard`` and ``mau_dashboard``.  Each table
is committed as a new complete version (see ``TableStore``), so readers never
see a partly written table and a rerun after a stop yields the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.payload import with_payload
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.plans import activity, battles, cohorts, incremental, sequences
from playtally.plans.users import user_data
from playtally.sources.event_log import land_events
from playtally.sources.warehouse import TableStore, new_run_id

MartBuilder = Callable[[DataFrame, DataFrame, Scope], DataFrame]

# Marts built from the event snapshot and the stored user dimension, in write order.
EVENT_MARTS: dict[str, MartBuilder] = {
    "dau_dashboard": activity.dau_dashboard,
    "mau_dashboard": activity.mau_dashboard,
    "wau_dashboard": activity.wau_dashboard,
    "retention_dashboard": cohorts.retention_dashboard,
    "hourly_tech_monitor": activity.hourly_tech_monitor,
    "session_duration": sequences.session_duration,
    "tutorial": cohorts.tutorial,
    "scene_progression": sequences.scene_progression,
    "photo_progression": sequences.photo_progression,
    "battles_progression": sequences.battles_progression,
    "heroines_by_battle": battles.heroines_by_battle,
    "heroines_upgrades": battles.heroines_upgrades,
    "battle_stat": battles.battle_stat,
}

# Row order inside each stored file: the table's key, time first.  Sorting
# within write partitions needs no shuffle and keeps dashboard reads by date
# range or segment selective through Parquet min/max statistics.
TABLE_SORT = {
    "user_data": ("user_id",),
    "dau_dashboard": ("date", "utm_campaign", "platform", "country", "app_version"),
    "mau_dashboard": ("month_start", "utm_campaign", "platform", "country", "app_version"),
    "wau_dashboard": ("week_start", "utm_campaign", "platform", "country", "app_version"),
    "sticky_factor_dashboard": ("date", "utm_campaign", "platform", "country", "app_version"),
    "retention_dashboard": ("install_date", "day", "utm_campaign", "platform", "country", "app_version"),
    "hourly_tech_monitor": ("time", "platform", "app_version"),
    "session_duration": ("user_id", "session_number"),
    "tutorial": ("install_date", "utm_campaign", "platform", "country", "app_version", "step", "step_name"),
    "scene_progression": ("user_id", "scene_number"),
    "photo_progression": ("user_id", "photo_number"),
    "battles_progression": ("battle_number", "install_date", "utm_campaign", "platform", "country", "app_version"),
    "heroines_by_battle": ("battle_number", "heroine", "utm_campaign", "platform", "country", "app_version"),
    "heroines_upgrades": ("heroine", "final_level", "utm_campaign", "platform", "country", "app_version"),
    "battle_stat": ("battle_number", "result", "leaved", "utm_campaign", "platform", "country", "app_version"),
}


def sorted_for_storage(name: str, df: DataFrame) -> DataFrame:
    keys = TABLE_SORT.get(name)
    return df.sortWithinPartitions(*keys) if keys else df


ALL_TABLES = (
    "user_data",
    "dau_dashboard",
    "mau_dashboard",
    "wau_dashboard",
    "sticky_factor_dashboard",
    "retention_dashboard",
    "hourly_tech_monitor",
    "session_duration",
    "tutorial",
    "scene_progression",
    "photo_progression",
    "battles_progression",
    "heroines_by_battle",
    "heroines_upgrades",
    "battle_stat",
)


SNAPSHOT = "_events_snapshot"


def snapshot_events(
    spark: SparkSession, raw: DataFrame, store: TableStore, run_id: str, scope: Scope = DEFAULT_SCOPE
) -> str:
    """Write the typed event log once for this run; returns its folder.

    The write fixes the input of the run (files arriving later are not
    seen), cuts the lineage, and replaces fifteen JSON parses with columnar
    reads that prune to the fields each mart needs.  Every mart reads only
    rows of the reporting window, so only those are kept (the time filter
    prunes at the scan), and the payload text is dropped: the marts read
    typed fields, and ``row_hash`` orders ties.
    """
    typed_rows = with_payload(raw).filter(scope.in_window()).drop("parameters")
    return store.write(SNAPSHOT, typed_rows, run_id)


def refresh_marts(
    spark: SparkSession,
    raw_events: DataFrame,
    store: TableStore,
    scope: Scope = DEFAULT_SCOPE,
    run_id: str | None = None,
    parallel_jobs: int = 8,
) -> DataFrame:
    """Rebuild all fifteen tables from any raw rows; returns (table_name, rows) read back from storage.

    parallel_jobs: how many mart writes run at the same time.
    """
    run_id = run_id or new_run_id()
    snapshot = snapshot_events(spark, raw_events, store, run_id, scope)
    written = build_marts(spark, spark.read.parquet(snapshot), store, run_id, scope, parallel_jobs)
    store.drop_own(snapshot)
    store.show_newest(ALL_TABLES)
    return _row_counts(spark, written)


def refresh_from_path(spark: SparkSession, path: str, store: TableStore, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rebuild all fifteen tables from the event files under ``path``, of which only new ones are parsed.

    Returns (table_name, rows) read back from storage.
    """
    parts = land_events(spark, store, path)
    written = build_marts(spark, spark.read.parquet(*parts), store, new_run_id(), scope)
    store.show_newest(ALL_TABLES)
    return _row_counts(spark, written)


def build_marts(
    spark: SparkSession, events: DataFrame, store: TableStore, run_id: str, scope: Scope = DEFAULT_SCOPE, parallel_jobs: int = 8
) -> dict[str, str]:
    """Write all fifteen tables from stored typed events; returns each table's folder."""
    written: dict[str, str] = {}
    written["user_data"] = store.write("user_data", sorted_for_storage("user_data", user_data(events, scope)), run_id)
    users = spark.read.parquet(written["user_data"])

    def build(name: str) -> tuple[str, str]:
        mart = sorted_for_storage(name, EVENT_MARTS[name](events, users, scope))
        return name, store.write(name, mart, run_id)

    # The marts only depend on the snapshot and the stored user dimension, so
    # their Spark jobs are submitted together and share the cluster's slots.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written.update(pool.map(build, EVENT_MARTS))

    dau = spark.read.parquet(written["dau_dashboard"])
    mau = spark.read.parquet(written["mau_dashboard"])
    written["sticky_factor_dashboard"] = store.write(
        "sticky_factor_dashboard",
        sorted_for_storage("sticky_factor_dashboard", activity.sticky_factor_dashboard(dau, mau)),
        run_id,
    )
    return written


def refresh_marts_incremental(
    spark: SparkSession,
    raw_events: DataFrame,
    store: TableStore,
    received_from,
    scope: Scope = DEFAULT_SCOPE,
    run_id: str | None = None,
    parallel_jobs: int = 8,
) -> DataFrame:
    """Bring the stored tables up to date with rows received at or after ``received_from``.

    The store must hold the tables built from the rows received before it.
    Only players with late rows or a changed user-dimension row are
    recomputed; their old contributions are taken out of the stored tables
    and their new ones added (see ``plans.incremental``).  Returns
    (table_name, rows) read back from storage, like ``refresh_marts``.
    """
    run_id = run_id or new_run_id()
    copies = [snapshot_events(spark, raw_events, store, run_id, scope)]
    events = spark.read.parquet(copies[0])

    def keep(name: str, df: DataFrame) -> DataFrame:
        copies.append(store.write(name, df, run_id))
        return spark.read.parquet(copies[-1])

    state = incremental.build_user_state(events, received_from, scope)
    merged = incremental.merge_user_state(state, events, _after_newest(events), scope)
    old_users = store.read("user_data")
    new_users = incremental.user_data_from_state(merged)
    written: dict[str, str] = {}
    written["user_data"] = store.write("user_data", sorted_for_storage("user_data", new_users), run_id)
    new_users = spark.read.parquet(written["user_data"])
    stored = {name: store.read(name) for name in EVENT_MARTS}
    updated = incremental.refresh_incrementally(stored, events, old_users, new_users, received_from, EVENT_MARTS, keep, scope)

    def build(name: str) -> tuple[str, str]:
        return name, store.write(name, sorted_for_storage(name, updated[name]), run_id)

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written.update(pool.map(build, EVENT_MARTS))
    dau = spark.read.parquet(written["dau_dashboard"])
    mau = spark.read.parquet(written["mau_dashboard"])
    written["sticky_factor_dashboard"] = store.write(
        "sticky_factor_dashboard",
        sorted_for_storage("sticky_factor_dashboard", activity.sticky_factor_dashboard(dau, mau)),
        run_id,
    )
    for copy in copies:
        store.drop_own(copy)
    store.show_newest(ALL_TABLES)
    return _row_counts(spark, written)


def _after_newest(events: DataFrame) -> dt.datetime:
    """Just after the newest arrival: every row of ``events`` was received before it."""
    newest = events.agg(F.max("received_time")).first()[0]
    if newest is None:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if newest.tzinfo is None:
        newest = newest.astimezone(dt.timezone.utc)
    return newest + dt.timedelta(microseconds=1)


def _row_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    counts = [
        spark.read.parquet(written[name]).agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        for name in ALL_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "rows")
