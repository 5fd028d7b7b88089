"""Weekly player features as known at each date, for models that must not see the future.

A row is known to the first Monday after both its event and its arrival, and to
all later ones. Each player's rows are summed per such Monday, running sums over
these few sums give every snapshot, and the log is read once for all of them.

Stored snapshots are never written again. New ones start from the totals of the
last stored one and add only the rows that became known since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.payload import REVENUE_TYPE, paid_amount
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.plans.common import in_scope_rows, name_is
from playtally.sources.warehouse import TableStore, new_run_id

FIRST_SNAPSHOT = dt.date(2026, 2, 2)
LAST_SNAPSHOT = dt.date(2026, 12, 28)
WEEK = dt.timedelta(days=7)
TABLE = "feature_snapshots"
TOTALS = ("events", "battles", "payments", "revenue")


def _next_monday(time: Column) -> Column:
    """The first Monday, 00:00, after an instant."""
    return F.date_add(F.to_date(F.date_trunc("week", time)), 7)


def player_feature_snapshots(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    first: dt.date = FIRST_SNAPSHOT,
    last: dt.date = LAST_SNAPSHOT,
    before: DataFrame | None = None,
) -> DataFrame:
    """One row per Monday from ``first`` to ``last`` (both Mondays) and player known by then.

    Rows that arrive later never change an earlier snapshot, so a later call
    with a later ``first`` gives just the parts to add to a stored table. With
    ``before``, the snapshot of the Monday before ``first``, only rows that it
    did not know are read.
    """
    if before is not None:
        new = F.lit(first - WEEK).cast("timestamp")
        events = events.filter((F.col("event_time") >= new) | (F.col("received_time") >= new))
    known = F.greatest(_next_monday(F.col("event_time")), _next_monday(F.col("received_time")), F.lit(first))
    rows = in_scope_rows(events, scope).withColumn("snapshot", known).filter(F.col("snapshot") <= F.lit(last))
    recent = F.col("snapshot") == _next_monday(F.col("event_time"))
    daily = rows.groupBy("user_id", "snapshot", F.to_date("event_time").alias("day"), recent.alias("recent")).agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(name_is("battle_finish")).alias("battles"),
        F.count_if(name_is("payment_completed")).alias("payments"),
        F.coalesce(F.sum(paid_amount()), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )
    if before is not None:
        totals = before.select("user_id", F.lit(first).alias("snapshot"), F.lit(False).alias("recent"), "first_seen", "last_seen", *TOTALS)
        daily = daily.unionByName(totals, allowMissingColumns=True)
    weekly = daily.groupBy("user_id", "snapshot").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[F.sum(c).alias(c) for c in TOTALS],
        *[F.coalesce(F.sum(F.when(F.col("recent"), F.col(c))), F.lit(0)).alias(f"{c}_7d") for c in ("events", "battles")],
        F.count_if("recent").alias("active_days_7d"),
    )
    # At most one row per player and Monday.
    in_order = Window.partitionBy("user_id").orderBy("snapshot")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("snapshot").over(in_order), 7), F.lit(last))
    running = weekly.select(
        "user_id",
        "snapshot",
        F.min("first_seen").over(so_far).alias("first_seen"),
        F.max("last_seen").over(so_far).alias("last_seen"),
        *[F.sum(c).over(so_far).alias(c) for c in TOTALS],
        "events_7d",
        "battles_7d",
        "active_days_7d",
        until.alias("until"),
    )
    each = running.withColumn("at", F.explode(F.sequence("snapshot", "until", F.expr("INTERVAL 7 DAYS"))))
    fresh = F.col("at") == F.col("snapshot")
    return each.select(
        F.to_timestamp("at").alias("snapshot_time"),
        "user_id",
        "first_seen",
        "last_seen",
        "events",
        "battles",
        "payments",
        F.col("revenue").cast(REVENUE_TYPE).alias("revenue"),
        *[F.when(fresh, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("events_7d", "battles_7d", "active_days_7d")],
    )


def stored_snapshots(store: TableStore) -> DataFrame | None:
    """All stored snapshots, with their Monday in ``snapshot``; None before the first is stored."""
    paths = store.versions(TABLE)
    return store.spark.read.option("basePath", store.table_dir(TABLE)).parquet(*paths).drop("v") if paths else None


def add_snapshots(
    store: TableStore, events: DataFrame, scope: Scope = DEFAULT_SCOPE, first: dt.date = FIRST_SNAPSHOT, last: dt.date = LAST_SNAPSHOT
) -> DataFrame:
    """Store every snapshot that is final and not stored yet; return all up to ``last``.

    A snapshot is final once a row received at or after its Monday is there.
    Later ones may still change, so they are computed but not stored. One run at
    a time may add to a store.
    """

    def following(stored: DataFrame | None, done: dt.date | None, until: dt.date) -> DataFrame:
        """The snapshots after the last stored one, of the Monday ``done``."""
        if done is None:
            return player_feature_snapshots(events, scope, first, until)
        return player_feature_snapshots(events, scope, done + WEEK, until, stored.filter(F.col("snapshot") == F.lit(done)))

    def state() -> tuple[DataFrame | None, dt.date | None]:
        stored = stored_snapshots(store)
        return stored, stored and stored.agg(F.max("snapshot")).first()[0]

    stored, done = state()
    newest = events.agg(F.to_date(F.date_trunc("week", F.max("received_time")))).first()[0]
    final = min(newest or first - WEEK, last)
    if final >= (done + WEEK if done else first):
        parts = following(stored, done, final).withColumn("snapshot", F.to_date("snapshot_time"))
        store.write(TABLE, parts, new_run_id(), part="snapshot")
        stored, done = state()
    if done is None:
        return following(None, None, last)
    found = stored.drop("snapshot")
    return found if done >= last else found.unionByName(following(stored, done, last))
