"""Session statistics: the length histogram and peak concurrent players.

Peak concurrency is a sweep over session starts and ends.  Instead of one
global running sum over every session, it works in three levels, each of
bounded size:

* per hour: sessions spanning the hour start from before (a running sum over
  the hour calendar, whose length the reporting window fixes);
* per minute: the count carried into each minute with events (a running sum
  over at most sixty minutes of one hour);
* within a minute: a running sum over the distinct instants of that minute
  (sixty with whole-second times), each with its counts of starts and ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import hour_start
from playtally.plans.sequences import session_duration, sessions

# Histogram buckets of session length in seconds: label, lowest, highest (inclusive).
LENGTH_BUCKETS = (
    ("1-59s", 1, 59),
    ("60-299s", 60, 299),
    ("300-899s", 300, 899),
    ("900-1799s", 900, 1799),
    ("1800-3599s", 1800, 3599),
    ("3600s+", 3600, None),
)


def length_bucket(seconds: str = "session_duration_seconds"):
    c = F.col(seconds)
    expr = None
    for label, lo, hi in LENGTH_BUCKETS:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def session_length_distribution(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Sessions, players and total seconds per platform and length bucket."""
    s = session_duration(events, users, scope).withColumn("bucket", length_bucket())
    per_user = s.groupBy("platform", "bucket", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("session_duration_seconds").alias("secs")
    )
    return per_user.groupBy("platform", "bucket").agg(
        F.sum("n").cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("users"),
        F.sum("secs").cast("bigint").alias("total_seconds"),
    )


def peak_concurrent_players(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Peak number of open sessions at any instant of each hour, and sessions started.

    Sessions follow the plain 30-minute gap rule, zero-length ones included,
    and span the closed interval from first to last event.
    """
    s = sessions(events, scope, rule="gap").select("session_start", "session_end")
    # +1 at a start, -1 just after an end: at equal instants starts sort first.
    points = s.select(F.col("session_start").alias("t"), F.lit(1).alias("d")).unionByName(
        s.select(F.col("session_end").alias("t"), F.lit(-1).alias("d"))
    )
    points = points.withColumn("minute", F.date_trunc("minute", "t")).withColumn("hour", hour_start("t"))

    per_hour = points.groupBy("hour").agg(
        F.sum(F.when(F.col("d") > 0, 1).otherwise(0)).alias("started"),
        F.sum("d").alias("net"),
    )
    span = per_hour.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    calendar = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hours.join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce("started", F.lit(0)).alias("started"),
        F.coalesce(F.sum("net").over(calendar), F.lit(0)).alias("open_at_hour"),
    )

    # Per instant: starts and ends there.  At one instant every start counts
    # before any end, so the peak at t is the level before t plus t's starts.
    per_t = points.groupBy("hour", "minute", "t").agg(
        F.sum(F.when(F.col("d") > 0, 1).otherwise(0)).alias("st"),
        F.sum(F.when(F.col("d") < 0, 1).otherwise(0)).alias("en"),
    )
    in_minute = Window.partitionBy("minute").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    inner = (
        per_t.withColumn("before", F.coalesce(F.sum(F.col("st") - F.col("en")).over(in_minute), F.lit(0)))
        .groupBy("hour", "minute")
        .agg(
            F.max(F.col("before") + F.col("st")).alias("inner_peak"),
            F.sum(F.col("st") - F.col("en")).alias("net"),
        )
    )
    in_hour = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minute_peaks = (
        inner.withColumn("carried", F.coalesce(F.sum("net").over(in_hour), F.lit(0)))
        .groupBy("hour")
        .agg(F.max(F.col("carried") + F.greatest(F.col("inner_peak"), F.lit(0))).alias("minute_peak"))
    )
    out = hourly.join(minute_peaks, "hour", "left").select(
        "hour",
        F.greatest(
            F.col("open_at_hour") + F.coalesce("minute_peak", F.lit(0)), F.col("open_at_hour")
        ).cast("bigint").alias("peak"),
        F.col("started").cast("bigint").alias("sessions_started"),
    )
    return out.filter(F.col("peak") > 0)
