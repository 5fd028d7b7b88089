"""Lapsed players for win-back ads, with a lasting control group that sees none.

A list is what was known at its time: only rows that had both happened and
arrived by then count, so later arrivals never change an earlier list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import DAY_SECONDS, seconds_between
from playtally.plans.common import in_scope_rows

LAPSED_DAYS = 30
LOST_DAYS = 90
EVERY = dt.timedelta(days=7)
FLAGS_LEFT_OUT = ("bot", "qa_tester", "cheater", "fraud_payer")


def in_control_group(user_id: Column) -> Column:
    """True for a tenth of all players, by their id alone."""
    digest = F.conv(F.substring(F.md5(user_id.cast("string")), 1, 8), 16, 10).cast("bigint")
    return digest % 10 == 0


def winback_audience(events: DataFrame, flags: DataFrame, as_of: dt.datetime, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Who is on the list at ``as_of``, and who was a week before: added, removed or kept."""
    times = {"now": as_of, "before": as_of - EVERY}
    known = F.greatest("event_time", "received_time")
    seen = in_scope_rows(events, scope).groupBy("user_id").agg(
        *[F.max(F.when(known < F.lit(t), F.col("event_time"))).alias(f"seen_{name}") for name, t in times.items()]
    )
    barred = flags.filter(F.col("flag").isin(*FLAGS_LEFT_OUT)).groupBy("user_id").agg(
        *[
            F.bool_or((F.col("flagged_at") <= F.lit(t)) & (F.col("revoked_at").isNull() | (F.col("revoked_at") > F.lit(t)))).alias(f"barred_{name}")
            for name, t in times.items()
        ]
    )

    def listed(name: str) -> Column:
        away = seconds_between(f"seen_{name}", F.lit(times[name]))
        lapsed = (away >= LAPSED_DAYS * DAY_SECONDS) & (away < LOST_DAYS * DAY_SECONDS)
        return F.coalesce(lapsed, F.lit(False)) & ~F.coalesce(f"barred_{name}", F.lit(False))

    both = seen.join(barred, "user_id", "left").select("user_id", "seen_now", listed("now").alias("now"), listed("before").alias("before"))
    change = F.when(~F.col("before"), "added").when(~F.col("now"), "removed").otherwise("kept")
    return both.filter("now or before").select(
        "user_id", change.alias("change"), F.col("seen_now").alias("last_seen"), in_control_group(F.col("user_id")).alias("control")
    )
