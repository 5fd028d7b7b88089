"""Ordered new-player funnel: registration, tutorial's end, first win, first upgrade, first purchase.

A step counts only after the one before it, so a player's rows must be read in
order. Each (player, hour) is first reduced to what it does to a player who
enters it at each step; these short summaries then chain over the hours, and no
task sorts the whole history of a very active player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.payload import step_number
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import epoch_seconds, hour_start
from playtally.plans.common import in_scope_rows, name_is
from playtally.plans.engagement import TUTORIAL_LAST_STEP

FUNNEL_SECONDS = 7 * 86400


def _funnel_step() -> Column:
    """Number of the funnel step that a row can complete; NULL for other rows."""
    return (
        F.when(name_is("registered"), 1)
        .when(name_is("tutorial") & (step_number(F.col("step")) == TUTORIAL_LAST_STEP), 2)
        .when(name_is("battle_finish") & (F.col("result") == "win"), 3)
        .when(name_is("heroine_upgrade"), 4)
        .when(name_is("payment_completed"), 5)
    )


STEPS = 5
NO_TIMES = "CAST(array() AS array<bigint>)"


def _advance(done: int) -> Column:
    """Times of the steps that an hour's rows add for a player who enters with ``done`` steps."""
    return F.expr(
        f"aggregate(rows, {NO_TIMES}, (got, r) -> IF(r.step = {done + 1} + size(got), array_append(got, r.at), got))"
    )


def step_times(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per player, the times (epoch seconds) at which steps 1, 2, ... were reached, in order."""
    hours = (
        in_scope_rows(events, scope)
        .select("user_id", hour_start("event_time").alias("hour"), epoch_seconds("event_time").alias("at"), "event_id", _funnel_step().alias("step"))
        .filter(F.col("step").isNotNull())
        .groupBy("user_id", "hour")
        .agg(F.sort_array(F.collect_set(F.struct("at", "event_id", "step"))).alias("rows"))
        .select("user_id", "hour", F.array(*[_advance(done) for done in range(STEPS)]).alias("adds"))
        .filter(F.exists("adds", lambda times: F.size(times) > 0))
    )
    chained = f"aggregate(hours, {NO_TIMES}, (got, h) -> IF(size(got) < {STEPS}, concat(got, h.adds[size(got)]), got))"
    return (
        hours.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "adds"))).alias("hours"))
        .select("user_id", F.expr(chained).alias("times"))
    )


def activation_funnel(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Players per platform who reach each step within seven days of registering, and how long it takes them."""
    reached = (
        step_times(events, scope)
        .select("user_id", F.posexplode("times").alias("pos", "at"), F.col("times")[0].alias("start"))
        .select("user_id", (F.col("pos") + 1).alias("step"), (F.col("at") - F.col("start")).alias("seconds"))
        .filter(F.col("seconds") <= FUNNEL_SECONDS)
    )
    counts = (
        reached.join(users.select("user_id", "platform"), "user_id")
        .groupBy("platform", "step")
        .agg(F.count(F.lit(1)).alias("users"), F.median("seconds").alias("median_seconds"))
    )
    starters = counts.filter(F.col("step") == 1).select("platform", F.col("users").alias("starters"))
    grid = starters.select("platform", "starters", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("step"))
    return grid.join(counts, ["platform", "step"], "left").select(
        "platform",
        "step",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        (F.coalesce("users", F.lit(0)) / F.col("starters")).alias("share"),
        "median_seconds",
    )
