"""What a change did: the no-jokers test between its arms, and each client release
against the versions before it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtally.functions.payload import paid_amount
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import DAY_SECONDS, seconds_between
from playtally.plans.common import name_is, windowed_rows
from playtally.plans.engagement import player_outcomes, standing_accounts

Z_95 = 1.959964
RELEASE_DAYS = 14
TEST_METRICS = ("retained_d1", "retained_d7", "payer", "revenue", "battles")


@F.udf(T.DoubleType())
def two_sided_p(z):
    """P(|Z| >= z) of a standard normal Z; called once for each reported metric."""
    return None if z is None else math.erfc(z / math.sqrt(2))


def experiment_decision(events: DataFrame, users: DataFrame, flags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Difference between the test's arms per metric, with a 95% interval and p-value.

    Accounts flagged as bots or testers take no part. ``split_p_value`` tells how
    likely so uneven a split of players is if each arm were drawn with equal chance.
    """
    players = (
        player_outcomes(events, users, scope)
        .filter(F.col("arm").isin("true", "false"))
        .join(standing_accounts(flags), "user_id", "left_anti")
        .select(
            "arm",
            F.coalesce("r1", F.lit(0)).cast("double").alias("retained_d1"),
            F.coalesce("r7", F.lit(0)).cast("double").alias("retained_d7"),
            F.coalesce((F.col("payments") > 0).cast("double"), F.lit(0.0)).alias("payer"),
            F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.col("battles").cast("double"), F.lit(0.0)).alias("battles"),
        )
    )
    sums = [F.count_if(F.col("arm") == arm).alias(f"n_{arm}") for arm in ("true", "false")]
    for metric in TEST_METRICS:
        for arm in ("true", "false"):
            value = F.when(F.col("arm") == arm, F.col(metric))
            sums += [F.avg(value).alias(f"{metric}_mean_{arm}"), F.var_samp(value).alias(f"{metric}_var_{arm}")]
    lines = [
        F.struct(
            F.lit(m).alias("metric"),
            *[F.col(f"{m}_{what}_{arm}").alias(f"{what}_{arm}") for what in ("mean", "var") for arm in ("true", "false")],
        )
        for m in TEST_METRICS
    ]
    split = F.try_divide(F.abs(F.col("n_true") - F.col("n_false")), F.sqrt(F.col("n_true") + F.col("n_false")))
    return (
        players.agg(*sums)
        .select("n_true", "n_false", split.alias("split"), F.explode(F.array(*lines)).alias("m"))
        .select("n_true", "n_false", "split", "m.*")
        .withColumn("diff", F.col("mean_true") - F.col("mean_false"))
        .withColumn("se", F.sqrt(F.col("var_true") / F.col("n_true") + F.col("var_false") / F.col("n_false")))
        .select(
            "metric",
            F.col("n_true").alias("users_true"),
            F.col("n_false").alias("users_false"),
            "mean_true",
            "mean_false",
            "diff",
            "se",
            (F.col("diff") - Z_95 * F.col("se")).alias("ci_low"),
            (F.col("diff") + Z_95 * F.col("se")).alias("ci_high"),
            two_sided_p(F.try_divide(F.abs("diff"), F.col("se"))).alias("p_value"),
            two_sided_p("split").alias("split_p_value"),
        )
    )


def release_impact(events: DataFrame, builds: DataFrame, flags: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Players, battles, wins and revenue on each released build against other versions.

    Compares rows of the build's platform in the 14 days from its release. Rows
    meet builds on platform and date, so that no task holds a whole platform.
    """
    released = builds.filter(F.col("channel") == "prod").select("build_number", "app_version", "platform", "released_at")
    dates = F.sequence(F.to_date("released_at"), F.date_add(F.to_date("released_at"), RELEASE_DAYS))
    due = released.select(
        "build_number", F.col("app_version").alias("build_version"), "platform", "released_at", F.explode(dates).alias("date")
    )
    age = F.col("event_time").cast("double") - F.col("released_at").cast("double")
    rows = (
        windowed_rows(events, scope)
        .filter(F.col("app_version") != scope.excluded_version)
        .select("user_id", "event_time", "event_name", "app_version", "platform", "result", "amount", F.to_date("event_time").alias("date"))
    )
    won = name_is("battle_finish") & (F.col("result") == "win")
    per_player = (
        rows.join(due, ["platform", "date"])
        .filter((age >= 0) & (age < RELEASE_DAYS * DAY_SECONDS))
        .groupBy("build_number", "user_id", (F.col("app_version") == F.col("build_version")).alias("new"))
        .agg(
            F.count_if(name_is("battle_finish")).alias("battles"),
            F.count_if(won).alias("wins"),
            F.sum(paid_amount()).alias("revenue"),
        )
        .join(standing_accounts(flags), "user_id", "left_anti")
    )
    # One row per player first, so that a player on both sides counts once among all.
    sides = {"new": F.col("new"), "old": ~F.col("new")}
    both = per_player.groupBy("build_number", "user_id").agg(
        *[F.max(on).alias(f"on_{side}") for side, on in sides.items()],
        *[F.sum(F.when(on, F.col(v))).alias(f"{v}_{side}") for side, on in sides.items() for v in ("battles", "wins", "revenue")],
    )
    totals = both.groupBy("build_number").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.count_if(F.col(f"on_{side}")).alias(f"players_{side}") for side in sides],
        *[F.sum(f"{v}_{side}").alias(f"{v}_{side}") for side in sides for v in ("battles", "wins", "revenue")],
    )

    def per(value: str, base: str, side: str) -> Column:
        amount = F.coalesce(F.col(f"{value}_{side}").cast("double"), F.lit(0.0))
        return F.try_divide(amount, F.col(f"{base}_{side}").cast("double"))

    return released.join(totals, "build_number", "left").select(
        "build_number",
        "app_version",
        "platform",
        "released_at",
        *[F.coalesce(f"players_{side}", F.lit(0)).cast("bigint").alias(f"players_{side}") for side in sides],
        F.try_divide(F.col("players_new").cast("double"), F.col("players").cast("double")).alias("adoption"),
        *[per("battles", "players", side).alias(f"battles_per_player_{side}") for side in sides],
        *[per("wins", "battles", side).alias(f"win_rate_{side}") for side in sides],
        *[per("revenue", "players", side).alias(f"revenue_per_player_{side}") for side in sides],
    )
