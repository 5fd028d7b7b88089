"""Battle and heroine dashboards: line-ups by battle number, upgrades and
battle outcomes with abandonment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.operators.sequence import sequence_over
from playtally.plans.common import (
    SEG,
    in_scope_rows,
    name_is,
    scoped_rows_and_users,
    segments,
)

RAW = ("user_id", "event_time", "event_id", "row_hash", "event_name", "app_version")

# A battle from the third on is abandoned when neither side reached ten rounds.
ABANDON_FROM_BATTLE = 3
ROUNDS_TO_FINISH = 10


def lineup(heroines: Column) -> Column:
    """Distinct names of a line-up; an absent or empty line-up is ['_none']."""
    h = F.coalesce(heroines, F.array().cast("array<string>"))
    return F.when(F.size(h) > 0, F.array_distinct(h)).otherwise(F.array(F.lit("_none")))


def heroines_by_battle(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Distinct players fielding each heroine in their Nth battle, per segment.

    A player has one battle per number and each name once per line-up, so
    (player, battle number, heroine) rows are already distinct.
    """
    starts = in_scope_rows(events, scope).filter(name_is("battle_start"))
    seq = sequence_over(starts.select(*RAW, "heroines"), number="battle_number")
    picks = seq.select(
        "user_id", "battle_number", F.explode(lineup(F.col("heroines"))).alias("heroine")
    )
    return (
        picks.join(segments(users), "user_id", "left")
        .groupBy(*SEG, "battle_number", "heroine")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def heroines_upgrades(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE, version_scope: str = "user"
) -> DataFrame:
    """Distinct players upgrading each heroine to each level, per segment.

    Rows of players whose registration version passes the build filter
    (``version_scope="event"``: in-scope rows by their own version).
    """
    rows, seg_users = scoped_rows_and_users(events, users, scope, version_scope)
    ups = (
        rows
        .filter(name_is("heroine_upgrade"))
        .select("user_id", "final_level", "heroine")
        .distinct()
    )
    return (
        ups.join(segments(seg_users), "user_id", "inner")
        .groupBy(*SEG, "final_level", "heroine")
        .agg(F.count(F.lit(1)).alias("upgrades"))
    )


def numbered_battles(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE, version_scope: str = "user"
) -> DataFrame:
    """Finished battles of registration-scoped players, numbered per player,
    with round tallies and the abandonment flag."""
    rows, seg_users = scoped_rows_and_users(events, users, scope, version_scope)
    finishes = rows.filter(name_is("battle_finish"))
    # Numbers do not depend on other players, so unregistered ones are left out afterwards: joined first,
    # one player's rows would all be in one task when they are sorted.
    seq = sequence_over(finishes.select(*RAW, "result", "round_results"), number="battle_number")
    seq = seq.join(seg_users.select("user_id"), "user_id", "left_semi")
    rounds = F.coalesce(F.col("round_results"), F.array().cast("array<boolean>"))
    wins = F.size(F.filter(rounds, lambda x: x))
    loses = F.size(F.filter(rounds, lambda x: ~x))
    leaved = (
        (F.col("battle_number") >= ABANDON_FROM_BATTLE)
        & (wins < ROUNDS_TO_FINISH)
        & (loses < ROUNDS_TO_FINISH)
    )
    return seq.select(
        "user_id",
        "event_time",
        "battle_number",
        "result",
        leaved.cast("int").alias("leaved"),
    )


def battle_stat(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE, version_scope: str = "user"
) -> DataFrame:
    """Battle outcomes and abandonment by player battle number, per segment.

    ``version_scope="event"`` numbers in-scope rows by their own version.
    """
    return (
        numbered_battles(events, users, scope, version_scope)
        .join(segments(users), "user_id", "inner")
        .groupBy(*SEG, "battle_number", "result", "leaved")
        .agg(F.count(F.lit(1)).alias("battles"))
    )


def battle_abandonment_daily(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Daily battles, abandoned battles and the abandonment rate."""
    return (
        numbered_battles(events, users, scope)
        .groupBy(F.to_date("event_time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("battles"),
            F.sum("leaved").cast("bigint").alias("abandoned"),
        )
        .withColumn("abandon_rate", F.col("abandoned") / F.col("battles"))
    )
