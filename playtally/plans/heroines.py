"""Heroine and battle-performance analyses: win rates and pair win rates from
paired battle starts and finishes, current heroine levels, and win streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.operators.sequence import sequence_over
from playtally.plans.common import in_scope_rows, name_is

RAW = ("user_id", "event_time", "event_id", "row_hash", "event_name", "app_version")


def paired_battles(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Battle starts paired with the finish that directly follows them.

    Among a player's starts and finishes in row order, a start is paired with
    the next row when that row is a finish; a start followed by another start
    (a repeated delivery, or a battle never finished) stays unpaired.
    Returns one row per paired battle: player, distinct line-up and won flag.
    """
    rows = in_scope_rows(events, scope).filter(F.col("event_name").isin("battle_start", "battle_finish"))
    seq = sequence_over(
        rows.select(*RAW, "heroines", "result"),
        number=None,
        carry=F.struct("event_name", "heroines"),
        lags=1,
    )
    return seq.filter(name_is("battle_finish") & (F.col("prev_1.event_name") == "battle_start")).select(
        "user_id",
        F.array_distinct(F.coalesce(F.col("prev_1.heroines"), F.array().cast("array<string>"))).alias(
            "lineup"
        ),
        (F.col("result") == "win").alias("won"),
    )


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("battles"), F.count_if(F.coalesce("won", F.lit(False))).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("battles"))
    )


def heroine_win_rates(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Appearances, wins and win rate of each heroine over paired battles."""
    picks = paired_battles(events, scope).select(F.explode("lineup").alias("heroine"), "won")
    return _rates(picks, ["heroine"])


def lineup_pairs(lineup: Column) -> Column:
    """Every unordered pair (a < b in binary order) of a distinct line-up."""
    s = F.array_sort(lineup)
    return F.flatten(
        F.transform(
            s,
            lambda x, i: F.transform(
                F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("heroine_a"), y.alias("heroine_b")),
            ),
        )
    )


def heroine_pairs(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """How often two heroines are fielded together and how often those line-ups win."""
    pairs = (
        paired_battles(events, scope)
        .filter(F.size("lineup") >= 2)
        .select(F.explode(lineup_pairs(F.col("lineup"))).alias("p"), "won")
        .select("p.heroine_a", "p.heroine_b", "won")
    )
    return _rates(pairs, ["heroine_a", "heroine_b"])


def heroine_level_state(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Players holding each heroine at each current level (their latest upgrade)."""
    ups = in_scope_rows(events, scope).filter(
        name_is("heroine_upgrade") & F.col("heroine").isNotNull() & F.col("final_level").isNotNull()
    )
    order = F.struct(*[F.col(c) for c in RAW[1:]])
    current = ups.groupBy("user_id", "heroine").agg(F.max_by("final_level", order).alias("final_level"))
    return current.groupBy("heroine", "final_level").agg(F.count(F.lit(1)).alias("users"))


def win_streaks(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per player: battles, wins, longest and current run of consecutive wins.

    Each non-win opens a new group (running count of non-wins), so a group's
    wins form one run; the current run is the last group's wins.
    """
    rows = (
        in_scope_rows(events, scope)
        .filter(name_is("battle_finish"))
        .select(*RAW, "result")
        .dropDuplicates()
    )
    win = F.coalesce(F.col("result") == "win", F.lit(False))
    seq = sequence_over(rows.withColumn("win", win), number=None, counts={"run": (~F.col("win")).cast("int")})
    runs = seq.groupBy("user_id", "run").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("win")).alias("wins")
    )
    return runs.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("battles"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.max("wins").cast("bigint").alias("longest_streak"),
        F.max_by("wins", "run").cast("bigint").alias("current_streak"),
    )
