"""Which events lead players to a first purchase.

A player's path is the events before the first purchase, or all of them. Steps
from one event to the next, counted over all paths, make a Markov chain that ends
in a purchase or in quitting. The chain tells the chance of a purchase after each
event, and how many purchases would go if players quit in place of an event.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.operators.sequence import sequence_over
from playtally.plans.common import in_scope_rows, name_is

ORDER = ("event_time", "event_id", "event_name", "row_hash")


def path_steps(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """(a, b, paid, n): how often event ``a`` is followed by ``b`` on all paths.

    A null ``a`` is the start of a path. A null ``b`` is its end, in a purchase if ``paid``.
    """
    rows = in_scope_rows(events, scope).select("user_id", "event_time", "event_id", "event_name", "app_version", "row_hash").distinct()
    pays = name_is("payment_completed")
    walked = sequence_over(
        rows, order=ORDER, number=None, counts={"payments": pays.cast("int")}, carry=F.col("event_name"), lags=1
    ).filter(F.col("payments") == pays.cast("int"))
    moves = walked.groupBy(F.col("prev_1").alias("a"), F.when(~pays, F.col("event_name")).alias("b"), pays.alias("paid")).agg(F.count(F.lit(1)).alias("n"))
    last = rows.groupBy("user_id").agg(F.max_by("event_name", F.struct(*ORDER)).alias("a"), F.bool_or(pays).alias("payer"))
    quits = last.filter("not payer").groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    return moves.unionByName(quits.select("a", F.lit(None).cast("string").alias("b"), F.lit(False).alias("paid"), "n"))


def players_with_event(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """(event_name, users): players who sent each event before their first purchase, or at all without one."""
    when = F.struct("event_time", "event_id", "event_name")
    pays = name_is("payment_completed")
    # One row per player and event name: only the first of each matters.
    firsts = in_scope_rows(events, scope).groupBy("user_id", "event_name").agg(F.min(when).alias("first"))
    by_player = firsts.groupBy("user_id").agg(F.min(F.when(pays, F.col("first"))).alias("paid"), F.collect_list("first").alias("firsts"))
    seen = by_player.select("paid", F.explode("firsts").alias("first")).filter("paid is null or first < paid")
    return seen.groupBy(F.col("first.event_name").alias("event_name")).agg(F.count(F.lit(1)).alias("users"))


def purchase_chances(steps: pd.DataFrame) -> pd.DataFrame:
    """(event_name, chance, removal_effect) from ``steps`` (a, b, paid, n)."""
    names = sorted({*steps["a"].dropna(), *steps["b"].dropna()})
    place = {name: k + 1 for k, name in enumerate(names)}
    moves, pays = np.zeros((len(names) + 1, len(names) + 1)), np.zeros(len(names) + 1)
    total = np.zeros(len(names) + 1)
    for a, b, paid, n in steps[["a", "b", "paid", "n"]].itertuples(index=False):
        start = place.get(a, 0)
        total[start] += n
        if b in place:
            moves[start, place[b]] += n
        elif paid:
            pays[start] += n
    total = np.maximum(total, 1)
    # visits[a, b]: how often a walk from a is expected at b. Every path ends, so this is finite.
    visits = np.linalg.inv(np.eye(len(total)) - moves / total[:, None])
    chance = np.clip(visits @ (pays / total), 0, 1)
    # Purchases lost without an event: those of walks that ever reach it.
    lost = visits[0] / np.diag(visits) * chance
    effect = np.clip(lost / chance[0], 0, 1).tolist() if chance[0] > 0 else [None] * len(total)
    return pd.DataFrame({"event_name": names, "chance": chance[1:], "removal_effect": pd.Series(effect[1:], dtype=object)})


def purchase_drivers(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per event before a first purchase: its players, the chance of a purchase after it, and the share of purchases lost without it.

    Only the steps' counts are brought together; there is one for each pair of event names.
    """
    spark = events.sparkSession
    solved = purchase_chances(path_steps(events, scope).toPandas())
    chances = spark.createDataFrame(
        [tuple(r) for r in solved.itertuples(index=False)], "event_name string, chance double, removal_effect double"
    )
    return players_with_event(events, scope).join(chances, "event_name").select("event_name", "users", "chance", "removal_effect")
