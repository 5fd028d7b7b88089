"""Approximate dashboards for very large logs, and player sampling.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) that
merge map-side, and quantiles use Spark's mergeable quantile summaries
(``percentile_approx``); both keep one small buffer per group instead of a
set of players.  The key set always equals the exact one: only the measures
are estimated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import month_start, week_start
from playtally.plans.common import in_scope_rows, name_is
from playtally.plans.sequences import session_duration
from playtally.sources.tables import GAME_EVENTS_SCHEMA

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summaries with rank error 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)
TOP_HEROINES = 5


def active_dates(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """(user_id, dates): every player with the dates on which they were active.

    A player's dates travel as one bit each, so what is shuffled is one short row
    for each player of a task, however many days and events they have.
    """
    first = scope.start.date()
    days = (scope.end.date() - first).days + 1
    day = F.datediff(F.to_date("event_time"), F.lit(first))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    parts = [F.bit_or(F.when(F.floor(day / 64) == k, bit).otherwise(0)).alias(f"days_{k}") for k in range(-(-days // 64))]
    players = in_scope_rows(events, scope).groupBy("user_id").agg(*parts)
    bits = F.array(*[f"days_{k}" for k in range(len(parts))])
    active = F.filter(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.getbit(bits[F.floor(d / 64).cast("int")], d % 64) == 1)
    return players.select("user_id", F.transform(active, lambda d: F.date_add(F.lit(first), d)).alias("dates"))


def _player_buckets(events: DataFrame, name: str, bucket: Callable[[Column], Column], scope: Scope) -> DataFrame:
    """One row per player and span of time, made of the player's dates without another shuffle."""
    return active_dates(events, scope).select("user_id", F.explode(F.array_distinct(F.transform("dates", bucket))).alias(name))


def approx_dau(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Estimated daily players per platform and country."""
    rows = _player_buckets(events, "date", lambda date: date, scope)
    return (
        rows.join(users.select("user_id", "platform", "country"), "user_id", "left")
        .groupBy("date", "platform", "country")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("dau"))
    )


def approx_mau(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Estimated monthly players per platform, country and campaign."""
    rows = _player_buckets(events, "month_start", month_start, scope)
    return (
        rows.join(users.select("user_id", "platform", "country", "utm_campaign"), "user_id", "left")
        .groupBy("month_start", "platform", "country", "utm_campaign")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("mau"))
    )


def approx_cohort_retention(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Estimated players of each install week active in each later week."""
    rows = _player_buckets(events, "week", week_start, scope)
    u = users.select("user_id", week_start("install_time").alias("install_week"))
    return (
        rows.join(u, "user_id")
        .withColumn("week_offset", (F.datediff("week", "install_week") / 7).cast("bigint"))
        .groupBy("install_week", "week_offset")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"))
    )


def _quantile_columns(value: str) -> list:
    q = F.percentile_approx(value, list(QUANTILES), QUANTILE_ACCURACY)
    return [q[i].alias(f"p{round(p * 100)}") for i, p in enumerate(QUANTILES)]


def approx_session_quantiles(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Session count and estimated median, p90 and p99 session length per platform."""
    s = session_duration(events, users, scope)
    return s.groupBy("platform").agg(
        F.count(F.lit(1)).alias("sessions"), *_quantile_columns("session_duration_seconds")
    )


def approx_payment_quantiles(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Payment count and estimated median, p90 and p99 amount per country."""
    paid = (
        in_scope_rows(events, scope)
        .filter(name_is("payment_completed") & F.col("amount").isNotNull())
        .select("user_id", "amount")
        .join(users.select("user_id", "country"), "user_id", "left")
    )
    return paid.groupBy("country").agg(F.count(F.lit(1)).alias("payments"), *_quantile_columns("amount"))


def approx_top_heroines(events: DataFrame, scope: Scope = DEFAULT_SCOPE, k: int = TOP_HEROINES) -> DataFrame:
    """The k most fielded heroines per month.

    Appearance counts are exact map-side-combined counts (well inside the
    allowed error); the per-month ranking sees one row per heroine.
    """
    picks = (
        in_scope_rows(events, scope)
        .filter(name_is("battle_start"))
        .select(
            month_start("event_time").alias("month_start"),
            F.explode(F.array_distinct(F.coalesce("heroines", F.array().cast("array<string>")))).alias(
                "heroine"
            ),
        )
    )
    counts = picks.groupBy("month_start", "heroine").agg(F.count(F.lit(1)).alias("appearances"))
    w = Window.partitionBy("month_start").orderBy(F.col("appearances").desc(), F.col("heroine").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("month_start", "rank", "heroine", "appearances")
    )


def sample_users(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of a random sample of players, each included with probability ``fraction``.

    A player's draw is a seeded 64-bit hash of the player id mapped to [0, 1),
    so the sample is a pure filter: no shuffle, the same for the same seed,
    and a player's rows are all in or all out.
    """
    draw = F.xxhash64(F.col("user_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return events.select(*GAME_EVENTS_SCHEMA.fieldNames()).filter(draw < fraction)
