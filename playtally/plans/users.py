"""The user dimension: one row per player seen in scope.

``install_time`` is the player's earliest in-scope event of any name.
Platform and country are the player's most frequent payload values (ties to
the smallest string); campaign, A/B arm and registration version come from
the earliest in-scope ``registered`` event.  Blank attributes read 'other',
except the registration version, which stays '' for players who never
registered in scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.plans.common import in_scope_rows, name_is

USER_DATA_COLUMNS = (
    "user_id",
    "install_time",
    "platform",
    "country",
    "utm_campaign",
    "ab_jockers",
    "app_version",
)


def other_if_blank(c: Column) -> Column:
    return F.when(c > F.lit(""), c).otherwise(F.lit("other"))


def _first_registered(value: str) -> Column:
    """Value of the earliest 'registered' row that holds one (row order, then value)."""
    v = F.col(value)
    order = F.when(name_is("registered") & v.isNotNull(), F.struct("event_time", "event_id", v))
    return F.min_by(v, order)


def user_data(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row per player with an in-scope event.

    A single aggregation keyed by player: min, exact mode and min_by all
    combine map-side, so a player with a huge share of rows costs no more
    than a normal one after the partial aggregation.
    """
    rows = in_scope_rows(events, scope)
    reg_version = F.min_by(
        F.col("app_version"),
        F.when(name_is("registered"), F.struct("event_time", "event_id", "app_version")),
    )
    return rows.groupBy("user_id").agg(
        F.min("event_time").alias("install_time"),
        other_if_blank(F.mode("platform", True)).alias("platform"),
        other_if_blank(F.mode("country", True)).alias("country"),
        other_if_blank(_first_registered("utm_campaign")).alias("utm_campaign"),
        other_if_blank(_first_registered("no_jokers")).alias("ab_jockers"),
        F.coalesce(reg_version, F.lit("")).alias("app_version"),
    )
