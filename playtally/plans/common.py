"""Shared building blocks of the dashboard plans.

Terms used throughout:

* typed events: the raw log plus typed payload columns (``with_payload``);
* windowed rows: events inside the reporting window, any client version;
* in-scope rows: windowed rows whose own version passes the build filter;
* SEG: the user segment ``utm_campaign, platform, country, app_version``,
  always taken from the user dimension (``user_data``).

Several dashboards test the *registration* version of the user instead of the
row's own version (``registered_users``); that keeps test-build and old-build
rows of registered players and drops players who never registered in scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.payload import with_payload
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import DAY_SECONDS, seconds_between

SEG = ("utm_campaign", "platform", "country", "app_version")

# Columns that identify and order a player's rows (see operators.sequence.ROW_ORDER).
SEQUENCE_COLUMNS = ("user_id", "event_time", "event_id", "row_hash", "event_name", "app_version")


def typed(events: DataFrame) -> DataFrame:
    """Accept raw or already typed events."""
    return events if "amount" in events.columns else with_payload(events)


def windowed_rows(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return typed(events).filter(scope.in_window())


def in_scope_rows(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return typed(events).filter(scope.row_in_scope())


def registered_users(users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Users whose registration version passes the build filter."""
    return users.filter(scope.version_ok(F.col("app_version")))


def scoped_rows_and_users(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE, version_scope: str = "user"
) -> tuple[DataFrame, DataFrame]:
    """Rows and players a registration-scoped dashboard counts.

    version_scope "user" (the default) keeps windowed rows of players whose
    registration version passes the build filter; "event" keeps in-scope rows
    by their own version, for every player.
    """
    if version_scope == "user":
        return windowed_rows(events, scope), registered_users(users, scope)
    if version_scope == "event":
        return in_scope_rows(events, scope), users
    raise ValueError("version_scope must be 'user' or 'event'")


def segments(users: DataFrame) -> DataFrame:
    return users.select("user_id", *SEG)


def first_days(rows: DataFrame, users: DataFrame, days: int) -> DataFrame:
    """The rows of each player's first ``days`` rolling days, with their install_time.

    Rows meet players by player and date, so that a player with a large share of
    the log is spread over many tasks, and only the dates that matter go on.
    """
    start = F.to_date("install_time")
    dated = users.select("user_id", "install_time", F.explode(F.sequence(start, F.date_add(start, days))).alias("date"))
    age = seconds_between("install_time", "event_time")
    met = rows.withColumn("date", F.to_date("event_time")).join(dated, ["user_id", "date"])
    return met.filter((age >= 0) & (age < days * DAY_SECONDS)).drop("date")


def install_date() -> Column:
    return F.to_date("install_time").alias("install_date")


def name_is(name: str) -> Column:
    return F.col("event_name") == F.lit(name)
