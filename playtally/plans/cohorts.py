"""Install-cohort dashboards: rolling-day retention and the tutorial funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.payload import step_number
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import hour_start, rolling_day
from playtally.plans.common import (
    SEG,
    in_scope_rows,
    install_date,
    scoped_rows_and_users,
)

RETENTION_KEY = ("install_date", "day", "platform", "country", "app_version", "utm_campaign")


def activity_hours(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct (player, UTC hour) pairs of in-scope rows."""
    return (
        in_scope_rows(events, scope)
        .select("user_id", hour_start("event_time").alias("activity_hour"))
        .distinct()
    )


def _retained(events: DataFrame, users: DataFrame, scope: Scope) -> DataFrame:
    """retained_users per install date, rolling day and SEG."""
    install_hour = hour_start("install_time")
    player_days = (
        users.join(activity_hours(events, scope), "user_id", "inner")
        .filter(F.col("activity_hour") >= install_hour)
        .select(
            "user_id",
            install_date(),
            rolling_day("activity_hour", install_hour).alias("day"),
            *SEG,
        )
        .distinct()
    )
    return player_days.groupBy(*RETENTION_KEY).agg(F.count(F.lit(1)).alias("retained_users"))


def retention_dashboard(
    events: DataFrame,
    users: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    cohort_keys: tuple[str, ...] = ("install_date", "utm_campaign"),
) -> DataFrame:
    """Cohort retention in rolling 24-hour days since the install hour.

    cohort_size is the largest retained_users among rows sharing
    ``cohort_keys`` (by default install date and campaign, whatever their day
    or other segment columns: the dashboard's long-standing definition);
    ``retention_full_cohort`` gives true cohort sizes.
    """
    retained = _retained(events, users, scope)
    cohort = Window.partitionBy(*cohort_keys)
    return retained.select(
        *RETENTION_KEY,
        F.max("retained_users").over(cohort).alias("cohort_size"),
        "retained_users",
    )


def retention_full_cohort(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rolling-day retention with the true size of each cohort at full segment grain."""
    retained = _retained(events, users, scope)
    sizes = users.groupBy(install_date(), *SEG).agg(F.count(F.lit(1)).alias("cohort_size"))
    return retained.join(sizes, ["install_date", *SEG], "inner").select(
        *RETENTION_KEY, "cohort_size", "retained_users"
    )


def tutorial(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE, version_scope: str = "user"
) -> DataFrame:
    """Registration and tutorial-step events per install date, segment and step.

    Counts rows, not players.  Rows belong to players whose registration
    version passes the build filter; the row's own version is not tested
    (``version_scope="event"`` tests it instead).
    """
    rows, seg_users = scoped_rows_and_users(events, users, scope, version_scope)
    steps = (
        rows
        .filter(F.col("event_name").isin("tutorial", "registered"))
        .select(
            "user_id",
            F.col("event_name").alias("step_name"),
            F.when(F.col("event_name") == "registered", F.lit(-1))
            .otherwise(step_number(F.col("step")))
            .alias("step"),
        )
        .groupBy("user_id", "step_name", "step")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    seg = seg_users.select("user_id", install_date(), *SEG)
    return (
        steps.join(seg, "user_id", "inner")
        .groupBy("install_date", "platform", "country", "app_version", "utm_campaign", "step_name", "step")
        .agg(F.sum("n").alias("count"))
    )
