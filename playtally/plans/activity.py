"""Activity dashboards: daily, weekly and monthly active users, stickiness and
the hourly technical monitor.

Every plan first reduces the event log to one row per player and time bucket
(a map-side-combined aggregation, so a very active player costs one row per
bucket), then joins the user dimension at that grain and aggregates to the
dashboard grain.  No distinct count runs over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.payload import paid_amount, revenue_sum
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import hour_start, month_start, week_start
from playtally.plans.common import (
    SEG,
    in_scope_rows,
    name_is,
    scoped_rows_and_users,
    segments,
)

DAU_COLUMNS = (
    "date",
    *SEG,
    "dau",
    "paying_users",
    "payments",
    "total_revenue",
    "total_events",
    "installs",
    "logins",
)

# The nine events the hourly monitor counts, in column order.
MONITORED_EVENTS = (
    "login",
    "battle_start",
    "battle_finish",
    "heroine_upgrade",
    "new_video",
    "new_photo",
    "battlepass_gain",
    "payment_started",
    "payment_completed",
)


def _daily_player_activity(rows: DataFrame) -> DataFrame:
    """One row per player and UTC date: events, payments and revenue."""
    return rows.groupBy("user_id", F.to_date("event_time").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(name_is("payment_completed")).alias("payments"),
        F.sum(paid_amount()).alias("revenue"),
    )


def _activity_by_segment(daily: DataFrame, seg_users: DataFrame) -> DataFrame:
    return (
        daily.join(seg_users, "user_id", "inner")
        .groupBy("date", *SEG)
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.count_if(F.col("payments") > 0).alias("paying_users"),
            F.sum("payments").alias("payments"),
            revenue_sum(F.col("revenue")).alias("total_revenue"),
            F.sum("events").alias("total_events"),
        )
    )


def install_groups(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Installs per install date and SEG, and how many of them ever logged in."""
    logged_in = (
        in_scope_rows(events, scope)
        .filter(name_is("login"))
        .groupBy("user_id")
        .agg(F.lit(True).alias("has_login"))
    )
    return (
        users.join(logged_in, "user_id", "left")
        .groupBy(F.to_date("install_time").alias("date"), *SEG)
        .agg(
            F.count(F.lit(1)).alias("installs"),
            F.count_if(F.col("has_login")).alias("logins"),
        )
    )


def _with_installs(activity: DataFrame, installs: DataFrame) -> DataFrame:
    return activity.join(installs, ["date", *SEG], "left").select(
        "date",
        *SEG,
        "dau",
        "paying_users",
        "payments",
        "total_revenue",
        "total_events",
        F.coalesce("installs", F.lit(0)).cast("bigint").alias("installs"),
        F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"),
    )


def dau_dashboard(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE, version_scope: str = "user"
) -> DataFrame:
    """Daily active and paying users, payments, revenue, events, installs and logins.

    Activity counts every windowed row of players whose *registration*
    version passes the build filter; the row's own version is not tested
    (``version_scope="event"`` tests each row's own version instead).
    Install groups without activity rows give no row.
    """
    rows, seg_users = scoped_rows_and_users(events, users, scope, version_scope)
    activity = _activity_by_segment(_daily_player_activity(rows), segments(seg_users))
    return _with_installs(activity, install_groups(events, users, scope))


def dau_dashboard_event_scope(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """The daily dashboard with each row's own version deciding scope.

    Players who never registered stay in, under app_version '' and campaign
    'other'; test-build rows never count.
    """
    return dau_dashboard(events, users, scope, version_scope="event")


def mau_dashboard(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly active users per month, user segment and the events' own version."""
    monthly = (
        in_scope_rows(events, scope)
        .select(month_start("event_time").alias("month_start"), "user_id", "app_version")
        .distinct()
    )
    seg = users.select("user_id", "platform", "country", "utm_campaign")
    return (
        monthly.join(seg, "user_id", "left")
        .groupBy("month_start", "platform", "country", "app_version", "utm_campaign")
        .agg(F.count(F.lit(1)).alias("mau"))
    )


def wau_dashboard(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Weekly active users, each counted once under their dominant version that week."""
    weekly = (
        in_scope_rows(events, scope)
        .groupBy(week_start("event_time").alias("week_start"), "user_id")
        .agg(F.mode("app_version", True).alias("app_version"))
    )
    seg = users.select("user_id", "platform", "country", "utm_campaign")
    return (
        weekly.join(seg, "user_id", "left")
        .groupBy("week_start", "platform", "country", "app_version", "utm_campaign")
        .agg(F.count(F.lit(1)).alias("wau"))
    )


def sticky_factor_dashboard(dau: DataFrame, mau: DataFrame) -> DataFrame:
    """DAU as a percentage of the same calendar month's MAU, per day and segment.

    The daily table carries registration versions and the monthly one event
    versions, so a month can have no match: mau is then 0 and the ratio NULL.
    """
    d = dau.select("date", *SEG, "dau").withColumn("month_start", F.trunc("date", "month"))
    m = mau.select("month_start", *SEG, "mau")
    ratio = F.try_divide(F.col("dau") * F.lit(100.0), F.col("mau").cast("double"))
    return d.join(m, ["month_start", *SEG], "left").select(
        "date",
        *SEG,
        "dau",
        F.coalesce("mau", F.lit(0)).cast("bigint").alias("mau"),
        F.when(F.col("mau") > 0, F.rint(ratio * 100) / 100).alias("sticky_dau_mau"),
    )


def hourly_tech_monitor(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Hourly activity, payers, revenue and key event counts per platform and version."""
    per_player = (
        in_scope_rows(events, scope)
        .groupBy(hour_start("event_time").alias("time"), "user_id", "app_version")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.sum(paid_amount()).alias("revenue"),
            *[F.count_if(name_is(n)).alias(n) for n in MONITORED_EVENTS],
        )
    )
    seg = users.select("user_id", "platform")
    return (
        per_player.join(seg, "user_id", "left")
        .groupBy("time", "platform", "app_version")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("payment_completed") > 0).alias("paying_users"),
            F.sum("payment_completed").alias("payments"),
            revenue_sum(F.col("revenue")).alias("total_revenue"),
            F.sum("total_events").alias("total_events"),
            *[F.sum(n).alias(n) for n in MONITORED_EVENTS],
        )
    )
