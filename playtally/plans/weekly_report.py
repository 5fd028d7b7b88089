"""Weekly business report from the stored dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.payload import REVENUE_TYPE
from playtally.functions.timefns import week_start


def weekly_kpi_report(wau: DataFrame, users: DataFrame, hourly: DataFrame) -> DataFrame:
    """Players, installs, events, battles and revenue per week, with the change from the week before.

    Takes the tables ``wau_dashboard``, ``user_data`` and ``hourly_tech_monitor``.
    """
    players = wau.groupBy("week_start").agg(F.sum("wau").alias("players"))
    installs = users.groupBy(week_start("install_time").alias("week_start")).agg(F.count(F.lit(1)).alias("installs"))
    activity = hourly.groupBy(week_start("time").alias("week_start")).agg(
        F.sum("total_events").alias("events"),
        F.sum("battle_finish").alias("battles"),
        F.sum("payments").alias("payments"),
        F.sum("total_revenue").cast(REVENUE_TYPE).alias("revenue"),
    )
    weeks = (
        players.join(installs, "week_start", "left")
        .join(activity, "week_start", "left")
        .fillna(0, ["installs", "events", "battles", "payments"])
        .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)))
    )
    before = weeks.select(
        F.date_add("week_start", 7).alias("week_start"), F.col("players").alias("players_before"), F.col("revenue").alias("revenue_before")
    )

    def change(now: str, then: str) -> Column:
        return F.try_divide(F.col(now).cast("double"), F.col(then).cast("double")) - 1

    return weeks.join(before, "week_start", "left").select(
        "week_start",
        "players",
        "installs",
        "events",
        "battles",
        "payments",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("players").cast("double")).alias("revenue_per_player"),
        change("players", "players_before").alias("players_change"),
        change("revenue", "revenue_before").alias("revenue_change"),
    )
