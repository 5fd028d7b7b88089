"""Revenue analyses: payer conversion, the checkout funnel, top spenders,
revenue roll-ups, ARPU, revenue concentration, cohort lifetime value and
campaign return on ad spend.

Payments are in-scope 'payment_completed' rows; amounts are read as in the
daily dashboard (truncated to four decimals, unreadable amounts ignored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.payload import REVENUE_TYPE, paid_amount, revenue_sum
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import DAY_SECONDS, month_start, rolling_day, seconds_between
from playtally.plans.common import in_scope_rows, install_date, name_is

CHECKOUT_WINDOW_SECONDS = 900
ROAS_WINDOW_SECONDS = 30 * DAY_SECONDS
TOP_SPENDERS = 100


def payments(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return in_scope_rows(events, scope).filter(name_is("payment_completed"))


def payer_conversion(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Share of each install cohort whose first purchase comes within 1, 7 and 30 days."""
    first = payments(events, scope).groupBy("user_id").agg(F.min("event_time").alias("first_paid"))
    u = users.select("user_id", "install_time", install_date(), "platform").join(first, "user_id", "left")
    wait = seconds_between("install_time", "first_paid")
    return (
        u.groupBy("install_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("users"),
            *[F.count_if(wait < d * DAY_SECONDS).alias(f"payers_d{d}") for d in (1, 7, 30)],
        )
        .withColumn("conversion_d7", F.col("payers_d7") / F.col("users"))
    )


def checkout_funnel(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Orders started per day and platform, completed within 15 minutes, later, or never."""
    rows = in_scope_rows(events, scope).filter(F.col("order_id").isNotNull())
    starts = (
        rows.filter(name_is("payment_started"))
        .groupBy("order_id")
        .agg(
            F.min("event_time").alias("started"),
            F.min_by("user_id", F.struct("event_time", "user_id")).alias("user_id"),
        )
    )
    done = rows.filter(name_is("payment_completed")).select("order_id", F.col("event_time").alias("done_at"))
    after = seconds_between("started", "done_at")
    per_order = (
        starts.join(done, "order_id", "left")
        .groupBy("order_id", "started", "user_id")
        .agg(
            F.max(((after >= 0) & (after <= CHECKOUT_WINDOW_SECONDS)).cast("int")).alias("in_time"),
            F.max((after > CHECKOUT_WINDOW_SECONDS).cast("int")).alias("late"),
        )
    )
    return (
        per_order.join(users.select("user_id", "platform"), "user_id", "left")
        .groupBy(F.to_date("started").alias("date"), "platform")
        .agg(
            F.count(F.lit(1)).alias("checkouts"),
            F.count_if(F.col("in_time") == 1).alias("completed"),
            F.count_if((F.col("in_time") != 1) & (F.col("late") == 1)).alias("completed_late"),
        )
        .withColumn("abandoned", F.col("checkouts") - F.col("completed") - F.col("completed_late"))
        .withColumn("completion_rate", F.col("completed") / F.col("checkouts"))
    )


def spend_per_player(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return payments(events, scope).groupBy("user_id").agg(
        revenue_sum(F.col("amount")).alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.min("event_time").alias("first_payment"),
        F.max("event_time").alias("last_payment"),
    )


def top_spenders(events: DataFrame, scope: Scope = DEFAULT_SCOPE, n: int = TOP_SPENDERS) -> DataFrame:
    """The players with the highest revenue (ties to the smaller id), ranked.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of
    n rows per partition; the rank window then sees only those n rows.
    """
    top = (
        spend_per_player(events, scope)
        .filter(F.col("revenue") > 0)
        .orderBy(F.col("revenue").desc(), F.col("user_id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("user_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "user_id", "revenue", "payments", "first_payment", "last_payment"
    )


def revenue_rollup(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue, payments and payers by month, platform and country with all subtotals."""
    per_player_month = (
        payments(events, scope)
        .groupBy("user_id", month_start("event_time").alias("month_start"))
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
        .join(users.select("user_id", "platform", "country"), "user_id", "left")
    )
    return (
        per_player_month.cube("month_start", "platform", "country")
        .agg(
            revenue_sum(F.col("revenue")).alias("revenue"),
            F.sum("payments").cast("bigint").alias("payments"),
            F.count_distinct("user_id").alias("payers"),
        )
        .select("month_start", "platform", "country", "revenue", "payments", "payers")
    )


def arpu_daily(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Daily revenue per active and per paying player, by platform."""
    per_day = in_scope_rows(events, scope).groupBy("user_id", F.to_date("event_time").alias("date")).agg(
        F.count_if(name_is("payment_completed")).alias("payments"), F.sum(paid_amount()).alias("revenue")
    )
    out = (
        per_day.join(users.select("user_id", "platform"), "user_id", "left")
        .groupBy("date", "platform")
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.count_if(F.col("payments") > 0).alias("payers"),
            revenue_sum(F.col("revenue")).alias("revenue"),
        )
    )
    rev = F.col("revenue").cast("double")
    return out.select(
        "date",
        "platform",
        "dau",
        "payers",
        "revenue",
        (rev / F.col("dau")).alias("arpdau"),
        F.when(F.col("payers") > 0, rev / F.col("payers")).alias("arppu"),
    )


def revenue_concentration(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Share of each month's revenue coming from its top 1% of payers.

    The top k payers' revenue only depends on the k largest revenue values,
    not on which of several tied players is picked, so the plan ranks the
    month's *distinct* revenue values with their player counts: the sum of
    value x count down to the k-th player, with the boundary value taken as
    often as needed.  No task holds a month's payer list.
    """
    per_player = (
        payments(events, scope)
        .groupBy(month_start("event_time").alias("month_start"), "user_id")
        .agg(F.sum("amount").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    months = per_player.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("payers"),
        revenue_sum(F.col("revenue")).alias("revenue"),
    ).withColumn("top_payers", F.ceil(F.col("payers") / 100).cast("bigint"))
    values = per_player.groupBy("month_start", "revenue").agg(F.count(F.lit(1)).alias("n"))
    down = Window.partitionBy("month_start").orderBy(F.col("revenue").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = values.withColumn("through", F.sum("n").over(down)).withColumn("before", F.col("through") - F.col("n"))
    k = F.col("top_payers")
    taken = F.when(F.col("through") <= k, F.col("n")).when(F.col("before") < k, k - F.col("before")).otherwise(0)
    top = (
        values.join(months.select("month_start", "top_payers"), "month_start")
        .groupBy("month_start")
        .agg(revenue_sum(F.col("revenue") * taken).alias("top_revenue"))
    )
    return months.join(top, "month_start").select(
        "month_start",
        "payers",
        "revenue",
        "top_payers",
        "top_revenue",
        (F.col("top_revenue").cast("double") / F.col("revenue").cast("double")).alias("top_share"),
    )


def cohort_ltv(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Cumulative revenue and lifetime value per install cohort and campaign, by day since install."""
    u = users.select("user_id", "install_time", install_date(), "utm_campaign")
    sizes = u.groupBy("install_date", "utm_campaign").agg(F.count(F.lit(1)).alias("cohort_users"))
    paid = (
        payments(events, scope)
        .filter(F.col("amount").isNotNull())
        .select("user_id", "event_time", "amount")
        .join(u, "user_id")
        .groupBy("install_date", "utm_campaign", rolling_day("event_time", "install_time").alias("day"))
        .agg(F.sum("amount").alias("revenue"))
    )
    last = paid.groupBy("install_date", "utm_campaign").agg(F.max("day").alias("last_day"))
    days = last.select(
        "install_date", "utm_campaign", F.explode(F.sequence(F.lit(0).cast("bigint"), "last_day")).alias("day")
    )
    running = Window.partitionBy("install_date", "utm_campaign").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE_TYPE)
    return (
        days.join(paid, ["install_date", "utm_campaign", "day"], "left")
        .join(sizes, ["install_date", "utm_campaign"])
        .select("install_date", "utm_campaign", "day", "cohort_users", rev.alias("revenue"))
        .withColumn("cumulative_revenue", F.sum("revenue").over(running).cast(REVENUE_TYPE))
        .withColumn("ltv", F.col("cumulative_revenue").cast("double") / F.col("cohort_users"))
    )


def latest_spend(spend: DataFrame) -> DataFrame:
    """Daily spend rows that hold: the latest report per (date, campaign, country);
    a file loaded twice counts once, also if it spells a campaign in another case."""
    s = spend.withColumn("campaign", F.lower("utm_campaign")).drop("utm_campaign").dropDuplicates()
    latest = Window.partitionBy("spend_date", "campaign", "country")
    return s.withColumn("newest", F.max("reported_at").over(latest)).filter(
        F.col("reported_at") == F.col("newest")
    )


def campaign_roas(
    events: DataFrame, users: DataFrame, spend: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Installs, spend, cost per install and 30-day return on ad spend per campaign and month."""
    money = (
        latest_spend(spend)
        .groupBy(F.col("campaign").alias("utm_campaign"), F.trunc("spend_date", "month").alias("month_start"))
        .agg(F.sum(F.coalesce("spend_usd", F.lit(0))).cast("decimal(22,2)").alias("spend_usd"))
    )
    u = users.select(
        "user_id", "install_time", F.lower("utm_campaign").alias("utm_campaign"),
        month_start("install_time").alias("month_start"),
    )
    since = seconds_between("install_time", "event_time")
    revenue = (
        payments(events, scope)
        .select("user_id", "event_time", "amount")
        .join(u, "user_id")
        .filter((since >= 0) & (since <= ROAS_WINDOW_SECONDS))
        .groupBy("utm_campaign", "month_start")
        .agg(F.sum("amount").alias("revenue_d30"))
    )
    installs = u.groupBy("utm_campaign", "month_start").agg(F.count(F.lit(1)).alias("installs"))
    key = ["utm_campaign", "month_start"]
    out = (
        installs.join(money, key, "full")
        .join(revenue, key, "left")
        .select(
            "utm_campaign",
            "month_start",
            F.coalesce("installs", F.lit(0)).cast("bigint").alias("installs"),
            F.coalesce("spend_usd", F.lit(0)).cast("decimal(22,2)").alias("spend_usd"),
            F.coalesce("revenue_d30", F.lit(0)).cast(REVENUE_TYPE).alias("revenue_d30"),
        )
    )
    spend_d = F.col("spend_usd").cast("double")
    return out.select(
        "*",
        F.when(F.col("installs") > 0, spend_d / F.col("installs")).alias("cpi"),
        F.when(F.col("spend_usd") > 0, F.col("revenue_d30").cast("double") / spend_d).alias("roas_d30"),
    )
