"""Predictive jobs for live operations: heroine recommendations, churn risk,
payer propensity, cohort LTV forecasts and receipt fraud scores.

Each model is learned from the log itself with Spark ML: labels come from
what happened after a cutoff, features from what was known before it.
``hold_out_odd=True`` fits a classifier on even player ids only, so that its
scores of odd ids can be evaluated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.payload import step_number
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import DAY_SECONDS, rolling_day, seconds_between
from playtally.plans.common import first_days, in_scope_rows, install_date, name_is
from playtally.plans.engagement import standing_accounts
from playtally.plans.receipts import current_receipts

RECOMMENDATIONS_PER_PLAYER = 3
EARLY_DAYS = 3
CHURN_AFTER_DAYS = 7
PROPENSITY_HORIZON_DAYS = 14
LTV_EARLY_DAY = 7
LTV_TARGET_DAY = 90
PROPENSITY_CUTOFFS = 8
ID_SLICES = 4096


def _logistic(features: list[str], label: str) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="v", withMean=True, withStd=True),
            LogisticRegression(featuresCol="v", labelCol=label, regParam=0.01, maxIter=100),
        ]
    )


def dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Each distinct ``col`` with a number from 0 without gaps, as ALS needs.

    Numbers depend on the values alone, so a recomputed partition gives the same ones.
    """
    keys = df.select(col).distinct().withColumn("slice", F.pmod(F.xxhash64(col), F.lit(ID_SLICES)))
    sizes = keys.groupBy("slice").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("slice", (F.sum("n").over(Window.orderBy("slice")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("slice").orderBy(col)) - 1
    return keys.withColumn("place", place).join(before, "slice").select(col, (F.col("before") + F.col("place")).cast("int").alias(out))


def _learning(df: DataFrame, hold_out_odd: bool) -> DataFrame:
    """Rows to fit on: all, or only those of even player ids."""
    return df.filter(F.col("user_id") % 2 == 0) if hold_out_odd else df


def heroine_recommendations(events: DataFrame, scope: Scope = DEFAULT_SCOPE, n: int = RECOMMENDATIONS_PER_PLAYER) -> DataFrame:
    """Heroines each player is likely to field next (implicit-feedback ALS on line-ups).

    Confidence is how often the player fielded the heroine; players and
    heroines are indexed to integers for ALS and mapped back.
    """
    picks = (
        in_scope_rows(events, scope)
        .filter(name_is("battle_start"))
        .select("user_id", F.explode(F.array_distinct(F.coalesce("heroines", F.array().cast("array<string>")))).alias("heroine"))
        .groupBy("user_id", "heroine")
        .agg(F.count(F.lit(1)).cast("float").alias("times"))
    )
    players = dense_ids(picks, "user_id", "player")
    heroine_ids = dense_ids(picks, "heroine", "item")
    ratings = picks.join(players, "user_id").join(heroine_ids, "heroine")
    als = ALS(
        userCol="player", itemCol="item", ratingCol="times", implicitPrefs=True,
        rank=8, maxIter=10, regParam=0.1, alpha=10.0, seed=5, coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(n).select("player", F.posexplode("recommendations").alias("pos", "r"))
    return (
        recs.select(
            "player",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("r.item").alias("item"),
            F.col("r.rating").cast("double").alias("score"),
        )
        .join(heroine_ids, "item")
        .join(players, "player")
        .select("user_id", "rank", "heroine", "score")
    )


def early_features(events: DataFrame, users: DataFrame, days: int = EARLY_DAYS, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Behaviour in each player's first ``days`` rolling days."""
    rows = in_scope_rows(events, scope).select("user_id", "event_time", "event_name", "step", "amount")
    u = users.select("user_id", "install_time", install_date(), "platform")
    early = (
        first_days(rows, u, days)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(name_is("battle_finish")).alias("battles"),
            F.count_if(name_is("payment_completed")).alias("payments"),
            F.max(F.when(name_is("tutorial"), step_number(F.col("step")))).alias("tutorial_step"),
            F.countDistinct(F.date_trunc("hour", "event_time")).alias("hours"),
        )
    )
    return u.join(early, "user_id", "left").fillna(0, subset=["events", "battles", "payments", "tutorial_step", "hours"]).select(
        "user_id",
        "install_time",
        "install_date",
        "platform",
        F.log1p("events").alias("log_events"),
        F.log1p("battles").alias("log_battles"),
        F.log1p("payments").alias("log_payments"),
        F.col("tutorial_step").cast("double").alias("tutorial_step"),
        F.log1p("hours").alias("log_hours"),
    )


EARLY = ["log_events", "log_battles", "log_payments", "tutorial_step", "log_hours"]


def churn_prediction(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE, hold_out_odd: bool = False) -> DataFrame:
    """Risk that a newly installed player stops playing after the first week.

    Label: no in-scope row from rolling day 7 on.  Players installed less than
    30 days before the end of the data are scored but not trained on, since
    their outcome is not yet known.
    """
    rows = in_scope_rows(events, scope)
    last = rows.groupBy("user_id").agg(F.max("event_time").alias("last_seen"))
    data_end = rows.agg(F.max("event_time")).first()[0]
    f = early_features(events, users, scope=scope).join(last, "user_id", "left")
    f = f.withColumn(
        "churned", (F.coalesce(rolling_day("last_seen", "install_time"), F.lit(0)) < CHURN_AFTER_DAYS).cast("double")
    ).withColumn("mature", seconds_between("install_time", F.lit(data_end)) >= 30 * DAY_SECONDS)
    model = _logistic(EARLY, "churned").fit(_learning(f.filter("mature"), hold_out_odd))
    scored = model.transform(f).withColumn("churn_risk", vector_to_array("probability")[1])
    return scored.select("user_id", "install_date", "platform", "churn_risk", F.when(F.col("mature"), F.col("churned")).alias("churned"))


def payer_propensity(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE, hold_out_odd: bool = False) -> DataFrame:
    """Chance that a player who has never paid makes a first purchase within two weeks.

    Learned at several past dates, two weeks apart: features from the days before
    each, label from first purchases in the two weeks after. Then applied to
    today's non-payers with all their days.
    """
    rows = in_scope_rows(events, scope)
    daily = rows.groupBy("user_id", F.to_date("event_time").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(name_is("battle_finish")).alias("battles"),
        F.count_if(name_is("payment_started")).alias("checkouts"),
        F.count_if(name_is("payment_completed")).alias("payments"),
    )
    today = rows.agg(F.date_add(F.to_date(F.max("event_time")), 1)).first()[0]
    dates = [today - dt.timedelta(days=PROPENSITY_HORIZON_DAYS * k) for k in range(PROPENSITY_CUTOFFS + 1)]
    later = F.filter(F.array(*map(F.lit, dates)), lambda d: d > F.col("date"))
    features = (
        daily.withColumn("asof", F.explode(later))
        .groupBy("user_id", "asof")
        .agg(
            F.log1p(F.sum("events")).alias("log_events"),
            F.log1p(F.sum("battles")).alias("log_battles"),
            F.log1p(F.sum("checkouts")).alias("log_checkouts"),
            F.log1p(F.count(F.lit(1))).alias("log_days"),
            F.datediff("asof", F.max("date")).cast("double").alias("days_since_seen"),
            F.sum("payments").alias("paid_before"),
        )
        .filter(F.col("paid_before") == 0)
    )
    first_paid = daily.filter(F.col("payments") > 0).groupBy("user_id").agg(F.min("date").alias("first_paid"))
    soon = F.datediff("first_paid", "asof") < PROPENSITY_HORIZON_DAYS
    past = features.filter(F.col("asof") < F.lit(today)).join(first_paid, "user_id", "left")
    past = past.withColumn("converted", F.coalesce(soon.cast("double"), F.lit(0.0)))
    cols = ["log_events", "log_battles", "log_checkouts", "log_days", "days_since_seen"]
    model = _logistic(cols, "converted").fit(_learning(past, hold_out_odd))
    scored = model.transform(features.filter(F.col("asof") == F.lit(today))).withColumn("propensity", vector_to_array("probability")[1])
    return scored.join(users.select("user_id", "platform"), "user_id", "left").select("user_id", "platform", "propensity")


def ltv_forecast(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Revenue per player at day 90 for each install cohort, from its first week.

    Cohorts old enough to show day 90 give the ratio of day-90 to day-7
    cumulative revenue (pooled over all of them); each cohort's forecast is
    its own day-7 revenue per player times that ratio. Cohorts whose last
    player has not had a full first week yet have no figures.
    """
    rows = in_scope_rows(events, scope)
    data_end = rows.agg(F.max("event_time")).first()[0]
    u = users.select("user_id", "install_time", install_date())
    paid = (
        rows.filter(name_is("payment_completed") & F.col("amount").isNotNull())
        .select("user_id", "event_time", "amount")
        .join(u, "user_id")
        .withColumn("day", rolling_day("event_time", "install_time"))
    )
    per_cohort = (
        u.join(
            paid.groupBy("user_id").agg(
                F.sum(F.when(F.col("day") < LTV_EARLY_DAY, F.col("amount"))).alias("r7"),
                F.sum(F.when(F.col("day") < LTV_TARGET_DAY, F.col("amount"))).alias("r90"),
            ),
            "user_id",
            "left",
        )
        .groupBy("install_date")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.coalesce(F.sum("r7"), F.lit(0)).cast("double").alias("rev7"),
            F.coalesce(F.sum("r90"), F.lit(0)).cast("double").alias("rev90"),
            F.max("install_time").alias("last_install"),
        )
        .withColumn("age", seconds_between("last_install", F.lit(data_end)) / DAY_SECONDS)
        .withColumn("mature", F.col("age") >= LTV_TARGET_DAY)
    )
    pooled = per_cohort.filter("mature").agg(F.sum("rev90").alias("a"), F.sum("rev7").alias("b")).first()
    ratio = (pooled["a"] / pooled["b"]) if pooled["b"] else 1.0
    early = F.when(F.col("age") >= LTV_EARLY_DAY, F.col("rev7") / F.col("users"))
    return per_cohort.select(
        "install_date",
        "users",
        early.alias("ltv_d7"),
        (early * F.lit(ratio)).alias("ltv_d90_forecast"),
        F.when(F.col("mature"), F.col("rev90") / F.col("users")).alias("ltv_d90_actual"),
    )


def receipt_fraud_model(receipts: DataFrame, events: DataFrame, flags: DataFrame, hold_out_odd: bool = False) -> DataFrame:
    """Score store receipts for refund abuse or payment fraud.

    Label: the receipt ends refunded, or its buyer holds a 'fraud_payer' flag in force.
    Features: price, store, sandbox, how long the store took to settle, the
    buyer's other receipts and refunds, and whether the client reported the
    order at all.
    """
    cur = current_receipts(receipts)
    first = receipts.groupBy("receipt_id").agg(F.min("updated_time").alias("first_update"))
    fraud_users = standing_accounts(flags, ("fraud_payer",)).withColumn("fraud_flag", F.lit(1))
    per_user = cur.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_receipts"), F.count_if(F.col("status") == "refunded").alias("user_refunds")
    )
    client_orders = (
        events.filter(F.col("event_name") == "payment_completed")
        .select(F.get_json_object("parameters", "$.order_id").alias("order_id"))
        .filter(F.col("order_id").isNotNull())
        .distinct()
        .withColumn("client_seen", F.lit(1.0))
    )
    refunded = (F.col("status") == "refunded").cast("int")
    data = (
        cur.join(first, "receipt_id")
        .join(per_user, "user_id")
        .join(fraud_users, "user_id", "left")
        .join(client_orders, "order_id", "left")
        .fillna({"fraud_flag": 0, "client_seen": 0.0})
        .withColumn("label", ((refunded + F.col("fraud_flag")) > 0).cast("double"))
        .withColumn("log_price", F.log1p(F.col("price_usd_micros") / 1e6))
        .withColumn("sandbox", F.col("is_sandbox").cast("double"))
        .withColumn("settle_hours", seconds_between("purchase_time", "first_update") / 3600.0)
        .withColumn("other_refunds", (F.col("user_refunds") - refunded).cast("double"))
        .withColumn("other_receipts", (F.col("user_receipts") - 1).cast("double"))
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="store", outputCol="store_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["store_ix"], outputCols=["store_vec"]),
            VectorAssembler(
                inputCols=["log_price", "sandbox", "settle_hours", "other_refunds", "other_receipts", "client_seen", "store_vec"],
                outputCol="raw",
                handleInvalid="keep",
            ),
            StandardScaler(inputCol="raw", outputCol="v", withMean=True, withStd=True),
            LogisticRegression(featuresCol="v", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(_learning(data, hold_out_odd))
    return model.transform(data).select(
        "receipt_id", "user_id", "status", vector_to_array("probability")[1].alias("fraud_score")
    )
