"""Player models: behaviour segments (k-means) and bot scores (logistic
regression learned from moderation flags).

Features are built per player with ordinary aggregations; models are Spark
ML estimators, so training and scoring run distributed.  The only values
brought to the Spark driver are model parameters: k x 4 segment centres per
refinement round and the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.payload import paid_amount
from playtally.functions.scope import DEFAULT_SCOPE, Scope
from playtally.functions.timefns import seconds_between
from playtally.operators.sequence import sequence_over
from playtally.plans.common import SEQUENCE_COLUMNS, in_scope_rows, name_is

SEGMENT_FEATURES = ("x1", "x2", "x3", "x4")
MAX_REFINE_ROUNDS = 50


def segment_features(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Log activity, battles, revenue and active days per player, standardized."""
    per_day = in_scope_rows(events, scope).groupBy("user_id", F.to_date("event_time").alias("d")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(name_is("battle_finish")).alias("battles"),
        F.sum(paid_amount()).alias("revenue"),
    )
    per_user = per_day.groupBy("user_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("battles").alias("battles"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("days"),
    )
    raw = users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.log1p(F.coalesce("rows", F.lit(0))).alias("x1"),
        F.log1p(F.coalesce("battles", F.lit(0))).alias("x2"),
        F.log1p(F.coalesce("revenue", F.lit(0.0))).alias("x3"),
        F.log1p(F.coalesce("days", F.lit(0))).alias("x4"),
    )
    # Eight numbers: the mean and population deviation of each feature.
    stats = raw.agg(
        *[F.avg(c).alias(f"m_{c}") for c in SEGMENT_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in SEGMENT_FEATURES],
    ).first()

    def standard(c: str) -> Column:
        mean, dev = stats[f"m_{c}"], stats[f"s_{c}"]
        if not dev:
            return F.lit(0.0).alias(c)
        return ((F.col(c) - F.lit(mean)) / F.lit(dev)).alias(c)

    return raw.select("user_id", *[standard(c) for c in SEGMENT_FEATURES])


def _sq_distance(centre: list[float]) -> Column:
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SEGMENT_FEATURES, centre))


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre, ties to the smallest index."""
    d = [_sq_distance(c) for c in centres]
    best = F.least(*d) if len(d) > 1 else d[0]
    expr = None
    for i in reversed(range(len(d))):
        expr = F.when(d[i] == best, F.lit(i)) if expr is None else F.when(d[i] == best, F.lit(i)).otherwise(expr)
    return expr


def _centres(assigned: DataFrame, k: int) -> list[list[float] | None]:
    rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).collect()
    out: list[list[float] | None] = [None] * k
    for r in rows:
        out[r["segment"]] = [r[c] for c in SEGMENT_FEATURES]
    return out


def player_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four behaviour segments; the assignment is a fixed point of Lloyd's step.

    Spark ML's k-means gives the starting centres; refinement rounds then
    reassign every player to the nearest segment mean until no player moves.
    An emptied segment is re-opened at the player farthest from their centre.
    ``features`` should be stored (not recomputed) since each round reads it.
    """
    assembler = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="v")
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=40).fit(assembler.transform(features))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = features.withColumn("segment", _nearest(centres))
    for _ in range(MAX_REFINE_ROUNDS):
        means = _centres(assigned, k)
        for i, m in enumerate(means):
            if m is None:
                known = [c for c in means if c is not None]
                gap = F.least(*[_sq_distance(c) for c in known]) if len(known) > 1 else _sq_distance(known[0])
                far = assigned.agg(
                    F.max_by(F.struct(*SEGMENT_FEATURES), F.struct(gap, -F.col("user_id"))).alias("p")
                ).first()["p"]
                means[i] = [far[c] for c in SEGMENT_FEATURES]
        moved = features.withColumn("segment", _nearest(means))
        changes = (
            moved.alias("n")
            .join(assigned.alias("o"), "user_id")
            .filter(F.col("n.segment") != F.col("o.segment"))
            .limit(1)
            .count()
        )
        assigned = moved
        if changes == 0 and all(m is not None for m in _centres(assigned, k)):
            break
    else:
        raise RuntimeError(f"segments still changed after {MAX_REFINE_ROUNDS} rounds")
    return assigned.select("user_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)


def bot_features(events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per-player play pattern: volume, battle share, cadence regularity, hours active."""
    rows = in_scope_rows(events, scope).select(*SEQUENCE_COLUMNS)
    battles = rows.filter(name_is("battle_finish"))
    gaps = (
        sequence_over(battles, number=None, carry=F.col("event_time"), lags=1)
        .filter(F.col("prev_1").isNotNull())
        .select("user_id", seconds_between("prev_1", "event_time").cast("double").alias("gap"))
        .groupBy("user_id")
        .agg(
            F.avg("gap").alias("gap_mean"),
            F.stddev_pop("gap").alias("gap_std"),
            F.percentile_approx("gap", 0.5, 1000).alias("gap_median"),
        )
    )
    per_hour = rows.groupBy("user_id", F.date_trunc("hour", "event_time").alias("h")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(name_is("battle_finish")).alias("b"),
        F.count_if(name_is("payment_completed")).alias("p"),
    )
    activity = per_hour.groupBy("user_id").agg(
        F.sum("n").alias("rows"),
        F.sum("b").alias("battles"),
        F.sum("p").alias("payments"),
        F.count(F.lit(1)).alias("hours"),
        F.countDistinct(F.to_date("h")).alias("days"),
        F.countDistinct(F.hour("h")).alias("hours_of_day"),
    )
    f = users.select("user_id").join(activity, "user_id", "left").join(gaps, "user_id", "left").fillna(0)
    return f.select(
        "user_id",
        F.log1p("rows").alias("log_rows"),
        F.log1p("battles").alias("log_battles"),
        (F.col("battles") / F.greatest(F.col("rows"), F.lit(1))).alias("battle_share"),
        F.log1p("payments").alias("log_payments"),
        (F.col("rows") / F.greatest(F.col("hours"), F.lit(1))).alias("rows_per_hour"),
        (F.col("hours") / F.greatest(F.col("days"), F.lit(1))).alias("hours_per_day"),
        (F.col("hours_of_day") / 24.0).alias("hour_spread"),
        F.log1p("gap_median").alias("log_gap_median"),
        F.when(F.col("gap_mean") > 0, F.col("gap_std") / F.col("gap_mean")).otherwise(0.0).alias("gap_cv"),
    )


BOT_FEATURES = (
    "log_rows",
    "log_battles",
    "battle_share",
    "log_payments",
    "rows_per_hour",
    "hours_per_day",
    "hour_spread",
    "log_gap_median",
    "gap_cv",
)


def bot_labels(users: DataFrame, flags: DataFrame) -> DataFrame:
    bots = flags.filter((F.col("flag") == "bot") & F.col("revoked_at").isNull()).select("user_id").distinct()
    return users.select("user_id").join(bots.withColumn("is_bot", F.lit(1.0)), "user_id", "left").fillna(
        0.0, subset=["is_bot"]
    )


def bot_detection(features: DataFrame, labels: DataFrame) -> DataFrame:
    """bot_score in [0, 1] for every player; the model learns from even user ids only."""
    data = features.join(labels, "user_id")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(BOT_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="v", withMean=True, withStd=True),
            LogisticRegression(featuresCol="v", labelCol="is_bot", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(data.filter(F.col("user_id") % 2 == 0))
    scored = model.transform(data)
    return scored.select("user_id", vector_to_array("probability")[1].alias("bot_score"))
