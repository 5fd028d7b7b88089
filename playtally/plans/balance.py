"""Each heroine's own effect on winning, apart from her teammates'."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heroine_balance_model(matches: DataFrame) -> DataFrame:
    """Odds ratio of a win with each heroine in the line-up, and her plain win rate.

    A ridge-penalised logistic regression over line-ups; the constant is
    penalised like the heroines' effects. Equal line-ups with equal results
    enter the fit as one weighted row.
    """
    names = F.array_sort(F.array_distinct(F.array_compact("heroines")))
    lineups = (
        matches.distinct()
        .filter(F.col("result").isin("win", "lose"))
        .select(names.alias("lineup"), (F.col("result") == "win").cast("double").alias("won"))
        .filter(F.size("lineup") > 0)
        .groupBy("lineup", "won")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    per_heroine = lineups.select(F.explode("lineup").alias("heroine"), "won", "weight").groupBy("heroine").agg(
        F.sum("weight").cast("bigint").alias("matches"),
        F.sum(F.col("weight") * F.col("won")).cast("bigint").alias("wins"),
    )
    effects = _effects(lineups)
    return per_heroine.join(effects, "heroine").select(
        "heroine", "matches", "wins", (F.col("wins") / F.col("matches")).alias("win_rate"), F.exp("effect").alias("odds_ratio")
    )


def _effects(lineups: DataFrame) -> DataFrame:
    """(heroine, effect on the log-odds); one number per heroine of the roster passes the Spark driver."""
    total = lineups.agg(F.sum("weight")).first()[0]
    spark, schema = lineups.sparkSession, "heroine string, effect double"
    if not total:
        return spark.createDataFrame([], schema)
    roster = CountVectorizer(inputCol="lineup", outputCol="present", binary=True).fit(lineups)
    with_constant = VectorAssembler(inputCols=["present", "constant"], outputCol="x")
    # Spark ignores features that never vary. An all-zero row costs the same whatever
    # the effects are, and makes the constant, and a heroine in every line-up, count.
    blank = spark.createDataFrame([([], 0.0, 1.0, 0.0)], "lineup array<string>, won double, weight double, constant double")
    data = with_constant.transform(roster.transform(lineups.withColumn("constant", F.lit(1.0)).unionByName(blank)))
    # Spark averages the loss over the weights, so the penalty is divided by them too.
    fit = LogisticRegression(
        featuresCol="x", labelCol="won", weightCol="weight", fitIntercept=False, standardization=False,
        regParam=1.0 / (total + 1), elasticNetParam=0.0, maxIter=1000, tol=1e-12, family="binomial",
    ).fit(data)
    return spark.createDataFrame([(h, float(e)) for h, e in zip(roster.vocabulary, fit.coefficients)], schema)
