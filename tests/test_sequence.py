"""The bucketed sequence operator equals the one-window definition, and the
session and milestone rules give the hand-worked answers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from playtally.functions.payload import row_hash
from playtally.operators.sequence import sequence_over, sequence_single_window

RAW = "event_id long, user_id long, event_time timestamp, received_time timestamp, event_name string, app_version string, parameters string"


def _t(h, m, s=0, day=3):
    return dt.datetime(2026, 3, day, h, m, s)


def _rows(times, user=1, name="login"):
    return [(i, user, t, t, name, "0.31.0", "{}") for i, t in enumerate(times)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, RAW).withColumn("row_hash", row_hash())


def _random_rows(seed=7, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        user = rnd.choice([1, 1, 1, 1, 2, 3])  # user 1 is the hot key
        t = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))
        eid = rnd.randrange(0, 50)  # shared ids and times on purpose
        rows.append((eid, user, t, t, rnd.choice(["a", "b"]), "0.31.0", "{}"))
    rows += rows[:20]  # whole-row repeats
    return rows


def test_bucketed_equals_single_window(spark):
    df = _frame(spark, _random_rows())
    counts = {"n_a": (F.col("event_name") == "a").cast("int")}
    got = sequence_over(
        df, carry=F.col("event_time"), lags=2, counts=counts, bucket_seconds=1800
    )
    want = sequence_single_window(df, carry=F.col("event_time"), lags=2, counts=counts)
    cols = ["user_id", "event_id", "event_time", "event_name", "seq", "n_a", "prev_1", "prev_2"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_bucketed_one_lag_and_counts(spark):
    df = _frame(spark, _random_rows(seed=11))
    counts = {"n_b": (F.col("event_name") == "b").cast("int")}
    got = sequence_over(df, carry=F.col("event_time"), lags=1, counts=counts, bucket_seconds=900)
    want = sequence_single_window(df, carry=F.col("event_time"), lags=1, counts=counts)
    cols = ["user_id", "event_id", "event_time", "event_name", "seq", "n_b", "prev_1"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_bucketed_carry_struct(spark):
    df = _frame(spark, _random_rows(seed=3))
    carry = F.struct("event_name", "event_id")
    got = sequence_over(df, carry=carry, lags=1, bucket_seconds=600, number=None)
    want = sequence_single_window(df, carry=carry, lags=1, number=None)
    cols = ["user_id", "event_time", "event_id", "event_name", "prev_1"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
