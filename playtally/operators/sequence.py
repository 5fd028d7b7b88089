"""Ordered per-player sequences that stay balanced under heavy skew.

Many dashboards number a player's events in time order, take the previous
event's time or keep a running count (sessions, battle numbers, milestones).
A plain ``Window.partitionBy("user_id")`` sorts every row of a player in one
task, and a single load-test account can hold a large share of the whole log.

``sequence_over`` computes the same columns in two levels:

1. rows are split into (key, time bucket) partitions, and numbered, counted
   and lagged locally with windows over those small partitions;
2. a per-bucket summary (row count, flag sums and the bucket's last values),
   at most one row per key and bucket, is turned into offsets with a window
   over the key alone, and joined back on (key, bucket).  Without a
   second-to-last value the summary is a plain aggregation of the input, so
   only map-side partials are shuffled for it.

The result equals the single-window answer for any order that is consistent
with the time column (rows of an earlier bucket always precede rows of a
later one).  No task ever holds more than one key's bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Total order of event rows within a player: time, id, then a 64-bit hash of
# the rest of the row (``row_hash``), so rows sharing time and id still order
# the same way every run; identical rows are interchangeable.
ROW_ORDER = ("event_time", "event_id", "row_hash")

# One hour keeps a single player's bucket small even for an always-on account.
DEFAULT_BUCKET_SECONDS = 3600

_NULL_BUCKET = -(2**62)


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.coalesce(
        F.floor(F.unix_seconds(F.col(time_col)) / bucket_seconds), F.lit(_NULL_BUCKET)
    ).cast("bigint")


def sequence_over(
    df: DataFrame,
    *,
    key: str = "user_id",
    order: Sequence[str] = ROW_ORDER,
    time_col: str = "event_time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    bucket_col: str | None = None,
    number: str | None = "seq",
    counts: Mapping[str, Column] | None = None,
    carry: Column | None = None,
    lags: int = 0,
    keep_bucket: bool = False,
    flags: Mapping[str, Callable[[Column, Column, Column], Column]] | None = None,
) -> DataFrame:
    """Add per-key sequence columns without sorting a whole key in one task.

    number: name of the 1-based position of the row in its key's order.
    counts: output name -> integer column; each output is the running sum of
        that column over the key's rows up to and including the row.
    carry, lags: adds ``prev_1`` .. ``prev_<lags>`` (lags is 0, 1 or 2), the
        ``carry`` value of the 1st and 2nd previous rows of the key, NULL
        before the first row.
    bucket_col: reuse an existing bucket column (from a previous call with
        ``keep_bucket=True``) so the data is not shuffled again.
    flags: output name -> f(value, prev_1, prev_2) giving 0/1 from the carry
        values of a row and its two predecessors (NULL where none); each output
        is the running sum of f over the key's rows.  Computed in the same
        pass: rows past a bucket's first ``lags`` use local predecessors, and
        the first rows of each bucket are settled in the bucket summary.
    """
    if lags not in (0, 1, 2):
        raise ValueError("lags must be 0, 1 or 2")
    if lags and carry is None:
        raise ValueError("lags need a carry column")
    flags = dict(flags or {})
    if flags and not lags:
        raise ValueError("flags need lags and a carry column")
    counts = dict(counts or {})
    out_cols = list(df.columns)

    b = bucket_col or "_sq_b"
    base = df if bucket_col else df.withColumn(b, time_bucket(time_col, bucket_seconds))
    if lags:
        base = base.withColumn("_sq_v", carry)
    for i, c in enumerate(counts.values()):
        base = base.withColumn(f"_sq_c{i}", c.cast("bigint"))

    # Rows that a join has put together by key alone are spread again.
    spread = base if bucket_col else base.repartition(key, b)
    local = Window.partitionBy(key, b).orderBy(*order)
    local_run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = spread.withColumn("_sq_rn", F.row_number().over(local))
    for k in range(1, lags + 1):
        x = x.withColumn(f"_sq_l{k}", F.lag("_sq_v", k).over(local))
    for i in range(len(counts)):
        x = x.withColumn(f"_sq_r{i}", F.sum(f"_sq_c{i}").over(local_run))
    for j, fn in enumerate(flags.values()):
        p2 = F.col("_sq_l2") if lags == 2 else F.lit(None)
        local_flag = F.when(F.col("_sq_rn") > lags, fn(F.col("_sq_v"), F.col("_sq_l1"), p2).cast("bigint"))
        x = x.withColumn(f"_sq_f{j}", local_flag)
        x = x.withColumn(f"_sq_fr{j}", F.coalesce(F.sum(f"_sq_f{j}").over(local_run), F.lit(0)))

    # One summary row per (key, bucket).  Counts, sums and the last value are
    # plain aggregates of the input rows (combined map-side, so only small
    # partials are shuffled); the second-to-last value needs the bucket's
    # local numbering.
    summary_aggs = [F.count(F.lit(1)).alias("_sq_cnt")]
    summary_aggs += [F.sum(f"_sq_c{i}").alias(f"_sq_s{i}") for i in range(len(counts))]
    if lags < 2 and not flags:
        if lags == 1:
            summary_aggs.append(F.max_by("_sq_v", F.struct(*[F.col(c) for c in order])).alias("_sq_last1"))
        summary = base.groupBy(key, b).agg(*summary_aggs)
    else:
        x = x.withColumn("_sq_n", F.count(F.lit(1)).over(Window.partitionBy(key, b)))
        for k in (1, 2):
            summary_aggs.append(
                F.first(
                    F.when(F.col("_sq_rn") == F.col("_sq_n") - (k - 1), F.col("_sq_v")),
                    ignorenulls=True,
                ).alias(f"_sq_last{k}")
            )
        if flags:
            for k in (1, 2):
                summary_aggs.append(
                    F.first(F.when(F.col("_sq_rn") == k, F.col("_sq_v")), ignorenulls=True).alias(f"_sq_first{k}")
                )
            summary_aggs += [F.coalesce(F.sum(f"_sq_f{j}"), F.lit(0)).alias(f"_sq_fs{j}") for j in range(len(flags))]
        summary = x.groupBy(key, b).agg(*summary_aggs)

    by_key = Window.partitionBy(key).orderBy(b)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_sq_cnt").over(before), F.lit(0)).alias("_sq_off")]
    offsets += [
        F.coalesce(F.sum(f"_sq_s{i}").over(before), F.lit(0)).alias(f"_sq_off{i}")
        for i in range(len(counts))
    ]
    if lags >= 1:
        offsets.append(F.lag("_sq_last1", 1).over(by_key).alias("_sq_p1"))
    if lags >= 2:
        offsets.append(
            F.when(F.lag("_sq_cnt", 1).over(by_key) >= 2, F.lag("_sq_last2", 1).over(by_key))
            .otherwise(F.lag("_sq_last1", 2).over(by_key))
            .alias("_sq_p2")
        )
    if flags:
        # Flags of each bucket's first rows, from the previous buckets' tail.
        p1 = F.lag("_sq_last1", 1).over(by_key)
        p2 = F.when(F.lag("_sq_cnt", 1).over(by_key) >= 2, F.lag("_sq_last2", 1).over(by_key)).otherwise(
            F.lag("_sq_last1", 2).over(by_key)
        )
        for j, fn in enumerate(flags.values()):
            first = F.coalesce(fn(F.col("_sq_first1"), p1, p2 if lags == 2 else F.lit(None)).cast("bigint"), F.lit(0))
            second = (
                F.when(F.col("_sq_cnt") >= 2, F.coalesce(fn(F.col("_sq_first2"), F.col("_sq_first1"), p1).cast("bigint"), F.lit(0)))
                .otherwise(F.lit(0))
                if lags == 2
                else F.lit(0)
            )
            summary = summary.withColumn(f"_sq_h1_{j}", first).withColumn(f"_sq_h2_{j}", second)
            summary = summary.withColumn(f"_sq_t{j}", F.col(f"_sq_fs{j}") + F.col(f"_sq_h1_{j}") + F.col(f"_sq_h2_{j}"))
        flag_offsets = []
        for j in range(len(flags)):
            flag_offsets += [
                F.coalesce(F.sum(f"_sq_t{j}").over(before), F.lit(0)).alias(f"_sq_fo{j}"),
                F.col(f"_sq_h1_{j}"),
                F.col(f"_sq_h2_{j}"),
            ]
        offsets += flag_offsets
    summary = summary.select(key, b, *offsets)

    y = x.join(summary, [key, b], "inner")
    result = [F.col(c) for c in out_cols]
    if keep_bucket and b not in out_cols:
        result.append(F.col(b))
    if number:
        result.append((F.col("_sq_off") + F.col("_sq_rn")).cast("bigint").alias(number))
    for i, name in enumerate(counts):
        result.append((F.col(f"_sq_off{i}") + F.col(f"_sq_r{i}")).cast("bigint").alias(name))
    for j, name in enumerate(flags):
        head = F.col(f"_sq_h1_{j}") + F.when(F.col("_sq_rn") >= 2, F.col(f"_sq_h2_{j}")).otherwise(F.lit(0))
        result.append((F.col(f"_sq_fo{j}") + head + F.col(f"_sq_fr{j}")).cast("bigint").alias(name))
    if lags >= 1:
        result.append(
            F.when(F.col("_sq_rn") >= 2, F.col("_sq_l1")).otherwise(F.col("_sq_p1")).alias("prev_1")
        )
    if lags >= 2:
        result.append(
            F.when(F.col("_sq_rn") >= 3, F.col("_sq_l2"))
            .when(F.col("_sq_rn") == 2, F.col("_sq_p1"))
            .otherwise(F.col("_sq_p2"))
            .alias("prev_2")
        )
    return y.select(*result)


def sequence_single_window(
    df: DataFrame,
    *,
    key: str = "user_id",
    order: Sequence[str] = ROW_ORDER,
    number: str | None = "seq",
    counts: Mapping[str, Column] | None = None,
    carry: Column | None = None,
    lags: int = 0,
) -> DataFrame:
    """The same columns as ``sequence_over`` from one window per key.

    Simple and exact, but sorts each key in one task; kept as the brute-force
    definition that ``sequence_over`` is tested against.
    """
    w = Window.partitionBy(key).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col(c) for c in df.columns]
    if number:
        cols.append(F.row_number().over(w).cast("bigint").alias(number))
    for name, c in (counts or {}).items():
        cols.append(F.sum(c.cast("bigint")).over(run).cast("bigint").alias(name))
    for k in range(1, lags + 1):
        cols.append(F.lag(carry, k).over(w).alias(f"prev_{k}"))
    return df.select(*cols)
