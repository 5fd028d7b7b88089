"""Exact running totals over a table of any size, without one task seeing a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1024
"""Parts that the order of a group is cut into; each is sorted by one task."""


def with_running_total(df: DataFrame, groups: list[str], slot: Column, order: list[Column], amount: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over the rows that come earlier in its group.

    ``slot`` (an int from 0 to ``SLOTS`` - 1) must rise with the order, and
    ``order`` puts the rows of a slot in order. Rows are summed within slots,
    and slots are summed from a small table of one row each, so a group that
    holds most rows is spread over as many tasks as it has slots.
    """
    placed = df.withColumn("slot_", slot)
    within = Window.partitionBy(*groups, "slot_").orderBy(*order)
    inside = placed.withColumn("amount_", amount).withColumn(
        "inside_", F.sum("amount_").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("amount_")
    )
    sums = placed.groupBy(*groups, "slot_").agg(F.sum(amount).alias("slot_total_"))
    earlier = Window.partitionBy(*groups).orderBy("slot_").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before_", F.coalesce(F.sum("slot_total_").over(earlier), F.lit(0)))
    keys = [F.col(f"rows_.{g}").eqNullSafe(F.col(f"sums_.{g}")) for g in [*groups, "slot_"]]
    joined = inside.alias("rows_").join(sums.alias("sums_"), on=_all(keys))
    total = (F.col("before_") + F.col("inside_")).alias(name)
    return joined.select(*[F.col(f"rows_.{c}") for c in df.columns], total)


def _all(conditions: list[Column]) -> Column:
    whole = conditions[0]
    for condition in conditions[1:]:
        whole = whole & condition
    return whole


def hash_slot(shuffle: Column) -> Column:
    """The slot of a 64-bit hash: slots follow the order of the hashes as signed numbers."""
    return (F.shiftright(shuffle, 54) + 512).cast("int")
