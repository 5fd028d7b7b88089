"""A small filter that tells which runs of words may be worth counting.

Most runs of words in a corpus occur once. A first pass finds the frequent ones
by their hashes alone and marks them here; a second pass then lists only marked
runs in full. Two runs may share a mark, so some rare ones pass, which costs
room but changes no result, as their counts tell them apart later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 27
"""Number of marks, one bit each: 16 MB however large the corpus is."""


class RunFilter:
    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks

    @classmethod
    def of(cls, runs: DataFrame) -> RunFilter:
        """Marks of all hashes in ``runs`` (run), combined on the executors to at most ``MARKS`` / 64 numbers."""
        mark = F.col("run").bitwiseAND(F.lit(MARKS - 1))
        grouped = runs.groupBy(F.shiftright(mark, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(run & 63 as int))")).alias("bits"))
        found = grouped.toArrow()
        marks = np.zeros(MARKS // 64, np.int64)
        marks[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        return cls(marks.view(np.uint64))

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        """True for each hash that has a mark."""
        mark = runs.view(np.uint64) & np.uint64(MARKS - 1)
        return (self.marks[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)
