"""Connected components of a distributed set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import stored


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the classes of linked items: every item's label is the smallest index in its class.

    ``labels`` holds such labels already; the result also honours the links
    left[i] - right[i].
    """
    while True:
        a, b = labels[left], labels[right]
        if np.array_equal(a, b):
            return labels
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node reachable.

    Alternating large-star and small-star steps: each replaces a node's links by
    links to its smallest neighbour, until every component is a star. A step is
    one aggregate and one join, so no component ever gathers in one task, and
    the number of links never grows. Each step's links are written to shared
    storage, which keeps the plan short and survives lost executors.
    """
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")
    stars = stored(links.where("a != b").select(larger, smaller).distinct())
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("root"))
        hung = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        hung = hung.distinct()
        lowest = hung.groupBy("node").agg(F.min("low").alias("root"))
        moved = hung.join(lowest, "node").where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        stars = stored(moved.union(lowest).distinct())
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return stars.select("node", F.col("low").alias("root")).union(roots)


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
