"""Exact nearest vectors by inner product, accumulated term at a time.

A vector's components are turned into whole numbers, so scores are exact. Every
query is compared with every vector: the table is cut into blocks of candidates
and blocks of queries, and each pair of blocks is one task's work of fixed size.
Inside a block each component has a posting list of the candidates that hold it
with their weights. A query adds its weight times those postings to an array of
scores, component by component; a partial selection takes the best of the block,
and the blocks' best are merged.

Vectors that are null or hold a null or non-finite component take no part. An id
that occurs more than once stands for the smallest of its vectors. Missing
trailing components count as zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.columns import stored

SCALE = 64
TOP = 20
CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 16384
"""Every vector is sent once for each block of queries, so these are as large as a task can hold."""
DENSE_SHARE = 0.25
"""Posting lists longer than this share of the block are kept as full columns."""


def whole_number_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, weights): floor(scale * x) of each component of the usable vectors, one row for each id."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where("vec_id is not null and embedding is not null").where(usable)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), weights.alias("weights")).groupBy("vec_id").agg(F.min("weights").alias("weights"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of whole numbers, padded with zeros to one width."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    out = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def postings(candidates: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each component, the candidates that hold it and their weights."""
    lists = []
    for column in np.ascontiguousarray(candidates.T):
        holders = np.flatnonzero(column)
        dense = len(holders) > DENSE_SHARE * len(column)
        lists.append((slice(None), column) if dense else (holders, column[holders]))
    return lists


def block_top(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, candidate id, score) of each query's best candidates in a block; ``ids`` ascend."""
    width = min(queries.shape[1], candidates.shape[1])
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(width, 1)
    kind = np.float64 if largest < 2**53 else np.int64  # floats are faster, and exact up to there
    lists = postings(candidates[:, :width].astype(kind))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query in zip(query_ids, queries.astype(kind)):
        scores = np.zeros(len(ids), kind)
        for term in np.flatnonzero(query[:width]):
            holders, weights = lists[term]
            scores[holders] += query[term] * weights
        others = np.flatnonzero(ids != query_id)
        best = others[_best(scores[others], top)]
        found.append((np.full(len(best), query_id), ids[best], scores[best].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def _best(scores: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores, the earlier ones among equals."""
    if len(scores) <= top:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - top)[len(scores) - top]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: top - len(above)]])


def top_k(vectors: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` highest scores of each row of ``vectors`` that ``is_query`` picks."""
    rows = stored(whole_number_vectors(vectors, scale))
    count, query_count = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = -(-count // CANDIDATES_PER_BLOCK) or 1, -(-query_count // QUERIES_PER_BLOCK) or 1

    def spread(part: DataFrame, role: bool, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        """Put each row in its own block, once for every block of the other side."""
        placed = part.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"))
        placed = placed.withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return placed.select("block", "query_block", F.lit(role).alias("is_query"), "vec_id", "weights")

    sides = spread(rows, False, blocks, query_blocks, ("block", "query_block")).union(
        spread(rows.where(is_query), True, query_blocks, blocks, ("query_block", "block"))
    )

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        asked = table.column("is_query").to_numpy()
        queries, candidates = table.filter(pa.array(asked)), table.filter(pa.array(~asked))
        columns = [np.zeros(0, np.int64)] * 3
        if len(queries) and len(candidates):
            ids = [side.column("vec_id").to_numpy() for side in (queries, candidates)]
            columns = block_top(ids[0], _matrix(queries.column("weights")), ids[1], _matrix(candidates.column("weights")), top)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = sides.groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
