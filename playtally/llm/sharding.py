"""Shards that all have the corpus's mixture of sources, by stratified interleaving.

Rows are shuffled by a seeded hash within their source. A row's place is its
rank as a fraction of its source's size, and all rows are sorted by that
fraction: any stretch of the result then holds each source in proportion.
Cutting it into equal stretches gives shards whose row counts differ by at most
one and whose mixtures match.

Null texts count as empty, a null source is a source of its own, and repeated
rows are placed one by one. Everything runs on ids, sizes and checksums; texts
never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import stored, text_crc32
from playtally.llm.ordering import SLOTS, hash_slot, with_running_total

SHARDS = 8


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """(doc_id, size, text_crc32, source, shard, slot) for each row of ``docs`` (doc_id, text, source).

    ``size`` is the UTF-8 length of the text plus one; ``slot`` numbers the rows of a shard from 0.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        text_crc32(F.col("text")).alias("text_crc32"),
        F.col("source"),
    )
    # Rows that are equal in all of this may change places, so the shards don't depend on how the table is stored.
    shuffled = stored(rows.withColumn("shuffle", F.xxhash64(F.lit(seed), *rows.columns)))
    order = [F.col(c) for c in ("shuffle", *rows.columns)]
    ranked = with_running_total(shuffled, ["source"], hash_slot(F.col("shuffle")), order, F.lit(1).cast("long"), "rank")

    sizes = shuffled.groupBy("source").agg(F.count("*").alias("source_rows"))
    place = (F.col("rank") + 0.5) / F.col("source_rows")
    placed = ranked.alias("r").join(sizes.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
    placed = stored(placed.select("r.*", place.alias("place")))

    slot = F.least(F.floor(F.col("place") * SLOTS), F.lit(SLOTS - 1)).cast("int")
    numbered = with_running_total(placed, [], slot, [F.col("place"), *order], F.lit(1).cast("long"), "position")
    total = placed.count()
    # Shard k holds positions from ceil(k * total / shards) on, in whole numbers.
    numbered = numbered.withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return numbered.select("doc_id", "size", "text_crc32", "source", "shard", (F.col("position") - first).alias("slot"))
