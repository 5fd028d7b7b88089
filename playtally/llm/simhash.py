"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's 64-bit fingerprint takes a majority vote, bit by bit, over the
XXH64 hashes of its word shingles; similar texts differ in few bits. Distinct
fingerprints are grouped in tiles of equal population counts (one count for
each 16-bit quarter). Two fingerprints within ``radius`` bits of each other
cannot have counts that differ by more than ``radius`` in all, so only such tile
pairs are compared: every pair in them, with exclusive-or and bit counts. The
result is exact, with no buckets that could miss a link.

Null and empty texts, and texts of white space only, have fingerprint zero and
are linked like any other. Repeated rows share a fingerprint.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playtally.llm.columns import stored
from playtally.llm.components import connected_components, merge_labels
from playtally.llm.textscan import LOWER, TextSlice, text_slices, words

SHINGLE_WORDS = 3
RADIUS = 2
XXH64_SEED = 42

QUARTERS = 4
TILE_ROWS = 4096
"""Residents of one block of a tile; larger tiles are split into blocks."""


def shingle_hashes(texts: TextSlice, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, repeats included, and the text it belongs to.

    Shingles are joined by single spaces with A to Z lower-cased; a text with
    fewer words than ``width`` has one shingle of all its words.
    """
    found = words(texts)
    data = np.frombuffer(texts.data.tobytes().translate(LOWER), dtype=np.uint8).copy()
    # Keep the words and one separator after each, so that any run of words is one byte range.
    kept = np.zeros(len(data) + 1, np.int8)
    np.add.at(kept, found.starts, 1)
    np.subtract.at(kept, found.ends, 1)
    kept = np.cumsum(kept[:-1], dtype=np.int8).astype(bool)
    after = found.ends[found.ends < len(data)]
    after = after[~kept[after]]
    kept[after], data[after] = True, 0x20
    place = np.concatenate([[0], np.cumsum(kept)])
    starts, ends = place[found.starts], place[found.ends]

    per_text = found.per_text(len(texts))
    first_word = np.cumsum(per_text) - per_text
    is_first = np.arange(len(found)) + width <= np.repeat(first_word + per_text, per_text)
    is_first[first_word[(per_text > 0) & (per_text < width)]] = True
    first = np.flatnonzero(is_first)
    last = np.minimum(first + width, (first_word + per_text)[found.text[first]]) - 1
    joined = data[kept].tobytes()
    digests = (xxh64_intdigest(joined[a:b], XXH64_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist()))
    return np.fromiter(digests, np.uint64, len(first)), found.text[first]


def fingerprints(texts: TextSlice, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is set in over half of the shingle hashes."""
    hashes, owner = shingle_hashes(texts, width)
    out = np.zeros(len(texts), np.uint64)
    counts = np.bincount(owner, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    for text in np.flatnonzero(counts):
        own = hashes[firsts[text] : firsts[text] + counts[text]]
        set_in = np.zeros(64, np.int64)
        for part in range(0, len(own), 1 << 16):
            bits = np.unpackbits(own[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            set_in += bits.sum(axis=0, dtype=np.uint32)
        majority = np.packbits(2 * set_in > len(own), bitorder="little")
        out[text] = majority.view(np.uint64)[0]
    return out


def fingerprint_documents(rows: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``rows`` (id columns of type long, text last) with the text replaced by ``fingerprint`` (its 64 bits as a long)."""
    ids = rows.columns[:-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprints(part, width) for part in text_slices(batch.column(len(ids)))]
            if prints:
                found = pa.array(np.concatenate(prints).view(np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*ids, "fingerprint"])

    return rows.mapInArrow(scan, ", ".join(f"{c} long" for c in [*ids, "fingerprint"]))


def _tile_offsets(radius: int) -> list[int]:
    """Steps from a tile's number to the tiles it may have links with, each pair of tiles once."""
    steps = []
    for delta in itertools.product(range(-radius, radius + 1), repeat=QUARTERS):
        if sum(map(abs, delta)) <= radius and delta > (0,) * QUARTERS:
            steps.append(delta)
    return steps


def _quarter_counts(fingerprint: Column) -> list[Column]:
    """Population count of each 16-bit quarter."""
    return [F.bit_count(F.shiftrightunsigned(fingerprint, 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]


def _tile_number(counts: list[Column]) -> Column:
    """One number for the quarters' counts, each from 0 to 16."""
    number = F.lit(0)
    for count in counts:
        number = number * 17 + count
    return number.cast("int")


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all of ``distinct`` (fingerprint) within ``radius`` bits of each other.

    Each tile compares its residents among themselves and with visitors from
    tiles whose counts are near enough. Tiles above ``TILE_ROWS`` residents are
    split into blocks that the visitors see one by one. Of the pairs found in a
    block only a spanning forest is returned, so a dense group gives no more
    links than it has members.
    """
    counts = _quarter_counts(F.col("fingerprint"))
    # At most 17**4 tiles, so this table has a fixed bound at any input size.
    sizes = distinct.groupBy(_tile_number(counts).alias("tile")).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))

    home = F.struct(_tile_number(counts).alias("tile"), F.lit(True).alias("resident"))
    near = []
    for delta in _tile_offsets(radius):
        moved = [c + d for c, d in zip(counts, delta)]
        inside = F.greatest(*moved) <= 16 if QUARTERS > 1 else moved[0] <= 16
        inside = inside & (F.least(*moved) >= 0)
        near.append(F.when(inside, F.struct(_tile_number(moved).alias("tile"), F.lit(False).alias("resident"))))
    sent = distinct.select("fingerprint", F.explode(F.array_compact(F.array(home, *near))).alias("to")).select("fingerprint", "to.*")
    sent = sent.join(F.broadcast(sizes), "tile")
    # A resident lives in one block and visits the later ones, so that two residents of different blocks meet once.
    own = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    block = F.explode(F.sequence(F.when(F.col("resident"), own).otherwise(F.lit(0)), F.col("blocks") - 1)).alias("block")
    cells = sent.select("tile", "fingerprint", "resident", own.alias("own"), block).select(
        "tile", "block", (F.col("resident") & (F.col("block") == F.col("own"))).alias("resident"), "fingerprint"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for resident, prints in _cells(batches):
            a, b = spanning_links(prints[resident], prints[~resident], radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    placed = cells.repartition("tile", "block").sortWithinPartitions("tile", "block")
    return placed.mapInArrow(compare, "a long, b long")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(is resident, fingerprint) arrays of each tile block of a sorted partition; a block may span batches."""
    rest: list[np.ndarray] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            cell = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(1).to_numpy()
            resident = batch.column(2).to_numpy(zero_copy_only=False)
            columns = [cell, resident, batch.column(3).to_numpy().view(np.uint64)]
            rest = [np.concatenate(pair) for pair in zip(rest, columns)] if rest else columns
        if not rest or not len(rest[0]):
            continue
        edges = np.flatnonzero(np.diff(rest[0])) + 1
        if batch is None:
            edges = np.append(edges, len(rest[0]))
        start = 0
        for end in edges.tolist():
            yield rest[1][start:end], rest[2][start:end]
            start = end
        rest = [column[start:] for column in rest]


def spanning_links(residents: np.ndarray, visitors: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs within ``radius`` bits: residents with each other and with visitors."""
    everyone = np.concatenate([residents, visitors])
    labels = np.arange(len(everyone))
    step = max(1, (1 << 20) // max(1, len(residents)))
    for first in range(0, len(everyone) if len(residents) else 0, step):
        near = np.bitwise_count(everyone[first : first + step, None] ^ residents[None, :]) <= radius
        left, right = np.nonzero(near)
        labels = merge_labels(labels, left + first, right)
    linked = np.flatnonzero(labels != np.arange(len(everyone)))
    return everyone[linked], everyone[labels[linked]]


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, root): fingerprints with one root are joined by links of at most ``radius`` bits."""
    distinct = stored(prints.select("fingerprint").distinct())
    roots = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stored(fingerprint_documents(texts, width))
    groups = stored(fingerprint_groups(prints, radius))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    named = smallest.join(groups, "fingerprint").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(groups.join(named, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near copies.

    Of each group the row with the smallest doc_id stays; among repeated ids,
    one of the rows. ``docs`` must give the same rows in the same order each
    time it is read, as a stored table does.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row"))
    texts = keyed.select("key", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"), F.col("row.text").alias("text"))
    prints = stored(fingerprint_documents(texts, width))
    groups = stored(fingerprint_groups(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("rank").alias("rank"), F.min_by("key", "rank").alias("key"))
    kept = first.join(groups, "fingerprint").groupBy("root").agg(F.min_by("key", "rank").alias("key")).select("key")
    return keyed.join(kept, "key", "left_semi").select("row.*")
