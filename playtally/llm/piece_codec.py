"""Encode documents to SentencePiece ids and back.

An ordinary document is encoded where it lies. A giant one is cut into chunks
that are searched on different executors. At the edge between two chunks the
encoding is in some state: the piece that covers the edge and how far it reaches
beyond. Each chunk yields its transfer matrix, which tells from which state at
its start which state at its end can be reached, together with the ids on the
way. Matrices combine associatively, so running products over the chunks tell
the one state at every edge that belongs to a path through the whole document;
each chunk then contributes the ids between its two states.

The result equals encoding the document in one piece. Null texts have null ids;
empty texts have none.
"""

from __future__ import annotations

import itertools
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import free_name
from playtally.llm.piece_model import START, UNKNOWN, PieceModel, decoded, prepared

CHUNK_CHARS = 1 << 16

State = tuple[int, int]
"""(characters beyond the edge, piece) of the piece that covers the last character before an edge."""

BEGIN: State = (0, START)


@dataclass
class Transfer:
    """One chunk's matrix: ``ids[entry][exit]`` are the pieces between two states; other pairs are impossible."""

    ids: dict[State, dict[State, bytes]]


def chunk_transfer(model: PieceModel, before: str, chunk: str, after: str) -> Transfer:
    """The matrix of a chunk with the text right before and after it (as long as the longest piece).

    An empty ``before`` marks a document's first chunk, an empty ``after`` its last.
    """
    text, low, high = before + chunk + after, len(before), len(before) + len(chunk)
    entries = [(BEGIN, 0)] if not low else _covering(model, text, low)
    cuts = [m.start() for m in model.segments.finditer(text, low, high) if m.start() > low]
    inner = [c for c in cuts if c - low >= model.longest]
    ids: dict[State, dict[State, bytes]] = {}
    if not inner:
        for state, start in entries:
            ids[state] = _exits(model, text, start, high, state)
        return Transfer(ids)
    # All paths pass every cut, so what lies between the first and the last is searched once.
    first, last = inner[0], inner[-1]
    middle = model.encode_stretch(text[first:last])
    ends = _exits(model, text, last, high, BEGIN)
    for state, start in entries:
        lead = _lead(model, text, start, first, state)
        if lead is not None:
            ids[state] = {end: lead + middle + tail for end, tail in ends.items()}
    return Transfer(ids)


def _covering(model: PieceModel, text: str, edge: int) -> list[tuple[State, int]]:
    """Every piece that could cover the character before ``edge``, with its start."""
    found = [((0, UNKNOWN), edge - 1)] if text[edge - 1] not in model.ids else []
    for start in range(max(0, edge - model.longest), edge):
        for end in range(edge, min(len(text), start + model.longest) + 1):
            piece = model.ids.get(text[start:end])
            if piece is not None and model.reachable(piece):
                found.append(((end - edge, piece), start))
    return found


def _lead(model: PieceModel, text: str, start: int, cut: int, state: State) -> bytes | None:
    """Ids from the end of the entry's piece to ``cut``; None if no path leads there."""
    end = _entry_end(model, start, state)
    last, length = model.scan(text[end:cut], state[1])
    if last[-1] is None:
        return None
    return array("i", model.path(text[end:cut], last, length, cut - end)).tobytes()


def _entry_end(model: PieceModel, start: int, state: State) -> int:
    if state == BEGIN:
        return start
    return start + (1 if state[1] == UNKNOWN else len(model.pieces[state[1]]))


def _exits(model: PieceModel, text: str, start: int, edge: int, state: State) -> dict[State, bytes]:
    """The states at ``edge`` that a path from the entry reaches, with the ids up to and including the covering piece."""
    origin = _entry_end(model, start, state)
    if origin >= edge and state != BEGIN:
        return {(origin - edge, state[1]): b""}
    part = text[origin:]
    last, length = model.scan(part, state[1])
    found = {}
    for end in range(edge - origin, len(part) + 1):
        if last[end] is not None and end - length[end] < edge - origin:
            found[(end - (edge - origin), last[end])] = array("i", model.path(part, last, length, end)).tobytes()
    return found


def combine(left: dict[State, set[State]], right: dict[State, set[State]]) -> dict[State, set[State]]:
    """Product of two reachability matrices."""
    return {a: reached for a, bs in left.items() if (reached := set().union(*(right.get(b, ()) for b in bs)))}


def join_chunks(transfers: list[Transfer]) -> bytes:
    """Ids of a whole document from the matrices of its chunks."""
    reach = [{a: set(bs) for a, bs in t.ids.items()} for t in transfers]
    from_start = list(itertools.accumulate(reach, combine))
    # The last edge is the end of the text; the state there reaches no further. Each earlier one follows from its successor.
    state = next(s for s in from_start[-1][BEGIN] if s[0] == 0)
    parts = []
    for k in range(len(transfers) - 1, -1, -1):
        possible = from_start[k - 1][BEGIN] if k else {BEGIN}
        entry = next(a for a in possible if state in transfers[k].ids.get(a, ()))
        parts.append(transfers[k].ids[entry][state])
        state = entry
    return b"".join(reversed(parts))


def encode_documents(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "piece_ids", chunk_chars: int = CHUNK_CHARS, restored: str | None = None) -> DataFrame:
    """``docs`` with the ids of ``text`` in a new column ``ids`` (array<int>).

    ``restored`` names a further column that tells whether decoding the ids
    gives the text back; the process that encodes a text then also decodes it.

    Documents above ``chunk_chars`` characters are cut into chunks of that
    length. ``docs`` must give the same rows in the same order each time it is
    read, as a stored table does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = free_name(docs, "row_key")
    long_text = F.coalesce(F.char_length(text) > chunk_chars, F.lit(False))
    at, columns = docs.columns.index(text), [*docs.columns, ids, *([restored] if restored else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, pieces = shared.value.encode_stretch, shared.value.piece_bytes
        for batch in batches:
            coded, same = [], []
            for x in batch.column(at):
                x = x.as_py()
                coded.append(None if x is None else stretch(prepared(x)))
                if restored:
                    same.append(x is None or decoded(array("i", coded[-1]), pieces) == x)
            checks = [pa.array(same, pa.bool_())] if restored else []
            yield pa.RecordBatch.from_arrays([*batch.columns, _id_lists(coded), *checks], columns)

    schema = docs.withColumn(ids, F.lit(None).cast("array<int>"))
    if restored:
        schema = schema.withColumn(restored, F.lit(None).cast("boolean"))
    whole = docs.where(~long_text).mapInArrow(encode, schema.schema)

    keyed = docs.withColumn(key, F.monotonically_increasing_id()).where(long_text)
    chunks = keyed.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _split(batches, chunk_chars, shared.value.longest),
        "key long, number int, before string, chunk string, after string",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_, number, before, chunk, after in zip(*(c.to_pylist() for c in batch.columns)):
                yield _transfer_rows(key_, number, chunk_transfer(shared.value, before, chunk, after))

    transfers = chunks.repartition("key", "number").mapInArrow(search, _TRANSFER_SCHEMA)
    joined = transfers.groupBy("key").applyInArrow(_join_group, "key long, ids array<int>")
    joined = joined.select(F.col("key").alias(key), F.col("ids").alias(ids))
    giant = keyed.join(joined, key).drop(key)
    if restored:
        back = free_name(giant, "decoded")
        giant = decode_documents(giant, model, ids, back).withColumn(restored, F.col(back).eqNullSafe(F.col(text))).drop(back)
    return whole.unionByName(giant)


def _id_lists(coded: list[bytes | None]) -> pa.Array:
    """Lists of 32-bit ids from their bytes."""
    offsets = [0, *itertools.accumulate(len(c) // 4 if c else 0 for c in coded)]
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(c for c in coded if c))])
    missing = pa.array([c is None for c in coded], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=missing)


def _split(batches: Iterator[pa.RecordBatch], size: int, margin: int) -> Iterator[pa.RecordBatch]:
    """Chunks of each text, with ``margin`` characters of what lies on either side."""
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = prepared(text)
            for number, low in enumerate(range(0, len(text), size)):
                high = min(low + size, len(text))
                row = [key, number, text[max(0, low - margin) : low], text[low:high], text[high : high + margin]]
                yield pa.RecordBatch.from_pylist([dict(zip(("key", "number", "before", "chunk", "after"), row))], schema=_CHUNK_SCHEMA)


_CHUNK_SCHEMA = pa.schema([("key", pa.int64()), ("number", pa.int32()), ("before", pa.string()), ("chunk", pa.string()), ("after", pa.string())])

_TRANSFER_SCHEMA = "key long, number int, entry_reach int, entry_piece int, exit_reach int, exit_piece int, ids binary"


def _transfer_rows(key: int, number: int, transfer: Transfer) -> pa.RecordBatch:
    """A matrix as one row for each pair of states."""
    rows = [(*a, *b, ids) for a, ends in transfer.ids.items() for b, ids in ends.items()]
    columns = list(zip(*rows)) or [()] * 5
    ints = [pa.array([key] * len(rows), pa.int64()), pa.array([number] * len(rows), pa.int32()), *(pa.array(c, pa.int32()) for c in columns[:4])]
    return pa.RecordBatch.from_arrays(
        [*ints, pa.array(columns[4], pa.binary())],
        ["key", "number", "entry_reach", "entry_piece", "exit_reach", "exit_piece", "ids"],
    )


def _join_group(table: pa.Table) -> pa.Table:
    """One giant document's ids from the matrices of its chunks."""
    transfers: dict[int, Transfer] = {}
    for row in table.to_pylist():
        entry, end = (row["entry_reach"], row["entry_piece"]), (row["exit_reach"], row["exit_piece"])
        transfers.setdefault(row["number"], Transfer({})).ids.setdefault(entry, {})[end] = row["ids"]
    ids = join_chunks([transfers[n] for n in sorted(transfers)])
    return pa.table({"key": table.column("key").slice(0, 1), "ids": _id_lists([ids])})


def decode_documents(coded: DataFrame, model: PieceModel, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``coded`` with the text of its ids in a new column ``text``; null ids give null."""
    # Decoding needs the pieces only, not the tables that encoding searches.
    shared = coded.sparkSession.sparkContext.broadcast(model.piece_bytes)
    at, columns = coded.columns.index(ids), [*coded.columns, text]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            # One document's ids at a time: as Python numbers they take ten times their size.
            texts = [decoded(x.values.to_numpy().tolist(), shared.value) if x.is_valid else None for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], columns)

    return coded.mapInArrow(decode, coded.withColumn(text, F.lit(None).cast("string")).schema)
