"""Vectorised scans of whole text columns: words, lines and their 64-bit hashes.

A column of texts arrives in an Arrow batch as one UTF-8 buffer. The functions
here find every word and line of a slice of that buffer with numpy, so that
operators work on arrays of words instead of looping over texts in Python. A
word is a longest run of bytes other than the six ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``); bytes of multi-byte characters never equal those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are scanned in slices of about this many bytes, to bound memory."""

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)

WHITE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"

LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))
"""Translation table that lower-cases A to Z and leaves every other byte."""


def byte_table(**kinds: bytes) -> tuple[bytes, dict[str, int]]:
    """A table for ``bytes.translate`` that sets one bit for each kind a byte belongs to."""
    bits = {name: 1 << k for k, name in enumerate(kinds)}
    return bytes(sum(bits[name] for name, members in kinds.items() if b in members) for b in range(256)), bits


_WHITE_TABLE, _ = byte_table(white=WHITE_BYTES)


@dataclass
class TextSlice:
    """Consecutive texts: ``data`` holds their bytes, text i is data[bounds[i]:bounds[i+1]]."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Spans:
    """Byte ranges [starts, ends) and the text each lies in, in order."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self, texts: int) -> np.ndarray:
        """Number of spans of each text."""
        return np.bincount(self.text, minlength=texts)


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's texts (null as empty) in slices; a text is never divided."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    ends = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + slice_bytes, side="right")) - 1)
        yield TextSlice(row, raw[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def translated(data: np.ndarray, table: bytes) -> np.ndarray:
    """Every byte replaced by the table's entry for it."""
    return np.frombuffer(data.tobytes().translate(table), dtype=np.uint8)


def words(texts: TextSlice, between: bytes = _WHITE_TABLE) -> Spans:
    """Every word of the slice; ``between`` is a byte table that marks what lies between words."""
    inside = translated(texts.data, between) == 0
    if not len(inside):
        empty = np.zeros(0, np.int64)
        return Spans(empty, empty, empty)
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text that follows another without white space still begins a word of its own.
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(closes) + 1, _owners(starts, texts.bounds))


def _owners(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The text that each of the ascending positions lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds)))


def lines(texts: TextSlice) -> Spans:
    """Every line: the parts of each text between newline characters, empty ones included."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    owner = _owners(breaks, texts.bounds)
    text = np.concatenate([np.arange(len(texts)), owner])
    order = np.argsort(text, kind="stable")
    starts = np.concatenate([texts.bounds[:-1], breaks + 1])[order]
    text = text[order]
    last = np.ones(len(text), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    ends = np.empty(len(text), np.int64)
    ends[last], ends[~last] = texts.bounds[1:], breaks
    return Spans(starts, ends, text)


class SpanHasher:
    """64-bit hashes of ranges of one array; equal ranges hash alike everywhere.

    The array holds bytes, or hashes of smaller units. A range's hash is the
    polynomial of its entries modulo 2**64, read off one running sum, so each
    range costs the same however long it is.
    """

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if SpanHasher._powers.shape[1] <= len(data):
            steps = np.empty((2, len(data) + 1), np.uint64)
            steps[0], steps[1] = _MULTIPLIER, _INVERSE
            steps[:, 0] = 1
            SpanHasher._powers = np.cumprod(steps, axis=1, dtype=np.uint64)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= SpanHasher._powers[0, : len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, spans: Spans) -> np.ndarray:
        return mix((self._sums[spans.ends] - self._sums[spans.starts]) * SpanHasher._powers[1][spans.starts])


def span_hashes(data: np.ndarray, spans: Spans) -> np.ndarray:
    """The hash of each span's bytes."""
    return SpanHasher(data)(spans)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word's index, hash) of every run of ``width`` words inside one text."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(owner[:count] == owner[width - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        total = total * np.uint64(_MULTIPLIER) + hashes[first + k]
    return first, mix(total)
