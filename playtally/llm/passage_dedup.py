"""Remove passages that earlier documents already hold.

A text is cut into units: lines, and sentences within lines. A unit is known by
a 128-bit digest of its words with A to Z lower-cased and white space ignored.
Digests are grouped over all documents, the occurrence in the document that
ranks first (by doc_id) stays, and every later one is cut out. What remains of a
text keeps its place in the original: the spans that were cut are returned in
character offsets of the original text.

Short units such as "Yes." recur by chance. A unit under ``MIN_UNIT_WORDS`` words
is looked up together with those after it that make up this length, so verse,
lists and tables are found by their total length; it also goes where it lies
between removed units. Scripts without spaces count two characters as a word.
A cut must remove whole lines, or ``MIN_CUT_WORDS`` words or more in one stretch.

Null texts stay null and empty texts empty. Exact copies of a row rank in the
order in which the table holds them. A document whose every unit occurs earlier
keeps its row, with an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import free_name
from playtally.llm.textscan import LOWER, SpanHasher, Spans, TextSlice, mix, text_slices, words

MIN_UNIT_WORDS = 5
MIN_CUT_WORDS = 10

_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[list(b".!?")] = True
_CLOSES = np.zeros(256, dtype=bool)
_CLOSES[list(b"\"')]")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True


@dataclass
class Units:
    """Units of a slice's texts: unit i is words[first[i]:last[i] + 1], and is looked up as words[first[i]:last[reach[i]] + 1]."""

    words: Spans
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray
    number: np.ndarray
    """Place of the unit in its text, from 0."""
    size: np.ndarray
    """Length in words."""
    reach: np.ndarray
    """The first unit with which it is long enough to be looked up; -1 if its text ends before."""
    opens_line: np.ndarray
    closes_line: np.ndarray


def _unspaced(data: np.ndarray) -> np.ndarray:
    """True where a character begins of a script that puts no spaces between words: Chinese, Japanese, Thai or Lao."""
    following = np.append(data[1:], np.uint8(0))
    return ((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (following >= 0xB8) & (following <= 0xBB))


def units(texts: TextSlice) -> Units:
    """Lines and sentences of each text.

    A unit also begins at a capitalised word inside a sentence if the next
    ``MIN_UNIT_WORDS`` words hold no other boundary: where a passage was pasted
    into the middle of a sentence, its first sentence is then found as well.
    """
    found, data = words(texts), texts.data
    n = len(found)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return Units(found, *[empty] * 6, empty.astype(bool), empty.astype(bool))
    final = data[found.ends - 1]
    before = data[np.maximum(found.ends - 2, found.starts)]
    sentence_end = _ENDS_SENTENCE[final] | (_CLOSES[final] & _ENDS_SENTENCE[before])
    breaks = np.flatnonzero(data == 0x0A)
    begins = np.ones(n, dtype=bool)
    begins[1:] = sentence_end[:-1] | (found.text[1:] != found.text[:-1])
    after_break = np.searchsorted(found.starts, breaks)
    begins[after_break[after_break < n]] = True
    new_line = np.append(found.text[1:] != found.text[:-1], True)
    new_line = np.concatenate([[True], new_line])
    new_line[after_break] = True

    lead = data[found.starts]
    second = data[np.minimum(found.starts + 1, len(data) - 1)]
    capital = _CAPITAL[lead] | ((lead == 0xC3) & (second >= 0x80) & (second < 0x9F))
    marks = np.append(np.flatnonzero(begins | capital), n)
    clear = np.zeros(n, dtype=bool)
    clear[marks[:-1]] = np.diff(marks) >= MIN_UNIT_WORDS
    begins |= capital & clear

    first = np.flatnonzero(begins)
    last = np.append(first[1:], n) - 1
    text = found.text[first]
    per_text = np.bincount(text, minlength=len(texts))
    number = np.arange(len(first)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    characters = np.append(0, np.cumsum(_unspaced(data)))
    size = last - first + 1 + (characters[found.ends[last]] - characters[found.starts[first]]) // 2
    up_to = np.cumsum(size)
    reach = np.searchsorted(up_to, up_to - size + MIN_UNIT_WORDS)
    inside = reach < len(first)
    inside[inside] = text[reach[inside]] == text[inside]
    return Units(found, first, last, text, number, size, np.where(inside, reach, -1), new_line[first], new_line[last + 1])


def unit_digests(texts: TextSlice, parts: Units) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the words that each unit is looked up by."""
    lowered = np.frombuffer(texts.data.tobytes().translate(LOWER), dtype=np.uint8)
    hashes = SpanHasher(lowered)(parts.words)
    spans = Spans(parts.first, parts.last[np.where(parts.reach < 0, np.arange(len(parts.reach)), parts.reach)] + 1, parts.text)
    return SpanHasher(hashes)(spans), SpanHasher(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))(spans)


def _first_in_text(parts: Units, digest: np.ndarray) -> np.ndarray:
    """For each unit, the one that is first in its text with the same digest."""
    keys = digest ^ mix(parts.text.astype(np.uint64) + np.uint64(1))
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return first[inverse]


def list_units(texts: DataFrame) -> DataFrame:
    """(high, low, key, rank, number): each text's units, without repeats inside the text, of ``texts`` (key, rank, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                parts = units(part)
                high, low = unit_digests(part, parts)
                use = (parts.reach >= 0) & (_first_in_text(parts, high) == np.arange(len(high)))
                rows = pa.array(parts.text[use] + part.first_row)
                columns = [high[use].view(np.int64), low[use].view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(parts.number[use], pa.int32())],
                    ["high", "low", "key", "rank", "number"],
                )

    return texts.mapInArrow(scan, "high long, low long, key long, rank long, number int")


def repeated_units(texts: DataFrame) -> DataFrame:
    """(key, numbers): for each text, the units that a text of lower rank holds too.

    Digests are counted with partial sums before the shuffle. Only those found
    more than once come back to their occurrences, by a join that adaptive
    execution splits where one passage fills a large share of the texts.
    """
    listed = list_units(texts)
    keeper = listed.groupBy("high", "low").agg(F.count("*").alias("times"), F.min_by("key", F.struct("rank", "key")).alias("keeper"))
    repeated = keeper.where("times > 1").select("high", "low", "keeper")
    later = listed.join(repeated, ["high", "low"]).where("key != keeper")
    return later.groupBy("key").agg(F.collect_list("number").alias("numbers"))


def cut_spans(texts: TextSlice, repeated: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(starts, ends) of the byte ranges to cut from each text, given the numbers of its repeated units."""
    parts = units(texts)
    high, _ = unit_digests(texts, parts)
    long_enough = parts.size >= MIN_UNIT_WORDS
    place = np.arange(len(high))
    earlier = _first_in_text(parts, high)
    again = (parts.reach >= 0) & (earlier < place)
    # What a repeat shares with its first occurrence stays.
    begin = np.where(again, np.maximum(place, parts.reach[earlier] + 1), place)
    per_text = np.bincount(parts.text, minlength=len(texts))
    offset = np.cumsum(per_text) - per_text
    for text, numbers in enumerate(repeated):
        again[offset[text] + numbers] = True
        begin[offset[text] + numbers] = offset[text] + numbers
    change = np.zeros(len(place) + 1, np.int64)
    np.add.at(change, begin[again], 1)
    np.add.at(change, parts.reach[again] + 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    # Short units go with the removed ones around them.
    judged = np.flatnonzero(long_enough)
    if len(judged):
        left = np.searchsorted(judged, place, side="right") - 1
        right = np.minimum(left + 1, len(judged) - 1)
        left = np.maximum(left, 0)
        inside = (parts.text[judged[left]] == parts.text) & (parts.text[judged[right]] == parts.text)
        inside &= (judged[left] < place) & (judged[right] > place)
        gone |= ~long_enough & inside & gone[judged[left]] & gone[judged[right]]

    begins = gone.copy()
    begins[1:] &= ~gone[:-1] | (parts.text[1:] != parts.text[:-1])
    ends = gone.copy()
    ends[:-1] &= ~gone[1:] | (parts.text[1:] != parts.text[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    up_to = np.append(0, np.cumsum(parts.size))
    enough = (up_to[last + 1] - up_to[first] >= MIN_CUT_WORDS) | (parts.opens_line[first] & parts.closes_line[last])
    first, last = first[enough], last[enough]
    starts, stops = parts.words.starts[parts.first[first]], parts.words.ends[parts.last[last]]
    owner = parts.text[first]
    # The white space after a cut goes too, up to the next word.
    following = parts.last[last] + 1
    has_next = following < len(parts.words)
    next_start = np.where(has_next, parts.words.starts[np.minimum(following, len(parts.words) - 1)], len(texts.data)) if len(parts.words) else stops
    stops = np.minimum(next_start, texts.bounds[1:][owner])
    split = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [
        (starts[a:b] - texts.bounds[t], stops[a:b] - texts.bounds[t]) for t, (a, b) in enumerate(zip(split[:-1], split[1:]))
    ]


def cut_text(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[str, list[dict]]:
    """The text without the byte ranges, and the ranges in characters of the original."""
    kept, spans, at, chars = [], [], 0, 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        before, cut = data[at:start].decode("utf-8"), data[start:end].decode("utf-8")
        chars += len(before)
        spans.append({"start": chars, "end": chars + len(cut)})
        chars += len(cut)
        kept.append(before)
        at = end
    kept.append(data[at:].decode("utf-8"))
    return "".join(kept), spans


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", spans: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; with ``spans``, also a column of that name listing the cuts.

    ``docs`` must give the same rows in the same order each time it is read, as a stored table does.
    """
    key, numbers = free_name(docs, "row_key"), free_name(docs, "unit_numbers")
    keyed = docs.withColumn(key, F.monotonically_increasing_id())
    rank = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))
    repeated = repeated_units(keyed.select(F.col(key).alias("key"), rank.alias("rank"), F.col(text).cast("string").alias("text")))
    joined = keyed.join(repeated.select(F.col("key").alias(key), F.col("numbers").alias(numbers)), key, "left").drop(key)
    names = docs.columns
    at, numbers_at = joined.columns.index(text), joined.columns.index(numbers)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, lists = batch.column(at), batch.column(numbers_at)
            new_texts, new_spans = [], []
            for part in text_slices(column):
                own = lists.slice(part.first_row, len(part)).to_pylist()
                cuts = cut_spans(part, [np.array(x or [], dtype=np.int64) for x in own])
                for t, (starts, ends) in enumerate(cuts):
                    whole = part.data[part.bounds[t] : part.bounds[t + 1]].tobytes()
                    changed, where = cut_text(whole, starts, ends)
                    new_texts.append(changed if column[part.first_row + t].is_valid else None)
                    new_spans.append(where)
            columns = [c for i, c in enumerate(batch.columns) if i != numbers_at]
            columns[at] = pa.array(new_texts, pa.string())
            if spans:
                columns.append(pa.array(new_spans, span_type))
            yield pa.RecordBatch.from_arrays(columns, [*names, *([spans] if spans else [])])

    shape = docs.withColumn(text, F.col(text).cast("string"))
    if spans:
        shape = shape.withColumn(spans, F.lit(None).cast("array<struct<start:bigint,end:bigint>>"))
    return joined.mapInArrow(cut, shape.schema)
