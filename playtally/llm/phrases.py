"""Mine phrases whose words occur together far more often than apart.

A phrase is two to four neighbouring words of one piece of text, pieces being
what lies between punctuation marks or line breaks. Only the longest windows are
counted: each word with the three after it, padded where the piece ends. A
ROLLUP over the window's columns then sums up all shorter runs, as each is the
beginning of exactly the windows that start where it occurs. No run is listed
by itself, and every count is exact.

Where two neighbours, or a word by itself, are too rare to be in any phrase, a
window ends as it does with its piece. That loses nothing: a phrase is never
more frequent than any part of it.

Languages are counted apart; a null language is ``und``. Null and empty texts
have no words, repeated rows count each time, and a table without frequent
phrases gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.columns import stored_table
from playtally.llm.run_filter import RunFilter
from playtally.llm.textscan import LOWER, SpanHasher, TextSlice, byte_table, mix, text_slices, translated, words
from playtally.llm.word_codes import RARE, WordCodes, leads

LEAST_COUNT = 30
LONGEST = 4
TOP = 2000
SCALE = 2_000_000

COVERED_PERCENT = 80
"""A phrase goes if a longer one around it makes up this share of its occurrences."""

UNKNOWN_LANGUAGE = "und"

_TABLE, _BITS = byte_table(blank=b"\x20\x09", end=b".,;:!?\x0a\x0b\x0c\x0d")


def _scan(texts: TextSlice, language: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, piece, text, start, end) of every word; ``language`` holds a hash for each text."""
    found = words(texts, _TABLE)
    hashes = SpanHasher(translated(texts.data, LOWER))(found)
    ends = np.cumsum(translated(texts.data, _TABLE) == _BITS["end"])
    piece = found.text + (ends[found.starts] if len(found) else np.zeros(0, np.int64))
    return mix(hashes ^ language[found.text]), piece, found.text, found.starts, found.ends


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[TextSlice, np.ndarray, pa.Array]]:
    """The texts of a batch (text, lang, lang_key), with their languages' hashes and names."""
    keys = batch.column(2).to_numpy().view(np.uint64)
    for part in text_slices(batch.column(0)):
        yield part, keys[part.first_row : part.first_row + len(part)], batch.column(1).slice(part.first_row, len(part))


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, key, n) for every word of each language; the row with a null word counts all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, language, names in _slices(batch):
                keys, _, text, starts, ends = _scan(part, language)
                key, first, n = np.unique(keys, return_index=True, return_counts=True)
                data = translated(part.data, LOWER).tobytes()
                spelled = [data[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())]
                totals = np.bincount(text, minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([names.take(pa.array(text[first])), names]),
                        pa.array([*spelled, *[None] * len(part)], pa.binary()).cast(pa.string()),
                        pa.array(np.concatenate([key.view(np.int64), np.zeros(len(part), np.int64)])),
                        pa.array(np.concatenate([n, totals])),
                    ],
                    ["lang", "word", "key", "n"],
                )

    return texts.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _pairs(codes: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word but the last: the hash of it and the next, and whether both may be in one phrase."""
    together = (piece[1:] == piece[:-1]) & (codes[1:] != RARE) & (codes[:-1] != RARE)
    return mix(mix(codes[:-1]) * np.uint64(3) + codes[1:].view(np.uint64)), together


def frequent_pairs(texts: DataFrame, shared: Broadcast[WordCodes], least: int) -> RunFilter:
    """Marks of all neighbouring words that occur together at least ``least`` times."""

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, language, _ in _slices(batch):
                keys, piece, *_ = _scan(part, language)
                pairs, together = _pairs(shared.value(keys), piece)
                run, n = np.unique(pairs[together], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(n)], ["run", "n"])

    counted = texts.mapInArrow(list_pairs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return RunFilter.of(stored_table(counted.where(F.col("n") >= least).select("run"), "frequent_pairs"))


def longest_windows(texts: DataFrame, shared: Broadcast[WordCodes], pairs: Broadcast[RunFilter]) -> DataFrame:
    """(w1 .. w4, n): the codes of a word and of the three after it, padded with 0, and how often they come."""
    names = [f"w{k + 1}" for k in range(LONGEST)]

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, language, _ in _slices(batch):
                keys, piece, *_ = _scan(part, language)
                codes = shared.value(keys)
                hashes, together = _pairs(codes, piece)
                columns = leads(codes, together & pairs.value(hashes), LONGEST)
                whole = mix(codes)
                for column in columns[1:]:
                    whole = mix(whole * np.uint64(3) + column.view(np.uint64))
                _, first, n = np.unique(whole, return_index=True, return_counts=True)
                used = codes[first] != RARE
                yield pa.RecordBatch.from_arrays([*(pa.array(c[first][used]) for c in columns), pa.array(n[used])], [*names, "n"])

    return texts.mapInArrow(list_windows, ", ".join(f"{n} long" for n in [*names, "n"]))


def count_phrases(windows: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(words, n): every run of one to four words that occurs at least ``least`` times."""
    names = windows.drop("n").columns
    summed = windows.rollup(*names).agg(F.sum("n").alias("n"))
    # Of a run's columns those summed over are null; the last other one is 0 if the run is padded.
    last = F.coalesce(*reversed([F.col(c) for c in names]))
    return summed.where((F.col("n") >= least) & (last != 0)).select(F.array_compact(F.array(*names)).alias("words"), "n")


def _exact(number: Column) -> Column:
    return number.cast("decimal(19,0)")


def score_phrases(counts: DataFrame) -> DataFrame:
    """(words, a, l, r, score) of the phrases in ``counts`` (words, n) that no longer phrase covers.

    A phrase is as good as its worst cut into two parts: ``l`` and ``r`` are the
    parts' counts, and the score compares the phrase's count ``a`` with theirs.
    """
    size = F.size("words")
    phrases = counts.where(size >= 2).withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", 1, F.col("k")).alias("first"), F.expr("slice(words, k + 1, size(words))").alias("rest"))
    parts = cuts.join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
    parts = parts.join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    parts = parts.withColumn("score", F.expr(f"(cast(a as decimal(19,0)) * {SCALE}) div (cast(l as decimal(19,0)) + r)"))
    scored = parts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).select(F.col("a").alias("longer"), "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("length"))
    inner = inner.select("longer", F.expr("explode(transform(sequence(1, size(words) - length + 1), i -> slice(words, i, length)))").alias("words"))
    around = inner.groupBy("words").agg(F.max("longer").alias("longer"))
    covered = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * COVERED_PERCENT
    open_ = scored.join(around, "words", "left").where(~F.coalesce(covered, F.lit(False)))
    return open_.select("words", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang).

    Returns lang, rank, phrase, a (its count), l and r (its parts' counts at the
    worst cut), n (all words of the language) and score.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    counted = stored_table(count_words(texts).where(F.col("word").isNull() | (F.col("n") >= least)), "words")
    known = counted.where("word is not null")
    shared = docs.sparkSession.sparkContext.broadcast(WordCodes.most_frequent(known))
    pairs = docs.sparkSession.sparkContext.broadcast(frequent_pairs(texts, shared, least))
    counts = stored_table(count_phrases(longest_windows(texts, shared, pairs), least), "phrases")

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shared.value(batch.column(2).to_numpy()))], ["lang", "word", "code"])

    spelling = known.select("lang", "word", "key").mapInArrow(add_codes, "lang string, word string, code long")
    scored = score_phrases(counts)
    spelled = scored.select("*", F.posexplode("words").alias("at", "code")).join(spelling, "code")
    spelled = spelled.groupBy("words", "a", "l", "r", "score", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    phrases = spelled.withColumn("phrase", F.array_join("parts.word", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = counted.where("word is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
