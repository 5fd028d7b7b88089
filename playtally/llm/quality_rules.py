"""Quality filtering by weak supervision: fallible rules vote, EM weighs them.

Nine rules look at a document and vote that it is good, vote that it is bad,
or abstain. No rule is trusted by itself: expectation-maximisation over the
vote patterns of all documents estimates how often each rule gives each vote on
good and on bad documents, and a document's quality is the posterior
probability of "good" given its votes.

Spark counts vote patterns over the whole table (at most 3**9 distinct ones, so
the table of counts has a fixed bound); the model is fitted on those counts and
a second pass scores every document where it lies, without a shuffle.

Null and empty texts have no words; their measures are zero and they fail the
base check. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.textscan import (
    SpanHasher,
    Spans,
    TextSlice,
    byte_table,
    lines,
    mix,
    text_slices,
    translated,
    window_hashes,
    words,
)

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

GOOD, ABSTAIN, BAD = 2, 1, 0

RULES = (
    "length",
    "word_length",
    "symbols",
    "marked_words",
    "repeated_words",
    "repeated_lines",
    "capitals",
    "vocabulary",
    "letters",
)

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_BYTE_KINDS, _BIT = byte_table(
    symbol=b"#*$%&|<>",
    upper=_UPPER,
    letter=_UPPER + _UPPER.lower() + bytes(range(0xC0, 0x100)),
    continuation=bytes(range(0x80, 0xC0)),
)


@dataclass
class Measures:
    """One array entry per document."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_marked_words: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_capitals: np.ndarray
    n_letters: np.ndarray
    n_distinct_words: np.ndarray

    @property
    def base_failed(self) -> np.ndarray:
        """Too few words, or too many of them inside repeated passages."""
        return (self.n_words < MIN_WORDS) | (100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words)


def _first_of_each(keys: np.ndarray) -> np.ndarray:
    """True at the first position of each distinct key."""
    order = np.argsort(keys, kind="stable")
    first = np.ones(len(keys), dtype=bool)
    first[order[1:]] = keys[order[1:]] != keys[order[:-1]]
    return first


def measure(texts: TextSlice) -> Measures:
    """Measures of each text of the slice, over its whole length."""
    n, data, bounds = len(texts), texts.data, texts.bounds
    found, hasher = words(texts), SpanHasher(data)
    hashes = hasher(found)
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    starts, windows = window_hashes(hashes, found.text, REPEAT_WINDOW)
    windows = windows ^ salt[found.text[starts]]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(found), dtype=bool)
    for k in range(REPEAT_WINDOW):
        covered[starts[repeated] + k] = True

    rows = lines(texts)
    with_word = np.searchsorted(found.starts, rows.ends) > np.searchsorted(found.starts, rows.starts)
    rows = Spans(rows.starts[with_word], rows.ends[with_word], rows.text[with_word])
    repeated_line = ~_first_of_each(hasher(rows) ^ salt[rows.text])

    kinds = translated(data, _BYTE_KINDS)

    def running(kind: str) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(kinds & _BIT[kind] != 0)])

    continuation, symbols = running("continuation"), running("symbol")
    marked = symbols[found.ends] > symbols[found.starts]
    word_bytes = np.bincount(found.text, weights=found.ends - found.starts, minlength=n).astype(np.int64)
    return Measures(
        n_words=found.per_text(n),
        word_chars=word_bytes - np.diff(continuation[bounds]),
        n_symbols=np.diff(symbols[bounds]),
        n_marked_words=np.bincount(found.text[marked], minlength=n),
        n_dup_lines=np.bincount(rows.text[repeated_line], minlength=n),
        n_repeat_words=np.bincount(found.text[covered], minlength=n),
        n_lines=rows.per_text(n),
        n_capitals=np.diff(running("upper")[bounds]),
        n_letters=np.diff(running("letter")[bounds]),
        n_distinct_words=np.bincount(found.text[_first_of_each(hashes ^ salt[found.text])], minlength=n),
    )


def votes(m: Measures) -> np.ndarray:
    """GOOD, ABSTAIN or BAD by document and rule."""
    n = np.maximum(m.n_words, 1)

    def vote(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))

    letters, symbols = m.n_letters / np.maximum(m.word_chars, 1), m.n_symbols / n
    word_length, repeats = m.word_chars / n, m.n_repeat_words / n
    marked = m.n_marked_words / n
    capitals = m.n_capitals / np.maximum(m.n_letters, 1)
    duplicate_lines = m.n_dup_lines / np.maximum(m.n_lines, 1)
    # The share of distinct words falls with length (Heaps' law), so it is compared with a root of it.
    variety = m.n_distinct_words / n**0.8
    return np.stack(
        [
            vote(m.n_words >= 50, m.n_words < MIN_WORDS),
            vote((word_length >= 3) & (word_length <= 9), (word_length < 2.5) | (word_length > 12)),
            vote(symbols < 0.01, symbols > 0.1),
            vote(marked < 0.05, marked > 0.2),
            vote(repeats < 0.05, repeats > 0.15),
            vote((duplicate_lines == 0) & (m.n_lines >= 3), duplicate_lines > 0.4),
            vote(capitals < 0.15, capitals > 0.3),
            vote(variety > 1, variety < 0.5),
            vote(letters > 0.85, letters < 0.75),
        ],
        axis=1,
    )


_PLACES = 3 ** np.arange(len(RULES))


@dataclass
class QualityModel:
    """``likelihood[y, rule, vote]`` is how often a rule votes so on bad (0) and good (1) documents."""

    prior_good: float
    likelihood: np.ndarray

    def posterior(self, ballots: np.ndarray) -> np.ndarray:
        """Probability that each document is good, given its votes."""
        rule = np.arange(ballots.shape[1])
        evidence = np.log(self.likelihood[:, rule, ballots]).sum(axis=2)
        odds = evidence[1] - evidence[0] + np.log(self.prior_good / (1 - self.prior_good))
        return 1 / (1 + np.exp(-odds))


def fit_votes(ballots: np.ndarray, counts: np.ndarray, rounds: int = 500, tolerance: float = 1e-9) -> QualityModel:
    """Expectation-maximisation over distinct vote patterns and how often each occurs.

    Each rule watches for its own kind of defect, so it starts from "any vote
    against a document makes it bad", which also fixes which of the two classes
    is "good"; a rule that errs on good documents then loses its weight.
    Pseudo-counts keep every probability above zero, so rules that never vote
    and empty tables are allowed.
    """
    kinds = np.eye(3)[ballots]
    good = np.where((ballots == BAD).any(axis=1), 0.001, 0.999)
    model = QualityModel(0.5, np.full((2, ballots.shape[1], 3), 1 / 3))
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        seen = np.einsum("yp,prv->yrv", weight, kinds) + 1
        model = QualityModel((weight[1].sum() + 1) / (counts.sum() + 2), seen / seen.sum(axis=2, keepdims=True))
        updated = model.posterior(ballots)
        moved = np.abs(updated - good).max(initial=0)
        good = updated
        if moved < tolerance:
            break
    return model


def fit_quality_model(docs: DataFrame, text: str = "text") -> QualityModel:
    """Fit the rules' accuracies on the vote patterns of every document."""

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(3 ** len(RULES), np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                totals += np.bincount(votes(measure(part)) @ _PLACES, minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen], pa.int64())], ["pattern", "n"])

    counted = (
        docs.select(F.col(text).cast("string").alias("text"))
        .mapInArrow(patterns, "pattern long, n long")
        .groupBy("pattern")
        .agg(F.sum("n").alias("n"))
        .orderBy("pattern")
        .toPandas()
    )
    ballots = counted["pattern"].to_numpy(np.int64)[:, None] // _PLACES % 3
    return fit_votes(ballots, counted["n"].to_numpy(np.float64))


def judged(m: Measures, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """(posterior quality, kept) of each document."""
    quality = model.posterior(votes(m))
    return quality, ~m.base_failed & (quality >= 0.5)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its measures, base check, posterior quality and verdict."""
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, quality double"
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                m = measure(part)
                quality, kept = judged(m, model)
                columns = [m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, m.base_failed, kept, quality]
                ids = batch.column(0).slice(part.first_row, len(part))
                names = [field.split()[0] for field in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(score, schema)


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass the base check and are more likely good than bad."""
    model = fit_quality_model(docs, text)
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [judged(measure(part), model)[1] for part in text_slices(batch.column(at))]
            if masks:
                yield batch.filter(pa.array(np.concatenate(masks)))

    return docs.mapInArrow(keep, docs.schema)
