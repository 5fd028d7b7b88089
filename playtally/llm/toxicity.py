"""Toxicity of documents, seen through obfuscation.

Insults are often disguised: leetspeak (``1d10t``), spacing (``i d i o t``) and
repetition (``stuuupid``). A disguised word is read as the output of a noisy
channel. Its lattice holds, for each character, the letters it may stand for,
and silence for repeats and separators; the Viterbi path under a trigram model
of letters, counted over all documents, restores the word.

Restored words are scored by word and word-beginning features that are much more
frequent in documents labelled toxic. The classifier is fitted on a random
sample of about ``SAMPLE_ROWS`` labelled documents, or all if there are fewer;
everything else covers whole texts of all documents.

Null and empty texts get the score of a text without evidence. Labels that are
null, or whose document is missing, teach nothing. Without any toxic label every
document scores close to 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.textscan import LOWER, SpanHasher, TextSlice, text_slices, words

SAMPLE_ROWS = 20_000
SLICE_BYTES = 8 << 20

DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
"""Letters that a character may stand for in leetspeak."""

SILENT = frozenset(".-_*~'`^·​")
"""Separators that may be put between the letters of a word."""

DISGUISE_COST = -1.0
REPEAT_COST = -0.5

SUSPECT = re.compile(r"[0-9@$!|+(€£.\-_*~^·​]|(.)\1\1")
EDGES = "\"'.,;:!?()[]{}<>#%&*$|~`-_…«»“”"

LEFT_EDGES = "".join(c for c in EDGES if c not in DISGUISES)


def bare(word: str) -> str:
    """The word without the punctuation around it; a disguised first letter stays."""
    return word.rstrip(EDGES).lstrip(LEFT_EDGES)


LETTERS = 27
_LETTER_CODE = np.zeros(256, np.int64)
_LETTER_CODE[ord("a") : ord("z") + 1] = np.arange(1, 27)

PREFIX_LENGTHS = (5, 4)
LEAST_DOCUMENTS = 5
LEAST_SHARE = 0.01
"""A feature must occur in this share of the toxic documents, and in ``LEAST_DOCUMENTS`` at least."""

LEAST_RATIO = 40.0
"""A feature counts if it is this many times more frequent in toxic documents."""


class Restorer:
    """Viterbi decoding of disguised words under a trigram model of letters."""

    def __init__(self, trigram_counts: np.ndarray) -> None:
        counts = trigram_counts.reshape(LETTERS, LETTERS, LETTERS) + 0.1
        self.scores = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()

    def restore(self, word: str) -> str:
        """The most likely word behind ``word`` (lower-case); words that hide nothing come back as they are."""
        if not SUSPECT.search(word):
            return word
        # Best score for each pair of last letters, with the way there: the last letter after the way to it.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        previous = ""
        for char in word:
            options = [(letter, DISGUISE_COST) for letter in DISGUISES.get(char, "")] or [(char, 0.0)]
            if char in SILENT:
                options = []
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, way) in paths.items():
                steps = [((a, b), score + REPEAT_COST, way)] if char == previous or not options else []
                for letter, cost in options:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    steps.append(((b, code), score + cost + self.scores[a][b][code], (way, letter)))
                for state, total, longer in steps:
                    if state not in reached or total > reached[state][0]:
                        reached[state] = (total, longer)
            paths, previous = reached, char
        _, way = max(((score + self.scores[a][b][0], way) for (a, b), (score, way) in paths.items()), key=lambda end: end[0])
        letters = []
        while way:
            way, letter = way
            letters.append(letter)
        return "".join(reversed(letters))


def count_letters(texts: DataFrame) -> np.ndarray:
    """Trigram counts of the letters a to z, with 0 for anything else, over all ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                codes = _LETTER_CODE[np.frombuffer(part.data.tobytes().translate(LOWER), np.uint8)]
                totals += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["trigram", "n"])

    found = texts.mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(LETTERS**3)
    totals[found["trigram"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return totals


def features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word, *(word[:n] + "-" for n in PREFIX_LENGTHS if len(word) > n)]


@dataclass
class ToxicityModel:
    """``weights`` are log likelihood ratios of features; a text's log odds are ``start + slope * evidence``."""

    restorer: Restorer
    weights: dict[str, float] = field(default_factory=dict)
    start: float = -5.0
    slope: float = 1.0
    _known: dict[int, tuple[str, float]] = field(default_factory=dict)

    def evidence(self, word: str) -> tuple[str, float]:
        """The restored word and the weight of its most telling feature."""
        plain = self.restorer.restore(bare(word)) or word
        return plain, max((self.weights.get(f, 0.0) for f in features(plain)), default=0.0)

    def text_evidence(self, texts: TextSlice) -> np.ndarray:
        """Each text's summed weights; each distinct telling word counts once."""
        total = np.zeros(len(texts))
        seen: set[tuple[int, str]] = set()
        for text, word in restored_words(texts, self._lookup):
            if word[1] > 0 and (text, word[0]) not in seen:
                seen.add((text, word[0]))
                total[text] += word[1]
        return total

    def score(self, texts: TextSlice) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-self.start - self.slope * self.text_evidence(texts)))

    def _lookup(self, key: int, word: bytes) -> tuple[str, float] | None:
        found = self._known.get(key)
        if found is None:
            if len(self._known) > 1_000_000:
                self._known.clear()
            found = self.evidence(word.decode("utf-8"))
            self._known[key] = found = found if found[1] > 0 else ("", 0.0)
        return found if found[1] > 0 else None


def restored_words(texts: TextSlice, lookup) -> Iterator[tuple[int, object]]:
    """(text, lookup(hash, word)) for each distinct word of each text, where the lookup gives something.

    Letters that stand alone, four or more in a row, are joined to one word.
    """
    lowered = np.frombuffer(texts.data.tobytes().translate(LOWER), dtype=np.uint8)
    found = words(texts)
    hashes = SpanHasher(lowered)(found)
    distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    data = lowered.tobytes()
    results: dict[int, object] = {}
    for k, (key, start, end) in enumerate(zip(distinct.tolist(), found.starts[first].tolist(), found.ends[first].tolist())):
        result = lookup(key, data[start:end])
        if result is not None:
            results[k] = result
    hit = np.zeros(len(distinct), dtype=bool)
    hit[list(results)] = True
    at = np.flatnonzero(hit[inverse])
    pairs = np.unique(np.stack([found.text[at], inverse[at]]), axis=1)
    for text, k in pairs.T.tolist():
        yield text, results[k]

    alone = found.ends - found.starts == 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], alone, [0]])))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= 4:
            for text in np.unique(found.text[start:end]).tolist():
                joined = b"".join(data[found.starts[i] : found.ends[i]] for i in range(start, end) if found.text[i] == text)
                # A one-letter word such as "a" may stand before or after the spaced one.
                for word in {joined, joined[1:], joined[:-1]} if len(joined) >= 4 else ():
                    result = lookup(hash(word), word)
                    if result is not None:
                        yield text, result


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) over ``docs`` (doc_id, text)."""
    restorer = Restorer(count_letters(docs.select(F.col("text").cast("string").alias("text"))))
    usable = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded, so every task can hold it and no text is sent to another.
    rows = docs.join(F.broadcast(picked), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), F.col("text").cast("string").alias("text"))

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many toxic and clean documents hold each feature; null counts the documents themselves."""
        known: dict[int, list[str]] = {}

        def lookup(key: int, word: bytes) -> list[str]:
            if key not in known:
                text = word.decode("utf-8")
                known[key] = features(restorer.restore(bare(text)) or text)
            return known[key]

        for batch in batches:
            toxic = batch.column(0).to_numpy()
            counts: dict[str | None, list[int]] = {None: [int((toxic == 0).sum()), int((toxic != 0).sum())]}
            for part in text_slices(batch.column(1), SLICE_BYTES):
                of_text: dict[int, set[str]] = {}
                for text, names in restored_words(part, lookup):
                    of_text.setdefault(text, set()).update(names)
                for text, names in of_text.items():
                    kind = int(toxic[part.first_row + text] != 0)
                    for name in names:
                        counts.setdefault(name, [0, 0])[kind] += 1
            clean, bad = zip(*counts.values())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(clean, pa.int64()), pa.array(bad, pa.int64())], ["feature", "clean", "toxic"])

    counted = rows.mapInArrow(list_features, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    common = counted.where(F.col("feature").isNull() | (F.col("toxic") >= LEAST_DOCUMENTS)).toPandas()
    whole = common[common["feature"].isna()]
    clean, toxic = (int(whole["clean"].sum()), int(whole["toxic"].sum())) if len(whole) else (0, 0)
    common = common[common["feature"].notna() & (common["toxic"] >= LEAST_SHARE * toxic)]
    ratio = ((common["toxic"] + 0.5) / (toxic + 1)) / ((common["clean"] + 0.5) / (clean + 1))
    telling = common[ratio >= LEAST_RATIO]
    weights = dict(zip(telling["feature"], np.log(ratio[ratio >= LEAST_RATIO])))
    model = ToxicityModel(restorer, weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.text_evidence(part) for part in text_slices(batch.column(1), SLICE_BYTES)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["toxic", "evidence"])

    weighed = rows.mapInArrow(weigh, "toxic int, evidence double").toPandas()
    model.start, model.slope = calibrate(weighed["evidence"].to_numpy(float), weighed["toxic"].to_numpy(float) != 0)
    return model


def calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression of the label on the evidence, by Newton's method with a small ridge."""
    columns = np.stack([np.ones(len(evidence)), evidence], axis=1)
    found = np.array([-5.0, 1.0])
    prior, ridge = found.copy(), np.diag([0.01, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ found, -30, 30)))
        gradient = columns.T @ (toxic - p) - ridge @ (found - prior)
        step = np.linalg.solve((columns * (p * (1 - p))[:, None]).T @ columns + ridge, gradient)
        found = found + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs``; only labels of ids that ``learn_from`` picks are used."""
    model = fit_toxicity(docs, labels.where(learn_from))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(part) for part in text_slices(batch.column(2), SLICE_BYTES)]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(scores))], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (~learn_from).alias("held_out"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
