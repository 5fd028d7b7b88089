"""Tell a text's language by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are
bound into one vector: the letters' vectors, rotated by their place, are
multiplied entry by entry. A text's profile bundles (adds up) the vectors of all
its letter triples; a language's prototype bundles those of its training texts.
A text has the language whose prototype forms the smallest angle with its
profile, after what all prototypes have in common is taken off both.

Letters are those of Unicode, in lower case; a word's edges count as a letter
of their own. Null texts and texts without letters are ``und`` with score 0, as
are all texts if no text teaches a language. Of languages that fit equally, the
first by name is taken. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.textscan import TextSlice, mix, text_slices

DIMENSIONS = 1024
UNKNOWN_LANGUAGE = "und"

TEXTS_AT_ONCE = 512
TRIPLES_AT_ONCE = 4096
TABLE_ENTRIES = 1 << 22


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of random signs for each code point, the same on every machine."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds) + np.uint64(1)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _numbered(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and each value's place among them; all are below ``bound``."""
    if bound > TABLE_ENTRIES:
        return np.unique(values, return_inverse=True)
    table = np.zeros(bound, np.int64)
    table[values] = 1
    distinct = np.flatnonzero(table)
    table[distinct] = np.arange(len(distinct))
    return distinct, table[values]


def _letters(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(letter, text) in order: lower-case code points, with one 0 for whatever lies between words and texts."""
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    place = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    owner = np.repeat(np.arange(len(texts)), np.diff(place[texts.bounds]))
    distinct, inverse = _numbered(points, 0x110000)
    lower = np.array([ord(chr(p).lower()[0]) if chr(p).isalpha() else 0 for p in distinct.tolist()], np.int64)
    edges = np.arange(len(texts) + 1)
    at = np.searchsorted(owner, edges)
    letter = np.insert(lower[inverse], at, 0)
    owner = np.insert(owner, at, np.minimum(edges, len(texts) - 1))
    keep = np.ones(len(letter), dtype=bool)
    keep[1:] = (letter[1:] != 0) | (letter[:-1] != 0)
    return letter[keep], owner[keep]


def profiles(texts: TextSlice) -> np.ndarray:
    """Each text's bundle of triples, as whole numbers."""
    letter, owner = _letters(texts)
    total = np.zeros((len(texts), DIMENSIONS))
    if len(letter) < 3:
        return total
    alphabet, code = _numbered(letter, 0x110000)
    # A triple has a letter in the middle, so its text is that letter's.
    middle = np.flatnonzero(letter[1:-1]) + 1
    size = len(alphabet)
    triple = (code[middle - 1] * size + code[middle]) * size + code[middle + 1]
    distinct, triple = _numbered(triple, size**3)
    cell = triple * len(texts) + owner[middle]
    vectors = letter_vectors(alphabet)
    turned = [np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors]
    for low in range(0, len(distinct), TRIPLES_AT_ONCE):
        part = distinct[low : low + TRIPLES_AT_ONCE]
        bound = turned[0][part // size**2] * turned[1][part // size % size] * turned[2][part % size]
        inside = cell if len(part) == len(distinct) else cell[(triple >= low) & (triple < low + len(part))]
        counts = np.bincount(inside - low * len(texts), minlength=len(part) * len(texts)).reshape(len(part), len(texts))
        total += counts.T.astype(np.float32) @ bound.astype(np.float32)
    return total


def _blocks(column: pa.Array) -> Iterator[TextSlice]:
    """The column's texts, a bounded number at once."""
    for part in text_slices(column):
        for low in range(0, len(part), TEXTS_AT_ONCE):
            bounds = part.bounds[low : low + TEXTS_AT_ONCE + 1]
            yield TextSlice(part.first_row + low, part.data[bounds[0] : bounds[-1]], bounds - bounds[0])


@dataclass
class LanguageProfiles:
    """``prototypes`` holds a row of length one for each of ``languages``, less their mean ``common``."""

    languages: list[str]
    prototypes: np.ndarray
    common: np.ndarray

    @classmethod
    def of_sums(cls, sums: dict[str, np.ndarray]) -> LanguageProfiles:
        languages = sorted(sums)
        units = _units(np.array([sums[x] for x in languages]).reshape(-1, DIMENSIONS))
        common = units.mean(axis=0) if len(languages) > 1 else np.zeros(DIMENSIONS)
        return cls(languages, _units(units - common), common)

    def predict(self, texts: TextSlice) -> tuple[list[str], np.ndarray]:
        """Each text's language, and the cosine with its prototype (0 if below)."""
        bundles = profiles(texts)
        empty = ~bundles.any(axis=1)
        if not self.languages:
            return [UNKNOWN_LANGUAGE] * len(texts), np.zeros(len(texts))
        cosines = _units(_units(bundles) - self.common) @ self.prototypes.T
        best = cosines.argmax(axis=1)
        names = [UNKNOWN_LANGUAGE if none else self.languages[k] for none, k in zip(empty.tolist(), best.tolist())]
        return names, np.where(empty, 0.0, np.clip(cosines[np.arange(len(texts)), best], 0, 1))


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def learn_languages(texts: DataFrame) -> LanguageProfiles:
    """Prototypes from all of ``texts`` (text, lang); a language takes ``DIMENSIONS`` numbers, however many texts it has."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for part in _blocks(batch.column(0)):
                found, own = profiles(part), names[part.first_row : part.first_row + len(part)]
                for name in set(own.tolist()):
                    sums[name] = sums.get(name, 0) + found[own == name].sum(axis=0)
        for name, total in sums.items():
            columns = [pa.array([name] * DIMENSIONS, pa.string()), pa.array(np.arange(DIMENSIONS)), pa.array(total.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "at", "value"])

    parts = texts.where("lang is not null").mapInArrow(bundle, "lang string, at long, value long")
    found = parts.groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return LanguageProfiles.of_sums({name: rows["value"].to_numpy(float) for name, rows in found.groupby("lang")})


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for each row of ``docs`` (doc_id, text, lang).

    Only rows that ``training`` picks teach; their ``lang`` is used for nothing else.
    """
    text = F.col("text").cast("string").alias("text")
    learned = learn_languages(docs.where(training).select(text, F.col("lang").cast("string").alias("lang")))
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch.column(2)):
                names, scores = shared.value.predict(part)
                own = [batch.column(k).slice(part.first_row, len(part)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(names), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (~training).alias("held_out"), text)
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
