"""Align the tokens of two tokenizers over the same texts.

One tokenizer is a byte-level BPE (A), the other a SentencePiece model (B). Both
encode a whole text. Where tokens of both end at the same byte, the text falls
into groups: the smallest stretches that both spell with whole tokens. The last
tokens of a group are linked; how often two ids are linked in the corpus tells
which token of A stands for a token of B.

Words anchor the alignment. Where both tokenizers start a token with a blank at
the same byte, what comes before is a window that can be aligned by itself. The
ids in a window settle its groups, so a window seen before is looked up by a
hash of its ids. Windows without blanks can be of any length; only short ones are remembered.

Null and empty texts have no tokens. Neither have texts that one tokenizer does
not spell exactly, as it drops or replaces characters. Repeated rows count each
time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtally.llm.columns import free_name, stored
from playtally.llm.textscan import SpanHasher, Spans, mix, text_slices

BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE of this family cuts a text before merging."""

LONG_BLANKS = re.compile(r"\s{5000}")
"""Stretches that the faster encoder of the same vocabulary cannot take."""

REMEMBERED_TOKENS = 32
REMEMBERED_WINDOWS = 50_000

BYTES_AT_ONCE = 1 << 19

FREQUENT_PAIRS = 1 << 20
"""Pairs that make up at least this fraction of all links are held by every task; there are no more than this."""


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible ones stand for themselves, the others follow from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenPair:
    """Both tokenizers, read on each machine from the two files' contents."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        self.byte_level, self.pieces = byte_level, pieces

    @classmethod
    def load(cls, byte_level_path: str, piece_path: str) -> TokenPair:
        """Read a byte-level BPE ``.json`` file, which numbers tokens in merge order, and a SentencePiece ``.model`` file."""
        with open(byte_level_path, "rb") as a, open(piece_path, "rb") as b:
            return cls(a.read(), b.read())

    def __reduce__(self) -> tuple:
        return TokenPair, (self.byte_level, self.pieces)

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        parsed, byte_of = json.loads(self.byte_level), byte_characters()
        special = {t["content"] for t in parsed["added_tokens"] if t["special"]}
        return {bytes(byte_of[c] for c in token): k for token, k in parsed["model"]["vocab"].items() if token not in special}

    @cached_property
    def _fast(self):
        import tiktoken

        return tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def _thorough(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.byte_level.decode("utf-8"))
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _piece_model(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def spelled_a(self) -> list[bytes]:
        """The bytes of each token of A."""
        spelled = [b""] * (max(self._ranks.values(), default=-1) + 1)
        for token, k in self._ranks.items():
            spelled[k] = token
        return spelled

    @cached_property
    def spelled_b(self) -> list[bytes]:
        """The bytes of each piece of B; ``<0xHH>`` is one byte."""
        model = self._piece_model
        names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        return [bytes([int(n[3:5], 16)]) if model.is_byte(k) else n.replace("▁", " ").encode("utf-8") for k, n in enumerate(names)]

    @cached_property
    def aligner(self) -> Aligner:
        """One for each process, as what it remembers serves all tasks there."""
        return Aligner(self)

    def encode_a(self, text: str) -> np.ndarray:
        """Ids of A; they always spell the text."""
        if len(text) >= 5000 and LONG_BLANKS.search(text):
            return np.array(self._thorough.encode(text, add_special_tokens=False).ids, np.int32)
        return np.array(self._fast.encode_ordinary(text), np.int32)

    def encode_b(self, text: str) -> list[int]:
        return self._piece_model.encode(text, num_threads=1)


@dataclass
class Alignment:
    """What a run of texts aligns to, one entry for each text; text i's links are links[ends[i - 1]:ends[i]]."""

    n_a: np.ndarray
    n_b: np.ndarray
    groups: list[str]
    links: np.ndarray
    ends: np.ndarray


class Aligner:
    """Groups and links of texts; the groups of a window are remembered by its ids.

    A link is the id of A times the size of B plus the id of B.
    """

    def __init__(self, tokenizers: TokenPair) -> None:
        self.tokenizers = tokenizers
        self.length_a, self.blank_a = self._marks(tokenizers.spelled_a)
        self.length_b, self.blank_b = self._marks(tokenizers.spelled_b)
        self.size = max(len(self.length_a), len(self.length_b))
        self._names = np.array([f"{k}{mark}" for mark in ",|;" for k in range(self.size)], dtype=object)
        self._known: dict[int, str] = {}

    @staticmethod
    def _marks(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([len(t) for t in spelled]), np.array([t[:1] == b" " for t in spelled])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none unless both spell the text after a blank."""
        if text:
            b, spelled = self.tokenizers.encode_b(text), self.tokenizers.spelled_b
            if b"".join([spelled[k] for k in b]) == b" " + text.encode("utf-8"):
                return self.tokenizers.encode_a(" " + text), np.array(b, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    def align(self, texts: list[str | None]) -> Alignment:
        """All texts at once: each begins with a blank in both tokenizers, so an anchor lies between any two."""
        coded = [self.encode(text) for text in texts]
        n_a, n_b = (np.array([len(ids[side]) for ids in coded], np.int64) for side in (0, 1))
        ids_a, ids_b = (np.concatenate([ids[side] for ids in coded]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        size = int(ends_a[-1]) + 1 if len(ends_a) else 1
        closes_a, closes_b = _shared(ends_a, ends_b, size)
        last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
        links = ids_a[last_a] * np.int64(len(self.length_b)) + ids_b[last_b]

        words_a, words_b = np.flatnonzero(self.blank_a[ids_a]), np.flatnonzero(self.blank_b[ids_b])
        anchor_a, anchor_b = _shared((ends_a - self.length_a[ids_a])[words_a], (ends_b - self.length_b[ids_b])[words_b], size)
        edges_a, edges_b = np.append(words_a[anchor_a], len(ids_a)), np.append(words_b[anchor_b], len(ids_b))
        groups = self._window_groups(ids_a, ids_b, edges_a, edges_b, self._list_groups(ids_a, ids_b, closes_a, closes_b))

        ends = np.cumsum(n_a)
        bounds = [0, *np.searchsorted(edges_a[:-1], ends).tolist()]
        of_texts = ["".join(groups[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]
        return Alignment(n_a, n_b, of_texts, links, np.searchsorted(last_a, ends))

    def _list_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray) -> list[str]:
        """Every id with the mark after it: each group's ids of A, then those of B."""
        before_a = np.cumsum(closes_a) - closes_a
        before_b = np.cumsum(closes_b) - closes_b
        listed = np.empty(len(ids_a) + len(ids_b), object)
        # Before an id come those of its own side, and the other side's in all earlier groups (for B also in its own).
        listed[np.arange(len(ids_a)) + np.append(0, np.flatnonzero(closes_b) + 1)[before_a]] = self._names[ids_a + self.size * closes_a]
        listed[np.arange(len(ids_b)) + (np.flatnonzero(closes_a) + 1)[before_b]] = self._names[ids_b + 2 * self.size * closes_b]
        return listed.tolist()

    def _window_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, edges_a: np.ndarray, edges_b: np.ndarray, listed: list[str]) -> list[str]:
        """The groups of each window between two edges, looked up by its ids or else taken from the list."""
        spans_a, spans_b = (Spans(edges[:-1], edges[1:], edges[:-1]) for edges in (edges_a, edges_b))
        hashes = mix(SpanHasher(ids_a)(spans_a)) ^ SpanHasher(ids_b)(spans_b)
        distinct, first, window = np.unique(hashes, return_index=True, return_inverse=True)
        begins, ends = (spans_a.starts + spans_b.starts)[first].tolist(), (spans_a.ends + spans_b.ends)[first].tolist()
        keys, known = distinct.tolist(), self._known
        found = list(map(known.get, keys))
        for k in [k for k, groups in enumerate(found) if groups is None]:
            found[k] = groups = "".join(listed[begins[k] : ends[k]])
            if ends[k] - begins[k] <= REMEMBERED_TOKENS:
                known[keys[k]] = groups
        if len(known) >= REMEMBERED_WINDOWS:
            known.clear()
        return [found[k] for k in window.tolist()]


def _shared(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the numbers below ``size`` in ``a`` are in ``b``, and the other way round."""
    in_a, in_b = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    in_a[a], in_b[b] = True, True
    return in_b[a], in_a[b]


def align_documents(docs: DataFrame, tokenizers: TokenPair) -> DataFrame:
    """``docs`` with n_a, n_b, groups and links of ``text``.

    ``groups`` lists the ids of each group, as in ``5,6|7;8|9,10``; ``links``
    holds one number for each group's last two ids. Columns of ``docs`` that
    have one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    added = ["n_a", "n_b", "groups", "links"]
    kept = [c for c in docs.columns if c.lower() not in added]
    given = free_name(docs, "given")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value.aligner
        for batch in batches:
            for texts in text_slices(batch.column(len(kept)), BYTES_AT_ONCE):
                part = batch.slice(texts.first_row, len(texts))
                found = aligner.align(part.column(len(kept)).to_pylist())
                links = pa.ListArray.from_arrays(pa.array([0, *found.ends], pa.int32()), pa.array(found.links))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, (found.n_a, found.n_b, found.groups)), links], [*kept, *added])

    rows = docs.select(*kept, F.col("text").cast("string").alias(given))
    schema = T.StructType(docs.select(*kept).schema.fields + T._parse_datatype_string("n_a long, n_b long, groups string, links array<long>").fields)
    return rows.mapInArrow(align, schema)


def count_pairs(aligned: DataFrame, pieces: int) -> DataFrame:
    """(link, n, best): how often each pair of ids is linked, and whether its B id has no pair that is linked more often."""
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    rivals = Window.partitionBy(F.col("link") % pieces)
    return counted.select("link", "n", (F.col("n") == F.max("n").over(rivals)).cast("long").alias("best"))


def rate_links(aligned: DataFrame, pieces: int, key: str) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of its links.

    ``n_best`` tells how many of a text's links hold their B id's most frequent
    pair (ties included), ``count_sum`` adds up the counts of all its links' pairs.
    ``aligned`` is a stored table, ``key`` its column that tells rows apart and
    ``pieces`` the size of B.
    """
    pairs = stored(count_pairs(aligned, pieces))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = pairs.where(F.col("n") >= total / FREQUENT_PAIRS).toPandas().sort_values("link")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy(np.int64) for c in ("link", "n", "best")))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's sums over frequent pairs, and the links of its other ones."""
        known, counts, best = shared.value
        for batch in batches:
            links, ends = batch.column(1).flatten().to_numpy(), np.cumsum(batch.column(1).value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            held = known[place] == links if len(known) else np.zeros(len(links), dtype=bool)
            columns = [batch.column(0)]
            for values in (best, counts):
                running = np.concatenate([[0], np.cumsum(np.where(held, values[place], 0) if len(known) else held)])
                columns.append(pa.array(np.diff(running[np.concatenate([[0], ends])])))
            others = np.concatenate([[0], np.cumsum(~held)])[np.concatenate([[0], ends])]
            columns.append(pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(links[~held])))
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_best", "count_sum", "others"])

    found = aligned.select(F.col(key).alias("key"), "links").mapInArrow(sums, "key long, n_best long, count_sum long, others array<long>")
    found = found.select("key", "n_best", "count_sum", F.explode_outer(F.when(F.size("others") > 0, F.col("others"))).alias("link"))
    # A text's sums come with each of its other links, so they are taken once.
    rated = found.join(pairs, "link", "left").groupBy("key").agg(
        (F.max("n_best") + F.coalesce(F.sum("best"), F.lit(0))).alias("n_best"), (F.max("count_sum") + F.coalesce(F.sum("n"), F.lit(0))).alias("count_sum")
    )
    return aligned.drop("links", "n_best", "count_sum").join(rated.withColumnRenamed("key", key), key)
