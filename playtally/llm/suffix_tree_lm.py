"""Score texts under a probabilistic suffix tree over words.

A state of the tree is a run of up to ``DEPTH`` preceding words. A run becomes a
state only where it changes what comes next: some word must follow it much more
often than it follows the run without its first word (a divergence test), and
run and word together must occur ``LEAST_COUNT`` times. A state keeps part of
its probability for words it has not kept and hands it to the next shorter
state, down to smoothed single-word counts.

All counts are exact. Every token is sent once, with the words before it, to the
task that holds the branch of its preceding word. All states that end in this
word are in that branch, so the task grows it from the training tokens and reads
off the probability of every token there. Only sums for each text leave it.

Before that, every word seen twice gets a number of its own, which is shorter than
its hash. Tasks hold the frequent words' numbers and look up the others once for
each slice of texts; a rarer word's count then goes along with its tokens.

A preceding word may be too frequent for one task. Its branch is then divided by
the word before that, and so on. What follows such a crowded run is counted and
judged as a table. Each task holds what most often follows crowded runs much more
than it would otherwise, and gets of the rest what its tokens ask for.

Null and empty texts consist of their end only. Repeated rows count and are
scored one by one. A corpus without training texts gives every token
probability 1.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import drop_table, stored_table
from playtally.llm.run_filter import RunFilter
from playtally.llm.textscan import LOWER, SpanHasher, TextSlice, mix, text_slices, translated, words
from playtally.llm.word_codes import RARE, WordCodes

DEPTH = 3
LEAST_COUNT = 2
"""A run seen only once tells nothing about what usually follows it."""

DIVERGENCE = 2.0
DISCOUNT = 0.5
"""Occurrences that a kept continuation gives up to shorter states."""

BRANCH_TOKENS = 1 << 20
"""Tokens that a task takes at once; a run that precedes more of them is crowded."""

BRANCH_PARTS = 4
"""A task grows its branches in so many parts, one after the other, to bound memory."""

GAIN_STEPS = 1 << 26
"""Gains are added up in whole steps of this fraction, so that their order changes no result."""

TEXTS_SHIFT = 14
"""Gains of 2 to this power of neighbouring texts travel together."""

DICTIONARY_WORDS = 1 << 19
"""Words that every task holds with their counts, and likewise runs after crowded ones; all others are looked up."""

END = np.uint64(0x1F83D9ABFB41BD6B)
"""Stands for the end of a text among the words' hashes."""

ORDERED = np.uint64(0x9E3779B97F4A7C15)
"""Makes a run's hash depend on the order of its words."""

Tokens = dict[str | int, np.ndarray]
"""Columns of tokens: 0 the word's code, 1 to ``DEPTH`` those of the words before it, "text", "learn" and "n".

"n" is the word's count if the dictionary doesn't hold the word, else 0.
"""


def token_hashes(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token (words with A to Z lower-cased, then the end) and the text it is in."""
    found = words(texts)
    hashes = SpanHasher(translated(texts.data, LOWER))(found)
    ends = np.cumsum(found.per_text(len(texts)))
    return np.insert(hashes, ends, END), np.insert(found.text, ends, np.arange(len(texts)))


def count_words(texts: DataFrame) -> DataFrame:
    """(key, n): how often each token occurs in ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                key, n = np.unique(token_hashes(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def with_words_before(tokens: Tokens) -> Tokens:
    """Each token of whole texts with the words before it, up to the first rare one; tokens without any are left out."""
    columns = dict(tokens)
    inside = np.ones(len(tokens[0]), dtype=bool)
    inside[:1] = False
    inside[1:] = tokens["text"][1:] == tokens["text"][:-1]
    for length in range(1, DEPTH + 1):
        before = np.where(inside, np.roll(columns[length - 1], 1), RARE)
        columns[length] = before if length == 1 else np.where(columns[length - 1] != RARE, before, RARE)
    led = columns[1] != RARE
    return {name: column[led] for name, column in columns.items()}


def run_of(tokens: Tokens, first: int, last: int = 0) -> np.ndarray:
    """Hash of the run from ``first`` words before each token to ``last`` before it; a single word is its own code."""
    parts = [tokens[k].astype(np.uint64) for k in range(first, last - 1, -1)]
    return reduce(lambda total, word: mix(total * ORDERED + word), parts).view(np.int64)


def _packed(tokens: Tokens) -> bytes:
    """The columns in few bytes: texts as steps from one to the next, and the bytes of like weight side by side."""
    columns = tokens | {"text": np.diff(tokens["text"], prepend=0)}
    short = {name: c.astype(np.int32) if c.dtype == np.int64 and (c == c.astype(np.int32)).all() else c for name, c in columns.items()}
    raw = pickle.dumps({name: (c.dtype.str, c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes()) for name, c in short.items()})
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packs: list[bytes], first_texts: list[int] | None = None) -> Tokens:
    """The tokens of several packs together; each pack's texts may be numbered from its first text on."""
    parts = []
    for pack, first in zip(packs, first_texts or [0] * len(packs)):
        columns = pickle.loads(pa.decompress(pack[8:], int.from_bytes(pack[:8], "little"), "zstd", asbytes=True))
        part = {}
        for name, (kind, raw) in columns.items():
            part[name] = np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
        parts.append(part | {"text": np.cumsum(part["text"], dtype=np.int64) + first})
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _each_stretch(work: Callable[[Tokens], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Do ``work`` on stretches of about ``BRANCH_TOKENS`` tokens; the columns are packs of whole texts, their sizes and first texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packs, firsts, size = [], [], 0
        for batch in batches:
            for pack, tokens, first in zip(*(column.to_pylist() for column in batch.columns)):
                packs.append(pack)
                firsts.append(first)
                size += tokens
                if size >= BRANCH_TOKENS:
                    yield from work(with_words_before(_unpacked(packs, firsts)))
                    packs, firsts, size = [], [], 0
        if packs:
            yield from work(with_words_before(_unpacked(packs, firsts)))

    return run


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, found) of each wanted value in the sorted keys."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def find_crowded(packs: DataFrame, limit: int) -> list[np.ndarray]:
    """For each length from 0, the runs that precede more than ``limit`` tokens: at most one in ``limit`` tokens each."""
    crowded = [np.zeros(0, np.int64)]
    for length in range(1, DEPTH + 1):

        def count(tokens: Tokens, length: int = length) -> Iterator[pa.RecordBatch]:
            may = tokens[length] != RARE
            if length > 1:
                may &= _find(crowded[length - 1], run_of(tokens, length - 1, 1))[1]
            run, n = np.unique(run_of(tokens, length, 1)[may], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(n)], ["run", "n"])

        found = []
        if length == 1 or len(crowded[-1]):
            counted = packs.mapInArrow(_each_stretch(count), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
            found = [r.run for r in counted.where(F.col("n") > limit).collect()]
        crowded.append(np.array(sorted(found), np.int64))
    return crowded


def grow_level(runs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Judge ``runs`` (run, context, shorter, n) of one length, given all runs one word ``shorter`` (run, n, p).

    ``context`` is a run without its last word, ``shorter`` without its first.
    Adds p, the last word's probability after the others, kept, whether the context
    keeps it, and left, what the context hands on (1 if it is no state). ``grow_branch`` does the same in memory.
    """
    below = shorter.select(F.col("run").alias("shorter"), F.col("p").alias("below"))
    above = shorter.select(F.col("run").alias("context"), F.col("n").alias("times"))
    judged = runs.join(below, "shorter").join(above, "context").withColumn("given", (F.col("n") - DISCOUNT) / F.col("times"))
    judged = judged.withColumn("kept", F.col("given") >= DIVERGENCE * F.col("below"))
    sums = judged.where("kept").groupBy("context").agg(F.sum("given").alias("share"), F.sum("below").alias("replaced"))
    left = F.least(F.greatest((1 - F.col("share")) / F.greatest(1 - F.col("replaced"), F.lit(1e-9)), F.lit(1e-9)), F.lit(1.0))
    judged = judged.join(sums.select("context", left.alias("left")), "context", "left").na.fill(1.0, ["left"])
    p = F.when(F.col("kept"), F.col("given")).otherwise(F.col("left") * F.col("below"))
    return judged.select("run", "context", "n", p.alias("p"), "kept", "left")


def judge_crowded(packs: DataFrame, crowded: list[np.ndarray], level: DataFrame) -> list[DataFrame]:
    """What follows the crowded runs, one table (run, context, n, p, kept, left) for each length; ``level`` is that of single words."""
    levels = []
    for length in range(1, DEPTH + 1):
        if not len(crowded[length]):
            break

        def count(tokens: Tokens, length: int = length) -> Iterator[pa.RecordBatch]:
            counted = tokens["learn"] & (tokens[0] != RARE) & (tokens[length] != RARE)
            place = np.flatnonzero(counted & _find(crowded[length], run_of(tokens, length, 1))[1])
            run, first, n = np.unique(run_of(tokens, length)[place], return_index=True, return_counts=True)
            first = place[first]
            columns = [run, run_of(tokens, length, 1)[first], run_of(tokens, length - 1)[first], n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "context", "shorter", "n"])

        runs = packs.mapInArrow(_each_stretch(count), "run long, context long, shorter long, n long")
        runs = runs.groupBy("run", "context", "shorter").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
        level = stored_table(grow_level(runs, level), "tree_crowded")
        levels.append(level)
    return levels


def grow_branch(tokens: Tokens, alone: np.ndarray, crowded: list[np.ndarray], left_by: dict[int, float], known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each token's probability after the words before it, given that of its word ``alone``.

    A kept continuation has its own share of what follows the context, less a
    discount. The rest is left to the next shorter state, scaled so that
    everything adds up to one. ``known`` (runs, probabilities) and ``left_by``
    tell what crowded contexts keep and leave.
    """
    p = alone.copy()
    rows = np.arange(len(p))
    for length in range(1, DEPTH + 1):
        rows = rows[tokens[length][rows] != RARE]
        here = {k: tokens[k][rows] for k in range(length + 1)}
        context, run = run_of(here, length, 1), run_of(here, length)
        full = _find(crowded[length], context)[1]
        place, found = _find(known[0], run[full])
        handed = np.array([left_by.get(c, 1.0) for c in crowded[length].tolist()])
        if full.any():
            lower = handed[_find(crowded[length], context[full])[0]] * p[rows[full]]
            p[rows[full]] = np.where(found, known[1][place] if len(known[1]) else 1.0, lower)
        crowd, rows, context, run = rows[full], rows[~full], context[~full], run[~full]
        learn = tokens["learn"][rows]
        contexts, owner = np.unique(context, return_inverse=True)
        times = np.bincount(owner, learn, len(contexts))
        often = times[owner] >= LEAST_COUNT
        rows, owner, run, learn = rows[often], owner[often], run[often], learn[often]
        runs, which = np.unique(run, return_inverse=True)
        first = np.zeros(len(runs), np.int64)
        first[which] = np.arange(len(run))
        n = np.bincount(which, learn & (tokens[0][rows] != RARE), len(first))
        below, above = p[rows[first]], owner[first]
        given = (n - DISCOUNT) / times[above]
        kept = (n >= LEAST_COUNT) & (given >= DIVERGENCE * below)
        share, replaced = (np.bincount(above[kept], c[kept], len(contexts)) for c in (given, below))
        left = np.where(share > 0, np.clip((1 - share) / np.maximum(1 - replaced, 1e-9), 1e-9, 1), 1.0)
        p[rows] = np.where(kept[which], given[which], left[owner] * p[rows])
        rows = np.concatenate([crowd, rows])
    return p


def score_texts(docs: DataFrame, training: Column, dictionary_words: int = DICTIONARY_WORDS, branch_tokens: int = BRANCH_TOKENS) -> DataFrame:
    """One row for each of ``docs`` (doc_id, text), learning from the rows that ``training`` picks.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by single words) and score (by the tree).
    The two sizes bound what a task holds and change no result.
    """
    counted = count_words(docs.where(training).select(F.col("text").cast("string").alias("text")))
    counted = stored_table(counted.withColumn("id", F.monotonically_increasing_id()), "tree_words")
    part, row = F.shiftright("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    sums = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.max(part), F.lit(0)) + 1)
    train_tokens, vocabulary, parts = sums.first()
    total = train_tokens + vocabulary + 1
    often = F.col("n") >= LEAST_COUNT
    codes = docs.sparkSession.sparkContext.broadcast(WordCodes.most_frequent(counted.where(often), dictionary_words))
    # Numbers after the dictionary's, with few gaps, so that they stay short.
    number = row * parts + part + len(codes.value.counts) + 1
    numbered = counted.select("key", "n", F.when(often, number).otherwise(RARE).alias("code"))
    texts = encode_texts(docs, training, numbered, codes)
    gains, used = branch_gains(texts.where("pack is not null").select("pack", "size", "key"), numbered.where(often), codes, total, branch_tokens, dictionary_words)
    base = F.col("logs") - F.col("n_tokens") * math.log10(total)
    scored = texts.drop("pack", "size").join(gains, "key", "left").na.fill(0, ["gain"])
    scored = scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )
    scored = stored_table(scored, "tree_scores")
    for table in (counted, texts, *used):
        drop_table(table)
    return scored


def encode_texts(docs: DataFrame, training: Column, numbered: DataFrame, codes: Broadcast[WordCodes]) -> DataFrame:
    """Each text's sums over its words; the first text of a slice carries the slice's tokens.

    ``numbered`` (key, n, code) holds the training words. Returns key, doc_id, held_out,
    n_tokens, n_known, logs (sum of log10 of the counts plus one), pack and size.
    The keys of a slice's texts follow one another.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each slice; a word outside the dictionary is -1 less its place among the slice's ``others``."""
        for batch in batches:
            for part in text_slices(batch.column(3)):
                hashes, owner = token_hashes(part)
                code = codes.value(hashes)
                others, place = np.unique(hashes[code <= 0].view(np.int64), return_inverse=True)
                code[code <= 0] = -1 - place
                doc_ids, held_out = (batch.column(k).slice(part.first_row, len(part)) for k in (1, 2))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (doc_ids, held_out, pa.array(others))]
                columns = [batch.column(0).slice(part.first_row, 1), *lists, pa.array([_packed({0: code, "text": owner})], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["slice", "doc_ids", "held_out", "others", "pack"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield finish_slice(batch.slice(row, 1))

    def finish_slice(row: pa.RecordBatch) -> pa.RecordBatch:
        """A slice's texts, given the counts and codes of its other words."""
        at, counts, numbers = (row.column("told").flatten().field(k).to_numpy() for k in range(3))
        doc_ids, held_out = (row.column(name).flatten() for name in ("doc_ids", "held_out"))
        tokens = _unpacked(row.column("pack").to_pylist())
        code, text = tokens[0].astype(np.int64), tokens["text"]
        other = code < 0
        n = np.zeros(len(code), np.int64)
        n[~other] = codes.value.counts[code[~other] - 1]
        answers = np.zeros((2, 1 - min(code.min(), 0)), np.int64)
        answers[:, at] = counts, numbers
        n[other], code[other] = answers[:, -1 - code[other]]
        size = len(doc_ids)
        learn = ~held_out.to_numpy(zero_copy_only=False)[text]
        pack = _packed({0: code, "text": text, "learn": learn, "n": np.where(other & (code != RARE), n, 0)})
        sums = [np.bincount(text, weights, size) for weights in (None, n > 0, np.log10(n + 1))]
        columns = [doc_ids, held_out, pa.array(sums[0]), pa.array(sums[1].astype(np.int64)), pa.array(sums[2])]
        columns += [pa.array([pack, *[None] * (size - 1)], pa.binary()), pa.array([len(code), *[0] * (size - 1)])]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "logs", "pack", "size"])

    rows = docs.select(
        F.monotonically_increasing_id().alias("key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        (~F.coalesce(training, F.lit(False))).alias("held_out"),
        F.col("text").cast("string").alias("text"),
    )
    schema = "slice long, doc_ids array<long>, held_out array<boolean>, others array<long>, pack binary"
    slices = stored_table(rows.mapInArrow(encode, schema), "tree_slices")
    asked = slices.select("slice", F.posexplode("others").alias("at", "key"))
    answers = asked.join(numbered, "key").groupBy("slice").agg(F.collect_list(F.struct("at", "n", "code")).alias("told"))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, pack binary, size long"
    texts = slices.drop("others").join(answers, "slice", "left").mapInArrow(finish, schema)
    texts = stored_table(texts.withColumn("key", F.monotonically_increasing_id()), "tree_texts")
    drop_table(slices)
    return texts


def branch_gains(
    packs: DataFrame, numbered: DataFrame, codes: Broadcast[WordCodes], total: int, branch_tokens: int, known_runs: int
) -> tuple[DataFrame, list[DataFrame]]:
    """(key, gain): log10 of what each text's tokens gain by the words before them; and the tables this reads.

    ``packs`` (pack, size, key) hold the tokens, ``numbered`` (key, n, code) the training words that occur often enough.
    """
    context = packs.sparkSession.sparkContext
    buckets = -(-(packs.agg(F.sum("size")).first()[0] or 0) // branch_tokens) or 1
    crowded = find_crowded(packs, branch_tokens)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = codes.value(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.where(rank > 0, rank, batch.column(2).to_numpy())), batch.column(1)], ["run", "n"])

    single = numbered.mapInArrow(recode, "run long, n long").withColumn("p", (F.col("n") + 1) / total)
    levels = judge_crowded(packs, crowded, single)
    left_by = {r.context: r.left for level in levels for r in level.where("left < 1").select("context", "left").distinct().collect()}
    frequent, rest = (np.zeros(0, np.int64), np.zeros(0)), None
    if levels:
        kept = reduce(DataFrame.union, [level.where("kept").select("run", "n", "p") for level in levels])
        top = WordCodes.most_frequent(kept.select(F.col("run").alias("key"), "n"), known_runs)
        least = int(top.counts[-1]) if len(top.counts) else math.inf
        frequent = tuple(c.to_numpy() for c in kept.where(F.col("n") >= least).select("run", "p").toArrow().sort_by("run").columns)
        rest = None if top.complete else kept.where(F.col("n") < least).select("run", "p")
    shared = context.broadcast(frequent)

    def branch_of(tokens: Tokens) -> np.ndarray:
        """A token's branch is the shortest run before it that isn't crowded; without one, any will do."""
        group = tokens[1].astype(np.int64)
        full = _find(crowded[1], group)[1]
        for length in range(2, DEPTH + 1):
            if full.any():
                longer = full & (tokens[length] != RARE)
                group[longer] = run_of(tokens, length, 1)[longer]
                full = (full & ~longer) | (longer & _find(crowded[length], group)[1])
        group[full] = tokens["text"][full]
        return mix(group.view(np.uint64))

    def bucket_of(tokens: Tokens) -> np.ndarray:
        return (branch_of(tokens) % np.uint64(buckets)).astype(np.int64)

    def deal(tokens: Tokens) -> Iterator[pa.RecordBatch]:
        bucket = bucket_of(tokens)
        order = np.argsort(bucket * (int(tokens[1].max(initial=0)) + 1) + tokens[1], kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        for at, start, stop in zip(found, starts, np.append(starts[1:], len(order))):
            pack = _packed({k: c[order[start:stop]] for k, c in tokens.items()})
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([pack], pa.binary())], ["bucket", "pack"])

    def gain(table: pa.Table) -> pa.Table:
        packs = table.column("pack").drop_null().to_pylist()
        if not packs:
            return pa.table({"texts": pa.array([], pa.int64()), "pack": pa.array([], pa.binary())})
        told = table.filter(table.column("pack").is_null()).select(["run", "p"])
        known = shared.value
        if len(told):
            runs, p = (np.concatenate([c, more.to_numpy()]) for c, more in zip(known, told.columns))
            order = np.argsort(runs)
            known = runs[order], p[order]
        tokens = _unpacked(packs)
        part = branch_of(tokens) // np.uint64(buckets) % np.uint64(BRANCH_PARTS)
        gained = np.zeros(len(part))
        for k in range(BRANCH_PARTS):
            rows = np.flatnonzero(part == k)
            here = {name: column[rows] for name, column in tokens.items()}
            n, held = here["n"].astype(np.int64), (here[0] != RARE) & (here["n"] == 0)
            n[held] = codes.value.counts[here[0][held] - 1]
            alone = (n + 1) / total
            gained[rows] = np.log10(grow_branch(here, alone, crowded, left_by, known) / alone)
        key, text = np.unique(tokens["text"], return_inverse=True)
        steps = np.rint(np.bincount(text, gained, len(key)) * GAIN_STEPS).astype(np.int64)
        texts, starts = np.unique(key >> TEXTS_SHIFT, return_index=True)
        ranges = zip(texts, starts, np.append(starts[1:], len(key)))
        sums = [_packed({"text": key[start:stop] - (at << TEXTS_SHIFT), "gain": steps[start:stop]}) for at, start, stop in ranges]
        return pa.table({"texts": texts, "pack": pa.array(sums, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        """The whole gain of each of some neighbouring texts."""
        sums = _unpacked(table.column("pack").to_pylist())
        gained = np.bincount(sums["text"], sums["gain"]) / GAIN_STEPS
        return pa.table({"key": (table.column("texts")[0].as_py() << TEXTS_SHIFT) + np.arange(len(gained)), "gain": gained})

    dealt = packs.mapInArrow(_each_stretch(deal), "bucket long, pack binary")
    if rest is None:
        dealt = dealt.selectExpr("bucket", "pack", "cast(null as long) as run", "cast(null as double) as p")
    else:
        may_know = context.broadcast(RunFilter.of(rest))
        crowded_lengths = range(1, len(levels) + 1)

        def ask(tokens: Tokens) -> Iterator[pa.RecordBatch]:
            """The less frequent runs after crowded ones that each bucket has to know."""
            bucket = bucket_of(tokens)
            for length in crowded_lengths:
                run = run_of(tokens, length)
                full = (tokens[length] != RARE) & _find(crowded[length], run_of(tokens, length, 1))[1]
                rows = np.flatnonzero(full & may_know.value(run) & ~_find(shared.value[0], run)[1])
                rows = rows[np.unique(mix(bucket[rows].view(np.uint64) * ORDERED + run[rows].view(np.uint64)), return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[rows]), pa.array(run[rows])], ["bucket", "run"])

        asked = packs.mapInArrow(_each_stretch(ask), "bucket long, run long").distinct()
        levels.append(stored_table(asked.join(rest, "run"), "tree_answers"))
        dealt = dealt.unionByName(levels[-1], allowMissingColumns=True)
    gains = dealt.groupBy("bucket").applyInArrow(gain, "texts long, pack binary")
    return gains.groupBy("texts").applyInArrow(add_up, "key long, gain double"), levels
