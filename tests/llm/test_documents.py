"""Document operators against brute-force versions on small, odd tables.

All texts are made up for the tests.
"""

import math
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
import xxhash

from corpus_pipeline import stored_position
from playtally.llm import passage_dedup, quality_rules, sharding, simhash, suffix_tree_lm, topk_search, toxicity
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row_key string"
"""``row_key`` clashes with a name that the operators use for themselves."""


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "té", "sun"]) for _ in range(rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 3000)
    texts = [None, "", " \n\t", "One two", "A A A A A A A A A A A A", long, long, prose(2, 60), prose(2, 60).upper(), prose(3, 80)]
    texts += [prose(k, 40) for k in range(10, 30)]
    made = [(i, t, None, f"s{i % 4}" if i % 5 else None, "x") for i, t in enumerate(texts)]
    return [*made, made[7], (None, prose(99, 30), "en", "s1", None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_equal_a_plain_count(docs, rows, none):
    scored = quality_rules.score_quality(docs, quality_rules.fit_quality_model(docs)).collect()

    def plain(doc_id, text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        return doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(covered), failed

    got = [tuple(r)[:7] for r in scored]
    assert Counter(got) == Counter(plain(r[0], r[1]) for r in rows)
    assert not any(r.kept and r.base_failed for r in scored)
    assert quality_rules.score_quality(none, quality_rules.fit_quality_model(none)).count() == 0
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


def test_votes_of_a_reliable_majority_outweigh_one_bad_rule():
    ballots = np.array([[2, 2, 2], [0, 0, 2], [2, 2, 0]])
    good = quality_rules.fit_votes(ballots, np.array([800.0, 150.0, 2.0])).posterior(ballots)
    assert good[0] > 0.9 and good[1] < 0.1


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(docs, rows, none):
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    expected = Counter((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.count() == len(set(group)) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(none).count() == 0


def test_links_across_blocks_of_a_large_tile(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    rng = random.Random(4)
    values = {rng.getrandbits(63) for _ in range(20)}
    values |= {v ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for v in list(values) for _ in range(6)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = dict(map(tuple, simhash.fingerprint_groups(table).collect()))
    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 2:
            assert roots[a] == roots[b]


def test_repeated_passage_goes_from_the_later_document(spark, docs, none, tmp_path):
    passage = " ".join(f"This is sentence number {k} of a shared passage here." for k in range(8))
    own = [f"Document {k} starts on its own with these words. " for k in range(3)]
    made = [(2, own[2] + passage + " The end of two is quite different."), (1, own[1] + passage), (3, own[0] + "Yes. No."), (3, None)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    found = passage_dedup.remove_repeated_passages(spark.read.parquet(str(tmp_path / "t")), spans="cuts").collect()
    by_text = {(r.doc_id, r.text) for r in found}
    assert by_text == {(1, made[1][1]), (2, own[2] + "The end of two is quite different."), (3, made[2][1]), (3, None)}
    cut = next(r for r in found if r.doc_id == 2).cuts[0]
    assert made[0][1][cut.start : cut.end].strip() == passage
    assert passage_dedup.remove_repeated_passages(docs).columns == docs.columns
    assert passage_dedup.remove_repeated_passages(none).count() == 0


def test_repeated_blocks_of_short_lines_go(spark, tmp_path):
    verse = "Rain falls\nOn stone\nA bell\nThen none\nNight comes"
    notice = "Released under the harbour licence."
    unspaced = "河水在夜里上涨，没有人睡觉。"
    first = f"{verse}\n{notice}\n{unspaced}"
    own = [f"The text of number {k} says something else." for k in range(4)]
    made = [(1, first), (2, f"{own[0]}\n{verse}\nBut why"), (3, f"{own[1]}\n{notice}\n{own[2]}"), (4, f"{own[3]}\n{unspaced}"), (5, first), (6, "la\n" * 20)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    found = {r.doc_id: r.text.strip() for r in passage_dedup.remove_repeated_passages(spark.read.parquet(str(tmp_path / "t"))).collect()}
    assert found == {1: first, 2: f"{own[0]}\nBut why", 3: f"{own[1]}\n{own[2]}", 4: own[3], 5: "", 6: "la\n" * 4 + "la"}


def test_positions_follow_the_order_of_writing(spark, tmp_path):
    # The last part's file is by far the largest, so Spark reads it first.
    made = spark.range(0, 4000, 1, 4).select("id", F.when(F.col("id") >= 3000, F.repeat(F.sha2(F.col("id").cast("string"), 256), 9)).alias("text"))
    made.write.option("maxRecordsPerFile", 600).parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    assert table.select(F.monotonically_increasing_id().alias("at"), "id").orderBy("at").first().id != 0
    assert [r.id for r in table.select(stored_position().alias("at"), "id").orderBy("at").collect()] == list(range(4000))


def test_shards_are_equal_and_match_the_mixture(spark, docs, rows, none):
    placed = sharding.assign_shards(docs).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows
    )
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(none).count() == 0
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), F.when(F.col("id") % 4 > 0, "big").otherwise("small").alias("source"))
    shares = sharding.assign_shards(many).groupBy("shard").agg(F.count_if(F.col("source") == "small").alias("n")).collect()
    assert all(abs(r.n - 125) <= 2 for r in shares)


def test_shards_do_not_depend_on_how_rows_are_stored(docs):
    one, other = (Counter(sharding.assign_shards(d).select("doc_id", "text_crc32", "source", "shard", "slot").collect()) for d in (docs, docs.repartition(7, "text")))
    assert one == other


def test_one_copy_of_a_passage_stays_whole_where_ids_repeat(spark, tmp_path):
    first, second = prose(70, 80), prose(71, 80)
    made = [(1, f"{first}\n{second}"), (1, f"{first}\n{second}"), (1, f"{second}\n{first}")]
    spark.createDataFrame(made, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "t"))
    left = [r.text for r in passage_dedup.remove_repeated_passages(spark.read.parquet(str(tmp_path / "t"))).collect()]
    assert sum(first in (x or "") and second in (x or "") for x in left) == 1 and sum(bool((x or "").strip()) for x in left) == 1


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATES_PER_BLOCK", 50)
    rng = random.Random(3)
    vectors = [(i, [rng.choice([0.0, 0.0, 0.5, -0.25, 1.1]) for _ in range(6)]) for i in range(160)]
    odd = [(200, None), (220, [1.0, None]), (240, [float("nan")]), (260, [float("inf")]), vectors[20]]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    found = {}
    for r in topk_search.top_k(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    import numpy as np

    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v in vectors}
    for query in range(0, 160, 20):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:20]
        assert sorted(found[query]) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert set(found) == set(range(0, 160, 20))


def test_tree_beats_single_words_on_held_out_texts(spark, docs, none, tmp_path):
    phrases = [prose(k, 6) for k in range(30)]
    rng = random.Random(8)
    made = [(i, " ".join(rng.choice(phrases) for _ in range(20))) for i in range(200)] + [(None, None), (201, "")]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    scored = suffix_tree_lm.score_texts(spark.read.parquet(str(tmp_path / "t")), F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).collect()
    held = [r for r in scored if r.held_out]
    assert len(scored) == len(made) and sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert all(r.score <= 1e-9 for r in scored)
    assert suffix_tree_lm.score_texts(docs, F.lit(False)).where("score != 0").count() == 0
    assert suffix_tree_lm.score_texts(none, F.lit(True)).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"branch_tokens": 40}, {"branch_tokens": 12, "dictionary_words": 20}])
def test_scores_equal_a_plain_tree_however_the_texts_are_split(spark, tmp_path, sizes):
    phrases = [prose(k, 6)[:-1] for k in range(40)]
    rng = random.Random(9)
    made = [(i, " ".join(rng.choice(phrases) for _ in range(5))) for i in range(120)]
    spark.createDataFrame(made, "doc_id long, text string").repartition(60).write.parquet(str(tmp_path / "many"))
    found = suffix_tree_lm.score_texts(spark.read.parquet(str(tmp_path / "many")), F.col("doc_id") % 4 != 0, **sizes).collect()
    counts = Counter()
    texts = {i: (*text.split(), None) for i, text in made}
    for i, text in texts.items():
        if i % 4:
            counts.update(text[a : a + k] for k in range(1, 5) for a in range(len(text) - k + 1))
    total = sum(n + 1 for run, n in counts.items() if len(run) == 1) + 1
    after = {}
    for run, n in counts.items():
        if len(run) > 1 and n > 1:
            after.setdefault(run[:-1], []).append(run[-1])

    @cache
    def chance(context, word):
        if not context:
            return (counts[(word,)] + 1) / total
        given = {w: (counts[(*context, w)] - 0.5) / counts[context] for w in after.get(context, [])}
        kept = {w: p for w, p in given.items() if p >= 2 * chance(context[1:], w)}
        if word in kept:
            return kept[word]
        left = (1 - sum(kept.values())) / max(1 - sum(chance(context[1:], w) for w in kept), 1e-9) if kept else 1
        return min(max(left, 1e-9), 1) * chance(context[1:], word)

    for r in found:
        text = texts[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(text[max(0, k - 3) : k], word)) for k, word in enumerate(text)))
        assert r.base_score == pytest.approx(sum(math.log10((counts[(word,)] + 1) / total) for word in text))
        assert (r.n_tokens, r.n_known) == (len(text), sum(counts[(word,)] > 0 for word in text))
        assert r.train_tokens == sum(n for run, n in counts.items() if len(run) == 1)


@pytest.mark.parametrize("sizes", [{"branch_tokens": 12}, {"dictionary_words": 20}])
def test_branches_look_up_neither_words_nor_frequent_runs(spark, tmp_path, monkeypatch, sizes):
    names, store = [], suffix_tree_lm.stored_table
    monkeypatch.setattr(suffix_tree_lm, "stored_table", lambda df, name: names.append(name) or store(df, name))
    phrases = [prose(k, 6) for k in range(20)]
    rng = random.Random(4)
    made = [(i, " ".join(rng.choice(phrases) for _ in range(5))) for i in range(40)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    assert suffix_tree_lm.score_texts(spark.read.parquet(str(tmp_path / "t")), F.lit(True), **sizes).count() == 40
    assert ("tree_crowded" in names) == ("branch_tokens" in sizes) and "tree_answers" not in names


def test_restored_words_equal_the_best_of_all_readings():
    rng = np.random.default_rng(6)
    restorer = toxicity.Restorer(rng.integers(0, 50, 27**3).astype(float))

    def readings(word):
        """(score, text) of every way to read a word."""
        ways = [((0, 0), 0.0, "")]
        for k, char in enumerate(word):
            letters = "" if char in toxicity.SILENT else toxicity.DISGUISES.get(char, char)
            cost = toxicity.DISGUISE_COST if char in toxicity.DISGUISES else 0.0
            longer = [((b, ord(x) - 96), s + cost + restorer.scores[a][b][ord(x) - 96], t + x) for (a, b), s, t in ways for x in letters]
            same = [(state, s + toxicity.REPEAT_COST, t) for state, s, t in ways] if not letters or k and char == word[k - 1] else []
            ways = longer + same
        return max((s + restorer.scores[a][b][0], t) for (a, b), s, t in ways)[1]

    # Words disguised on purpose.
    for word in ["stuuupid", "m0r0n", "1d10t", "s-t-u-p.i.d", "aaaa", "h3lll|o", "w..w", "$$h1it"]:
        assert restorer.restore(word) == readings(word)
    assert len(restorer.restore("ab1" * 50_000)) == 150_000


def test_disguised_insults_are_found(spark, tmp_path):
    rng = random.Random(5)
    made, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        made.append((i, prose(i, 40) + (" you stupid moron " if bad else " ") + prose(rng.random(), 5)))
        labels.append((i, int(bad)))
    # Disguised on purpose, and not labelled.
    disguised = ["you stuuupid m0r0n there", "so s-t-u-p-i-d and a m o r o n too"]
    made += [(500 + k, t) for k, t in enumerate(disguised)] + [(600, None), (601, "")]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    table = spark.createDataFrame([*labels, (None, 1), (7000, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.read.parquet(str(tmp_path / "t")), table, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))).collect()
    assert len(scored) == len(made)
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in scored if r.doc_id < 400)
    assert all((r.predicted == 1) == (r.doc_id < 600) for r in scored if r.doc_id >= 500)
