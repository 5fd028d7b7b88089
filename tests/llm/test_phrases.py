"""Phrase mining against a plain count of all runs. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from playtally.llm import phrases
from playtally.llm.word_codes import RARE, WordCodes, leads


def plain_phrases(rows, least, top):
    """Every rule of the miner, written out over lists of words."""
    runs, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    runs.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    found = []
    for lang, counts in runs.items():
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in chosen.items():
            inside = [q for q in chosen if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * chosen[q] >= 80 * a for q in inside):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["de", "la", "Mer", "été", "x y", "#1", "of", "the", "end"]
    made = []
    for k in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 30))]
        if k % 3 == 0:
            words[2:2] = ["new", "harbour", "light", "house"]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"]) for w in words)
        made.append((text, rng.choice(["en", "fr", None])))
    return [*made, (None, "en"), ("", None), (" .,\n", "de"), *made[:40]]


def test_phrases_equal_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(t, lang, 0) for t, lang in rows], "text string, lang string, n int").repartition(5)
    for least, top in ((5, 2000), (12, 7)):
        assert sorted(map(tuple, phrases.mine_phrases(docs, top, least).collect())) == plain_phrases(rows, least, top)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_words_beyond_the_dictionary_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(WordCodes.most_frequent.__func__, "__defaults__", (6,))
    assert sorted(map(tuple, phrases.mine_phrases(docs, 50, 12).collect())) == plain_phrases(rows, 12, 50)


def test_windows_end_where_they_may_not_go_on():
    codes, goes_on = np.array([5, 6, RARE, 7, 8, 9]), np.array([True, False, False, True, False])
    columns = leads(codes, goes_on, 3)
    assert np.stack(columns, axis=1).tolist() == [[5, 6, 0], [6, 0, 0], [0, 0, 0], [7, 8, 0], [8, 0, 0], [9, 0, 0]]
