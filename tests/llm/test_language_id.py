"""Language profiles against a plain bundling of letter triples. All texts are made up for the tests."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm import language_id
from playtally.llm.textscan import TextSlice

SYLLABLES = {"aa": ["ka", "ло", "mi", "tor"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["que", "eau", "é", "mi"]}


def prose(lang, seed, words):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def plain_profile(text):
    letters = [c.lower()[0] if c.isalpha() else " " for c in f" {text} "]
    letters = [c for c, run in groupby(letters) for _ in (run if c != " " else [0])]
    total = np.zeros(language_id.DIMENSIONS)
    for a, b, c in zip(letters, letters[1:], letters[2:]):
        if b != " ":
            x, y, z = (v.astype(int) for v in language_id.letter_vectors(np.array([0 if x == " " else ord(x) for x in (a, b, c)])))
            total += np.roll(x, 2) * np.roll(y, 1) * z
    return total


def test_profiles_equal_a_plain_bundling(monkeypatch):
    monkeypatch.setattr(language_id, "TRIPLES_AT_ONCE", 7)
    texts = ["", "Été à Île-de-Ré", "a", "12 + 34", "", "İstanbul ÇA  ça", prose("bb", 1, 40), "字字 字"]
    data = [t.encode() for t in texts]
    bounds = np.cumsum([0, *map(len, data)])
    found = language_id.profiles(TextSlice(0, np.frombuffer(b"".join(data), np.uint8), bounds))
    assert np.array_equal(found, np.array([plain_profile(t) for t in texts]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, prose(lang, k, 1 + k % 40), lang, k) for k in range(240) for lang in (["aa", "bb", "cc"][k % 3],)]
    rows += [(900, None, "aa", 0), (901, "", "bb", 0), (902, "12 !?", None, 0), (903, prose("cc", 5, 30), None, 0), (None, prose("aa", 5, 30), "aa", 0)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, at int")


def test_held_out_texts_get_their_language(docs):
    found = language_id.identify_languages(docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 4 != 2)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == docs.count() and all(0 <= r.score <= 1 for r in rows.values())
    right = [r.lang_pred == ["aa", "bb", "cc"][k % 3] for k, r in rows.items() if k is not None and k < 240 and r.held_out]
    assert sum(right) / len(right) > 0.95
    assert [rows[k].lang_pred for k in (900, 901, 902, 903, None)] == ["und", "und", "und", "cc", "aa"]
    assert rows[900].score == 0


def test_without_training_texts_nothing_is_known(docs):
    assert {r.lang_pred for r in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), F.lit(True)).count() == 0
