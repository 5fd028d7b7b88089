"""Token alignment against one merge of both tokenizers' ends. All texts are made up for the tests."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from playtally.llm import token_alignment
from playtally.llm.columns import stored_table
from pyspark.sql import functions as F

TEXTS = [
    None, "", " ", "One harbour light.", "the the  the\tthe\n\nthe", "Straße à la crème, 12,345.67 €", "<|endoftext|> </s> <s>", "I'll▁take it▁",
    "字字字 かな 👩‍👩‍👧 \x00\x1c", "x" * 3000, " " * 6000 + "end", "Don't STOP believin' internationalisation", "One harbour light.", "ﬁne ½ ²",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR does not name the folder with the vocabularies")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text, a, b):
    """[(ids of A, ids of B)] of one text, by walking along both."""
    byte_of = token_alignment.byte_characters()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = b.encode(text) if text else []
    spelled_a = [bytes(byte_of[c] for c in a.id_to_token(k)) for k in ids_a]
    spelled_b = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in ids_b]
    whole = b" " + (text or "").encode()
    if not text or b"".join(spelled_a) != whole or b"".join(spelled_b) != whole:
        return []
    cuts = [{sum(map(len, s[: i + 1])): i + 1 for i in range(len(s))} for s in (spelled_a, spelled_b)]
    groups, low = [], (0, 0)
    for end in sorted(cuts[0].keys() & cuts[1].keys()):
        high = cuts[0][end], cuts[1][end]
        groups.append((ids_a[low[0] : high[0]], ids_b[low[1] : high[1]]))
        low = high
    return groups


@pytest.mark.parametrize("frequent", [1 << 20, 5])
def test_alignment_equals_a_plain_walk(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    tokenizers = token_alignment.TokenPair.load(*files)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "id long, text string, Links string").repartition(3)
    aligned = stored_table(token_alignment.align_documents(docs, tokenizers), "test_aligned")
    rated = token_alignment.rate_links(aligned, len(tokenizers.spelled_b), "id").collect()

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    groups = [plain_groups(t, a, b) for t in TEXTS]
    assert sum(map(bool, groups)) >= 9
    counts = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    assert len(rated) == len(TEXTS)
    for row in rated:
        own = groups[row.id]
        assert row.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        assert (row.n_a, row.n_b) == (sum(len(x) for x, _ in own), sum(len(y) for _, y in own))
        links = [(x[-1], y[-1]) for x, y in own]
        assert (row.n_best, row.count_sum) == (sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links))


def test_no_documents(spark, files):
    tokenizers = token_alignment.TokenPair.load(*files)
    docs = spark.createDataFrame([], "id long, text string")
    aligned = token_alignment.align_documents(docs, tokenizers).withColumn("id", F.col("id"))
    assert token_alignment.rate_links(stored_table(aligned, "test_aligned"), 10, "id").count() == 0
