"""SentencePiece coding against the public library, and main text of small pages. All texts are made up."""

import os
import random

import pytest

from playtally.llm import piece_codec
from playtally.llm.page_text import extract_pages, main_text
from playtally.llm.piece_model import PieceModel

PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "漢字", "😀", "==", "aaa", "    ", "nationalization", "<0x0A>", "</s>"]


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_chunks_give_the_ids_of_the_public_library(spark, model_path, tmp_path):
    import sentencepiece

    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 60))) for _ in range(400)] + [None, "x" * 500]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    model, library = PieceModel.load(model_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    coded = piece_codec.encode_documents(spark.read.parquet(str(tmp_path / "t")), model, chunk_chars=23)
    found = piece_codec.decode_documents(coded, model).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.piece_ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header class="site"><a href="/">Home</a></header><nav><ul><li><a>One</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does. Please agree.</div>
<div class="content"><h1>Title</h1><p>First&nbsp;paragraph,   with <b>bo</b>ld &amp; more text. It goes on.<p>Second one.<br>Yes.</div>
<div id="comments"><p>Nice article, thanks for it! I liked it a lot, truly.</p></div>
<form><p>Subscribe now, please.</p></form><footer>(c)</footer><script>var t="</p>";</script></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE) == "Title First paragraph, with bold & more text. It goes on. Second one. Yes."


@pytest.mark.parametrize("wrapper", ["<div class='with-sidebar'>", "<div id='no-sidebar'>", "<form action='/'>", "<div class='page widget'><form>"])
def test_article_inside_a_wrapper_named_like_noise(wrapper):
    story = "The river rose at night, and nobody slept. In the morning, the bridge was gone."
    page = f"<body>{wrapper}<div class='sidebar'><p>Read more, here.</p></div><div><p>{story}</p><p>{story}</p></div></body>"
    assert main_text(page) == f"{story} {story}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_headline_lead_and_lists_beside_the_longest_part(tag):
    story = "The river rose at night, and nobody slept. In the morning, the bridge was gone."
    page = f"<body><nav>Home</nav><{tag}><h1>Flood</h1><p>A short lead.</p><div>{f'<p>{story}</p>' * 9}</div><ul><li>One</li></ul></{tag}></body>"
    assert main_text(page) == " ".join(["Flood A short lead.", *[story] * 9, "One"])


@pytest.mark.parametrize("page", ["", "<", "<html><body></body></html>", "<script>x", "<!-- open", "<p class='a"])
def test_pages_without_text(page):
    assert main_text(page).strip("<") == ""


def test_pages_table(spark):
    rows = [(1, "u", PAGE), (2, None, None), (2, None, None)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.n_chars == len(r.text)) for r in sorted(found, key=lambda r: r.page_id)] == [(1, True), (2, True), (2, True)]


def test_texts_that_come_back_from_their_ids(spark, model_path, tmp_path):
    texts = [None, "", "short", "a long text, cut into chunks " * 5, "naïve 日本語 \U0001f600", "the visible blank ▁ reads as a blank"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "restored_ long, text string").write.parquet(str(tmp_path / "t"))
    coded = piece_codec.encode_documents(spark.read.parquet(str(tmp_path / "t")), PieceModel.load(model_path), chunk_chars=23, restored="same")
    assert {r.restored_: r.same for r in coded.collect()} == {0: True, 1: True, 2: True, 3: True, 4: True, 5: False}


def test_figures_keep_their_quotes_and_captions():
    story = "<p>" + "A long story, told in full. " * 5 + "</p>"
    page = f"<body><article>{story}<figure><blockquote>A quote.</blockquote><figcaption>Who said it.</figcaption></figure>{story}</article></body>"
    assert "full. A quote. Who said it. A long" in main_text(page)
