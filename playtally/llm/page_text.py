"""Main text of web pages by tag-path ratios.

Every stretch of text on a page hangs on a path of tags from the root. Articles
put much text with much punctuation on few paths, while menus spread little text
over many short nodes. For each path the page's text length and punctuation are
added up and divided by its number of nodes; the ratios are smoothed over the
page, fused and compared with a threshold. The paths that pass show where the
content is: the smallest element that holds all of them and the page's headline,
or the article or main element around it, is the article. Everything in it
counts, headings and short paragraphs included.
Menus, footers and the like are left out by their tag. Forms, and elements whose
role, class or id speaks of adverts, comments or side bars, are left out unless
they hold most of the text that passes: then they are wrappers around the article.

Null pages give an empty text, as do pages without any. Pages may be cut off in
the middle of a tag and may leave elements open.
"""

from __future__ import annotations

import html
import os.path
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
"""Comments, elements whose content is not markup, tags, and what else looks like one."""

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
"""Elements that neither end a block nor say where text belongs."""

VOID = frozenset("area base br col embed hr img input link meta param source track".split())

LEFT_OUT = frozenset("nav footer aside head button select dialog menu object video audio canvas".split())

NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|widget|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead"
    r"|comments?|respond|disqus|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related"
    r"|recommended|pagination|pager|complementary|contentinfo|search|hidden)(?:$|[\s_-])",
    re.I,
)
"""Words in a class, id or role that speak against an element as part of an article."""

NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

PUNCTUATION = re.compile(r"[.,;:!?…、。，]")


@dataclass
class TextNode:
    """A stretch of text, the elements above it from the root, and whether it begins a new block."""

    path: tuple[str, ...]
    text: str
    new_block: bool
    doubtful: tuple[int, ...]
    """Numbers of the elements above it that may be no part of an article."""


def text_nodes(page: str) -> Iterator[TextNode]:
    """The page's texts outside of elements that are left out, in page order."""
    path: list[str] = []
    hidden_at: int | None = None
    doubtful: list[tuple[int, int]] = []  # depth and number of each open one
    at, new_block = 0, True
    for token in TOKEN.finditer(page):
        text = page[at : token.start()]
        if text and hidden_at is None:
            yield TextNode(tuple(path), html.unescape(text), new_block, tuple(number for _, number in doubtful))
            new_block = False
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        new_block = True
        if token["close"]:
            if tag in path:
                while path.pop() != tag:
                    pass
                _close_doubtful(doubtful, path)
        elif tag not in VOID and not token["attributes"].endswith("/"):
            _close_implied(path, tag)
            _close_doubtful(doubtful, path)
            if hidden_at is not None and len(path) < hidden_at:
                hidden_at = None
            path.append(tag)
            if hidden_at is None and _is_noise(tag, path):
                hidden_at = len(path)
            elif _is_doubtful(tag, token["attributes"]):
                doubtful.append((len(path), at))
        if hidden_at is not None and len(path) < hidden_at:
            hidden_at = None
    if at < len(page) and hidden_at is None:
        yield TextNode(tuple(path), html.unescape(page[at:]), new_block, tuple(number for _, number in doubtful))


def _close_implied(path: list[str], tag: str) -> None:
    """End an open element that cannot hold ``tag``: a paragraph ends at the next block, a list item at the next item."""
    if path and (path[-1] == "p" or (path[-1] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"))):
        path.pop()


def _close_doubtful(doubtful: list[tuple[int, int]], path: list[str]) -> None:
    while doubtful and doubtful[-1][0] > len(path):
        doubtful.pop()


def _is_noise(tag: str, path: list[str]) -> bool:
    return tag in LEFT_OUT or (tag == "header" and not {"article", "main"} & set(path))


def _is_doubtful(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "article", "main"):
        return False
    return tag == "form" or any(NOISE.search(a or b or c) for a, b, c in NAMED.findall(attributes))


def without_noise(nodes: list[TextNode]) -> list[TextNode]:
    """The nodes outside of doubtful elements, other than those that hold most of the page's content."""
    if not any(node.doubtful for node in nodes):
        return nodes
    lengths, chosen = content_nodes(nodes)
    held: dict[int, float] = defaultdict(float)
    for i in np.flatnonzero(chosen):
        for number in nodes[i].doubtful:
            held[number] += lengths[i]
    wrappers = {number for number, size in held.items() if 2 * size > lengths[chosen].sum()}
    return [node for node in nodes if wrappers.issuperset(node.doubtful)]


def content_nodes(nodes: list[TextNode]) -> tuple[np.ndarray, np.ndarray]:
    """Each node's length, and whether the ratios of its path mark it as content."""
    lengths = np.array([len(node.text.strip()) for node in nodes], float)
    marks = np.array([len(PUNCTUATION.findall(node.text)) for node in nodes], float)
    of_path: dict[tuple[str, ...], list[int]] = defaultdict(list)
    for i, node in enumerate(nodes):
        if lengths[i]:
            of_path[node.path].append(i)
    text_ratio, mark_ratio = np.zeros(len(nodes)), np.zeros(len(nodes))
    for own in of_path.values():
        text_ratio[own], mark_ratio[own] = lengths[own].mean(), marks[own].mean()
    fused = np.sqrt(_smooth(text_ratio) * (1 + _smooth(mark_ratio)))
    return lengths, (fused >= fused.mean()) & (lengths > 0)


def content_path(nodes: list[TextNode]) -> tuple[str, ...]:
    """The path of the element that holds the article."""
    lengths, chosen = content_nodes(nodes)
    holding = [node.path for node, size, own in zip(nodes, lengths, chosen) if own or (size and "h1" in node.path)]
    shared = tuple(os.path.commonprefix(holding))
    for tag in ("article", "main"):
        if tag in shared:
            return shared[: shared.index(tag) + 1]
    # A lone paragraph is part of the element around it.
    while shared and shared[-1] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "blockquote", "pre", "table", "tbody", "tr", "td"):
        shared = shared[:-1]
    return shared


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours, weighted 1 : 2 : 1."""
    padded = np.pad(values, 1, mode="edge") if len(values) else values
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4 if len(values) else values


def main_text(page: str) -> str:
    """The article's text: references decoded, white space runs and block ends as single spaces."""
    nodes = without_noise(list(text_nodes(page)))
    if not nodes:
        return ""
    inside = content_path(nodes)
    parts = []
    for node in nodes:
        if node.path[: len(inside)] == inside:
            parts.append((" " if node.new_block else "") + node.text)
        else:
            parts.append(" ")
    return " ".join("".join(parts).split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) if page else "" for page in batch.column(2).to_pylist()]
            lengths = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
