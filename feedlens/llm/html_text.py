"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of text blocks, the leaves of its element tree. Each block
is described by the tags and class names above it and by the shape of its text; whether
it belongs to the article also depends on its neighbours. The model is trained on
labelled pages and finds a page's most probable labelling with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.labelled_pages import labelled_pages

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object select button textarea".split())
# Hidden elements whose text is markup or code to the end; the others can be left open by mistake, with the article after them.
SEALED = frozenset("script style template title iframe textarea".split())
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
FLOW = frozenset("address article aside blockquote body center details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split())
_TAGS = "nav header footer aside form article main section ul ol li table td p h1 h2 h3 blockquote pre div".split()
# Parts of class names, ids and roles that tell what an element is for.
_NAMES = ["ad", "ads", "advert", "banner", "sponsor", "promo", "cookie", "notice", "alert", "menu", "nav", "header", "footer", "sidebar", "comment", "related",
          "share", "social", "newsletter", "subscribe", "breadcrumb", "popup", "content", "article", "entry", "post", "story", "main", "body", "text"]
_SHAPES = ["any", "1-3 words", "4-12 words", "13-40 words", "over 40 words", "mostly links", "ends a sentence", "copyright", "first", "last"]
FEATURES = {f: i for i, f in enumerate([f"<{t}>" for t in _TAGS] + [f".{n}" for n in _NAMES] + _SHAPES)}


@dataclass
class Block:
    above: frozenset[str]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    """Collects the text blocks of a page; unclosed and misnested tags are tolerated.

    A head ends where something starts that can't stand in it. Whether a paragraph in a button, a list of
    options or the like belongs to it shows only at its end tag: ``doubts`` holds
    the first such block by the element's depth, and the end tag drops the blocks from there on.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.doubts: dict[int, int] = {}
        self.hidden = self.links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" and self.current:
            self.current.parts.append(" ")
        if tag not in INLINE:
            self.current = None
        if tag == "body" or tag not in IN_HEAD and self._in_head():
            self.handle_endtag("head")
        if self.hidden and tag in FLOW and not any(t in SEALED for t, _ in self.open):
            self.doubts = {i: len(self.blocks) for i, (t, _) in enumerate(self.open) if t in HIDDEN} | self.doubts
            self.hidden = 0
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "tr", "option") and any(t == tag for t, _ in self.open[-3:]):
            self.handle_endtag(tag)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        marks = {f".{n}" for w in re.split(r"[^a-z]+", names) if w for n in (w, w.removesuffix("s")) if f".{n}" in FEATURES}
        above = self.open[-1][1] if self.open else frozenset()
        self.open.append((tag, above | marks | ({f"<{tag}>"} & FEATURES.keys())))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.current = None
        if any(t == tag for t, _ in self.open):
            while self.open:
                closed, _ = self.open.pop()
                first = self.doubts.pop(len(self.open), None)
                if first is None:
                    self.hidden -= closed in HIDDEN
                elif closed == tag:
                    del self.blocks[first:]
                self.links -= closed == "a"
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self._in_head() and not data.isspace():
            self.handle_endtag("head")
        if self.hidden:
            return
        if self.current is None:
            if data.isspace():
                return
            self.current = Block(self.open[-1][1] if self.open else frozenset())
            self.blocks.append(self.current)
        self.current.parts.append(data)
        self.current.linked += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


def block_features(blocks: list[Block], texts: list[str]) -> list[list[int]]:
    found = []
    for i, (block, text) in enumerate(zip(blocks, texts)):
        words = text.count(" ") + 1
        shape = [f"{'1-3' if words < 4 else '4-12' if words < 13 else '13-40' if words < 41 else 'over 40'} words", "any"]
        shape += ["mostly links"] * (2 * block.linked > len(text)) + ["ends a sentence"] * text.endswith((".", "!", "?"))
        shape += ["copyright"] * ("©" in text) + ["first"] * (i == 0) + ["last"] * (i == len(blocks) - 1)
        found.append([FEATURES[f] for f in (*block.above, *shape)])
    return found


@dataclass(frozen=True)
class ChainModel:
    """``weights[feature]``: evidence for "article" against "rest"; ``steps[a][b]``: from label a to label b."""

    weights: list[float]
    steps: list[list[float]]

    def labels(self, features: list[list[int]]) -> list[bool]:
        """The most probable labelling of a page (Viterbi)."""
        rest = article = 0.0
        back = []
        (rr, ra), (ar, aa) = self.steps
        for i, block in enumerate(features):
            own = sum(self.weights[f] for f in block)
            if i:
                back.append((article + ar > rest + rr, article + aa > rest + ra))
                rest, article = max(rest + rr, article + ar), max(rest + ra, article + aa)
            article += own
        found = [article > rest]
        for choice in reversed(back):
            found.append(choice[found[-1]])
        return found[::-1]


def train(pages: list[tuple[list[list[int]], list[bool]]], steps: int = 300, rate: float = 0.1, ridge: float = 0.002) -> ChainModel:
    """Maximise the pages' conditional likelihood by gradient ascent over all of them at once."""
    pages = [p for p in pages if p[0]]
    n, most = len(pages), max(len(f) for f, _ in pages)
    x, y, there = np.zeros((n, most, len(FEATURES))), np.zeros((n, most), int), np.zeros((n, most), bool)
    for i, (features, labels) in enumerate(pages):
        there[i, :len(labels)], y[i, :len(labels)] = True, labels
        for j, block in enumerate(features):
            x[i, j, block] = 1
    w, t = np.zeros(len(FEATURES)), np.zeros((2, 2))
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in (w, t)]
    lse = lambda a, axis: (m := a.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis))
    pairs = there[:, 1:]
    for step in range(1, steps + 1):
        score = np.stack([np.zeros((n, most)), x @ w], -1)
        ahead, behind = np.zeros((n, most, 2)), np.zeros((n, most, 2))
        ahead[:, 0] = score[:, 0]
        for j in range(1, most):
            ahead[:, j] = np.where(there[:, j, None], lse(ahead[:, j - 1, :, None] + t, 1) + score[:, j], ahead[:, j - 1])
            k = most - 1 - j
            behind[:, k] = np.where(there[:, k + 1, None], lse(t + (score[:, k + 1] + behind[:, k + 1])[:, None, :], 2), 0)
        total = lse(ahead[:, -1], 1)
        own = np.exp(ahead + behind - total[:, None, None])[..., 1] * there
        both = np.exp(ahead[:, :-1, :, None] + t + (score + behind)[:, 1:, None, :] - total[:, None, None, None]) * pairs[..., None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
        slopes = [np.einsum("ij,ijf->f", (y - own) * there, x) / n - ridge * w, (seen - both.sum((0, 1))) / n - ridge * t]
        for value, slope, (m, v) in zip((w, t), slopes, moments):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return ChainModel([float(a) for a in w], [[float(a) for a in row] for row in t])


def read_labelled(html: str) -> tuple[list[list[int]], list[bool]]:
    """Features and labels of a page whose texts begin with a mark: \\x01 and 1 (article) or 0."""
    blocks = page_blocks(html)
    marks = [b.text.lstrip("© ")[1] == "1" for b in blocks]
    return block_features(blocks, [re.sub("\x01[01]", "", b.text) for b in blocks]), marks


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    return train([read_labelled(html) for html in labelled_pages()])


def main_text(html: str | None, model: ChainModel) -> str:
    """The article's blocks joined by single spaces; empty if there are none."""
    blocks = [(b, text) for b in page_blocks(html or "") if (text := b.text)]
    if not blocks:
        return ""
    texts = [text for _, text in blocks]
    labels = model.labels(block_features([b for b, _ in blocks], texts))
    return " ".join(text for text, kept in zip(texts, labels) if kept)


def _extract(model: ChainModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html.as_py(), model) for html in batch["html"]]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])
    return run


def extract_articles(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points).

    Null and empty pages, and pages without an article, have an empty text. Every row is
    read on its own, so repeated pages give equal texts. ``model`` defaults to one trained on the labelled pages.
    """
    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract(model or default_model()), f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
