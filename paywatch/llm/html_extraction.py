"""Main text of web pages, by a tree-structured graphical model.

The block elements of a page are the nodes of a tree. Each node is main text or
not. Its tag, names, length and links speak for one or the other, and a
potential on every parent-child edge makes neighbours agree. Messages passed
from the leaves up and from the root down (the sum-product algorithm) give each
node's marginal probability, and the text of nodes above one half is kept. The
weights are those of highest likelihood on labelled pages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.llm.batches import bound_batches
from paywatch.llm.labelled_pages import training_pages

#: Elements that run within a line of text and make no block of their own.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt rtc s samp small "
             "span strike strong sub sup time tt u var wbr br picture source track input area embed param base link meta".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = set("script style template noscript title head svg math iframe object canvas audio video textarea".split())
#: Start tags that end an open element of the given kinds, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "thead": {"tr", "td", "th"}, "tbody": {"thead", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table", "select", "div", "article", "section", "body", "aside", "main"}

#: Classes, ids and roles are cut into words at these places.
NAME_WORDS = re.compile(r"[a-z]+")
HASHED = 1 << 12


@dataclass
class Page:
    """The tree of a page: for each node its parent, features and label, and the text blocks in page order."""

    parents: list[int] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


@cache
def _feature(name: str) -> int:
    value = 0
    for c in name.encode():
        value = (value * 31 + c) % 1_000_003
    return 1 + value % (HASHED - 1)


@cache
def _tag_features(tag: str, names: str) -> list[int]:
    return [_feature(f"tag {tag}"), *(_feature(f"name {w}") for w in dict.fromkeys(NAME_WORDS.findall(names.lower())))]


class _Reader(HTMLParser):
    """Build the tree of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open: list[tuple[str, int]] = []
        self.hidden: list[str] = []
        self.parts: list[str] = []
        self.links = 0
        self.linked, self.length = [0], [0]
        self._node("html", "", "0")

    def _node(self, tag: str, names: str, label: str | None) -> None:
        page, parent = self.page, self.open[-1][1] if self.open else -1
        self.open.append((tag, len(page.parents)))
        page.parents.append(parent)
        page.features.append(_tag_features(tag, names))
        page.labels.append(int(label) if label else page.labels[parent])
        self.linked.append(0)
        self.length.append(0)

    def flush(self) -> None:
        """End the current run of text."""
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts = []
            if text:
                self.page.blocks.append((self.open[-1][1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            if tag != "head":
                self.hidden.append(tag)
            return
        if tag == "body":
            self.hidden.clear()
        if self.hidden or tag == "html":
            return
        if tag in INLINE:
            if tag == "a":
                self.links += 1
            elif tag == "br":
                self.parts.append(" ")
            return
        self.flush()
        self.links = 0
        if self.open[-1][0] == "p":
            self.open.pop()
        if tag in CLOSES:
            self._close(CLOSES[tag], CONTAINERS)
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self._node(tag, names, next((v for k, v in attrs if k == "data-main"), None))

    def _close(self, tags: set[str], until: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
            return
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        if any(name == tag for name, _ in self.open[1:]):
            self.flush()
            self.links = 0
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            size = len(data) - data.isspace() * len(data)
            node = self.open[-1][1]
            self.length[node] += size
            self.linked[node] += size * (self.links > 0)


def read_page(html: str | None) -> Page:
    """Parse ``html``; null and empty pages have a root without text."""
    reader = _Reader()
    if html:
        reader.feed(html)
        reader.close()
        reader.flush()
    page = reader.page
    for node, length in enumerate(reader.length[:len(page.parents)]):
        if length:
            share = reader.linked[node] / length
            page.features[node] = [*page.features[node], _feature(f"length {min(length.bit_length(), 9)}"),
                                   _feature(f"linked {round(2 * share)}")]
    return page


class Forest:
    """The trees of many pages in flat arrays, ordered so that messages pass a whole level at a time."""

    def __init__(self, pages: list[Page]):
        starts = np.cumsum([0, *(len(p.parents) for p in pages)])
        self.starts = starts
        size = int(starts[-1])
        self.parents = np.full(size, -1, np.int64)
        # All features one after another, with the node that each belongs to.
        nodes = [x for page in pages for x in page.features]
        self.features = np.fromiter((f for features in nodes for f in features), np.int64)
        self.owners = np.repeat(np.arange(size), np.fromiter(map(len, nodes), np.int64, size))
        depth = np.zeros(size, np.int64)
        for start, page in zip(starts.tolist(), pages):
            for i, parent in enumerate(page.parents, start):
                if parent >= 0:
                    self.parents[i] = start + parent
                    depth[i] = depth[start + parent] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])[1:] if size else []

    def marginals(self, weights: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probabilities of both labels, and each edge's of the four pairs (parent's label first)."""
        size = len(self.parents)
        score = np.zeros((size, 2))
        score[:, 1] = np.bincount(self.owners, weights[self.features], size)
        up, below = np.zeros((size, 2)), score.copy()
        for level in reversed(self.levels):
            up[level] = np.logaddexp.reduce(below[level][:, None, :] + edge, axis=2)
            np.add.at(below, self.parents[level], up[level])
        belief = below.copy()
        pairs = np.zeros((size, 2, 2))
        for level in self.levels:
            rest = belief[self.parents[level]] - up[level]  # what the parent knows without this child
            joint = rest[:, :, None] + edge + below[level][:, None, :]
            belief[level] = np.logaddexp.reduce(joint, axis=1)
            pairs[level] = np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True))
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True)), pairs


@dataclass
class ContentModel:
    """Weights of the node features and of the parent-child edges."""

    weights: np.ndarray
    edge: np.ndarray

    @classmethod
    def fit(cls, labelled: list[str], rounds: int = 300, step: float = 0.1, shrink: float = 2e-4) -> ContentModel:
        """Maximise the likelihood of the labels of ``labelled`` pages by gradient steps of adapted length."""
        pages = [read_page(x) for x in labelled]
        forest, labels = Forest(pages), np.concatenate([p.labels for p in pages])
        inner = np.flatnonzero(forest.parents >= 0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[forest.parents[inner]], labels[inner]), 1)
        values = np.zeros(HASHED + 4)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for i in range(1, rounds + 1):
            model = cls(values[:HASHED], values[HASHED:].reshape(2, 2))
            nodes, pairs = forest.marginals(model.weights, model.edge)
            off = (labels - nodes[:, 1])[forest.owners]
            slope = np.append(np.bincount(forest.features, off, HASHED), (seen - pairs[inner].sum(axis=0)).ravel())
            slope = slope / len(pages) - shrink * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values = values + step * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        return cls(values[:HASHED], values[HASHED:].reshape(2, 2))

    def extract(self, pages: list[str | None]) -> list[str]:
        """Return the main text of each page, a line for each block."""
        trees = [read_page(x) for x in pages]
        forest = Forest(trees)
        main = forest.marginals(self.weights, self.edge)[0][:, 1] > 0.5
        return ["\n".join(text for node, text in tree.blocks if main[start + node])
                for start, tree in zip(forest.starts.tolist(), trees)]


#: Pages whose messages are passed together.
TOGETHER = 256


def main_text(spark: SparkSession, html: Column, model: ContentModel | None = None) -> Column:
    """Return the main text of ``html``, with the model given or one trained on the labelled pages."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model or ContentModel.fit(training_pages()))

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts = pages.tolist()
        return pd.Series([t for i in range(0, len(texts), TOGETHER) for t in shared.value.extract(texts[i:i + TOGETHER])], dtype=object)

    return extract(html)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      model: ContentModel | None = None) -> DataFrame:
    """Return ``(id, url, text)`` of every row of ``pages``.

    ``text`` holds the blocks of main text in page order, one line each, with
    white space inside a block as single spaces. It is empty for pages that are
    null, empty or without main text. Repeated rows give equal results, other
    columns are ignored, and an empty table gives an empty result.
    """
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        main_text(pages.sparkSession, F.col(html_col), model).alias("text"))
