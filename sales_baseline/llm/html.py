"""Main text of web pages from a tree-structured graphical model.

Each block element of a page is a node that is content or not. A node's own
evidence comes from its tag, its parent's tag and the words of its class and
id; potentials between parent and child carry evidence through the tree.
Sum-product message passing, up from the leaves and down from the root, gives
each node's exact probability of being content. Weights are fitted by maximum
likelihood on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.labelled_pages import PAGES
from sales_baseline.llm.text import in_slices, text_udf

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var "
    "math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
SILENT = frozenset("script style title template noscript textarea select datalist option button svg annotation iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that ends when the next of its kind begins.
REPEATED = frozenset("li dt dd td th tr p".split())


@dataclass
class Tree(HTMLParser):
    """Block elements of one page in page order, and the text blocks that stand directly in them."""

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    traits: list[tuple] = field(default_factory=lambda: [("html", "", "")])
    labels: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.silent, self.text = [("html", 0)], [], []
        self.inside = Counter()  # how many elements of each kind are open

    def close_from(self, place: int):
        self.inside.subtract(tag for tag, _ in self.open[place:])
        del self.open[place:]

    def flush(self):
        if words := " ".join("".join(self.text).split()):
            self.blocks.append((self.open[-1][1], words))
        self.text = []

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)

    def handle_starttag(self, tag, attrs):
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "br":
            self.text.append(" ")
        elif tag == "body":
            self.silent.clear()
        if tag in SILENT or tag in INLINE or tag in VOID and tag != "hr" or tag in ("html", "head"):
            return
        if self.silent and set(self.silent) == {"option"}:  # one without an end tag, outside any list
            self.silent.clear()
        self.flush()
        if tag == "hr":
            return
        top = self.open[-1][0]
        if top == "p" or top == tag and tag in REPEATED or top in ("td", "th") and tag in ("td", "th", "tr") or top in ("dt", "dd") and tag in ("dt", "dd"):
            self.close_from(-1)
            if tag == "tr" and self.open[-1][0] == "tr" or tag == "li" and self.open[-1][0] == "li":
                self.close_from(-1)
        above, parent = self.open[-1]
        given = dict(attrs)
        self.traits.append((tag, above, f"{given.get('class') or ''} {given.get('id') or ''}"))
        self.labels.append(0 if "data-aside" in given else 1 if "data-main" in given else self.labels[parent])
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.open.append((tag, len(self.parents) - 1))
        self.inside[tag] += 1

    def handle_endtag(self, tag):
        if tag in SILENT:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
            return
        if not self.inside[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.flush()
                self.close_from(i)
                return


def read_tree(page: str) -> Tree:
    tree = Tree()
    tree.feed(page)
    tree.close()
    tree.flush()
    return tree


def features(trait: tuple[str, str, str]) -> list[str]:
    """Tag, tag under its parent's tag, and class and id words without a plural s."""
    tag, above, names = trait
    return ["", tag, f"{above}>{tag}", *{f".{w.rstrip('s')}" for w in re.findall(r"[a-z]+", names.lower())}]


class Forest:
    """Many pages' nodes as arrays, grouped by depth for message passing."""

    def __init__(self, trees: list[Tree]):
        base = np.cumsum([0, *(len(t.parents) for t in trees)])
        self.base = base[:-1]
        self.parent = np.concatenate([np.array(t.parents) + b for t, b in zip(trees, base, strict=False)])
        depth = np.concatenate([t.depths for t in trees])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])

    def marginals(self, own: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of being content, and of each (parent, node) pair of states.

        ``own`` is a node's log-odds of content; ``pair`` the log-potential by parent's and child's state.
        """
        up = np.zeros((len(own), 2))
        up[:, 1] = own
        message = np.zeros_like(up)
        for level in self.levels[:0:-1]:
            both = up[level][:, None, :] + pair
            message[level] = np.logaddexp(both[..., 0], both[..., 1])
            np.add.at(up, self.parent[level], message[level])
        belief = up.copy()
        joint = np.zeros((len(own), 2, 2))
        for level in self.levels[1:]:
            rest = belief[self.parent[level]] - message[level]
            both = rest[:, :, None] + pair + up[level][:, None, :]
            both -= both.max(axis=(1, 2), keepdims=True)
            chance = np.exp(both)
            joint[level] = chance / chance.sum(axis=(1, 2), keepdims=True)
            belief[level] = np.log(np.maximum(joint[level].sum(axis=1), 1e-300))
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint


@dataclass
class ContentModel:
    """Weights of node features, and log-potentials by parent's and child's state."""

    weights: dict[str, float]
    pair: np.ndarray

    def texts(self, pages: list[str | None]) -> list[str]:
        trees = [read_tree(p or "") for p in pages]
        if not trees:
            return []
        score = lru_cache(maxsize=50_000)(lambda trait: sum(self.weights.get(f, 0.0) for f in features(trait)))
        forest = Forest(trees)
        content, _ = forest.marginals(np.array([score(x) for t in trees for x in t.traits]), self.pair)
        return ["\n".join(text for node, text in t.blocks if content[b + node] >= 0.5)
                for t, b in zip(trees, forest.base, strict=True)]


@lru_cache(maxsize=4)
def fit_pages(pages: tuple[str, ...] = PAGES, rounds: int = 1500, rate: float = 0.1, shrink: float = 0.005) -> ContentModel:
    """Fit by gradient ascent: observed less expected counts of features and of state pairs."""
    trees = [read_tree(p) for p in pages]
    forest = Forest(trees)
    label = np.array([y for t in trees for y in t.labels])
    own = [features(x) for t in trees for x in t.traits]
    index = {f: i for i, f in enumerate(sorted({f for fs in own for f in fs}))}
    node = np.repeat(np.arange(len(own)), [len(fs) for fs in own])
    which = np.array([index[f] for fs in own for f in fs])
    child = forest.parent >= np.repeat(forest.base, [len(t.parents) for t in trees])
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[forest.parent[child]], label[child]), 1)
    weights, pair = np.zeros(len(index)), np.zeros((2, 2))
    squares, pair_squares = np.ones(len(index)), np.ones((2, 2))
    for _ in range(rounds):
        content, joint = forest.marginals(np.bincount(node, weights[which], minlength=len(own)), pair)
        slope = np.bincount(which, (label - content)[node], minlength=len(index)) - shrink * weights
        turn = seen - joint.sum(axis=0) - shrink * pair
        squares += slope**2
        pair_squares += turn**2
        weights += rate * 3 * slope / np.sqrt(squares)
        pair += rate * 3 * turn / np.sqrt(pair_squares)
    return ContentModel({f: float(weights[i]) for f, i in index.items()}, pair)


def main_text(html: Column, model: ContentModel) -> Column:
    """Main text of a page, one line per block; null, empty or text-free pages give an empty string."""

    @text_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return in_slices(pages, lambda part: pa.array(model.texts(part.to_pylist()), pa.string()), pa.string())

    return extract(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return pages.select("page_id", "url", main_text(F.col("html"), fit_pages()).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
