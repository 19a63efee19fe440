"""Benchmark passages in training text, found by seeds and local alignment.

Every two neighbouring words of a benchmark item are a seed. Where a document has
both, with one other word between them at most, Smith-Waterman alignment compares
the words around them with the item, so copies with changed, dropped or added words
still score high. No sufficient alignment lacks a seed: if each matching word were
followed by a gap in the item or by two added words, the gaps would cost too much.
Alignment is skipped only where too few of the item's words are near for a
sufficient score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.text import LETTERS, mix, slices, text_udf, utf8, words

MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of an item's best possible alignment score from which a document counts as contaminated.
CONTAMINATED = 0.5
#: Characters of benchmark text that one pass over the documents handles; a larger benchmark takes more passes.
BLOCK_CHARS = 20_000_000
IN_WORD = LETTERS | ((np.arange(256) >= 48) & (np.arange(256) <= 57))
HITS = pa.list_(pa.struct([("item", pa.int32()), ("score", pa.float64())]))


def word_pairs(hashes: np.ndarray, rows: np.ndarray, between: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every two words of a row with ``between`` others between them, and the index of the first."""
    first = np.flatnonzero(rows[:-1 - between] == rows[1 + between:]) if len(rows) > 1 + between else np.zeros(0, np.int64)
    return mix(hashes[first] * np.uint64(3) + hashes[first + 1 + between]), rows[first], first


@dataclass
class Items:
    """Word hashes of benchmark items, and their seeds sorted by hash."""

    hashes: np.ndarray
    offsets: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def read(cls, texts: list[str | None]) -> Items:
        hashes, _, rows = words(*utf8(pa.array(texts, pa.large_string())), IN_WORD)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        seeds, item, first = word_pairs(hashes, rows, 0)
        order = np.argsort(seeds, kind="stable")
        return cls(hashes, offsets, seeds[order], item[order], (first - offsets[item])[order])

    def coarse(self) -> np.ndarray:
        """Whether any seed begins with these 20 bits: most words of a document end here."""
        table = np.zeros(1 << 20, bool)
        table[self.seeds >> np.uint64(44)] = True
        return table

    def find(self, grams: np.ndarray, coarse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of equal (document sequence, seed) pairs."""
        maybe = np.flatnonzero(coarse[grams >> np.uint64(44)])
        low, high = (np.searchsorted(self.seeds, grams[maybe], side) for side in ("left", "right"))
        many = high - low
        skip = np.repeat(np.cumsum(many) - many, many)
        return np.repeat(maybe, many), np.repeat(low, many) + np.arange(many.sum()) - skip


def enough_seeds(doc: np.ndarray, item: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which hits belong to a document and item with as many seeds as a sufficient score needs: a third of the item's words, less one.

    With fewer, the gaps between matching words would cost more than the score can
    spare: each takes an unmatched word of the item or two added ones. Hits are counted by a hash of document and
    item, so chance can only add to a count.
    """
    place = (mix(doc.astype(np.uint64) << np.uint64(32) | item.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
    return 3 * np.bincount(place, minlength=1 << 20)[place] >= size - 3


def alignable(items: Items, item: np.ndarray, hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether enough of each item's words occur from ``low`` to ``high`` for a sufficient score, if all of them matched."""
    size = items.offsets[item + 1] - items.offsets[item]
    ends = np.cumsum(size)
    kinds, kind = np.unique(hashes, return_inverse=True)
    span = len(hashes) + 1
    places = np.append(np.sort(kind * span + np.arange(len(hashes))), np.iinfo(np.int64).max)
    enough = np.zeros(len(item), bool)
    at = 0
    while at < len(item):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + 1_000_000)))
        many = size[at:stop]
        owner = np.repeat(np.arange(at, stop), many)
        word = items.hashes[items.offsets[item[owner]] + np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)]
        same = np.minimum(np.searchsorted(kinds, word), len(kinds) - 1)
        near = places[np.searchsorted(places, same * span + low[owner])] < same * span + high[owner]
        count = np.bincount(owner[near & (kinds[same] == word)] - at, minlength=stop - at)
        enough[at:stop] = count >= CONTAMINATED * many
        at = stop
    return enough


def align(items: Items, item: np.ndarray, hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item with the document words from ``low`` to ``high``, as a share."""
    score = np.zeros(len(item))
    size = items.offsets[item + 1] - items.offsets[item]
    order = np.argsort(size, kind="stable")
    at = 0
    while at < len(order):
        width = int((high - low)[order[at:at + 256]].max())
        part = order[at:at + max(1, min(256, 2_000_000 // max(1, width)))]
        at += len(part)
        place = low[part][:, None] + np.arange(int((high - low)[part].max()))
        text = hashes[np.minimum(place, len(hashes) - 1)]
        inside = place < high[part][:, None]
        slope = np.arange(text.shape[1]) * -GAP
        row = np.zeros(text.shape, np.int64)
        best = np.zeros(len(part), np.int64)
        for i in range(int(size[part].max())):
            word = items.hashes[np.minimum(items.offsets[item[part]] + i, len(items.hashes) - 1)]
            change = np.where((text == word[:, None]) & inside, MATCH, MISMATCH)
            change[:, 1:] += row[:, :-1]
            new = np.maximum(np.maximum(change, row + GAP), 0)
            new = np.maximum.accumulate(new + slope, axis=1) - slope
            row = np.where((i < size[part])[:, None], new, row)
            best = np.maximum(best, row.max(axis=1))
        score[part] = best / (MATCH * size[part])
    return score


def match_slice(items: Items, coarse: np.ndarray, column: pa.Array) -> pa.Array:
    """Items that each text contains, with the best score of each."""
    hashes, _, rows = words(*utf8(column), IN_WORD)
    grams, row, first = (np.concatenate(x) for x in zip(word_pairs(hashes, rows, 0), word_pairs(hashes, rows, 1), strict=True))
    hit, seed = items.find(grams, coarse)
    doc, item = row[hit], items.item[seed]
    size = items.offsets[item + 1] - items.offsets[item]
    kept = enough_seeds(doc, item, size)
    doc, item, size, hit, seed = doc[kept], item[kept], size[kept], hit[kept], seed[kept]
    begin = first[hit] - items.place[seed]
    order = np.lexsort((begin, item, doc))
    doc, item, size, begin = doc[order], item[order], size[order], begin[order]
    new = np.ones(len(doc), bool)  # seeds of one copy share a window; a window spans at most an item's length of starts
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (begin[1:] // np.maximum(size[1:], 1) != begin[:-1] // np.maximum(size[:-1], 1))
    last = np.flatnonzero(np.append(new[1:], True)) if len(doc) else np.zeros(0, int)
    edges = np.searchsorted(rows, np.arange(len(column) + 1))
    slack = size[new]  # a copy with more added words than the item is long cannot score enough
    low = np.maximum(begin[new] - slack, edges[doc[new]])
    high = np.minimum(begin[last] + size[last] + slack, edges[doc[new] + 1])
    doc, item = doc[new], item[new]
    able = alignable(items, item, hashes, low, high)
    doc, item, low, high = doc[able], item[able], low[able], high[able]
    score = align(items, item, hashes, low, high)
    good = score >= CONTAMINATED
    found: list[dict[int, float]] = [{} for _ in range(len(column))]
    for d, i, s in zip(doc[good].tolist(), item[good].tolist(), score[good].tolist(), strict=True):
        found[d][i] = max(s, found[d].get(i, 0.0))
    return pa.array([[{"item": i, "score": s} for i, s in sorted(x.items())] for x in found], HITS)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for every document that holds a benchmark item's text, score 0.5 to 1.

    Items of one word are never found. Null texts count as empty. Rows with a null item_id are ignored. Repeated rows
    of a document give repeated results.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARS))
    texts = docs.select("doc_id", "text")
    found = [_match_block(texts, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i)) for i in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _match_block(texts: DataFrame, items: DataFrame) -> DataFrame:
    listed = sorted((r.item_id, r.text) for r in items.collect())
    known = Items.read([t for _, t in listed])
    coarse = known.coarse()

    @text_udf("array<struct<item:int,score:double>>")
    def matched(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], HITS), *(match_slice(known, coarse, part) for part in slices(column))])

    hits = texts.select("doc_id", F.explode(matched("text")).alias("hit")).select("doc_id", "hit.item", "hit.score")
    names = texts.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(listed)], "item int, item_id long")
    return hits.join(names, "item").select("doc_id", "item_id", "score")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or edited."""
    return find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
