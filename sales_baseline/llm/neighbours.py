"""Approximate nearest neighbours with one small-world graph per shard.

Vectors are dealt over shards of bounded size. Each shard gets a hierarchical
navigable small-world graph, kept as flat neighbour arrays in one row of an
index table. A query walks every shard's graph, and the shards' results are
merged by exact distance. Equal vectors are one node, so a vector repeated
any number of times neither fills a shard nor cuts its graph apart.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_baseline.plans.storage import checkpoint_dir

SHARD_VECTORS = 8192
QUERY_BLOCK = 5000
LINKS = 16
BUILD_WIDTH = 80
SEARCH_WIDTH = 128
INDEX = "dims int, shard int, ids array<array<bigint>>, vectors array<float>, levels array<int>, links array<int>"


def usable(vector: Column) -> Column:
    """Not null, finite in every component, and not all zero."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)


class Graph:
    """Navigable small-world graph: node ``i`` has a row of neighbours on each layer up to its level."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, links: np.ndarray | None = None):
        self.vectors, self.levels = vectors, levels
        self.first = np.concatenate(([0], np.cumsum(levels + 2)))  # the lowest layer has room for twice the links
        self.links = np.full((int(self.first[-1]), LINKS), -1, np.int32) if links is None else links.reshape(-1, LINKS)
        self.entry = int(np.argmax(levels)) if links is not None else 0

    def rows(self, node: int, layer: int) -> slice:
        at = int(self.first[node])
        return slice(at, at + 2) if layer == 0 else slice(at + 1 + layer, at + 2 + layer)

    def around(self, node: int, layer: int) -> np.ndarray:
        near = self.links[self.rows(node, layer)].ravel()
        return near[near >= 0]

    def distances(self, nodes: np.ndarray, point: np.ndarray) -> np.ndarray:
        apart = self.vectors[nodes] - point
        return np.einsum("ij,ij->i", apart, apart)

    def search(self, point: np.ndarray, start: list[tuple[float, int]], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes met on a best-first walk, nearest first."""
        seen = {n for _, n in start}
        ahead, best = list(start), [(-d, n) for d, n in start]
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            d, node = heapq.heappop(ahead)
            if d > -best[0][0] and len(best) >= width:
                break
            new = [n for n in self.around(node, layer).tolist() if n not in seen]
            if not new:
                continue
            seen.update(new)
            for far, n in zip(self.distances(np.array(new), point).tolist(), new, strict=True):
                if len(best) < width or far < -best[0][0]:
                    heapq.heappush(ahead, (far, n))
                    heapq.heappush(best, (-far, n))
                    if len(best) > width:
                        heapq.heappop(best)
        return sorted((-d, n) for d, n in best)

    def descend(self, point: np.ndarray, down_to: int) -> list[tuple[float, int]]:
        near = [(float(self.distances(np.array([self.entry]), point)[0]), self.entry)]
        for layer in range(int(self.levels[self.entry]), down_to, -1):
            near = self.search(point, near, 1, layer)
        return near

    def choose(self, near: list[tuple[float, int]], room: int) -> list[int]:
        """Spread-out neighbours: one is kept if it is nearer to the node than to those kept before; then the nearest."""
        nodes = np.array([n for _, n in near])
        between = self.vectors[nodes] @ self.vectors[nodes].T
        own = np.diag(between)
        between = own[:, None] + own[None] - 2 * between
        kept: list[int] = []
        for i, (d, _) in enumerate(near):
            if len(kept) < room and (not kept or between[i, kept].min() > d):
                kept.append(i)
        kept += [i for i in range(len(near)) if i not in set(kept)][:room - len(kept)]
        return nodes[kept].tolist()

    def link(self, node: int, layer: int, to: list[int]) -> None:
        rows = self.links[self.rows(node, layer)]
        flat = np.full(rows.size, -1, np.int32)
        flat[:len(to)] = to
        self.links[self.rows(node, layer)] = flat.reshape(rows.shape)

    def insert(self, node: int) -> None:
        point, level = self.vectors[node], int(self.levels[node])
        near = self.descend(point, level)
        for layer in range(min(level, int(self.levels[self.entry])), -1, -1):
            near = self.search(point, near, BUILD_WIDTH, layer)
            self.link(node, layer, chosen := self.choose(near, LINKS))
            room = LINKS * (2 if layer == 0 else 1)
            for other in chosen:
                theirs = self.around(other, layer)
                if len(theirs) < room:
                    self.link(other, layer, [*theirs.tolist(), node])
                else:
                    theirs = np.append(theirs, node)
                    far = self.distances(theirs, self.vectors[other])
                    order = np.argsort(far, kind="stable")
                    self.link(other, layer, self.choose(list(zip(far[order].tolist(), theirs[order].tolist(), strict=True)), room))
        if level > self.levels[self.entry]:
            self.entry = node

    def nearest(self, point: np.ndarray, width: int) -> list[int]:
        return [n for _, n in self.search(point, self.descend(point, 0), width, 0)]


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Index row of one shard. Levels come from the vectors' order, so a rebuilt shard is the same."""
    rows = rows.sort_values("first_id")
    vectors = np.stack(rows.embedding.to_numpy()).astype(np.float32)
    draws = np.random.default_rng(len(rows)).random(len(rows))
    levels = np.floor(-np.log(np.maximum(draws, 1e-12)) / math.log(LINKS)).astype(np.int32)
    graph = Graph(vectors, levels)
    for node in range(1, len(rows)):
        graph.insert(node)
    return pd.DataFrame([{"dims": rows.dims.iloc[0], "shard": rows.shard.iloc[0], "ids": rows.ids.tolist(),
                          "vectors": vectors.ravel(), "levels": levels, "links": graph.links.ravel()}])


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row for each shard of (vec_id, embedding) rows, fit for searches of up to ``k`` neighbours.

    Vectors that are null, zero or not finite are left out; vectors of another
    length have shards of their own. Of equal vectors the ``k`` + 1 smallest ids
    are kept: ties go to smaller ids, so no other can be among ``k`` results.
    """
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = good.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("embedding").agg(
        F.array_sort(F.collect_list("vec_id")).alias("ids"))
    shards = max(1, math.ceil(good.count() / SHARD_VECTORS))
    dealt = nodes.select(
        "embedding", "ids", F.element_at("ids", 1).alias("first_id"), F.size("embedding").alias("dims"),
        F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))
    return dealt.groupBy("dims", "shard").applyInPandas(build_shard, INDEX)


def search_index(index: DataFrame, queries: DataFrame, k: int, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id and Euclidean distance ``score``.

    A query never finds its own id. Ties go to the smaller id. Queries meet the
    shards in blocks, so a task holds one shard and one block at a time.
    """
    good = queries.where(usable(F.col("embedding"))).select("vec_id", "embedding", F.size("embedding").alias("dims"))
    blocks = max(1, math.ceil(good.count() / QUERY_BLOCK))
    asked = good.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    everywhere = asked.join(index.select(F.col("dims").alias("dims"), F.col("shard").alias("shard")), "dims")
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        for row in shard.itertuples():
            vectors = np.asarray(row.vectors, np.float32).reshape(len(row.ids), row.dims)
            graph = Graph(vectors, np.asarray(row.levels), np.asarray(row.links, np.int32))
            for query, point in zip(points.vec_id, points.embedding, strict=True):
                near = np.array(graph.nearest(np.asarray(point, np.float32), max(width, k + 1)))
                exact = np.sqrt(((vectors[near].astype(np.float64) - np.asarray(point, np.float64)) ** 2).sum(axis=1))
                ranked = sorted((d, int(i)) for d, n in zip(exact.tolist(), near, strict=True) for i in row.ids[n] if i != query)
                found += [(query, i, d) for d, i in ranked[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "shard", "block"]
    met = offered.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    checkpoint_dir(spark)
    index = build_index(vectors, 10).checkpoint()
    return search_index(index, vectors.where(F.col("vec_id") % 100 == 0), 10)
