"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

A document's set of two-word shingles is reduced to 512 minimum hashes. Documents
that agree in all eight hashes of one of 64 bands are candidates. A candidate pair's
signatures are then compared batch by batch: matches so far give a posterior
distribution of the similarity, and the pair is dropped once the chance that it is
similar enough falls below a chosen miss probability. Pairs that survive all batches
are compared on their whole sets.

A pair at exactly the least similarity misses all bands with a chance of 8 in a
million, a more similar one far more rarely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.near_duplicates import components
from sales_baseline.llm.samples import stored
from sales_baseline.llm.text import in_slices, may_be_similar, mix, parities, shingle_sets, slices, text_udf

WORDS = 2
#: Least similarity in hundredths.
LEAST = 80
BANDS, BAND_HASHES = 64, 8
HASHES = BANDS * BAND_HASHES
#: Hashes compared at a time, and the posterior chance below which a pair is dropped.
BATCH, MISS = 64, 1e-6
SIGNATURE = pa.struct([("n", pa.int64()), ("code", pa.int64()), ("marks", pa.binary()), ("bands", pa.list_(pa.int64())),
                       ("bits", pa.list_(pa.int64()))])

_RANDOM = np.random.default_rng(20250301).integers(0, 2**32, (2, HASHES), dtype=np.uint64).astype(np.uint32)
_FLIP, _FACTOR = _RANDOM[0], _RANDOM[1] | np.uint32(1)


def set_codes(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit code for each set, whatever the order of its members."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(11)))))
    return (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)


def minimums(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each set that is not empty."""
    starts, low = offsets[:-1][np.diff(offsets) > 0], (grams >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(starts), HASHES), np.uint32)
    for i in range(HASHES if len(starts) else 0):
        found[:, i] = np.minimum.reduceat((low ^ _FLIP[i]) * _FACTOR[i], starts)
    return found


def signatures(column: pa.Array) -> pa.Array:
    """Set size and code, one byte of each minimum hash, a key for each band, and the set's parity bits.

    An empty set has no minimum hashes and no keys.
    """
    grams, offsets = shingle_sets(column, WORDS)
    least, size = minimums(grams, offsets), np.diff(offsets)
    keys = np.zeros((len(least), BANDS), np.uint64)
    for i in range(BAND_HASHES):
        keys = mix(keys * np.uint64(31) + least[:, i::BAND_HASHES])
    keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
    marks = least.astype(np.uint8)  # the low byte: the high ones of minimums are mostly zero
    ends = np.concatenate(([0], np.cumsum(size > 0)))
    return pa.StructArray.from_arrays([
        pa.array(size), pa.array(set_codes(grams, offsets)),
        pa.array([marks[a].tobytes() if b > a else None for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
        pa.ListArray.from_arrays(pa.array((ends * BANDS).astype(np.int32)), pa.array(keys.ravel().view(np.int64))),
        parities(grams, offsets)], fields=list(SIGNATURE))


def least_matches(hashes: int, miss: float = MISS, steps: int = 4000) -> int:
    """How many of the hashes compared so far must match for a pair to stay.

    Before any comparison every similarity is as likely as any other. Bytes of
    different minimum hashes match by chance once in 256 times.
    """
    similar = (np.arange(steps) + 0.5) / steps
    match = similar + (1 - similar) / 256
    for found in range(hashes + 1):
        chance = found * np.log(match) + (hashes - found) * np.log1p(-match)
        chance = np.exp(chance - chance.max())
        if chance[similar >= LEAST / 100].sum() >= miss * chance.sum():
            return found
    return hashes


def survivors(one: np.ndarray, two: np.ndarray, needed: list[int]) -> np.ndarray:
    """Which pairs of signatures (rows of bytes) stay in through all batches."""
    left, matches = np.arange(len(one)), np.zeros(len(one), np.int64)
    for batch, least in enumerate(needed):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches[left] += (one[left, part] == two[left, part]).sum(axis=1)
        left = left[matches[left] >= least]
    stays = np.zeros(len(one), bool)
    stays[left] = True
    return stays


def may_link(one: Column, two: Column) -> Column:
    """Whether two signatures leave a sufficient similarity possible."""
    needed = [least_matches(n) for n in range(BATCH, HASHES + 1, BATCH)]

    @text_udf("boolean")
    def compared(first: pa.Array, second: pa.Array) -> pa.Array:
        rows = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), HASHES) for x in (first, second))
        return pa.array(survivors(*rows, needed))

    return compared(one, two)


def shingle_set(text: Column, code: Column) -> Column:
    """The shingles of a text if they have this set code, else null."""
    @text_udf("array<long>")
    def read(texts: pa.Array, codes: pa.Array) -> pa.Array:
        found, at = [pa.array([], pa.list_(pa.int64()))], 0
        for part in slices(texts):
            grams, offsets = shingle_sets(part, WORDS)
            other = set_codes(grams, offsets) != codes.slice(at, len(part)).to_numpy()
            found.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(grams.view(np.int64)), mask=pa.array(other)))
            at += len(part)
        return pa.concat_arrays(found)

    return read(text, code)


def linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those (a, b) pairs of set codes that are similar enough on their whole sets."""
    sides = [nodes.select(F.col("code").alias(x), F.col("n").alias(f"n_{x}"), F.col("marks").alias(f"marks_{x}"),
                          F.col("bits").alias(f"bits_{x}")) for x in "ab"]
    near = pairs.join(sides[0], "a").join(sides[1], "b").where(may_be_similar(("bits_a", "bits_b"), ("n_a", "n_b"), LEAST))
    likely = stored(near.where(may_link(F.col("marks_a"), F.col("marks_b"))).select("a", "b"))
    asked = likely.select(F.explode(F.array("a", "b")).alias("code")).distinct().join(nodes.select("code", "id"), "code")
    read = texts.join(asked.withColumnRenamed("id", "doc_id"), "doc_id").select("code", shingle_set(F.col("text"), F.col("code")).alias("shingles"))
    sets = stored(read.where("shingles is not null").dropDuplicates(["code"]))
    one, two = (sets.select(F.col("code").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared, total = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return likely.join(one, "a").join(two, "b").where(100 * shared >= LEAST * (total - shared)).select("a", "b")


def find_links(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the components of nodes (code, id, n, marks, bands, bits) with different sets.

    Each member of a band's bucket is first compared with the bucket's smallest
    code, which joins up a large group of copies without listing its pairs. Only
    members that are still in different components are then compared with each other,
    unless their parity bits show that they differ too much.
    """
    keys = nodes.select("code", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("code").alias("first"), F.max("code").alias("last")).where("first != last")
    met = stored(keys.join(shared.select("key", "first"), "key"))
    links = stored(linked(met.where("first != code").select(F.col("first").alias("a"), F.col("code").alias("b")).distinct(), nodes, texts))
    found = components(links).withColumnRenamed("id", "code")
    placed = met.select("key", "code").join(found, "code", "left").select("key", "code", F.coalesce("component", "code").alias("component"))
    main = placed.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = stored(placed.join(main.select("key", "main"), "key").join(nodes.select("code", "n", "bits"), "code"))
    outside = apart.where("component != main").select(
        "key", F.col("code").alias("b"), F.col("component").alias("other"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
    close = may_be_similar(("bits", "bits_b"), ("n", "n_b"), LEAST)
    rest = apart.join(outside, "key").where((F.col("component") != F.col("other")) & close).select(
        F.least("code", "b").alias("a"), F.greatest("code", "b").alias("b")).distinct()
    return links.union(linked(rest, nodes, texts))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each document its set size ``n_shingles``, its ``component_id``, and whether it is ``kept``.

    ``component_id`` is the smallest doc_id that links lead to, and the document
    with that id is the one to keep. Needs doc_id and text; other columns are
    ignored, and so are rows without a doc_id. A text without words (null, empty,
    blank) has no shingles and is its own component. Rows that share a doc_id are
    documents of their own. An empty table gives an empty result.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")

    @text_udf("struct<n:long,code:long,marks:binary,bands:array<long>,bits:array<long>>")
    def signature(column: pa.Array) -> pa.Array:
        return in_slices(column, signatures, SIGNATURE)

    rows = stored(texts.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"))
    nodes = stored(rows.where("n > 0").groupBy("code").agg(
        F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n", "marks", "bands", "bits")]))
    found = components(find_links(nodes, texts)).withColumnRenamed("id", "code")
    placed = nodes.select("code", "id").join(found, "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = placed.join(smallest, "component").select("code", "component_id", F.lit(True).alias("has_words"))
    all_rows = rows.select("doc_id", "code", F.col("n").alias("n_shingles"), (F.col("n") > 0).alias("has_words"))
    labelled = all_rows.join(named, ["code", "has_words"], "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return labelled.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document by two-word shingles, and the document to keep of each."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
