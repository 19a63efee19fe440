"""Exact Jaccard similarity join of documents on five-word shingles.

Two documents link when their shingle sets share at least 75 % of their union.
Sets that could link are found by pigeonhole: shingles are hashed into segments,
more than linked sets can differ in, so that two linked sets must agree in one of
them. How finely is decided by what a segment costs, which is the number of sets
that meet in it:

* a shingle of one set alone is a difference from every other set, and is not indexed;
* a rare shingle, held by up to 16 sets, is a segment of its own;
* common shingles share segments, some of which may differ by one shingle and are
  indexed with every one-deletion variant.

A set spends its budget of differences on the rarest segments first, so a line that
many documents share is indexed only for sets that hold little else. Each candidate
pair is verified on the whole sets.

Three steps keep the work near the number of links that matter:

* Documents with equal sets are one class.
* A class in which over a quarter of the shingles occur nowhere else cannot
  link, whatever the other sets hold. Counting 5/16 of all shingles shows this
  for most documents. Likewise, the shingles that two sets cannot share bound the
  size of a partner, which rules out most outliers of a large group of near copies.
* Within a bucket of equal segments, classes are first compared with two pivots.
  Only members that are still in different components are then compared with
  each other, first by a few bits that bound how far two sets differ. This finds
  the components without listing all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.samples import likely_in, stored
from sales_baseline.llm.text import in_slices, may_be_similar, mix, parities, shingle_sets, text_udf

#: Similarity of 75 % as a ratio, and the share of all shingles that are counted, in sixteenths.
LEAST = (3, 4)
COUNTED = 5
#: Sets that may hold a rare shingle.
RARE = 16
#: Bytes of text whose shingles are taken at a time: the arrays this needs are many times as large.
SLICE_BYTES = 1 << 17
SUMMARY = pa.struct([("n", pa.int64()), ("code", pa.int64())])
LONGS = pa.list_(pa.int64())
SET = pa.struct([("shingles", LONGS), ("bits", LONGS)])


def codes_of(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit code of each row's shingle set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)))))
    return (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)


def summarise(column: pa.Array) -> pa.Array:
    """Size and code of each text's shingle set."""
    grams, offsets = shingle_sets(column)
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets)), pa.array(codes_of(grams, offsets))], ["n", "code"])


def lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def counted(column: pa.Array) -> pa.Array:
    """Code of each text's set, then those of its shingles that are counted."""
    grams, offsets = shingle_sets(column)
    use = grams >> np.uint64(60) < COUNTED
    ends = np.concatenate(([0], np.cumsum(use)))[offsets]
    return lists(ends + np.arange(len(offsets)), np.insert(grams[use].view(np.int64), ends[:-1], codes_of(grams, offsets)))


def most_different(n: int) -> int:
    """In how many shingles a set of size ``n`` can differ from a linked set."""
    return (n + n * LEAST[1] // LEAST[0]) // 7


def segment_keys(shingles: np.ndarray, holders: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of one set of size ``n``: those of rare shingles, and those of common ones.

    Linked sets have a key in common, one of a rare shingle if they share any.
    ``shingles`` are those that other sets hold too, ``holders`` how many sets do.

    All sets order segments alike: by number of holders, in powers of two, then by
    hash. A set takes segments until they account for one difference more than a
    linked set can have. Segments with deletion variants account for two, others for
    one. How many segments common shingles fall into depends on a size band, which
    spans sizes from 2**b up to 8/3 of that, so any two linked sets share a band. A
    set that cannot fill enough segments also lists single common shingles.
    """
    need = most_different(n) + 1 - (n - len(shingles))
    if need <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, level = mix(shingles + np.uint64(3)), np.ceil(np.log2(holders)).astype(np.int64)
    order = np.lexsort((codes, level))
    codes, level = codes[order], level[order]
    alone = int(np.searchsorted(level, RARE.bit_length()))
    rare, need_common = codes[:min(alone, need)], need - alone
    common, level = codes[alone:], level[alone:]
    keys, band = [np.zeros(0, np.uint64)], n.bit_length() - 1
    for b in [band, band - 1][:2 if 3 * n < 4 << band and band else 1] if need_common > 0 and len(common) else []:
        equal, total = 2 * (1 << b) // 5 + 1, 2 * (1 << b) // 5 + 3 * (1 << b) // 10 + 2
        segment = (mix(common + np.uint64(b)) % np.uint64(total)).astype(np.int64) + level * total
        order = np.argsort(segment, kind="stable")
        segment, code = segment[order], common[order]
        first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        count, number = np.diff(np.append(first, len(code))), segment[first]
        content = np.add.reduceat(code, first)
        varied = (number % total >= equal) & (count > 1)
        worth = np.cumsum(np.where(varied, 2, 1))
        taken = min(int(np.searchsorted(worth, need_common)) + 1, len(first))
        place = mix(number.astype(np.uint64) * np.uint64(64) + np.uint64(b))
        keys.append(mix(content + place)[:taken])
        some = np.repeat(varied & (np.arange(len(first)) < taken), count)
        keys.append(mix(np.repeat(content + place, count)[some] - code[some]))
        if worth[-1] < need_common:
            keys.append(common[:need_common])
    return rare.view(np.int64), np.unique(np.concatenate(keys)).view(np.int64)


def whole_sets(column: pa.Array) -> pa.Array:
    """The shingles of each text and their set's parity bits."""
    grams, offsets = shingle_sets(column)
    return pa.StructArray.from_arrays([lists(offsets, grams), parities(grams, offsets)], fields=list(SET))


def _keys(shingles: Column, holders: Column, n: Column) -> Column:
    """Keys of rare and of common shingles."""

    @text_udf("struct<rare:array<long>,common:array<long>>")
    def keys(sets: pa.Array, counts: pa.Array, sizes: pa.Array) -> pa.Array:
        flat, held, ends = sets.values.to_numpy().view(np.uint64), counts.values.to_numpy(), sets.offsets.to_numpy()
        starts = counts.offsets.to_numpy()
        found = [segment_keys(flat[a:b], held[c:c + b - a], size) for a, b, c, size in zip(
            ends[:-1], ends[1:], starts[:-1], sizes.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], LONGS) for i in (0, 1)], ["rare", "common"])

    return keys(shingles, holders, n)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in (a, b) links: the smallest id that links lead to.

    Each round takes the smallest label around an id, then that label's own
    label, so long chains shorten by half.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")))
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), F.col("label").alias("near")), "b").groupBy("a").agg(
            F.min("near").alias("near"))
        lower = labels.join(near, "a").select("a", F.least("label", "near").alias("next"), "label")
        jump = lower.select(F.col("a").alias("next"), F.col("next").alias("further"))
        after = stored(lower.join(jump, "next", "left").select(
            "a", F.least("next", F.coalesce("further", "next")).alias("next"), "label"))
        moved = after.where("next != label").limit(1).count()
        labels = after.select("a", F.col("next").alias("label"))
        if not moved:
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those (a, b) pairs whose whole shingle sets link. Only sets that are in a pair are moved."""
    some = stored(pairs)
    one, two = (likely_in(sets, some.select(F.col(x).alias("id")), "id").select(
        F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return some.join(one, "a").join(two, "b").where(100 * shared >= 75 * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def index_rows(sets: DataFrame) -> DataFrame:
    """(key, id, n, reach) of (id, n, shingles) rows with distinct sets.

    ``reach`` is the size of the largest set that can link with this one by that key.
    Sets that meet in a common key but in no rare one share no rare shingle, so all
    rare shingles are differences between them.
    """
    rows = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    holders = rows.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    known = rows.join(holders, "shingle").groupBy("id", "n").agg(
        F.collect_list(F.struct("shingle", "holders")).alias("s"), F.count_if(F.col("holders") > RARE).alias("common"))
    keys = known.select("id", "n", F.size("s").alias("shared"), "common", _keys(F.col("s.shingle"), F.col("s.holders"), F.col("n")).alias("k"))

    def reaching(kind: str, held: str) -> Column:
        reach = F.floor((7 * F.col(held) - 3 * F.col("n")) / 3).alias("reach")
        return F.transform(f"k.{kind}", lambda key: F.struct(key.alias("key"), reach))

    each = keys.select("id", "n", F.explode(F.concat(reaching("rare", "shared"), reaching("common", "common"))).alias("k"))
    return each.select("k.key", "id", "n", "k.reach").where("4 * reach >= 3 * n")


def find_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect the components of (id, n, shingles, bits) rows with distinct sets."""
    keys = stored(index_rows(sets))
    buckets = keys.groupBy("key").agg(
        F.min("n").alias("least"), F.max("reach").alias("most"), F.count("*").alias("size"),
        F.min(F.struct("n", "reach", "id")).alias("small"), F.max(F.struct(F.col("reach") - F.col("n"), "n", "reach", "id")).alias("typical"))
    met = stored(keys.join(buckets.where("size > 1"), "key").where("reach >= least and n <= most").select(
        "key", "id", "n", "reach", F.array("small", F.struct("typical.n", "typical.reach", "typical.id")).alias("pivots")))
    pivots = met.select("id", "n", "reach", F.explode("pivots").alias("p")).where("id != p.id and n <= p.reach and p.n <= reach").select(
        F.least("p.id", "id").alias("a"), F.greatest("p.id", "id").alias("b")).distinct()
    links = stored(verified(pivots, sets))
    placed = met.drop("pivots").join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = placed.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = stored(placed.join(main.select("key", "main"), "key").join(sets.select("id", "bits"), "id"))
    outside = apart.where("component != main").select(
        "key", F.col("id").alias("b"), F.col("component").alias("other"), F.col("n").alias("n_b"), F.col("reach").alias("reach_b"),
        F.col("bits").alias("bits_b"))
    close = may_be_similar(("bits", "bits_b"), ("n", "n_b"), 75)
    rest = apart.join(outside, "key").where(F.expr("component != other and n <= reach_b and n_b <= reach") & close).select(
        F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
    return links.union(verified(rest, sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each document its set size ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Needs doc_id and text; other columns are ignored, and so are rows without a
    doc_id. A text without words (null, empty, blank) has no shingles and is its
    own component. Rows that share a doc_id are documents of their own. An empty
    table gives an empty result. Shingles and sets are compared by 64-bit hashes.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("version"))

    @text_udf("struct<n:long,code:long>")
    def summary(column: pa.Array) -> pa.Array:
        return in_slices(column, summarise, SUMMARY, SLICE_BYTES)

    @text_udf("array<long>")
    def coded(column: pa.Array) -> pa.Array:
        return in_slices(column, counted, LONGS, SLICE_BYTES)

    @text_udf("struct<shingles:array<long>,bits:array<long>>")
    def whole(column: pa.Array) -> pa.Array:
        return in_slices(column, whole_sets, SET, SLICE_BYTES)

    read = stored(texts.select("doc_id", "version", summary("text").alias("s")).select("doc_id", "version", "s.*"))
    classes = stored(read.where("n > 0").groupBy("code").agg(
        F.min(F.struct("doc_id", "version")).alias("first"), F.first("n").alias("n")).select(
        "code", F.col("first.doc_id").alias("id"), "first.version", "n"))
    rows = texts.select(coded("text").alias("c")).select(F.element_at("c", 1).alias("code"), F.explode(F.slice("c", 2, 1 << 30)).alias("shingle"))
    alone = rows.groupBy("shingle").agg(
        F.min("code").alias("code"), F.max("code").alias("other")).where("code = other").groupBy("code").count()
    able = stored(classes.join(alone, "code", "left").where(4 * F.coalesce("count", F.lit(0)) <= F.col("n")).select(
        F.col("id").alias("doc_id"), "version", "code", "n"))
    one_each = likely_in(texts, able, "doc_id").join(able, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
    sets = stored(one_each.select(F.col("code").alias("id"), "n", whole("text").alias("s")).select("id", "n", "s.*"))
    found = components(find_links(sets)).withColumnRenamed("id", "code")
    placed = classes.join(found, "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = placed.join(smallest, "component").select("code", "component_id")
    return read.join(named, "code", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
