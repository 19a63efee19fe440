"""Merkle manifest of a dataset: one digest that proves every row, and a short proof for each.

Rows of a group are leaves of the group's tree in the order of their ids. A leaf's
place comes from bitmaps instead of a sort: the ids of a group are bits in 64-bit
words, only words that hold an id are kept, and directories of bit counts say how
many ids lie before each word. Tasks then reduce slot arrays of 256 neighbouring
nodes by eight levels at a time, so a group of any size is spread over all tasks.
The groups' roots, in the order of their names, form the tree of the whole dataset.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_baseline.llm.samples import stored
from sales_baseline.llm.text import text_udf

#: Levels that one task reduces at once, and the nodes below them.
LEVELS = 8
SPAN = 1 << LEVELS
#: Ids that a word holds, and words or directory entries that one entry above them covers, as powers of two.
WORD_BITS, DIRECTORY_BITS = 6, 10
PROOFS = pa.list_(pa.list_(pa.string()))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value: Column) -> Column:
    """A value in a leaf: its length in UTF-8 bytes, a colon and the value; ``-`` if null."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's fields in order, as lowercase hex."""
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def levels_of(slots: list[int], digests: list[str], total: int) -> list[list[str]]:
    """The nodes of a slot array and of the levels above it, up to the group's root if the array holds the whole group.

    Of several digests for a slot the smallest stands in the tree.
    """
    row = [""] * (max(slots) + 1)
    for slot, one in zip(slots, digests, strict=True):
        row[slot] = min(row[slot] or one, one)
    rows = [row]
    for _ in range(LEVELS if total > SPAN else (total - 1).bit_length()):
        row = [digest("".join(row[i:i + 2])) for i in range(0, len(row), 2)]
        rows.append(row)
    return rows


def siblings(rows: list[list[str]], slot: int) -> list[str]:
    """What a node is hashed with on each level: ``<`` and the digest to its left, ``>`` and that to its right, or nothing."""
    path = []
    for level, row in enumerate(rows[:-1]):
        place = slot >> level
        other = place ^ 1
        path.append(("<" if other < place else ">") + row[other] if other < len(row) else "")
    return path


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def up(node: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of the digests in a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)


def places(leaves: DataFrame) -> DataFrame:
    """(group, word, bits, before) for each word of ids: which ids it holds and how many of the group lie before it."""
    words = stored(leaves.groupBy("group", F.shiftright("id", WORD_BITS).alias("entry")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits")))
    low, high = words.agg(F.min("entry"), F.max("entry")).first()
    directories = [words.select("group", "entry", F.bit_count("bits").cast("long").alias("ids"))]
    while low is not None and high - low >> DIRECTORY_BITS:
        low, high = low >> DIRECTORY_BITS, high >> DIRECTORY_BITS
        directories.append(directories[-1].groupBy("group", F.shiftright("entry", DIRECTORY_BITS).alias("entry")).agg(
            F.sum("ids").alias("ids")))

    def passed(*keys: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("ids").over(earlier), F.lit(0))

    before = directories.pop().select("group", "entry", passed("group").alias("before"))
    while directories:
        inside = directories.pop().withColumn("above", F.shiftright("entry", DIRECTORY_BITS))
        before = inside.withColumn("passed", passed("group", "above")).join(
            before.select("group", F.col("entry").alias("above"), "before"), ["group", "above"]).select(
            "group", "entry", (F.col("before") + F.col("passed")).alias("before"))
    return words.join(before, ["group", "entry"]).select("group", F.col("entry").alias("word"), "bits", "before")


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Slot arrays of (group, total, place, row) nodes: up to 256 neighbours in ``rows``, with their slots."""
    return nodes.groupBy("group", "total", F.shiftright("place", LEVELS).alias("block")).agg(
        F.collect_set(F.struct((F.col("place") % SPAN).cast("int").alias("slot"), "row")).alias("rows"))


def block_tops(blocks: DataFrame) -> DataFrame:
    """The nodes that blocks reduce to, as nodes of the next level up."""
    @text_udf("string")
    def top(slots: pa.Array, digests: pa.Array, totals: pa.Array) -> pa.Array:
        return pa.array([levels_of(*x)[-1][0] for x in zip(*(c.to_pylist() for c in (slots, digests, totals)), strict=True)], pa.string())

    return blocks.select(
        "group", F.shiftright(F.col("total") + (SPAN - 1), LEVELS).alias("total"), F.col("block").alias("place"),
        F.struct(top(F.col("rows.slot"), F.col("rows.row.leaf"), F.col("total")).alias("leaf")).alias("row"))


def proven(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Each row of the blocks with its group, place and proof, the proof of its block in ``above`` at the end."""
    @text_udf("array<array<string>>")
    def paths(slots: pa.Array, digests: pa.Array, totals: pa.Array) -> pa.Array:
        found = []
        for mine, leaves, total in zip(*(c.to_pylist() for c in (slots, digests, totals)), strict=True):
            rows = levels_of(mine, leaves, total)
            found.append([siblings(rows, slot) for slot in mine])
        return pa.array(found, PROOFS)

    given = blocks.withColumn("paths", paths(F.col("rows.slot"), F.col("rows.row.leaf"), F.col("total")))
    each = given.join(above.select("group", F.col("place").alias("block"), F.col("proof").alias("further")), ["group", "block"]).select(
        "group", "block", "further", F.explode(F.arrays_zip("rows", "paths")).alias("x"))
    return each.select("group", (F.col("block") * SPAN + F.col("x.rows.slot")).alias("place"), F.col("x.rows.row").alias("row"),
                       F.concat("x.paths", "further").alias("proof"))


def reduced(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The slot arrays of each round, lowest first, and every group's root as a node."""
    rounds = []
    while True:
        rounds.append(stored(in_blocks(nodes)))
        nodes = stored(block_tops(rounds[-1]))
        if largest <= SPAN:
            return rounds, nodes
        largest = -(-largest // SPAN)


def merkle_proofs(rows: DataFrame, group: str, key: str) -> DataFrame:
    """``rows``, which have a ``leaf`` digest, with ``subroot``, ``root`` and ``proof``.

    Leaves of a ``group`` value ascend by the integer ``key``; groups ascend by
    the bytes of their name, null first. Pairs of neighbours are hashed together
    until one node is left, and a node without a neighbour is hashed alone.
    ``folded(leaf, proof)`` gives the root if and only if the leaf is unchanged.

    A null key comes before all others. Rows that are equal in every column are one
    row. Of different rows with the same group and key, the one with the smallest
    leaf stands in the tree, and the proofs of the others lead to another root.
    An empty table gives an empty result.
    """
    # Texts that sort like the group names, with null first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    lowest = F.lit(-(2**63)).cast("long")
    leaves = stored(rows.select(name.alias("group"), F.coalesce(F.col(key).cast("long"), lowest).alias("id"), F.struct(*rows.columns).alias("row")))
    words = stored(places(leaves))
    totals = words.groupBy("group").agg(F.sum(F.bit_count("bits")).alias("total"))
    order = F.row_number().over(Window.orderBy("group")) - 1
    groups = stored(totals.select("group", "total", order.alias("number")))
    count, largest = groups.agg(F.count("*"), F.max("total")).first()
    earlier = F.expr("bit_count(shiftleft(bits, cast(63 - (id & 63) as int)))") - 1
    placed = leaves.withColumn("word", F.shiftright("id", WORD_BITS)).join(words, ["group", "word"]).select(
        "group", (F.col("before") + earlier).alias("place"), "row")
    rounds, tops = reduced(placed.join(groups.select("group", "total"), "group"), largest or 0)

    whole = tops.join(groups.select("group", "number"), "group").select(
        F.lit("").alias("group"), F.lit(count).cast("long").alias("total"), F.col("number").cast("long").alias("place"),
        F.struct(F.col("row.leaf").alias("leaf"), F.col("group").alias("name")).alias("row"))
    upper, top = reduced(whole, count)
    root = top.select("row.leaf").first()
    above = top.select("group", "place", F.array().cast("array<string>").alias("proof"))
    for blocks in reversed(upper):
        above = proven(blocks, above)
    subroots = stored(above.select(F.col("row.name").alias("group"), F.lit(0).cast("long").alias("place"),
                                   F.col("row.leaf").alias("subroot"), "proof"))
    above = subroots.select("group", "place", "proof")
    for blocks in reversed(rounds):
        above = proven(blocks, above)
    return above.join(subroots.select("group", "subroot"), "group").select(
        "row.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document, tried on documents of which every seventh has a changed length.

    ``folded_root`` is what a document's leaf, after the change, leads to, and
    ``verified`` whether that is the root of the dataset.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")

    def leaf(length: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                       F.when(changed, leaf(F.try_add("n_chars", F.lit(1)))).alias("changed_leaf"))
    tried = merkle_proofs(rows, "lang", "doc_id").withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
    return tried.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
