"""Dataset manifests against trees built one node at a time. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
from pyspark.sql import functions as F

from sales_baseline.llm.manifest import document_manifest, folded, merkle_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, n_chars):
    doc_id, text, lang, source, _ = row
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def path(levels, place):
    steps = []
    for level in levels[:-1]:
        other = place ^ 1
        steps.append((other < place, level[other]) if other < len(level) else None)
        place >>= 1
    return steps


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf_of(r, r[4]) for r in sorted(groups[name])]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    found = []
    for number, name in enumerate(names):
        for place, row in enumerate(sorted(groups[name])):
            steps = path(trees[name], place) + path(top, number)
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
            node = leaf_of(row, row[4] + changed if row[4] is not None else None)
            for step in steps:
                node = digest(node) if step is None else digest(step[1], node) if step[0] else digest(node, step[1])
            found.append((row[0], trees[name][0][place], trees[name][-1][0], top[-1][0], digest(*[s[1] for s in steps if s]),
                          node, node == top[-1][0]))
    return sorted(found)


def manifest(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).withColumns({"leaf": F.lit("x"), "group": F.lit(1)}).write.parquet(f"{folder}/documents.parquet")
    return sorted(tuple(r) for r in document_manifest(spark, str(folder)).collect())


def test_manifest_equals_trees_built_node_by_node(spark, tmp_path):
    rng = np.random.default_rng(5)
    near, far = rng.permutation(1500)[:700], rng.integers(-2**63, 2**63 - 1, 40)
    rows = [(int(i), f"text é {i}" * int(i % 3), ["en", "de", None, "Å"][min(i % 9, 3)], None if i % 5 == 0 else "web",
             None if i % 11 == 0 else int(i)) for i in near]
    rows += [(int(i), None, "far", "", 0) for i in set(far.tolist())] + [(7, "", "", "a", 2**40)]
    got = manifest(spark, rows, tmp_path)
    assert got == expected(rows)
    assert {row[-1] for row in got} == {True, False}


def test_manifest_of_one_row_and_of_none(spark, tmp_path):
    rows = [(3, "only", "en", "web", 4)]
    assert manifest(spark, rows, tmp_path / "one") == expected(rows)
    assert manifest(spark, [], tmp_path / "none") == []


def test_repeated_ids_and_null_ids(spark):
    """Equal rows are one; of different rows with one id only the smallest leaf is proven; a null id comes first."""
    rows = [(1, "a", "11"), (1, "a", "11"), (1, "a", "22"), (2, "a", "33"), (None, "a", "44")]
    found = merkle_proofs(spark.createDataFrame(rows, "id long, kind string, leaf string"), "kind", "id")
    got = {(r.id, r.leaf): r.ok for r in found.select("id", "leaf", (folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok")).collect()}
    assert got == {(1, "11"): True, (1, "22"): False, (2, "33"): True, (None, "44"): True}
    assert {r.root for r in found.select("root").collect()} == {digest(digest("44", "11"), digest("33"))}
