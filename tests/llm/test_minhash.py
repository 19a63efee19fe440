"""MinHash near duplicates against comparing all pairs. All texts are made up for the tests."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sales_baseline.llm import minhash, near_duplicates
from sales_baseline.llm.samples import likely_in, stored
from sales_baseline.llm.text import in_slices, may_be_similar, parities, shingle_sets

DOCS = "doc_id long, text string"


def all_pairs(rows):
    """Set size, component and kept mark of each row, by relabelling linked rows until nothing changes."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    label = [doc_id for doc_id, _ in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and a and 100 * len(a & b) >= 80 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return sorted((doc_id, len(s), c, doc_id == c) for (doc_id, _), s, c in zip(rows, sets, label))


def test_components_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(8)
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(0, None), (1, ""), (2, " \t"), (3, "One"), (4, "one"), (5, "one two"), (6, long), (7, long + " end"), (8, "É x"), (9, "é x")]
    for group in range(15):
        words = rng.choice(400, int(rng.integers(12, 150))).astype(str)
        for _ in range(8):
            changed = words.copy()
            changed[rng.integers(0, len(words), int(rng.integers(0, 1 + len(words) // 12)))] = f"new{rng.integers(9)}"
            rows.append((1000 - len(rows), " ".join(changed)))
    rows += [(50, rows[-1][1]), (2000, rows[12][1]), (2000, "another text for this id")]
    docs = spark.createDataFrame([*rows, (None, "no id")], DOCS).withColumns({"code": F.lit("x"), "n": F.lit(1)})
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == all_pairs(rows)


def test_no_documents(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_matching_hashes_estimate_similarity_and_dropped_pairs_are_dissimilar():
    rng = np.random.default_rng(4)
    texts, similar = [], []
    for _ in range(300):
        words = rng.integers(0, 10**6, 200).astype(str)
        other = words.copy()
        other[rng.integers(0, 200, int(rng.integers(0, 60)))] = "x"
        texts += [" ".join(words), " ".join(other)]
    grams, offsets = shingle_sets(pa.array(texts), 2)
    sets = [set(grams[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
    similar = np.array([len(a & b) / len(a | b) for a, b in zip(sets[::2], sets[1::2])])
    least = minhash.minimums(grams, offsets)
    assert np.abs((least[::2] == least[1::2]).mean(axis=1) - similar).max() < 0.12
    marks = np.array([np.frombuffer(x["marks"], np.uint8) for x in minhash.signatures(pa.array(texts)).to_pylist()])
    needed = [minhash.least_matches(n) for n in range(minhash.BATCH, minhash.HASHES + 1, minhash.BATCH)]
    stays = minhash.survivors(marks[::2], marks[1::2], needed)
    assert stays[similar >= 0.8].all() and not stays[similar < 0.6].any()


@pytest.mark.parametrize("module, check", [(near_duplicates, "verified"), (minhash, "linked")])
def test_outliers_of_a_group_are_not_all_compared_on_whole_sets(spark, monkeypatch, module, check):
    """Each of 60 copies has another passage rewritten, so that no two are similar enough, but nearly all meet in some bucket."""
    base, rows, compared = [f"w{i}" for i in range(200)], [], []
    for i in range(60):
        rows.append((i, " ".join([*base[:3 * i], *(f"new{i}x{k}" for k in range(20)), *base[3 * i + 20:]])))
    whole = getattr(module, check)

    def counting(pairs, *others):
        compared.append(pairs.count())
        return whole(pairs, *others)

    monkeypatch.setattr(module, check, counting)
    got = module.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    near = sum(a < b for a, _ in rows for b, _ in rows if abs(a - b) < 8)
    assert len(compared) == 2 and compared[1] <= near < 60 * 59 / 2 / 3
    if module is minhash:
        assert sorted(map(tuple, got)) == all_pairs(rows)


def test_parity_bits_never_rule_out_similar_sets(spark):
    rng, sets = np.random.default_rng(6), []
    for n in [1, 2, 5, 30, 200, 3000] * 20:
        one = rng.integers(0, 2**63, n, dtype=np.uint64)
        two = np.concatenate((one[int(rng.integers(0, n // 4 + 1)):], rng.integers(0, 2**63, int(rng.integers(0, n // 4 + 1)), dtype=np.uint64)))
        sets += [one, two]
    bits = parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).to_pylist()
    pairs = [(i, bits[i], bits[i + 1], len(sets[i]), len(sets[i + 1])) for i in range(0, len(sets), 2)]
    df = spark.createDataFrame(pairs, "i int, a array<long>, b array<long>, n int, m int")
    stays = {r.i for r in df.where(may_be_similar(("a", "b"), ("n", "m"), 80)).collect()}
    similar = {i for i, *_ in pairs if 100 * len(np.intersect1d(sets[i], sets[i + 1])) >= 80 * len(np.union1d(sets[i], sets[i + 1]))}
    assert similar <= stays and len(similar) < len(stays) < len(pairs)


def test_a_stored_step_leaves_no_shuffle_files(spark):
    def files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        found = disk.getAllFiles()
        return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().startswith("shuffle")}

    before = files()
    stored(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count())
    assert files() <= before


def test_only_rows_that_may_find_a_partner_are_moved_to_a_join(spark):
    rows = spark.range(-500, 20_000).select(F.col("id").alias("k"), F.lit("wide").alias("marks")).union(spark.sql("select null, 'wide'"))
    chosen = spark.range(-500, 20_000, 9).select(F.col("id").alias("k"))
    left = [r.k for r in likely_in(rows, chosen, "k").collect()]
    assert set(range(-500, 20_000, 9)) <= set(left) and len(left) < 2400
    assert likely_in(rows, chosen.limit(0), "k").count() == 0


def test_texts_that_cannot_link_are_not_moved(spark, monkeypatch):
    """Made-up texts, of which only the last ten are near copies. One of these has a row repeated, and its id has a second text."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(300))) for i in range(200)]
    rows += [(i, " ".join([f"w{k}" for k in range(50)] + [f"end{i}"])) for i in range(200, 210)]
    moved = []

    def counting(wide, chosen, key):
        moved.append((wide.columns, likely_in(wide, chosen, key).count()))
        return likely_in(wide, chosen, key)

    monkeypatch.setattr(near_duplicates, "likely_in", counting)
    docs = spark.createDataFrame([*rows, rows[205], (205, "another text")], DOCS)
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == sorted([(i, min(i, 200)) for i, _ in [*rows, rows[205]]] + [(205, 205)])
    texts = [n for columns, n in moved if "text" in columns]
    assert len(texts) == 1 and 12 <= texts[0] < 30 and all(n <= 10 for columns, n in moved if "shingles" in columns)


def test_shingles_of_many_texts_need_little_memory():
    """Tasks of an executor share its memory, so finding the shingles of 3 MB of text may take 8 MB, not more."""
    texts = pa.array([" ".join(f"word{i * k % 9973}" for k in range(350)) for i in range(1000)])
    tracemalloc.start()
    sizes = in_slices(texts, near_duplicates.summarise, near_duplicates.SUMMARY, near_duplicates.SLICE_BYTES)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sizes) == 1000 and peak < 8 << 20
