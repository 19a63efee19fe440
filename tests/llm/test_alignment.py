"""Token alignment against counting every pair of tokens. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from sales_baseline.llm import alignment
from sales_baseline.llm.alignment import Csr

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ROWS = [
    (0, None), (1, ""), (2, " "), (3, "a"), (4, "The tokenizers, aligned: they don't always agree."),
    (5, "Größe, café\tund 漢字  kanji \n\n  new  line "), (6, "a literal ▁ in a text"), (7, "<|endoftext|> and <s> are plain text"),
    (8, "0123456789abcdef" * 40), (9, "The tokenizers, aligned: they don't always agree."), (9, "agree again"), (10, " x 　 y ﬁ é "),
    (11, "word " * 3000), (None, "without an id"), (12, "🙂🙃 emoji"), (13, "x"), (14, "\n\t\v"),
]


def plainly(rows):
    """The same columns from both encoders' output for whole texts, pair by pair."""
    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTES_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.MODEL_FILE))
    letters = alignment.byte_letters()
    found, documents = [], collections.Counter()
    for _, text in rows:
        groups, links = [], collections.Counter()
        if text:
            sides = []
            ids = first.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(letters[c] for c in first.id_to_token(i))) for i in ids])
            sides.append([(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
                          for i in second.encode(text)])
            if all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides):
                ends = [np.cumsum([len(t) for _, t in side]) for side in sides]
                cuts = sorted(set(ends[0]) & set(ends[1]))
                groups = [tuple([i for (i, _), end in zip(side, stops) if low < end <= high] for side, stops in zip(sides, ends))
                          for low, high in zip([0, *cuts], cuts)]
        for a, b in groups:
            links.update((i, j) for i in a for j in b)
        documents.update(links.keys())
        found.append((groups, links))
    most = collections.defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    result = []
    for (doc_id, _), (groups, links) in zip(rows, found):
        printed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        result.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
                       sum(n for pair, n in links.items() if documents[pair] == most[pair[0]]),
                       sum(n * documents[pair] for pair, n in links.items()), hashlib.sha256(printed.encode()).hexdigest() if groups else ""))
    return result


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


@pytest.mark.parametrize("slice_bytes", [60, 1 << 22])
def test_alignment_equals_pairing_all_tokens(spark, slice_bytes):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(2).withColumns({"pair": F.lit("x"), "block": F.lit(1)})
    assert ordered(alignment.align_documents(docs, slice_bytes=slice_bytes).collect()) == ordered(plainly(ROWS))


def test_large_blocks_reach_python_one_by_one(spark):
    """A batch of many blocks would need memory for all of them at once."""
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    plan = alignment.align_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "ArrowEvalPython" not in plan


def test_alignment_in_parts_equals_alignment_at_once():
    known = alignment.encoders(alignment.Tokenizers.read(*(os.path.join(FOLDER, n) for n in (alignment.BYTES_FILE, alignment.MODEL_FILE))))
    chunks = alignment.cut(pa.array([text for _, text in ROWS]))[0]
    (same, whole), (also, parts) = alignment.align(known, chunks), alignment.align_parts(known, chunks, 50)
    assert same.tolist() == also.tolist() and whole.printed == parts.printed
    for one, two in [(whole.counts, parts.counts), (whole.pairs, parts.pairs), *(
            (getattr(whole.links, n), getattr(parts.links, n)) for n in ("starts", "columns", "values", "width"))]:
        assert np.array_equal(one, two)


def test_alignment_of_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(2)
    for _ in range(20):
        n, m, k = rng.integers(1, 9, 3)
        one, two = rng.integers(0, 3, (n, m)), rng.integers(0, 3, (m, k))
        sparse = [Csr.summed(*np.nonzero(x), x[np.nonzero(x)], *x.shape) for x in (one, two)]
        got, dense = sparse[0].times(sparse[1]), np.zeros((n, k), int)
        dense[got.rows(), got.columns] = got.values
        assert (dense == one @ two).all()


def test_overlaps_and_groups_of_token_sizes():
    """Tokens of 2, 3 and 1 bytes against 1, 1, 2 and 2 bytes: a cut after two bytes, and no other."""
    shared = alignment.overlaps(np.array([2, 3, 1]), np.array([1, 1, 2, 2]))
    assert list(zip(shared.rows().tolist(), shared.columns.tolist(), shared.values.tolist())) == [
        (0, 0, 1), (0, 1, 1), (1, 2, 2), (1, 3, 1), (2, 3, 1)]
    assert [x.tolist() for x in alignment.groups(shared)] == [[0, 1, 1], [0, 0, 1, 1]]
