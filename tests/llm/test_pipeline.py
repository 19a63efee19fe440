"""All stages of the corpus preparation on a small table. Texts, the benchmark item and the key are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline
from sales_baseline.llm.pieces import encode_documents

ITEM = "which of the seven bridges over the quiet river was built before the old mill burned down in winter"


def words(name, n=60):
    return " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))


def runs(df):
    """How often each Python function stands in the plan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sorted(re.findall(r"ArrowEvalPython \[(\w+)\(", plan))


def test_stages_drop_copies_leaks_and_empty_texts_and_hide_secrets(spark, tmp_path):
    rows = [(1, words("alpha")), (2, words("alpha")), (3, words("alpha") + " end"), (4, "12345 ..."), (5, None),
            (6, f"{words('beta')} {ITEM} {words('gamma')}"), (7, words("delta") + " password=hunter2abc"), (8, "Just a short text.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.length("text").cast("long")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(result) == [1, 7, 8]
    assert all(r.lossless and r.n_pieces for r in result.values())
    first = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert first.columns == docs.columns and runs(first) == ["predict"]


def test_a_text_is_encoded_once(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert runs(encode_documents(docs)) == ["joined", "sampled"]
