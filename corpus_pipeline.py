"""Prepare a document corpus for language-model training.

Each stage reads what the stage before it kept, written as Parquet in between,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.contamination import find_contamination
from sales_baseline.llm.language import UNDETERMINED, identify, train_on
from sales_baseline.llm.near_duplicates import near_duplicates
from sales_baseline.llm.pieces import encode_documents
from sales_baseline.llm.secrets import find_secrets, labelled_tokens, redact, train_pairs
from sales_baseline.plans.storage import output_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without any letter go."""
    found = docs.withColumn("lang", identify(train_on(docs), F.col("text"))["lang_pred"])
    return found.where(F.col("lang") != UNDETERMINED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near-duplicate texts only the one with the smallest id stays.

    Rows that share a doc_id stay or go together, so exact repeats of a row that stays do too.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or edited, go."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in a text are replaced by ``[secret]``; all documents stay."""
    found = find_secrets(docs, train_pairs(labelled_tokens(docs)))
    clean = found.withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of every remaining document."""
    return encode_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", hide_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir`` and return the encoded corpus."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
