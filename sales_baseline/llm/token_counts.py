"""Token totals by source, language and tokenizer version, maintained from changes.

Every change is a signed row: a new document adds its tokens, a deleted one
takes them back, and a revised one does both. Totals are plain sums of those
rows, so a batch touches only the documents it names. A batch counts once its
commit record is written. Until then readers ignore its files, and afterwards
running it again changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.samples import remainder, stored
from sales_baseline.llm.text import text_udf
from sales_baseline.plans.storage import output_root

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the ranks' tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUPS = ("source", "lang", "tokenizer")
ENTRIES = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
_ENCODERS: dict[str, tiktoken.Encoding] = {}


def count_tokens(text: Column, ranks_path: str) -> Column:
    """Number of tokens of a text; 0 for null."""
    with open(ranks_path, "rb") as file:
        lines = file.read()

    def encoder() -> tiktoken.Encoding:
        if ranks_path not in _ENCODERS:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
            _ENCODERS[ranks_path] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return _ENCODERS[ranks_path]

    @text_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        encode = encoder().encode_ordinary
        return pa.array([len(encode(x.as_py() or "")) for x in texts], pa.int64())

    return counted(text)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed(spark: SparkSession, ledger: str) -> DataFrame:
    """(batch, attempt) of every batch that counts; the first record of a batch holds."""
    records = _read(spark, f"{ledger}/commits", "batch string, attempt string")
    return records.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def entries(spark: SparkSession, ledger: str, part: str) -> DataFrame:
    """Signed rows of all committed batches: ``part`` is 'documents' or, summed by group, 'totals'."""
    rows = _read(spark, f"{ledger}/{part}", f"{ENTRIES}, attempt string")
    return rows.join(committed(spark, ledger).select("attempt"), "attempt", "left_semi")


def apply_changes(spark: SparkSession, ledger: str, batch: str, changes: DataFrame) -> bool:
    """Commit a batch of document states; False if the batch was committed before.

    ``changes`` has doc_id, source, lang, tokenizer and tokens: a document's new
    state for a tokenizer version, or null tokens to delete it. A document not
    yet known is an insert, a known one a revision, and a delete of an unknown
    one does nothing. Of several rows for a document and version the one with
    the most tokens holds. Rows without doc_id are ignored. One writer at a time
    may commit to a ledger.
    """
    if committed(spark, ledger).where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    key = ["doc_id", "tokenizer"]
    latest = changes.where(F.col("doc_id").isNotNull()).groupBy(*key).agg(F.max_by(
        F.struct("source", "lang", "tokens"), F.struct(F.coalesce("tokens", F.lit(-1)), "source", "lang")).alias("new"))
    known = entries(spark, ledger, "documents")
    touched = known.join(latest.select(F.col("doc_id").alias("d"), F.col("tokenizer").alias("t")), (F.col("doc_id") == F.col("d")) & F.col(
        "tokenizer").eqNullSafe(F.col("t")), "left_semi")
    back = touched.groupBy("doc_id", *GROUPS).agg(
        (-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where("documents != 0")
    added = latest.where(F.col("new.tokens").isNotNull()).select(
        "doc_id", "new.source", "new.lang", "tokenizer", F.lit(1).cast("long").alias("documents"),
        F.col("new.tokens").cast("long").alias("tokens"))
    signed = back.unionByName(added).withColumn("attempt", F.lit(attempt))
    signed.write.mode("append").parquet(f"{ledger}/documents")
    written = _read(spark, f"{ledger}/documents", f"{ENTRIES}, attempt string").where(F.col("attempt") == attempt)
    written.groupBy(*GROUPS, "attempt").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).withColumn(
        "doc_id", F.lit(None).cast("long")).write.mode("append").parquet(f"{ledger}/totals")
    spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{ledger}/commits")
    return True


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version; groups without documents are left out."""
    return entries(spark, ledger, "totals").groupBy(*GROUPS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")


def document_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Load all documents into a new ledger the way a corpus changes, and return its totals.

    Three quarters of the documents enter with an estimate of four characters a
    token. The exact counts revise those and add the rest. An eighth of the
    documents is then withdrawn and restored, and the exact counts arrive twice.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ledger = f"{output_root(spark)}/token_counts/{uuid.uuid4().hex}"
    counts = stored(docs.select(
        "doc_id", "source", "lang", F.lit(RANKS_FILE.split(".")[0]).alias("tokenizer"), count_tokens(F.col("text"), path).alias("tokens"),
        F.ceil(F.coalesce(F.length("text"), F.lit(0)) / 4).alias("estimate"), remainder("doc_id", 8).alias("part")))
    exact, moved = counts.drop("estimate", "part"), counts.where("part = 0").drop("estimate", "part")
    apply_changes(spark, ledger, "estimates", counts.where("part < 6").withColumn("tokens", F.col("estimate")).drop("estimate", "part"))
    apply_changes(spark, ledger, "counts", exact)
    apply_changes(spark, ledger, "withdrawn", moved.withColumn("tokens", F.lit(None).cast("long")))
    apply_changes(spark, ledger, "restored", moved)
    apply_changes(spark, ledger, "counts", exact)
    return token_totals(spark, ledger)
