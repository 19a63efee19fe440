"""Toxicity by multiple-instance learning.

Only documents carry labels, but a document is toxic because some sentence is.
A sentence's probability is a logistic score of its words; a document's is the
noisy-or of its sentences: 1 - prod(1 - p). Training pushes the document
probability towards its label, so the sentence scores learn which sentences
offend. An L1 penalty leaves only words that matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.samples import bounded_sample, remainder
from sales_baseline.llm.text import LETTERS, in_slices, text_udf, utf8, words

SENTENCE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))
#: First bytes of a word that count as features beside the word, so that inflected forms share weight.
STEMS = (4, 5)
RESULT = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.string()))])
#: Score from which a document, or one of its sentences, counts as toxic.
TOXIC = 0.7


@dataclass
class SentenceModel:
    """Word hashes in order, their weights, and the log-odds of a sentence without any of them."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, hashes: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        total = np.full(count, self.bias)
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            hit = self.vocabulary[at] == hashes
            total += np.bincount(sentence[hit], self.weights[at[hit]], minlength=count)
        return total


def sentences_of(data: np.ndarray, offsets: np.ndarray):
    """Distinct words and word stems of each sentence as (hash, sentence), and each sentence's row and first byte."""
    hashes, starts, rows = words(data, offsets, LETTERS, STEMS)
    ends = np.cumsum(SENTENCE_ENDS[data])[starts] if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (rows[1:] != rows[:-1])
    sentence = np.tile(np.cumsum(new) - 1, 1 + len(STEMS))
    order = np.lexsort((hashes, sentence))
    hashes, sentence = hashes[order], sentence[order]
    once = np.ones(len(hashes), bool)
    once[1:] = (hashes[1:] != hashes[:-1]) | (sentence[1:] != sentence[:-1])
    return hashes[once], sentence[once], rows[new], starts[new]


def fit_sentences(texts: list[str], toxic: list[int], min_texts: int = 3, rounds: int = 250,
                  penalty: float = 0.5, rate: float = 0.3) -> SentenceModel:
    """Fit word weights by proximal gradient steps on the noisy-or likelihood of the document labels.

    Words start from their smoothed log-odds between toxic and clean documents,
    since from zero every sentence of a toxic document looks equally guilty.
    ``penalty`` is in documents: a word must explain about that many to keep a weight.
    """
    data, offsets = utf8(pa.array(texts, pa.large_string()))
    hashes, sentence, row, _ = sentences_of(data, offsets)
    label = np.array(toxic, float)
    if not len(hashes) or label.min() == label.max():
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if len(label) and label.min() == 1 else -30.0)
    vocabulary, word = np.unique(hashes, return_inverse=True)
    seen = np.unique(word * len(texts) + row[sentence])
    in_toxic = np.bincount(seen // len(texts), label[seen % len(texts)], minlength=len(vocabulary))
    in_clean = np.bincount(seen // len(texts), minlength=len(vocabulary)) - in_toxic
    odds = np.log((in_toxic + 0.5) / (in_clean + 0.5) * (len(label) - label.sum() + 1) / (label.sum() + 1))
    common = in_toxic + in_clean >= min_texts
    kept = common[word]
    word, sentence = (np.cumsum(common) - 1)[word[kept]], sentence[kept]
    surprising = (odds > 2) & (in_toxic >= min_texts)
    weights, bias = np.where(surprising, 2 * odds, 0)[common], -6.0
    squares, bias_square = np.ones(len(weights)), 1.0
    for _ in range(rounds):
        z = bias + np.bincount(sentence, weights[word], minlength=len(row))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.minimum(np.bincount(row, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(texts)), -1e-9))
        pull = np.where(label == 1, -clean / (1 - clean), 1.0)[row] * p
        slope = np.bincount(word, pull[sentence], minlength=len(weights))
        squares += slope**2
        step = rate / np.sqrt(squares)
        moved = weights - step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        bias_square += pull.sum()**2
        bias -= rate * pull.sum() / np.sqrt(bias_square)
    used = weights != 0
    return SentenceModel(vocabulary[common][used], weights[used], float(bias))


def score_batch(model: SentenceModel, column: pa.Array) -> pa.Array:
    """Document score and offending sentences of each text."""
    data, offsets = utf8(column)
    hashes, sentence, row, first = sentences_of(data, offsets)
    p = 1 / (1 + np.exp(-np.clip(model.logits(hashes, sentence, len(row)), -30, 30)))
    score = 1 - np.exp(np.bincount(row, np.log1p(-p), minlength=len(column)))
    found: list[list[str]] = [[] for _ in range(len(column))]
    stops = np.flatnonzero(SENTENCE_ENDS[data])
    for i in np.flatnonzero(p >= TOXIC):
        after = np.searchsorted(stops, first[i])
        end = min(offsets[row[i] + 1], stops[after] if after < len(stops) else len(data))
        found[row[i]].append(data[first[i]:end].tobytes().decode())
    return pa.StructArray.from_arrays(
        [pa.array(score), pa.array(found, pa.list_(pa.string()))], ["score", "sentences"])


def score_toxicity(model: SentenceModel, text: Column) -> Column:
    """Struct of ``score`` (0 to 1) and the ``sentences`` that reach the toxic score alone.

    A text that is null or has no words scores 0 and has no such sentences.
    """

    @text_udf("struct<score:double,sentences:array<string>>")
    def score(texts: pa.Array) -> pa.Array:
        return in_slices(texts, lambda part: score_batch(model, part), RESULT)

    return score(text)


def train_on(labelled: DataFrame, max_texts: int = 6000, max_chars: int = 20_000) -> SentenceModel:
    """Fit on rows of (doc_id, text, toxic): at most ``max_texts`` documents of at most ``max_chars`` characters.

    Both bounds hold the driver's memory. Rows without text or label are left out.
    """
    rows = labelled.where((F.length("text") <= max_chars) & F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")
    found = sorted((r.doc_id, r.toxic, r.text) for r in bounded_sample(rows, "doc_id", max_texts).collect())
    return fit_sentences([t for _, _, t in found], [y for _, y, _ in found])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, chosen by hash, lends no labels to training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    held_out = remainder("doc_id", 3) == 1
    model = train_on(docs.where(~held_out).join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), score_toxicity(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
        "found.sentences")
