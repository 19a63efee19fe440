"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; each filter keeps its strongest response in the window, and a softmax
layer turns the responses into language probabilities. The network is trained
in numpy on a bounded sample of labelled texts. Prediction reads every window
of the whole text and averages their probabilities, weighted by letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.samples import bounded_sample, remainder
from sales_baseline.llm.text import LETTERS, LOWER, in_slices, text_udf, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
UNDETERMINED = "und"
RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass
class ByteNetwork:
    """Weights of the network and the languages its outputs stand for."""

    languages: list[str]
    embed: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's input at every position, and its response there."""
        codes = self.embed[windows]
        span = windows.shape[1] - max(WIDTHS) + 1
        seen = np.concatenate([codes[:, i:i + span] for i in range(max(WIDTHS))], axis=2)
        return seen, seen @ self.filters + self.filter_bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        strongest = np.maximum(self.responses(windows)[1].max(axis=1), 0)
        return softmax(strongest @ self.output + self.output_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows covering every byte of each row (zeros fill the last), their rows and letter counts."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < offsets[rows + 1][:, None]
    found = np.where(inside, data[np.minimum(at, max(0, len(data) - 1))], 0)
    return LOWER[found], rows, LETTERS[found].sum(axis=1)


def fit_network(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train by Adam on the windows of labelled texts, at most 8 spread over each text."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    windows, rows, letters = windows_of(*utf8(pa.array(texts, pa.large_string())))
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    step = np.maximum(1, np.bincount(rows, minlength=len(texts)) // 8)[rows] if len(rows) else place
    keep = (letters >= 8) & (place % np.maximum(step, 1) == 0)
    windows, target = windows[keep], np.array([languages.index(x) for x in labels], int)[rows[keep]]
    width, total = max(WIDTHS), FILTERS * len(WIDTHS)
    mask = np.repeat(np.arange(width)[:, None] < np.repeat(WIDTHS, FILTERS), EMBEDDING, axis=0)
    net = ByteNetwork(
        languages, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.3, (width * EMBEDDING, total)) * mask).astype(np.float32), np.zeros(total, np.float32),
        rng.normal(0, 0.1, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    params = [net.embed, net.filters, net.filter_bias, net.output, net.output_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for batch in np.array_split(order, max(1, len(order) // 128)) if len(order) else []:
            x, y = windows[batch], target[batch]
            seen, response = net.responses(x)
            best = response.argmax(axis=1)
            pooled = np.take_along_axis(response, best[:, None], axis=1)[:, 0]
            active = np.maximum(pooled, 0)
            error = softmax(active @ net.output + net.output_bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.output.T) * (pooled > 0)
            picked = seen[np.arange(len(y))[:, None], best]
            to_codes = (back[:, :, None] * net.filters.T[None]).reshape(-1, EMBEDDING)
            bytes_at = x[np.arange(len(y))[:, None, None], best[:, :, None] + np.arange(width)]
            embed = np.zeros_like(net.embed)
            np.add.at(embed, bytes_at.reshape(-1), to_codes)
            gradients = [embed, np.einsum("bf,bfk->kf", back, picked) * mask, back.sum(0), active.T @ error, error.sum(0)]
            steps += 1
            for p, g, (m, v) in zip(params, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    return net


def predict_batch(net: ByteNetwork, column: pa.Array) -> pa.Array:
    """Most likely language and its mean probability for each text."""
    data, offsets = utf8(column)
    total = np.zeros((len(column), len(net.languages)))
    windows, rows, letters = windows_of(data, offsets)
    for at in range(0, len(windows), 64):
        part = slice(at, at + 64)
        np.add.at(total, rows[part], net.probabilities(windows[part]) * letters[part, None])
    weight = total.sum(axis=1)
    lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    known = lettered & (weight > 0)
    names = np.array([*net.languages, UNDETERMINED], object)
    best = np.where(known, total.argmax(axis=1), -1) if net.languages else np.full(len(column), -1)
    share = total.max(axis=1, initial=0) / np.maximum(weight, 1e-9)
    return pa.StructArray.from_arrays(
        [pa.array(names[best], pa.string()), pa.array(np.where(known, share, 0.0))], ["lang_pred", "score"])


def identify(net: ByteNetwork, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    A text that is null, empty or without any letter is ``und`` with score 0.
    With no labelled text to learn from, every text is ``und``.
    """

    @text_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return in_slices(texts, lambda part: predict_batch(net, part), RESULT)

    return predict.asNondeterministic()(text)  # the optimizer then never runs the network twice for a text


def train_on(labelled: DataFrame, max_texts: int = 3000) -> ByteNetwork:
    """Fit on rows of (doc_id, text, lang) with both text and lang, at most ``max_texts`` documents.

    The bound holds the driver's memory; 20,000 characters of a text are used at most,
    from its middle. Prediction has no such bound.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    middle = F.greatest(F.lit(1), F.expr("int(length(text) / 2) - 10000"))
    sample = bounded_sample(rows, "doc_id", max_texts).select(
        "doc_id", F.substring(F.col("text"), middle, F.lit(20_000)).alias("text"), "lang")
    found = sorted((r.doc_id, r.lang, r.text) for r in sample.collect())
    return fit_network([t for _, _, t in found], [lang for _, lang, _ in found])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, chosen by hash, is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 5) == 0
    net = train_on(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(net, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
