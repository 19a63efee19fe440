"""Secrets in text: known key patterns, and random-looking strings found by Markov models.

Two character-pair models, one of random strings and one of ordinary
identifiers, give every long token a log-likelihood ratio. Everything runs as
built-in DataFrame expressions. Positions count characters (code points), and
ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.llm.samples import bounded_sample

#: Kind, pattern, the group whose length counts, and its least length. Runs that
#: would be too short are left out by the pattern itself where that is the same.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Log-likelihood ratio per character pair from which a token counts as random.
LEAST_RATIO = 0.5
SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def matches(text: Column, kind: str, pattern: str, group: int, least: int, place: int) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches whose ``group`` has ``least`` characters.

    Starts follow from the lengths of the text between matches.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    sized = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.transform(found, F.length).alias("long"), F.transform(sized, F.length).alias("size"),
                          F.slice(F.transform(between, F.length), F.lit(1), F.size(found)).alias("gap"))
    state = f"struct<at:int,spans:{SPAN}>"

    def add(done: Column, x: Column) -> Column:
        start, end = done["at"] + x["gap"], done["at"] + x["gap"] + x["long"]
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(x["size"] >= least, F.concat(done["spans"], span.cast(SPAN))).otherwise(
            done["spans"]).alias("spans")).cast(state)

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")).cast(state), add)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def pair_code(text: Column, at: Column) -> Column:
    """1-based index of the character pair at ``at`` in a table of all pairs of the alphabet."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(text, i, F.lit(1))) - 1
    return place(at) * len(ALPHABET) + place(at + 1) + 1


def train_pairs(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from rows of (token, random 0/1).

    Counts start at one half, so unseen pairs stay possible. Tokens may hold
    characters of the alphabet only; others, and nulls, are ignored.
    """
    n = len(ALPHABET)
    usable = samples.where(F.col("token").rlike("^[A-Za-z0-9+/_=-]{2,}$"))
    pairs = usable.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("token") - 1), lambda i: pair_code(F.col("token"), i))).alias("pair"))
    counts = [[0.5] * (n * n), [0.5] * (n * n)]
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[int(row.random)][row.pair - 1] += row["count"]
    logs = []
    for side in counts:
        sums = [sum(side[i * n:(i + 1) * n]) for i in range(n)]
        logs.append([math.log(x / sums[i // n]) for i, x in enumerate(side)])
    return [r - o for o, r in zip(*logs, strict=True)]


def random_tokens(text: Column, ratios: list[float]) -> Column:
    """Spans of long tokens that the model of random strings explains better.

    A token needs a digit and a letter: plain numbers and plain words are left alone.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    spans = matches(text, RANDOM, TOKEN, 0, 20, len(PATTERNS))
    ratio = lambda token: F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
        lambda a, i: a + F.element_at(table, pair_code(token, i))) / (F.length(token) - 1)
    own = lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])
    likely = F.filter(spans, lambda s: own(s).rlike("[0-9]") & own(s).rlike("[A-Za-z]") & (ratio(own(s)) >= LEAST_RATIO))
    return F.when(text.rlike(TOKEN), likely).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add array columns ``base_spans`` (known patterns) and ``secret_spans`` (those and random tokens).

    Columns already so named are replaced. A random token that overlaps a known
    pattern's span is not listed again. A null text counts as empty and has none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.array_sort(F.concat(*(matches(body, *p, place) for place, p in enumerate(PATTERNS))))
    kept = F.filter("extra_spans", lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return docs.withColumns({"base_spans": base, "extra_spans": random_tokens(body, ratios)}).withColumn(
        "secret_spans", F.array_sort(F.concat("base_spans", kept))).drop("extra_spans")


def joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[secret]``; overlapping spans give one replacement."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    last = F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["done"]).otherwise(F.concat(
            a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("[secret]"))).alias("done")))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(last["done"], F.substring(text, last["at"] + 1, F.length(text))))


def labelled_tokens(docs: DataFrame, max_docs: int = 2000) -> DataFrame:
    """Training tokens: digests of document ids as random strings, words of a bounded sample as ordinary ones."""
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", max_docs)
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    random = sample.select(F.explode(F.array(
        digest, F.regexp_replace(F.base64(F.unhex(digest)), "=", ""),
        F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")))).alias("token"), F.lit(1).alias("random"))
    ordinary = sample.select(F.explode(F.regexp_extract_all(
        "text", F.lit("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{2,19}(?![A-Za-z0-9+/_=-])"), F.lit(0))).alias("token"), F.lit(0).alias("random"))
    return random.union(ordinary)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_pairs(labelled_tokens(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k, *_ in PATTERNS),
                        F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("secret_spans").alias("spans"))
