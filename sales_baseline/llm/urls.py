"""URL filter lists matched by hashed host and path expressions.

A rule names a host and a path prefix; it holds for the host, all of its
subdomains and every path that starts with the prefix. Each URL is expanded
into the expressions that a rule could have been written as. They meet the
rules in an equi-join on a short hash prefix; the full digest then confirms the
match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path prefix, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DEFAULT_VERDICT = "allow"
PREFIX_HEX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict for each distinct ``url``: url, host, path, rule (null if none holds) and verdict.

    ``rules`` has host, path and verdict; rows with a null are ignored. Of rules
    of equal length, or repeated rules, a block wins. Only path lengths and host
    depths that occur in the rules are expanded, so a URL yields few rows.
    """
    listed = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("rule"), "verdict", F.size(F.split("host", r"\.")).alias("depth"),
        F.length("path").alias("reach"), F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"))
    shapes = listed.groupBy().agg(
        F.array_sort(F.collect_set(F.struct("depth", "reach"))).alias("shapes")).first().shapes
    parts = urls.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    expressions = [
        F.when((F.size(labels) >= s.depth) & (F.length("path") >= s.reach), F.sha2(F.concat_ws(
            "\n", F.substring_index("host", ".", -s.depth), F.substring("path", 1, s.reach)), 256))
        for s in shapes]
    none = F.array().cast("array<string>")
    expanded = parts.select("url", F.explode(F.filter(
        F.array(*expressions) if expressions else none, lambda x: x.isNotNull())).alias("digest"))
    short = F.substring("digest", 1, PREFIX_HEX)
    met = expanded.withColumn("short", short).join(
        listed.select("rule", "verdict", F.col("digest").alias("full"), short.alias("short")), "short")
    order = F.struct(F.length("rule"), F.col("verdict") == "block", "rule")
    best = met.where(F.col("digest") == F.col("full")).groupBy("url").agg(
        F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    return parts.join(best, "url", "left").select(
        "url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    same = pages["url"].eqNullSafe(judged["url"])
    return pages.join(judged, same, "left").select("page_id", "host", "path", "rule", "verdict")
