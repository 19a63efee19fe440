"""Bounded samples of labelled rows, stored steps, and a filter that spares joins most rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.plans.storage import output_root

#: Places in the bitmap of keys.
FILTER_BITS = 1 << 25


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove a query's shuffle files as soon as the query ends, not when memory runs low."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet to shared storage and read again: later steps never repeat earlier ones."""
    path = f"{output_root(rows.sparkSession)}/steps/{uuid.uuid4().hex}"
    with shuffles_removed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def likely_in(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``chosen``; every row whose key is in it stays.

    A join then moves few wide rows that find no partner. Keys are marked in a
    bitmap of 4 MB at most, however many there are, which every task gets.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    position = F.bitmap_bit_position(place)
    marks = chosen.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(position).alias("marks"))
    byte = F.conv(F.hex(F.substring(marks["marks"], F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (position % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(place) == marks["part"]) & marked, "left_semi")


def remainder(key: str, parts: int):
    """crc32 of a key written as text, modulo ``parts``: the fold a row belongs to."""
    return F.crc32(F.col(key).cast("string")) % parts


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those with the smallest hash of ``key``.

    Only keys are ranked; the wide columns are read for the chosen rows alone.
    Rows that share a chosen key all stay.
    """
    chosen = rows.select(key).distinct().orderBy(F.xxhash64(key), key).limit(limit)
    return rows.join(F.broadcast(chosen), key, "left_semi")
