"""Write-side and streaming jobs: reruns, restarts and round trips give the same rows."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from sales_baseline.operators.dimensions import latest_mapping
from sales_baseline.plans import queries
from sales_baseline.streaming import tables as stream_tables
from tests.helpers import  rows_of


def test_a_batch_rewrites_only_the_buckets_it_touches_and_can_be_replayed(spark, tmp_path):
    path = str(tmp_path / "table")

    def merge(batch_id, *rows):
        stream_tables.merge_batch(path, batch_id, spark.createDataFrame(rows, "k long, n long"), F.shiftright("k", 4),
                                  lambda found: found.groupBy("k").agg(F.sum("n").alias("n")))

    def table():
        return rows_of(stream_tables.read_buckets(spark, stream_tables.bucket_versions(spark, path).values(), "k long, n long"))

    merge(0, (1, 1), (17, 1), (40, 1))
    merge(1, (1, 5), (2, 1))
    expected = [(1, 6), (2, 1), (17, 1), (40, 1)]
    assert table() == expected
    assert {name: folder[-len("batch_id=0000000001/bucket=0"):] for name, folder in stream_tables.bucket_versions(spark, path).items()} == {
        "0": "batch_id=0000000001/bucket=0", "1": "batch_id=0000000000/bucket=1", "2": "batch_id=0000000000/bucket=2"}
    merge(1, (1, 5), (2, 1))
    assert table() == expected
