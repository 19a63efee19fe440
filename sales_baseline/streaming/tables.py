"""Tables that streams keep current, merged bucket by bucket.

Rows are divided into buckets by a rule that puts rows arriving together close
together, so a batch touches few of them. A batch reads the buckets it touches,
combines them with what arrived, and writes them into a folder of its own. The
table is the newest version of each bucket. A batch that is replayed starts from
the versions before it and writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.plans.storage import exists, hadoop_path

BUCKET = "bucket"


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Values in the names of ``prefix``=value folders under ``path``."""
    if not exists(spark, path):
        return []
    place, files = hadoop_path(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(place)]
    return [name.removeprefix(f"{prefix}=") for name in names if name.startswith(f"{prefix}=")]


def bucket_versions(spark: SparkSession, path: str, before: int | None = None) -> dict[str, str]:
    """The folder with the newest complete version of each bucket, looking only at batches earlier than ``before``."""
    found = {}
    for batch in sorted(_folders(spark, path, "batch_id")):
        folder = f"{path}/batch_id={batch}"
        if (before is None or int(batch) < before) and exists(spark, f"{folder}/_SUCCESS"):
            found |= {bucket: f"{folder}/{BUCKET}={bucket}" for bucket in _folders(spark, folder, BUCKET)}
    return found


def read_buckets(spark: SparkSession, folders: Iterable[str], schema: str) -> DataFrame:
    folders = list(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batch(path: str, batch_id: int, arrived: DataFrame, bucket: Column, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Combine ``arrived`` rows with the buckets they belong to. ``combine`` must keep a row's bucket."""
    spark, bucket = arrived.sparkSession, F.coalesce(bucket.cast("string"), F.lit("none"))
    arrived = arrived.persist()
    touched = {row[0] for row in arrived.select(bucket).distinct().collect()}
    old = [folder for name, folder in bucket_versions(spark, path, batch_id).items() if name in touched]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in arrived.dtypes)
    merged = combine(read_buckets(spark, old, schema).unionByName(arrived)).withColumn(BUCKET, bucket)
    merged.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/batch_id={batch_id:010d}")
    arrived.unpersist()
