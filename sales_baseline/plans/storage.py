"""Where jobs keep checkpoints and outputs.

On a cluster, ``spark.checkpoint.dir`` names a shared folder; checkpoints and
job outputs live under it (outputs can be redirected with
``spark.sales_baseline.output.dir``). Only a local session without either
setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.sales_baseline.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring it from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="sales-baseline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder of job outputs: the configured one, else a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/sales_baseline_outputs"


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its file system, for markers on any storage Spark reads."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by an earlier attempt)."""
    p, fs = hadoop_path(spark, path)
    fs.create(p, True).close()
