"""A SparkSession with the settings these jobs are tuned for.

On a cluster, pass the master and resources through ``spark-submit`` and leave
``master`` unset; the settings below are the ones the jobs rely on.

Partition sizes are set in bytes, not counts: scans split files into pieces
of at most ``PARTITION_BYTES``, and the number of shuffle partitions is sized
from the input so that no shuffle partition starts far above that size. AQE
then merges partitions that turn out small, which it can do, while it can
never split a partition that was sized too large from the start.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per scan split and per shuffle partition.
PARTITION_BYTES = 256 * 1024 * 1024

# The widest shuffle holds every raw column plus the row number: about the
# input's compressed Parquet size times this factor once decoded.
SHUFFLE_EXPANSION = 3.0

DEFAULT_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones,
    # and turn a sort-merge join into a broadcast join when one side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, min_partitions: int = 8) -> int:
    """Shuffle partitions for an input of ``input_bytes`` compressed bytes."""
    wanted = math.ceil(input_bytes * SHUFFLE_EXPANSION / PARTITION_BYTES)
    return max(min_partitions, wanted)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def size_shuffles(spark: SparkSession, tables_dir: str) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of ``tables_dir``; returns it."""
    cores = spark.sparkContext.defaultParallelism
    n = shuffle_partitions_for(input_bytes(spark, tables_dir), min_partitions=2 * cores)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n


def get_session(app_name: str = "faultline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
