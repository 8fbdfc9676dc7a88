"""Shuffle sizing from the size of the input, for the command-line jobs.

With adaptive execution on, Spark coalesces small shuffle partitions after
each stage, so the initial count only needs to be large enough for the
biggest shuffle: about one partition per ``target_bytes`` of input.  Skewed
partitions of sort-merge joins are split at run time.  Library functions
never change session settings; the entry points call ``size_session``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfcast.sources.lake import _fs

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths) -> int:
    total = 0
    for p in paths:
        jpath, fs = _fs(spark, p)
        if fs.exists(jpath):
            total += fs.getContentSummary(jpath).getLength()
    return total


def shuffle_partitions(n_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Enough partitions that none exceeds ``target_bytes`` of input, and at
    least two per core so every core has work."""
    return max(2 * cores, -(-n_bytes // target_bytes))


def size_session(spark: SparkSession, paths, target_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Set shuffle and file-split sizes for a job reading ``paths``."""
    cores = spark.sparkContext.defaultParallelism
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(target_bytes // 2),
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes(spark, paths), cores, target_bytes)),
    }
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
