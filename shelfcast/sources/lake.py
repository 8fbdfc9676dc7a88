"""The folders a deployment writes: bronze, load log, quarantine, silver,
gold, forecasts, models, run records and the model registry.

All are plain Parquet datasets under one root on shared storage.  Parquet
has no transaction log, so each writer owns its table (one job at a time),
appends are checked against the declared schema by the callers, and silver
and gold can always be rebuilt from bronze.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_ROOT_CONF = "spark.shelfcast.lake.root"
_CURRENT_SCHEMA = "written_at long, folder string"
#: Layers repeat most rows of the ones before them, so they are kept small.
_OPTIONS = {"parquet": {"compression": "zstd"}}


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def load_log(self) -> str:
        return self.path("load_log")

    @property
    def quarantined_files(self) -> str:
        return self.path("quarantine/files")

    @property
    def quarantined_rows(self) -> str:
        return self.path("quarantine/rows")

    @property
    def file_checks(self) -> str:
        return self.path("file_checks")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def recent(self) -> str:
        """The last rows of each series in gold."""
        return self.path("recent")

    @property
    def forecasts(self) -> str:
        return self.path("forecasts")

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def runs(self) -> str:
        return self.path("runs")

    @property
    def registry(self) -> str:
        return self.path("registry")

    @property
    def checkpoints(self) -> str:
        return self.path("_checkpoints")


def shared_root(spark: SparkSession) -> str:
    """Base folder for written tables: the session's lake-root setting, else
    the cluster's shared checkpoint folder (``spark.checkpoint.dir``), else
    the SQL warehouse folder where Spark puts managed tables."""
    for key in (LAKE_ROOT_CONF, "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        root = spark.conf.get(key, None)
        if root:
            return root
    raise RuntimeError(f"No shared folder to write to: set {LAKE_ROOT_CONF} or spark.checkpoint.dir")


def new_lake(spark: SparkSession, prefix: str = "lake") -> Lake:
    """A fresh, empty lake under the shared root (one per independent run)."""
    return Lake(f"{shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema``."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table that ``overwrite`` wrote last."""
    newest = spark.read.schema(_CURRENT_SCHEMA).parquet(f"{path}_current").orderBy(F.desc("written_at")).first()
    return spark.read.format(fmt).load(newest.folder)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``overwrite`` has written a table at ``path``."""
    return exists(spark, f"{path}_current")


def append(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> None:
    w = df.write.mode("append").format(fmt).options(**_OPTIONS.get(fmt, {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole layer.

    The new table gets a folder of its own, which one small record names once it
    is complete; ``read_layer`` follows the newest record.  So a job that stops
    halfway leaves the old table readable, and ``df`` may be read from it.  Old
    folders stay for those still reading them."""
    folder = f"{path}/{uuid.uuid4().hex}"
    df.write.format(fmt).options(**_OPTIONS.get(fmt, {})).save(folder)
    append(df.sparkSession.createDataFrame([(time.time_ns(), folder)], _CURRENT_SCHEMA), f"{path}_current")


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df``; keep all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def read_latest_forecast_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the greatest ``date=`` partition of a forecast folder
    (all part files), or an empty frame when there is none.

    The greatest date is a scalar subquery over the partition column, which
    the planner answers from the folder listing and applies as a partition
    filter, so only the latest partition's files are read.
    """
    schema = "date date, store_id bigint, forecast_sales double"
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(root).withColumn("date", F.col("date").cast("date"))
    return df.where(F.col("date") == df.select(F.max("date")).scalar()).select("date", "store_id", "forecast_sales")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
