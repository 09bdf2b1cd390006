"""Intermediate results, either cached with their lineage or written to the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from landfall import storage
from landfall.errors import ConfigError
from landfall.session import temporary_setting
from landfall.tuning import MAX_CACHED_BYTES

# Without this, even a small cached aggregate keeps all its shuffle partitions and runs one task for each on every use.
_COALESCE_CACHED_PLANS_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


class ScratchCache(ExitStack):
    """Persists DataFrames that are reused across passes and releases them when the ``with`` block exits."""

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame in memory or on local disk. Partitions lost with an executor are recomputed."""
        # Packing each row into a struct avoids per-column encoding, which is several times more expensive.
        packed_df = df.select(struct("*").alias("row"))
        with temporary_setting(df.sparkSession, _COALESCE_CACHED_PLANS_CONF, "true"):
            packed_df.persist()
        self.callback(packed_df.unpersist)
        return packed_df.select("row.*")

    def hold(self, df: DataFrame, source_bytes: int) -> DataFrame:
        """Keep rows consistent across passes: cache them if the source is small enough, else pin the physical plan."""
        return (
            self.cache(df)
            if source_bytes <= MAX_CACHED_BYTES.of(df.sparkSession)
            else pin_physical_plan(df)
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in a new scratch directory, since recomputing it could produce different rows."""
        path = new_scratch_path(df.sparkSession, "scratch")
        file_system, hadoop_path = storage.resolve_path(df.sparkSession, path)
        self.callback(file_system.delete, hadoop_path, True)
        return _write_and_read(df, path)


def pin_physical_plan(df: DataFrame) -> DataFrame:
    """Pin the physical plan so that every pass splits and parses the input files identically. Nothing is persisted."""
    spark, jdf = df.sparkSession, df._jdf
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def get_scan_bytes(scan_df: DataFrame) -> int:
    """Return the input size in bytes of a plain file scan, based on Spark's file listing."""
    return int(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, so that it outlives its inputs and its job."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, prefix))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, the directory shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}_{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
