"""Helpers for writing and identifying table partitions, for any number and type of partition columns.

A partition is identified by its *values*: a JSON array holding each column's value as a string, or null.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.sql_text import column, quote_name, quote_text
from landfall.operators.joins import is_one_of
from landfall.session import shared_setting
from landfall.tuning import MAX_OPEN_FILES

_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# A planned write reads the setting above at planning time and again at execution. If another thread changes it in
# between, the write could end up with neither a sort nor concurrent writers.
_PLANNED_WRITE_CONF = "spark.sql.optimizer.plannedWrite.enabled"


@contextmanager
def unsorted_writes(
    spark: SparkSession, max_open_files: int | None = None
) -> Iterator[None]:
    """Enable concurrent output writers, so that tasks write each row directly to its partition's open file.

    By default Spark first sorts each task's rows by partition, even if the scan already grouped them. Decoded for
    that sort, the rows take about ten times their size on disk.
    """
    limit = _get_max_open_writers(spark, max_open_files)
    with shared_setting(spark, _PLANNED_WRITE_CONF, "false"), shared_setting(
        spark, _MAX_WRITERS_CONF, str(limit)
    ):
        yield


def limit_partitions_per_scan_task(
    spark: SparkSession, partition_count: int
) -> AbstractContextManager[None]:
    """Limit the output partitions per scan task to avoid a sort. Each input file must belong to a single partition.

    A task falls back to sorting its remaining rows as soon as it reaches the open writer limit. Spark packs files
    into a scan task up to a maximum size and adds a fixed open cost per file, so that cost caps the files per task.
    """
    max_files_per_task = _get_max_open_writers(spark) - 1
    if not 0 < max_files_per_task < partition_count:
        return nullcontext()
    sql_conf = spark._jsparkSession.sessionState().conf()
    open_cost = max(
        math.ceil(sql_conf.filesMaxPartitionBytes() / max_files_per_task),
        sql_conf.filesOpenCostInBytes(),
    )
    return shared_setting(spark, _OPEN_COST_CONF, str(open_cost))


def cluster_by_partition(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns before a write. Spark splits partitions that are too large."""
    return (
        df.hint("rebalance", *map(column, partition_columns))
        if partition_columns
        else df
    )


def partition_values(partition_columns: Sequence[str]) -> Column:
    """Return a column holding each row's partition values as a JSON array."""
    return expr(_partition_values_sql(partition_columns))


def in_partitions(
    spark: SparkSession, partition_columns: Sequence[str], partitions: Collection[str]
) -> Column:
    """Return a filter that prunes a scan to the given partitions."""
    return is_one_of(spark, _partition_values_sql(partition_columns), partitions)


def collect_partitions(df: DataFrame, partition_columns: Sequence[str]) -> set[str]:
    """Collect the distinct partition values in a DataFrame."""
    partitions_df = df.select(*map(quote_name, partition_columns)).distinct()
    return {
        row[0]
        for row in partitions_df.select(partition_values(partition_columns)).collect()
    }


def partition_clause(partition_columns: Sequence[str], partition: str) -> str:
    """Build the SQL ``PARTITION (...)`` clause for a partition."""
    assignments = (
        f"{quote_name(name)} = {'NULL' if value is None else quote_text(value)}"
        for name, value in zip(partition_columns, json.loads(partition))
    )
    return f"PARTITION ({', '.join(assignments)})"


def _get_max_open_writers(
    spark: SparkSession, max_open_files: int | None = None
) -> int:
    return max(
        max_open_files or MAX_OPEN_FILES.of(spark),
        int(spark.conf.get(_MAX_WRITERS_CONF)),
    )


def _partition_values_sql(partition_columns: Sequence[str]) -> str:
    string_casts = ", ".join(
        f"string({quote_name(name)})" for name in partition_columns
    )
    return f"to_json(array({string_casts}))"
