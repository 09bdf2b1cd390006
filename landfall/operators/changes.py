"""Operators for selecting the latest change record per key and deduplicating rows by content."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    row_number,
    when,
    xxhash64,
)

from landfall.functions.digests import (
    DIGEST_COLUMNS,
    content_sha256,
    to_sortable_column,
    with_digest,
)
from landfall.functions.sql_text import column, quote_name
from landfall.tuning import MAX_BROADCAST_KEYS, ROWS_PER_SORT


class KeyCounts(NamedTuple):
    """Row and distinct key counts. ``frequent`` holds the hashes of hot keys, which would each fill over half a task."""

    rows: int
    keys: int
    frequent: list[int]


def count_keys(changes: DataFrame, key: Sequence[str]) -> KeyCounts:
    """Count rows and distinct keys in a single pass, shuffling only the keys."""
    key_counts_df = changes.groupBy(*map(column, key)).agg(count("*").alias("__rows"))
    hot_key_hash = when(
        col("__rows") > ROWS_PER_SORT.of(changes.sparkSession) // 2,
        xxhash64(*map(column, key)),
    )
    groups = (
        key_counts_df.groupBy(hot_key_hash).agg(F.sum("__rows"), count("*")).collect()
    )
    row_count, key_count = (sum(group[index] for group in groups) for index in (1, 2))
    return KeyCounts(
        row_count,
        key_count,
        [key_hash for key_hash, _, _ in groups if key_hash is not None],
    )


def repartition_by_key(
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    row_count: int,
    hot_key_hashes: Sequence[int] = (),
) -> DataFrame:
    """Repartition by key to limit the rows each task sorts, without changing the result of ``latest_per_key``.

    Without this, a scan task would sort all the rows decompressed from its files. Only hot keys are still reduced
    in the scan tasks, because shuffling all their rows to one partition would cause skew.
    """
    spark = changes.sparkSession
    num_partitions = math.ceil(row_count / ROWS_PER_SORT.of(spark))
    if num_partitions <= 1:
        return changes
    if hot_key_hashes:
        is_hot_key = xxhash64(*map(column, key)).isin(*hot_key_hashes)
        changes = changes.filter(~is_hot_key).union(
            latest_per_key(changes.filter(is_hot_key), key, order_by)
        )
    return changes.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *map(column, key)
    )


def latest_per_key(
    changes: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on all other columns. Nulls rank lowest.

    The ordering is total, so the result does not depend on how changes were batched or replayed. Spark
    keeps only each task's top row per key before the shuffle, so hot keys do not cause skew.
    """
    tie_breakers = [
        to_sortable_column(field)
        for field in changes.schema
        if field.name not in (*key, *order_by)
    ]
    window_spec = Window.partitionBy(*map(column, key)).orderBy(
        *map(desc, [*map(column, order_by), *tie_breakers])
    )
    return (
        changes.withColumn("__rank", row_number().over(window_spec))
        .filter("__rank = 1")
        .drop("__rank")
    )


def count_out_of_order_keys(
    changes: DataFrame, key: Sequence[str], changed_at_col: str
) -> DataFrame:
    """Count ``changed_keys`` per ``item_name``, and how many have a newer change in an item that sorts earlier.

    Changes are first aggregated to one row per key and item, which bounds the window size even for hot keys.
    """
    keyed_df = changes.dropna(subset=[quote_name(name) for name in key])
    latest_df = keyed_df.groupBy("item_name", *map(column, key)).agg(
        F.max(column(changed_at_col)).alias("__newest")
    )
    running_max = F.max("__newest").over(
        Window.partitionBy(*map(column, key)).orderBy("item_name")
    )
    return (
        latest_df.withColumn("__overtaken", col("__newest") < running_max)
        .groupBy("item_name")
        .agg(
            count("*").alias("changed_keys"),
            count_if("__overtaken").alias("overtaken_keys"),
        )
    )


def deduplicate_by_content(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``content_cols``, keeping an arbitrary row. Streaming state stores only the content digests."""
    return (
        with_digest(df, content_cols)
        .dropDuplicates(list(DIGEST_COLUMNS))
        .drop(*DIGEST_COLUMNS)
    )


def with_content_digest(
    df: DataFrame, lineage_cols: Sequence[str], digest_col: str
) -> DataFrame:
    """Add ``digest_col``, a SHA-256 digest of all columns except ``lineage_cols``."""
    return df.withColumn(
        digest_col,
        content_sha256([name for name in df.columns if name not in lineage_cols]),
    )


def get_new_records(
    incoming_df: DataFrame,
    existing_df: DataFrame | None,
    lineage_cols: Sequence[str],
    digest_col: str,
    incoming_count: int,
) -> DataFrame:
    """Return incoming rows whose content is not in ``existing_df``, keeping the lowest lineage among duplicates.

    Both inputs must have the ``digest_col`` added by ``with_content_digest``. It is the only column of ``existing_df``
    that is read or shuffled, except that null digests (e.g. in rows written by other loads) are computed from the
    content columns. For small batches, the incoming hashes are broadcast so that only existing digests that might
    match are shuffled.
    """
    key = column(digest_col)
    window_spec = Window.partitionBy(key).orderBy(
        *map(column, [*lineage_cols, digest_col])
    )
    deduplicated_df = (
        incoming_df.withColumn("__rank", row_number().over(window_spec))
        .filter("__rank = 1")
        .drop("__rank")
    )
    if existing_df is None:
        return deduplicated_df
    content_cols = [
        name for name in incoming_df.columns if name not in (*lineage_cols, digest_col)
    ]
    existing_digests_df = (
        existing_df.filter(key.isNotNull())
        .select(key)
        .union(existing_df.filter(key.isNull()).select(content_sha256(content_cols)))
    )
    if incoming_count <= MAX_BROADCAST_KEYS.of(incoming_df.sparkSession):
        incoming_hashes_df = incoming_df.select(xxhash64(key).alias("__hash"))
        existing_digests_df = existing_digests_df.join(
            broadcast(incoming_hashes_df), xxhash64(key) == col("__hash"), "left_semi"
        )
    return deduplicated_df.join(
        existing_digests_df.distinct().toDF("__seen"), key == col("__seen"), "left_anti"
    )
