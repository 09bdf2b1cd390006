"""Compaction: merge the small files created by frequent appends into fewer, larger files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, pmod, xxhash64

from landfall.config import FeedLike, parse_feed
from landfall.errors import CountMismatchError
from landfall.functions.sql_text import column
from landfall.plans.loader import Loader
from landfall.sinks.keyed import KeyedTable
from landfall.sinks.partitions import in_partitions, partition_values
from landfall.sinks.table import Table
from landfall.sinks.watch import FileChangeDetector
from landfall.sources.tables import local_table

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class CompactionResult:
    """Compaction metrics. For an unpartitioned table, the old files remain in ``superseded_folder``."""

    files_rewritten: int = 0
    rows_rewritten: int = 0
    superseded_folder: str | None = None


def compact_target(
    spark: SparkSession,
    config: FeedLike,
    file_bytes: int = TARGET_FILE_BYTES,
    min_saving: float = 0.25,
) -> CompactionResult:
    """Compact a feed's target, merging in all changes for an upsert feed. Must not run while the feed is loading."""
    loader = Loader(spark, parse_feed(config))
    if loader.feed.merge:
        return CompactionResult(
            *KeyedTable(loader.target, loader.feed.merge).fold(everything=True)
        )
    return compact_table(loader.target, file_bytes, min_saving)


def compact_log(
    spark: SparkSession, config: FeedLike, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a feed's load log, which grows by one file per run. Feeds using the log may run concurrently.

    The compacted log is swapped in only if every feed's entry count and checkpoint are unchanged.
    """
    log = Loader(spark, parse_feed(config)).require_log()

    def summarize_by_feed(entries_df: DataFrame) -> DataFrame:
        by_feed = entries_df.groupBy(column(log.settings.table_field))
        return by_feed.agg(count("*"), F.max(column(log.settings.file_field)))

    return compact_table(log.table, file_bytes, min_saving=0, summary=summarize_by_feed)


def superseded_folders(spark: SparkSession, config: FeedLike) -> list[str]:
    """List the obsolete folders left by rewrites of a feed's tables and log, for a retention job to delete."""
    loader = Loader(spark, parse_feed(config))
    tables = [
        table
        for table in (*loader.tables, loader.log and loader.log.table)
        if table and table.exists()
    ]
    return [folder for table in tables for folder in table.superseded_folders()]


def compact_table(
    table: Table,
    file_bytes: int,
    min_saving: float,
    summary: Callable[[DataFrame], DataFrame] | None = None,
) -> CompactionResult:
    """Rewrite the partitions whose file count would drop by at least the fraction ``min_saving``.

    Other partitions are skipped to avoid rewriting full-size files just to merge a few small ones. An
    unpartitioned table is treated as a single partition. The data is unchanged, and readers use the
    old files until the new ones are fully written.
    """
    with table.lock:
        table.refresh()
        partition_columns = table.describe().partition_columns
        fragmented = _find_fragmented_partitions(
            table, partition_columns, file_bytes, min_saving
        )
        if not fragmented:
            return CompactionResult()
        file_count, row_count = (
            sum(partition[name] for partition in fragmented)
            for name in ("files", "rows")
        )
        if partition_columns:
            _rewrite_partitions(table, partition_columns, fragmented, row_count)
            return CompactionResult(file_count, row_count)
        return CompactionResult(
            file_count, row_count, _rewrite_table(table, fragmented[0].wanted, summary)
        )


def _find_fragmented_partitions(
    table: Table, columns: Sequence[str], file_bytes: int, min_saving: float
) -> list[Row]:
    keys = [column(name) for name in columns]
    files_df = (
        table.read()
        .groupBy(
            *keys, "_metadata.file_path", col("_metadata.file_size").alias("__bytes")
        )
        .count()
    )
    partition_stats_df = files_df.groupBy(
        partition_values(columns).alias("partition")
    ).agg(
        count("*").alias("files"),
        count_if(col("__bytes") < file_bytes / 2).alias("small"),
        F.sum("count").alias("rows"),
        ceil(F.sum("__bytes") / file_bytes).alias("wanted"),
    )
    file_reduction = col("files") - col("wanted")
    is_fragmented = (file_reduction > 1) | ((file_reduction == 1) & (col("small") > 1))
    return partition_stats_df.filter(
        is_fragmented & (file_reduction >= min_saving * col("files"))
    ).collect()


def _rewrite_table(
    table: Table, num_files: int, summary: Callable[[DataFrame], DataFrame] | None
) -> str:
    """Coalesce the table to about one file per task. Avoiding a shuffle preserves compression and data skipping."""
    metadata = table.describe()
    schema = table.read().schema
    detector = FileChangeDetector(
        lambda: table.spark.read.load(
            metadata.location, metadata.provider, schema, **table.options
        )
    )

    def verify(written_df: DataFrame) -> None:
        if summary is None:
            table.expecting(detector.rows.count())(written_df)
        elif Counter(summary(written_df).collect()) != Counter(
            summary(detector.rows).collect()
        ):
            raise CountMismatchError(
                str(table.name), detector.rows.count(), written_df.count()
            )

    return table.rewrite(detector.rows.coalesce(num_files), verify, late=detector)


def _rewrite_partitions(
    table: Table,
    partition_columns: Sequence[str],
    fragmented: list[Row],
    expected_count: int,
) -> None:
    """Rewrite partitions, hashing each one's input splits into one bucket per output file so large ones span tasks."""
    target_file_counts = {row.partition: row.wanted for row in fragmented}
    partition_filter = in_partitions(table.spark, partition_columns, target_file_counts)
    shuffle_columns = {
        "__partition": partition_values(partition_columns),
        "__origin": xxhash64("_metadata.file_path", "_metadata.file_block_start"),
    }
    df = table.read().filter(partition_filter).withColumns(shuffle_columns)
    df = df.join(
        local_table(
            table.spark,
            target_file_counts.items(),
            "__partition string, __wanted bigint",
        ),
        "__partition",
    )
    table.overwrite_partitions(
        df.repartition(
            sum(target_file_counts.values()),
            "__partition",
            pmod("__origin", "__wanted"),
        )
    )
    actual_count = table.read().filter(partition_filter).count()
    if actual_count != expected_count:
        raise CountMismatchError(str(table.name), expected_count, actual_count)
