"""Queries for inspecting a feed's tables and load log, and reconciling the two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit, when

from landfall.config import Feed, FeedLike, parse_feed
from landfall.functions.sql_text import column
from landfall.plans.loader import Loader
from landfall.results import LoadResult
from landfall.sinks.keyed import KeyedTable
from landfall.sinks.table import Table


def read_target(spark: SparkSession, config: FeedLike) -> DataFrame:
    """Return the current rows of a feed's target. For an upsert feed, deleted keys are excluded."""
    loader = Loader(spark, parse_feed(config))
    loader.target.refresh()
    if loader.feed.merge:
        return KeyedTable(loader.target, loader.feed.merge).current_rows()
    return _move_item_column_first(loader.target.read(), loader.feed)


def read_quarantine(spark: SparkSession, config: FeedLike) -> DataFrame:
    """Return a feed's quarantined rows, untransformed, with their rejection ``reasons``."""
    loader = Loader(spark, parse_feed(config))
    return _move_item_column_first(
        _refresh_and_read(loader.require_quarantine()), loader.feed
    )


def read_log(spark: SparkSession, config: FeedLike) -> DataFrame:
    """Return the log entries written by a feed's runs, one per load and item, with row counts."""
    return (
        Loader(spark, parse_feed(config))
        .require_log()
        .entries()
        .filter("load_id IS NOT NULL")
    )


def load_history(spark: SparkSession, config: FeedLike) -> DataFrame:
    """Return a feed's log entries with each item's current row count as ``rows_in_target``.

    This reveals missing and duplicate rows even after the source files have been deleted.
    """
    loader = Loader(spark, parse_feed(config))
    entries_df = read_log(spark, config)
    if not loader.target.exists():
        return entries_df.withColumn("rows_in_target", lit(0).cast("long"))
    by_item = _refresh_and_read(loader.target).groupBy(
        column(loader.feed.source.lineage.item).alias("item_name")
    )
    target_counts_df = by_item.agg(count("*").alias("rows_in_target"))
    return entries_df.join(target_counts_df, "item_name", "left").fillna(
        0, "rows_in_target"
    )


def rows_of_load(
    spark: SparkSession, config: FeedLike, load_result: LoadResult
) -> DataFrame:
    """Return the rows that one run added to the target, for incremental downstream processing."""
    return read_target(spark, config).filter(
        _written_by_load(parse_feed(config), load_result)
    )


def partition_growth(
    spark: SparkSession, config: FeedLike, load_result: LoadResult
) -> DataFrame:
    """Return ``rows_before, rows_added, rows_after, items_added`` per target partition for the latest run.

    Late-arriving rows are written to old partitions, so anything derived from those must be recomputed.
    """
    loader = Loader(spark, parse_feed(config))
    is_added = _written_by_load(loader.feed, load_result)
    item_col = column(loader.feed.source.lineage.item)
    by_partition = _refresh_and_read(loader.target).groupBy(
        *map(column, loader.target.describe().partition_columns)
    )
    return by_partition.agg(
        count_if(~is_added).alias("rows_before"),
        count_if(is_added).alias("rows_added"),
        count("*").alias("rows_after"),
        count_distinct(when(is_added, item_col)).alias("items_added"),
    )


def _written_by_load(feed: Feed, result: LoadResult) -> Column:
    """Build a filter on the load ID. Only rows from a stream or a feed with ``stamp_load_id`` have one."""
    return (
        lit(False)
        if result.load_id is None
        else column(feed.source.lineage.load).eqNullSafe(result.load_id)
    )


def _move_item_column_first(df: DataFrame, feed: Feed) -> DataFrame:
    """Move the item column to the front if it is a partition column, since tables list those last."""
    item_column = feed.source.lineage.item
    ordered_columns = sorted(df.columns, key=lambda name: name != item_column)
    return (
        df.select(*map(column, ordered_columns))
        if item_column in feed.partition_by
        else df
    )


def _refresh_and_read(table: Table) -> DataFrame:
    table.refresh()
    return table.read()
