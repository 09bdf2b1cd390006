"""Load progress reports: backlog, latency, skipped items and load log anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    percentile_approx,
    when,
)

from landfall.operators.ordering import Ordering, with_preceding_aggregates
from landfall.reports.fleet import FleetSnapshot, aggregate_files_by_item

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def skipped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlogged items at or before an incremental feed's checkpoint, which no run will load."""
    fleet = FleetSnapshot(spark, data_dir)
    candidates = fleet.files_of(fleet.incremental_feeds()).filter(
        "item_name <= checkpoint_name"
    )
    candidates = candidates.withColumn(
        "reason", expr("if(item_name <= floor, 'below_floor', 'overtaken')")
    )
    return (
        aggregate_files_by_item(candidates, "feed_id", "table_name", "reason")
        .join(fleet.logged_items(), ["table_name", "item_name"], "left_anti")
        .select("feed_id", "item_name", "reason", "arrived_at", "total_bytes")
    )


def stray_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``landed`` or ``logged`` item names that sort after an incremental feed's next expected deliveries.

    Once logged, such a name becomes the checkpoint, and the feed keeps running without loading
    anything. An item that has only landed can still be removed; a logged one requires a rollback.
    """
    fleet = FleetSnapshot(spark, data_dir)
    next_day = fleet.files.agg(expr("string(date(max(modified_at)) + 1)")).scalar()
    next_name = concat(lower("src_table"), lit("_"), next_day).alias("next_name")
    feeds = fleet.incremental_feeds().select(
        "feed_id", "src_path", "table_name", next_name
    )
    landed = fleet.files_of(feeds).selectExpr(
        "feed_id", "next_name", "item_name", "false AS in_log"
    )
    logged = fleet.log.join(fleet.per_feed(feeds), "table_name").selectExpr(
        "feed_id", "next_name", "file_name", "true"
    )
    return (
        landed.union(logged)
        .filter("item_name >= next_name")
        .groupBy("feed_id", "item_name")
        .agg(expr("bool_or(NOT in_log) AS landed"), expr("bool_or(in_log) AS logged"))
    )


def items_changed_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that received a file after their last load and may be incomplete in the target.

    These items were either read mid-delivery or redelivered under the same name. A repair
    reloads them, and a ``ready_marker`` prevents the first case.
    """
    fleet = FleetSnapshot(spark, data_dir)
    return (
        aggregate_files_by_item(fleet.files_of(fleet.feeds), "feed_id", "table_name")
        .join(fleet.logged_items(), ["table_name", "item_name"])
        .filter("arrived_at > last_loaded_at")
        .select(
            "feed_id",
            "item_name",
            "last_loaded_at",
            "arrived_at",
            "file_count",
            "total_bytes",
        )
    )


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each incremental feed's backlog: pending items and bytes, oldest arrival and last load time."""
    fleet = FleetSnapshot(spark, data_dir)
    backlog = (
        fleet.pending_items()
        .groupBy("feed_id")
        .agg(
            count("*").alias("pending_items"),
            F.sum("total_bytes").alias("pending_bytes"),
            F.min("arrived_at").alias("oldest_pending_at"),
        )
    )
    feeds = fleet.incremental_feeds().join(fleet.per_feed(backlog), "feed_id", "left")
    return feeds.select(*backlog.columns, "last_loaded_at").fillna(
        0, ["pending_items", "pending_bytes"]
    )


def load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's p50, p90 and p99 latency, in seconds, from item arrival to first load.

    The quantiles use mergeable sketches, so a high-volume feed's delays are never shuffled to a single partition.
    """
    fleet = FleetSnapshot(spark, data_dir)
    items = aggregate_files_by_item(
        fleet.files_of(fleet.feeds), "feed_id", "table_name"
    )
    loaded = items.join(
        fleet.logged_items().filter("first_loaded_at IS NOT NULL"),
        ["table_name", "item_name"],
    )
    delay_seconds = expr("double(CAST(first_loaded_at - arrived_at AS decimal(25, 6)))")
    return (
        loaded.groupBy("feed_id")
        .agg(
            count("*").alias("item_count"),
            percentile_approx(
                delay_seconds, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "feed_id",
            "item_count",
            "at[0] AS p50_seconds",
            "at[1] AS p90_seconds",
            "at[2] AS p99_seconds",
        )
    )


def load_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the load log per table for entries that checkpoint lookups miss, duplicates and loads out of name order.

    A ``feed_count`` of 0 indicates a retired table; more than 1 means several feeds share a checkpoint.
    """
    fleet = FleetSnapshot(spark, data_dir)
    entries = fleet.log.selectExpr(
        "file_name",
        "loaded_at",
        "coalesce(upper(trim(table_name)), '') AS table_key",
        "file_name IS NOT NULL AND table_name <=> table_key AS visible",
    )
    entries = entries.groupBy(*entries.columns).count()
    # Timestamp ties are broken by ascending name, so a preceding entry with a greater name loaded strictly earlier.
    comparable_name = expr("if(visible AND loaded_at IS NOT NULL, file_name, NULL)")
    load_order = Ordering.of(fleet.log, "loaded_at", "file_name")
    entries = with_preceding_aggregates(
        entries, ["table_key"], load_order, greatest_before=(F.max, comparable_name)
    )
    out_of_order_count = when(
        col("greatest_before") > comparable_name, col("count")
    ).otherwise(0)
    table_stats = entries.groupBy("table_key").agg(
        expr("sum(count) AS entries"),
        expr("sum(if(visible, 0, count)) AS hidden_entries"),
        expr("count(DISTINCT if(visible, file_name, NULL)) AS item_count"),
        F.sum(out_of_order_count).alias("out_of_order_entries"),
    )
    feed_counts = fleet.feeds.groupBy(col("table_name").alias("table_key")).agg(
        count("*").alias("feeds")
    )
    return table_stats.join(feed_counts, "table_key", "left").selectExpr(
        "table_key",
        "entries",
        "hidden_entries",
        "item_count",
        "entries - hidden_entries - item_count AS repeated_entries",
        "out_of_order_entries",
        "coalesce(feeds, 0) AS feed_count",
    )
