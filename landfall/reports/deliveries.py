"""Delivery reports: inventory, delivery gaps, file size anomalies and purge candidates."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, date_sub, expr, lead, lit

from landfall.functions.dates import utc_timestamp_literal
from landfall.functions.items import parse_item_timestamp
from landfall.operators.joins import broadcast_if_few
from landfall.operators.ordering import numbered
from landfall.reports.fleet import FleetSnapshot, aggregate_files_by_item

PURGE_LOADED_BEFORE = datetime(2024, 1, 20)
FORECAST_FROM = datetime(2024, 2, 1)

# Histogram bins per unit of log size: each bin spans under 1% in file size, with at most about 5,600 bins.
_STEPS = 128


def landing_item_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivery with its size, arrival time, rank by name and the timestamp parsed from its name.

    A null ``named_at`` indicates a nonstandard name, which can advance a checkpoint past future items.
    """
    fleet = FleetSnapshot(spark, data_dir)
    items = numbered(
        aggregate_files_by_item(fleet.files, "src_path"),
        ["src_path"],
        fleet.name_order,
        "name_rank",
    )
    return items.withColumn("named_at", parse_item_timestamp(col("item_name")))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's date ranges with no deliveries. A gap that reaches the latest date is ``still_open``."""
    files = FleetSnapshot(spark, data_dir).files
    last_day = files.agg(F.max("modified_at").cast("date")).scalar()
    # Deduplicate to one row per folder and day, so window size is bounded by the number of days, not files.
    days = files.select(
        "src_path", col("modified_at").cast("date").alias("day")
    ).distinct()
    next_day = lead("day").over(Window.partitionBy("src_path").orderBy("day"))
    gaps = days.withColumn("next_day", next_day).withColumn(
        "gap_end", coalesce(date_sub("next_day", 1), last_day)
    )
    return gaps.filter("gap_end > day").selectExpr(
        "src_path",
        "date_add(day, 1) AS gap_start",
        "gap_end",
        "datediff(gap_end, day) AS gap_days",
        "next_day IS NULL AS still_open",
    )


def landing_purge_list(
    spark: SparkSession, data_dir: str, loaded_before: datetime = PURGE_LOADED_BEFORE
) -> DataFrame:
    """List items that every feed reading their folder loaded before ``loaded_before``. Nothing is deleted.

    A folder's latest item is always retained, since a feed that reads only the latest would need it again.
    """
    fleet = FleetSnapshot(spark, data_dir)
    latest_items = fleet.files.groupBy("src_path").agg(
        F.max("item_name").alias("newest_item")
    )
    feeds = (
        fleet.feeds.select("src_path", "table_name")
        .distinct()
        .join(latest_items, "src_path")
    )
    candidates = aggregate_files_by_item(
        fleet.files_of(feeds).filter("item_name < newest_item"),
        "src_path",
        "table_name",
    )
    is_before_cutoff = coalesce(
        col("first_loaded_at") < utc_timestamp_literal(loaded_before), lit(False)
    )
    return (
        candidates.join(fleet.logged_items(), ["table_name", "item_name"], "left")
        .groupBy("src_path", "item_name", "file_count", "total_bytes")
        .agg(bool_and(is_before_cutoff).alias("loaded_by_all"))
        .filter("loaded_by_all")
        .drop("loaded_by_all")
    )


def file_size_forecast(
    spark: SparkSession, data_dir: str, forecast_from: datetime = FORECAST_FROM
) -> DataFrame:
    """Return each new file's expected log size and flag file sizes that are off by more than a factor of ten.

    The expected size is the median of the folder's earlier files for the same day type (weekday or
    weekend), so it is robust to past truncated or oversized files. Medians are computed from
    histograms, which are small, mergeable across tasks and deterministic.
    """
    files = FleetSnapshot(spark, data_dir).files.selectExpr(
        "*",
        "log1p(greatest(size_bytes, 0)) AS log_size",
        "weekday(modified_at) >= 5 AS weekend",
    )
    is_new = col("modified_at") >= utc_timestamp_literal(forecast_from)
    size_bin = F.round(col("log_size") * _STEPS).alias("step")
    histogram = files.filter(~is_new).groupBy("src_path", "weekend", size_bin).count()
    day_type_window = Window.partitionBy("src_path", "weekend")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(day_type_window.orderBy("step")),
            "half": F.sum("count").over(day_type_window) / 2,
        }
    )
    medians = (
        cumulative_counts.filter("half BETWEEN up_to - count AND up_to")
        .groupBy("src_path")
        .agg(
            expr("avg(step) FILTER (WHERE weekend) AS on_weekends"),
            expr("avg(step) FILTER (WHERE NOT weekend) AS on_weekdays"),
        )
    )
    medians = broadcast_if_few(medians, files.select("src_path").distinct().count())
    expected = (
        expr(
            "coalesce(if(weekend, on_weekends, on_weekdays), on_weekdays, on_weekends)"
        )
        / _STEPS
    )
    is_outlier = F.abs(col("log_size") - expected) > math.log(10)
    return (
        files.filter(is_new)
        .join(medians, "src_path")
        .select(
            "file_path",
            "src_path",
            "size_bytes",
            expected.alias("expected_log_size"),
            is_outlier.alias("suspicious"),
        )
    )
