"""Schema drift reports across all feeds, based on the column lists in the file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    equal_null,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    nullif,
    size,
    struct,
    when,
    zeroifnull,
)

from landfall.functions.layouts import diff_column_lists, classify_schema_drift
from landfall.operators.ordering import Ordering, with_preceding_aggregates
from landfall.reports.fleet import FleetSnapshot, is_true, target_name
from landfall.scratch import materialize


def schema_drift_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema check result for every landed file, with the first differing columns for a mismatch."""
    fleet = FleetSnapshot(spark, data_dir)
    target_columns = col("table_columns")
    source_columns = col("file_columns")
    verdict = when(col("unguarded"), "skipped").when(isnull(source_columns), "unknown")
    files = fleet.files_of(
        _feeds_with_targets(fleet).withColumn("unguarded", is_true("overwrite_schema"))
    )
    files = files.withColumn(
        "verdict",
        verdict.otherwise(classify_schema_drift(target_columns, source_columns)),
    )
    first_diff = when(
        col("verdict") == "mismatch",
        get(diff_column_lists(target_columns, source_columns), 0),
    )
    return files.withColumn("first", first_diff).selectExpr(
        "feed_id",
        "file_path",
        "verdict",
        "first.in_table.col_name AS table_column",
        "first.in_source.col_name AS source_column",
    )


def schema_drift_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare file and target schemas by position, with the file count and first item for each difference.

    Files are first grouped by folder and schema, so each distinct schema is compared once.
    """
    fleet = FleetSnapshot(spark, data_dir)
    schemas = (
        fleet.files.filter("file_columns IS NOT NULL")
        .groupBy("src_path", "file_columns")
        .agg(count("*").alias("file_count"), F.min("item_name").alias("first_item"))
    )
    differences = schemas.join(
        fleet.per_feed(_feeds_with_targets(fleet)), "src_path"
    ).select("*", inline(diff_column_lists(col("table_columns"), col("file_columns"))))
    status = (
        when(isnull("in_source"), "dropped")
        .when(isnull("in_table"), "added")
        .when(equal_null("in_table.col_name", "in_source.col_name"), "retyped")
        .otherwise("renamed")
    )
    return differences.groupBy(
        "feed_id",
        "column_pos",
        expr("in_table.col_name AS table_column"),
        expr("in_table.col_type AS table_type"),
        expr("in_source.col_name AS source_column"),
        expr("in_source.col_type AS source_type"),
        status.alias("status"),
    ).agg(
        F.sum("file_count").alias("file_count"), F.min("first_item").alias("first_item")
    )


def schema_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's schema versions, as runs of consecutive items whose first files share a schema."""
    fleet = FleetSnapshot(spark, data_dir)
    runs = (
        fleet.files.filter("file_columns IS NOT NULL")
        .groupBy("src_path", "item_name")
        .agg(min_by("file_columns", "file_path").alias("layout"))
        .selectExpr("*", "item_name AS last_item", "1 AS item_count")
    )
    name_order = fleet.name_order
    if name_order.block is not None:
        runs = materialize(
            _merge_runs_within_blocks(runs, name_order.block), "layout_runs"
        )
        name_order = Ordering.of(runs, "item_name")
    # The max of the preceding (name, layout) structs belongs to the previous run, so this acts as a lag.
    runs = with_preceding_aggregates(
        runs, ["src_path"], name_order, before=(F.max, struct("item_name", "layout"))
    )
    change = when(isnull("before"), "first").otherwise(
        classify_schema_drift(col("before.layout"), col("layout"))
    )
    runs = runs.withColumns(
        {"column_count": size("layout"), "change": nullif(change, lit("ok"))}
    )
    new_version_flag = isnotnull("change").cast("long")
    runs = with_preceding_aggregates(
        runs, ["src_path"], name_order, started=(F.sum, new_version_flag)
    )
    return runs.groupBy(
        "src_path", (zeroifnull("started") + new_version_flag).alias("version_no")
    ).agg(
        F.min("item_name").alias("first_item"),
        F.max("last_item").alias("last_item"),
        F.sum("item_count").alias("item_count"),
        F.max("column_count").alias("column_count"),
        F.max("change").alias("change_type"),
    )


def _merge_runs_within_blocks(items: DataFrame, block: Column) -> DataFrame:
    """Collapse consecutive items with the same block and schema into one run.

    Schemas rarely change, so the result is small.
    """
    block_window = Window.partitionBy("src_path", "block").orderBy("item_name")
    return (
        items.withColumn("block", block)
        .withColumn(
            "starts", ~lag("layout").over(block_window).eqNullSafe(col("layout"))
        )
        .withColumn("run", count_if("starts").over(block_window))
        .groupBy("src_path", "block", "run")
        .agg(
            F.min("item_name").alias("item_name"),
            F.max("item_name").alias("last_item"),
            count("*").alias("item_count"),
            any_value("layout").alias("layout"),
        )
    )


def _feeds_with_targets(fleet: FleetSnapshot) -> DataFrame:
    return fleet.feeds.join(
        fleet.catalog.filter("table_columns IS NOT NULL"),
        target_name() == col("object_name"),
    )
