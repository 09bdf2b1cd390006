"""A snapshot of all feeds as four tables: feed configs, landed files, the load log and the catalog.

The file listing and log grow without bound and are skewed toward a few landing folders. Reports
therefore aggregate the log to one row per feed, join it to the files with a size-checked broadcast,
and never shuffle files by folder alone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    upper,
    when,
)

from landfall.config import TABLE_FORMATS
from landfall.functions.items import initial_checkpoint_name
from landfall.operators.joins import broadcast_if_few
from landfall.operators.ordering import Ordering
from landfall.sources.tables import read_table
from landfall.tuning import MAX_BROADCAST_FEEDS

# Columns of ``feed_configs`` that may be omitted if no feed sets them.
_OPTIONAL_SETTINGS = ("read_whole_path", "floor", "no_floor")


class FleetSnapshot:
    """The tables of one snapshot and the transformations shared across reports."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def feeds(self) -> DataFrame:
        """Feed configs, each with the ``table_name`` that identifies it in the load log."""
        configs = read_table(self.spark, self.data_dir, "feed_configs")
        defaults = {
            name: lit(None).cast("string")
            for name in _OPTIONAL_SETTINGS
            if name not in configs.columns
        }
        return configs.withColumns({**defaults, "table_name": upper("src_table")})

    @cached_property
    def files(self) -> DataFrame:
        return _normalize_null_entries(
            read_table(self.spark, self.data_dir, "landing_files"), "file_columns"
        )

    @cached_property
    def log(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "load_log")

    @cached_property
    def catalog(self) -> DataFrame:
        return _normalize_null_entries(
            read_table(self.spark, self.data_dir, "catalog_objects"), "table_columns"
        )

    @cached_property
    def name_order(self) -> Ordering:
        return Ordering.of(self.files, "item_name")

    @cached_property
    def _feed_count(self) -> int:
        return self.feeds.count()

    def per_feed(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame with at most one row per feed for a join, broadcasting it if small enough."""
        return broadcast_if_few(df, self._feed_count, MAX_BROADCAST_FEEDS)

    def feeds_with_checkpoints(self) -> DataFrame:
        """Return configs with ``floor``, ``checkpoint_name``, ``never_loaded``, ``last_loaded_at`` and ``selection``."""
        log_summary = self.log.groupBy("table_name").agg(
            F.max("file_name").alias("greatest_logged"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        floor = when(is_true("no_floor"), "").when(col("floor") != "", col("floor"))
        floor = floor.otherwise(initial_checkpoint_name(col("src_table")))
        selection = (
            when(
                is_true("read_whole_path") | (is_true("read_max") & is_table_format()),
                "snapshot",
            )
            .when(is_true("read_max"), "newest")
            .when(~is_table_format(), "incremental")
        )
        return self.feeds.join(log_summary, "table_name", "left").withColumns(
            {
                "floor": floor,
                "checkpoint_name": coalesce("greatest_logged", floor),
                "never_loaded": isnull("greatest_logged"),
                "selection": when(isnotnull("src_table"), selection),
            }
        )

    def incremental_feeds(self) -> DataFrame:
        return self.feeds_with_checkpoints().filter("selection = 'incremental'")

    def files_of(self, feeds: DataFrame) -> DataFrame:
        """Join files to the given feeds on ``src_path``, returning one row per file and feed."""
        return self.files.join(self.per_feed(feeds), "src_path")

    def pending_items(self) -> DataFrame:
        """Return the items after each incremental feed's checkpoint."""
        return aggregate_files_by_item(
            self.files_of(self.incremental_feeds()).filter(
                "item_name > checkpoint_name"
            ),
            "feed_id",
        )

    def logged_items(self) -> DataFrame:
        """Return one row per logged ``table_name, item_name``, with ``first_loaded_at`` and ``last_loaded_at``."""
        items = self.log.groupBy("table_name", col("file_name").alias("item_name"))
        return items.agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )


def aggregate_files_by_item(files: DataFrame, *keys: str) -> DataFrame:
    """Aggregate files by ``keys`` and item into ``file_count, total_bytes, empty_files`` and latest ``arrived_at``."""
    return files.groupBy(*keys, "item_name").agg(
        expr("count(*) AS file_count"),
        expr("sum(size_bytes) AS total_bytes"),
        expr("count_if(size_bytes = 0) AS empty_files"),
        expr("max(modified_at) AS arrived_at"),
    )


def is_one_of(setting: str, *values: str) -> Column:
    """Check whether the lowercased setting is one of ``values``. Null evaluates to false."""
    return coalesce(lower(setting).isin(*values), lit(False))


def is_true(flag: str) -> Column:
    return is_one_of(flag, "true")


def is_table_format() -> Column:
    return is_one_of("src_format", *TABLE_FORMATS)


def target_name() -> Column:
    """Return the fully qualified target name as it appears in the catalog, or null if any part is null."""
    return expr("lower(tgt_catalog || '.' || tgt_schema || '.' || tgt_table)")


def _normalize_null_entries(df: DataFrame, column_name: str) -> DataFrame:
    """Replace null entries in a column list with a struct of null name and type, so both forms compare equal."""
    return df.withColumn(
        column_name, arrays_zip(f"{column_name}.col_name", f"{column_name}.col_type")
    )
