"""Dry-run reports that show what each feed's next runs would do, without loading any data."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    exists,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from landfall.config import WRITE_MODES
from landfall.operators.ordering import numbered
from landfall.operators.packing import pack_runs
from landfall.operators.transforms import TRANSFORMS
from landfall.reports.fleet import (
    FleetSnapshot,
    aggregate_files_by_item,
    is_one_of,
    is_table_format,
    is_true,
    target_name,
)

MAX_RUN_BYTES = 256 * 1024 * 1024

_TARGET_SETTINGS = ("tgt_catalog", "tgt_schema", "tgt_table")
_REQUIRED_SETTINGS = (
    "src_table",
    "src_format",
    "src_path",
    *_TARGET_SETTINGS,
    "tgt_table_type",
)


def checkpoint_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's checkpoint: its maximum logged item name, or its ``floor`` if it was never loaded."""
    feeds = FleetSnapshot(spark, data_dir).feeds_with_checkpoints()
    return feeds.select("feed_id", "table_name", "checkpoint_name", "never_loaded")


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what each feed's next run would read, in load order: its whole path, latest item or all pending items."""
    fleet = FleetSnapshot(spark, data_dir)
    files = fleet.files_of(
        fleet.feeds_with_checkpoints().filter("selection IS NOT NULL")
    )
    files = files.filter("selection != 'incremental' OR item_name > checkpoint_name")
    files = files.withColumn(
        "item_name", expr("if(selection = 'snapshot', NULL, item_name)")
    )
    # Incremental feeds get one step per pending item; single-item feeds keep only the latest item by name.
    steps = (
        aggregate_files_by_item(files, "feed_id", "selection")
        .groupBy(
            "feed_id",
            "selection",
            expr("if(selection = 'incremental', item_name, NULL)"),
        )
        .agg(F.max(struct("item_name", "file_count", "total_bytes")).alias("step"))
        .select("feed_id", "selection", "step.*")
    )
    steps = numbered(steps, ["feed_id"], fleet.name_order, "load_order")
    return steps.select(
        "feed_id", "load_order", "selection", "item_name", "file_count", "total_bytes"
    )


def config_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate feed configs and return one row per feed and problem.

    A feed that is missing a required setting is not checked further.
    """
    fleet = FleetSnapshot(spark, data_dir)
    folders = (
        fleet.files.select("src_path").distinct().withColumn("has_files", lit(True))
    )
    schemas = fleet.catalog.filter("object_kind = 'schema'").select("object_name")
    feeds = fleet.feeds.join(folders, "src_path", "left").join(
        schemas, expr("object_name = lower(tgt_catalog || '.' || tgt_schema)"), "left"
    )

    is_external = is_one_of("tgt_table_type", "external")
    src_path, tgt_path = (
        expr(f"trim(TRAILING '/' FROM {path}) || '/'")
        for path in ("src_path", "tgt_location")
    )
    latest_only, whole_path, after_checkpoint = map(
        is_true, ("read_max", "read_whole_path", "read_after_checkpoint")
    )
    checks = {
        "location_overlap": is_external
        & (src_path.startswith(tgt_path) | tgt_path.startswith(src_path)),
        "flag_conflict": (latest_only & whole_path)
        | when(latest_only | whole_path, after_checkpoint).otherwise(is_table_format()),
        "empty_source": isnull("has_files"),
        "schema_not_found": isnull("object_name"),
        "bad_mode": ~is_one_of("load_mode", *WRITE_MODES),
        "unknown_transform": exists("transforms.transform_name", _is_unknown_transform),
    }
    is_incomplete = _any_unset(*_REQUIRED_SETTINGS) | (
        is_external & _any_unset("tgt_location")
    )
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    problems = when(is_incomplete, lit(["missing_setting"])).otherwise(problems)
    return feeds.select("feed_id", explode(problems).alias("problem"))


def missing_target_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the columns of each missing target table from the first file of the next item to load."""
    fleet = FleetSnapshot(spark, data_dir)
    feeds = fleet.feeds_with_checkpoints().filter(
        ~_any_unset("src_table", *_TARGET_SETTINGS)
    )
    feeds = feeds.withColumns(
        {"target_name": target_name(), "newest_only": is_true("read_max")}
    )
    feeds = feeds.join(fleet.catalog, expr("target_name = object_name"), "left_anti")
    first_files = (
        fleet.files_of(feeds)
        .filter(
            "file_columns IS NOT NULL AND (newest_only OR item_name > checkpoint_name)"
        )
        .groupBy("feed_id", "target_name", "newest_only", "item_name")
        .agg(F.min(struct("item_name", "file_path", "file_columns")).alias("file"))
    )
    selected_files = first_files.groupBy("feed_id", "target_name", "newest_only").agg(
        expr("if(newest_only, max(file), min(file)) AS file")
    )
    return selected_files.select("*", posexplode("file.file_columns")).selectExpr(
        "feed_id",
        "pos + 1 AS column_pos",
        "target_name",
        "col.col_name AS column_name",
        "col.col_type AS column_type",
    )


def catch_up_runs(
    spark: SparkSession, data_dir: str, max_run_bytes: int = MAX_RUN_BYTES
) -> DataFrame:
    """Plan the runs each incremental feed would need to clear its backlog with ``max_batch_bytes`` set."""
    fleet = FleetSnapshot(spark, data_dir)
    return pack_runs(
        fleet.pending_items().select("feed_id", "item_name", "total_bytes"),
        fleet.name_order,
        max_run_bytes,
    )


def unclaimed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned objects: any ``folder``, ``table`` or ``log`` key that no feed config references.

    Orphaned folders hold data that is never loaded; tables and log keys are left by retired or misspelled feeds.
    ``entries`` counts the files or log rows, and ``last_active_at`` is their latest timestamp.
    """
    fleet = FleetSnapshot(spark, data_dir)

    def find_orphans(kind: str, objects: DataFrame, join_key: Column) -> DataFrame:
        summary = objects.toDF("name", "at").groupBy(lit(kind).alias("kind"), "name")
        summary = summary.agg(
            count("*").alias("entries"), F.max("at").alias("last_active_at")
        )
        return summary.join(
            fleet.per_feed(fleet.feeds), col("name") == join_key, "left_anti"
        )

    tables = fleet.catalog.filter("object_kind != 'schema'").selectExpr(
        "object_name", "CAST(NULL AS timestamp_ntz)"
    )
    return (
        find_orphans(
            "folder", fleet.files.select("src_path", "modified_at"), col("src_path")
        )
        .union(find_orphans("table", tables, target_name()))
        .union(
            find_orphans(
                "log", fleet.log.select("table_name", "loaded_at"), col("table_name")
            )
        )
    )


def _is_unknown_transform(name: Column) -> Column:
    return name.isNull() | ~name.isin(*TRANSFORMS)


def _any_unset(*settings: str) -> Column:
    return reduce(or_, (expr(f"coalesce({setting}, '') = ''") for setting in settings))
