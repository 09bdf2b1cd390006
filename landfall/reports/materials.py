"""Reports on a full-extract feed: the material master in ``landed_materials``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.text import normalize_code
from landfall.operators.snapshots import (
    find_conflicting_keys,
    diff_latest_snapshots,
    build_version_history,
)
from landfall.operators.transforms import apply_transforms, parse_transforms
from landfall.sources.tables import read_table
from landfall.workspace import Workspace

KEY = "material_code"
ATTRIBUTES = [
    "material_text",
    "created_on",
    "price",
    "weight_kg",
    "is_active",
    "priced_on",
    "dims",
    "plants",
]
TRACKED_STATE = ["price", "material_text", "is_active"]

REMOVE_SPACES = {"remove_spaces": {"Column_List": ["material_code", "material_text"]}}


def remove_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from the material codes and descriptions in all extracts."""
    return apply_transforms(
        read_table(spark, data_dir, "landed_materials"), parse_transforms(REMOVE_SPACES)
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials with conflicting records in one extract. A merge or history table keeps only one of them."""
    return find_conflicting_keys(_read_extracts(spark, data_dir), KEY, ATTRIBUTES)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materials inserted, updated or deleted between the previous extract and the latest one."""
    return diff_latest_snapshots(_read_extracts(spark, data_dir), KEY, ATTRIBUTES)


def snapshot_history(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write a table with one row per version of each material's price, text and status, and return it.

    If ``table`` is omitted, the table is created in a new workspace.
    """
    table = table or Workspace.create(spark).table_name("material_history")
    build_version_history(
        _read_extracts(spark, data_dir), KEY, TRACKED_STATE
    ).write.saveAsTable(table, "parquet", "overwrite")
    return spark.table(table)


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_materials").withColumn(
        KEY, normalize_code(col(KEY))
    )
