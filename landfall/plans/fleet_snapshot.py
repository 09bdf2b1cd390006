"""Snapshot the metadata of a fleet of feeds into the four tables used by the fleet reports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landfall.config import LineageColumns, TableName
from landfall.functions.layouts import COLUMN_LIST_TYPE
from landfall.functions.sql_text import quote_name
from landfall.operators.transforms import get_transform_entries
from landfall.sinks.keyed import KEYED_COLUMNS
from landfall.sinks.table import Table
from landfall.sources.batch import Layout
from landfall.sources.listing import list_landed_files
from landfall.sources.tables import local_table, table_path

# Maps each string column of ``feed_configs`` to its key path in a feed config.
_SETTING_PATHS = {
    **{
        name: ("extracts", name)
        for name in (
            "src_system",
            "src_database",
            "src_table",
            "src_format",
            "src_path",
        )
    },
    **{
        name: ("extracts", name)
        for name in (
            "read_max",
            "read_after_checkpoint",
            "read_whole_path",
            "deep_clone",
        )
    },
    **{name: ("extracts", "checkpoint_info", name) for name in ("floor", "no_floor")},
    **{
        name: ("loads", name)
        for name in (
            "tgt_catalog",
            "tgt_schema",
            "tgt_table",
            "tgt_table_type",
            "tgt_location",
        )
    },
    "load_mode": ("loads", "load_params", "mode"),
    "load_format": ("loads", "load_params", "format"),
    "overwrite_schema": ("loads", "load_params", "overwriteSchema"),
}
_TRANSFORM_SCHEMA = "struct<transform_name:string,column_list:array<string>,dt_src_format:string,dt_target_format:string>"


def take_fleet_snapshot(
    spark: SparkSession, configs: Sequence[Mapping], data_dir: str
) -> None:
    """Write ``feed_configs``, ``landing_files``, ``load_log`` and ``catalog_objects`` to a new folder.

    A feed's ID is its 1-based position in ``configs``. Configs are deliberately not validated,
    so that the preflight report can flag their errors.
    """
    folders = {
        path: _get_nested(config, "extracts", "src_format") or ""
        for config in configs
        if (path := _get_source_path(config))
    }
    tables = {
        "feed_configs": _build_feed_configs(spark, configs),
        "landing_files": list_landed_files(spark, folders),
        "load_log": _read_load_logs(spark, configs),
        "catalog_objects": local_table(
            spark,
            {
                entry[0]: entry
                for config in configs
                for entry in _iter_catalog_objects(spark, config)
            }.values(),
            f"object_name string, object_kind string, table_columns {COLUMN_LIST_TYPE}",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))


def _build_feed_configs(spark: SparkSession, configs: Sequence[Mapping]) -> DataFrame:
    def to_optional_str(value: object) -> str | None:
        return None if value is None else str(value)

    rows = [
        (
            feed_id,
            *(
                to_optional_str(_get_nested(config, *keys))
                for keys in _SETTING_PATHS.values()
            ),
            list(_iter_transform_rows(config)),
        )
        for feed_id, config in enumerate(configs, start=1)
    ]
    settings_ddl = ", ".join(f"{name} string" for name in _SETTING_PATHS)
    return local_table(
        spark,
        rows,
        f"feed_id bigint, {settings_ddl}, transforms array<{_TRANSFORM_SCHEMA}>",
    )


def _iter_transform_rows(config: Mapping) -> Iterator[tuple]:
    for name, settings in get_transform_entries(config.get("transforms")):
        formats = (
            _get_nested(settings, "params", key)
            for key in ("dt_src_format", "dt_target_format")
        )
        yield name, _get_nested(settings, "Column_List"), *formats


def _read_load_logs(spark: SparkSession, configs: Sequence[Mapping]) -> DataFrame:
    """Union the entries of the distinct load logs referenced by the configs."""
    logs = {}
    for config in configs:
        checkpoint_info = _get_nested(config, "extracts", "checkpoint_info") or {}
        table = _find_table(
            spark, TableName(*map(checkpoint_info.get, ("catalog", "schema", "table")))
        )
        if table is not None:
            log_df = table.read()
            fields = (
                quote_name(checkpoint_info.get(f"{kind}_field") or f"{kind}_name")
                for kind in ("file", "table")
            )
            loaded_at = "loaded_at" if "loaded_at" in log_df.columns else "NULL"
            logs[str(table.name).lower()] = log_df.selectExpr(
                *fields, f"CAST({loaded_at} AS timestamp_ntz)"
            )
    empty_df = local_table(
        spark, [], "file_name string, table_name string, loaded_at timestamp_ntz"
    )
    return reduce(DataFrame.union, logs.values(), empty_df)


def _iter_catalog_objects(spark: SparkSession, config: Mapping) -> Iterator[tuple]:
    """Yield catalog entries for a feed's target database and table, if they exist."""
    name = TableName(
        *(
            _get_nested(config, "loads", key)
            for key in ("tgt_catalog", "tgt_schema", "tgt_table")
        )
    )
    if all(name) and Table(spark, name).has_database():
        yield ".".join(name[:2]).lower(), "schema", None
    table = _find_table(spark, name)
    if table is not None:
        added_columns = {
            *LineageColumns.prefixed(
                _get_nested(config, "extracts", "lineage_prefix") or ""
            ),
            *KEYED_COLUMNS,
        }
        added_columns.add(
            _get_nested(config, "loads", "load_params", "partition_by_month", "into")
        )
        columns = [
            column
            for column in Layout.of(table.read().schema).columns
            if column[0] not in added_columns
        ]
        yield ".".join(name).lower(), (
            "external" if table.describe().external else "managed"
        ), columns


def _find_table(spark: SparkSession, name: TableName) -> Table | None:
    table = Table(spark, name)
    if not (all(name) and table.has_database() and table.exists()):
        return None
    table.refresh()
    return table


def _get_source_path(config: Mapping) -> str | None:
    return _get_nested(config, "extracts", "src_path")


def _get_nested(section: object, *keys: str):
    for key in keys:
        section = section.get(key) if isinstance(section, Mapping) else None
    return section
