"""Feed configuration: source (``extracts``), transformations (``transforms``) and target (``loads``).

The whole config is validated at parse time, so an invalid config fails before any data is
loaded. See the README for all settings.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from landfall import storage
from landfall.errors import ConfigError, ConfigNotFoundError
from landfall.functions.dates import ISO_DATE
from landfall.functions.items import INITIAL_CHECKPOINT_SUFFIX
from landfall.functions.sql_text import quote_name
from landfall.operators.transforms import DeriveMonth, Transform, parse_transforms

# Formats whose path points to a single table rather than a landing folder of items.
TABLE_FORMATS = ("delta",)


class ReadMode(Enum):
    """Strategy for selecting the source data to read in a run."""

    INCREMENTAL = "incremental"
    NEWEST = "newest"
    SNAPSHOT = "snapshot"
    CLONE = "clone"


class WriteMode(Enum):
    """Spark's four save modes, plus deduplicating append and upsert, which both read existing rows."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    IGNORE = "ignore"
    ERROR = "error"
    APPEND_UNSEEN = "append_unseen"
    UPSERT = "upsert"

    @property
    def accumulates(self) -> bool:
        return self in (WriteMode.APPEND, WriteMode.APPEND_UNSEEN, WriteMode.UPSERT)


# Valid values for ``load_params.mode``, matching Spark's save modes.
WRITE_MODES = {
    "append": WriteMode.APPEND,
    "overwrite": WriteMode.OVERWRITE,
    "ignore": WriteMode.IGNORE,
    "error": WriteMode.ERROR,
    "errorifexists": WriteMode.ERROR,
}


class TableName(NamedTuple):
    """Fully qualified table name. ``str()`` returns it quoted for use in SQL."""

    catalog: str
    database: str
    table: str

    def __str__(self) -> str:
        return ".".join(map(quote_name, self))

    @property
    def in_catalog(self) -> str:
        """Quoted ``database.table`` name for statements that do not accept a catalog."""
        return ".".join(map(quote_name, self[1:]))


class LineageColumns(NamedTuple):
    """Names of the lineage columns added during a load: row origin, load ID and date, and content hash."""

    item: str = "item_name"
    file: str = "file_name"
    line: str = "line_no"
    load: str = "load_id"
    day: str = "load_day"
    digest: str = "row_digest"

    @classmethod
    def prefixed(cls, prefix: str) -> LineageColumns:
        return cls(*(prefix + name for name in cls()))


@dataclass(frozen=True)
class SourceConfig:
    """Source settings from the ``extracts`` section."""

    table: TableName
    format: str
    path: str
    selection: ReadMode
    options: Mapping[str, str]
    schema: str | None
    max_batch_bytes: int | None
    ready_marker: str | None
    drop_repeats: bool
    state_partitions: int | None
    lineage: LineageColumns

    def option(self, name: str, default: str | None = None) -> str | None:
        """Look up a read option. Names are case-insensitive, as in Spark."""
        return next(
            (
                value
                for key, value in self.options.items()
                if key.lower() == name.lower()
            ),
            default,
        )

    def flag(self, name: str) -> bool:
        return self.option(name, "false").lower() == "true"


@dataclass(frozen=True)
class TargetConfig:
    """Target settings from ``loads``. Managed tables have no location; ``partition_by=None`` uses the job default."""

    name: TableName
    location: str | None
    mode: WriteMode
    format: str
    options: Mapping[str, str]
    partition_by: tuple[str, ...] | None
    overwrite_schema: bool
    atomic_overwrite: bool
    load_until_drift: bool
    stamp_load_id: bool


@dataclass(frozen=True)
class LoadLogConfig:
    """Load log settings: the log table, the feed's key in it and the initial checkpoint."""

    name: TableName
    file_field: str
    table_field: str
    feed_key: str
    floor: str


@dataclass(frozen=True)
class QuarantineConfig:
    """Quarantine settings: the table for rejected rows and the validation rules applied in addition to parsing."""

    name: TableName
    key: tuple[str, ...]
    bad_dates: bool


@dataclass(frozen=True)
class MergeConfig:
    """Upsert settings: merge key, ordering used to select the latest change, delete condition and key bucketing."""

    key: tuple[str, ...]
    order_by: tuple[str, ...]
    delete_when: str
    buckets: int
    key_span: int | None


@dataclass(frozen=True)
class Feed:
    """Configuration for loading one source table into one target table."""

    source: SourceConfig
    transforms: tuple[Transform, ...]
    target: TargetConfig
    log: LoadLogConfig | None
    quarantine: QuarantineConfig | None
    merge: MergeConfig | None

    @property
    def partition_by(self) -> tuple[str, ...]:
        """Partition columns for a new target. By default, appended items each get a partition so one can be dropped."""
        if self.target.partition_by is not None:
            return self.target.partition_by
        has_items = self.source.selection in (ReadMode.INCREMENTAL, ReadMode.NEWEST)
        is_append = self.target.mode in (WriteMode.APPEND, WriteMode.APPEND_UNSEEN)
        return (self.source.lineage.item,) if has_items and is_append else ()


FeedLike = Feed | Mapping[str, Any]


def parse_feed(config: FeedLike) -> Feed:
    """Validate a config and parse it into a ``Feed``. An existing ``Feed`` is returned unchanged."""
    if isinstance(config, Feed):
        return config
    root = _ConfigSection("config", config)
    extracts = root.section("extracts")
    loads = root.section("loads")
    target = _parse_target(loads)
    source = _parse_source(extracts, default_catalog=target.name.catalog)
    merge = (
        _parse_merge(loads.section("merge"))
        if target.mode is WriteMode.UPSERT
        else None
    )
    feed = Feed(
        source=source,
        transforms=parse_transforms(config.get("transforms"))
        + _parse_month_partition(loads.section("load_params")),
        target=target,
        log=_parse_log(extracts.section("checkpoint_info"), source.table.table),
        quarantine=_parse_quarantine(loads.section("quarantine"), target.name, merge),
        merge=merge,
    )
    _validate_feed_config(feed)
    return feed


def read_config(path: str | Path, spark: SparkSession | None = None) -> dict[str, Any]:
    """Read a JSON config file without validating it. Pass ``spark`` to read from any of the cluster's file systems."""
    if not (storage.exists(spark, str(path)) if spark else Path(path).exists()):
        raise ConfigNotFoundError(f"No feed config at {path}")
    try:
        return json.loads(
            storage.read_text(spark, str(path))
            if spark
            else Path(path).read_text(encoding="utf-8")
        )
    except (json.JSONDecodeError, UnicodeDecodeError) as error:
        raise ConfigError(f"{path} is not valid JSON: {error}") from error


def read_feed(path: str | Path, spark: SparkSession | None = None) -> Feed:
    return parse_feed(read_config(path, spark))


def find_feed(
    config_root: str | Path,
    system: str,
    database: str,
    table: str,
    spark: SparkSession | None = None,
) -> Feed:
    """Read the feed config at ``<config_root>/<system>/<database>/<table>.json``."""
    return read_feed(f"{config_root}/{system}/{database}/{table}.json", spark)


class _ConfigSection:
    """Typed accessors for one config section. Nulls and empty strings are treated as unset."""

    def __init__(self, name: str, values: Mapping[str, Any]):
        if not isinstance(values, Mapping):
            raise ConfigError(f"{name} must be an object")
        self.name = name
        self.values = values

    def get(self, key: str, default: Any = None) -> Any:
        value = self.values.get(key)
        return default if value in (None, "") else value

    def section(self, key: str) -> _ConfigSection:
        return _ConfigSection(key, self.get(key, {}))

    def required(self, key: str) -> str:
        if not isinstance(self.get(key), str):
            raise ConfigError(f"{self.name}.{key} is required")
        return self.values[key]

    def flag(self, key: str) -> bool:
        value = str(self.get(key, False)).lower()
        if value not in ("true", "false"):
            raise ConfigError(
                f"{self.name}.{key} must be true or false, not {self.values[key]!r}"
            )
        return value == "true"

    def names(self, key: str) -> tuple[str, ...]:
        names = self.get(key, ())
        return (names,) if isinstance(names, str) else tuple(names)

    def positive(self, key: str, default: int | None = None) -> int | None:
        value = self.get(key, default)
        if value is None:
            return None
        if not str(value).isdecimal() or int(value) == 0:
            raise ConfigError(
                f"{self.name}.{key} must be a positive integer, not {value!r}"
            )
        return int(value)

    def options(self, key: str) -> dict[str, str]:
        """Return Spark options as strings. Empty values are preserved because ``"quote": ""`` is meaningful."""
        values = self.section(key).values
        return {
            name: value if isinstance(value, str) else json.dumps(value)
            for name, value in values.items()
        }


def _parse_source(extracts: _ConfigSection, default_catalog: str) -> SourceConfig:
    read_mode = _parse_read_mode(extracts)
    is_clone = read_mode is ReadMode.CLONE
    database = (
        extracts.required("src_database")
        if is_clone
        else extracts.get("src_database", "")
    )
    return SourceConfig(
        table=TableName(
            extracts.get("src_catalog", default_catalog),
            database,
            extracts.required("src_table"),
        ),
        format="" if is_clone else extracts.required("src_format").lower(),
        path="" if is_clone else extracts.required("src_path"),
        selection=read_mode,
        options=_parse_read_options(extracts),
        schema=extracts.get("src_schema"),
        max_batch_bytes=extracts.positive("max_batch_bytes"),
        ready_marker=extracts.get("ready_marker"),
        drop_repeats=extracts.flag("drop_repeats"),
        state_partitions=extracts.positive("state_partitions"),
        lineage=LineageColumns.prefixed(extracts.get("lineage_prefix", "")),
    )


def _parse_read_options(extracts: _ConfigSection) -> dict[str, str]:
    """Parse options set directly in ``read_options`` or nested under its ``options`` key, as in ``load_params``."""
    section = extracts.section("read_options")
    return (
        section.options("options")
        if "options" in section.values
        else extracts.options("read_options")
    )


def _parse_read_mode(extracts: _ConfigSection) -> ReadMode:
    if extracts.flag("deep_clone"):
        return ReadMode.CLONE
    enabled_flags = [
        key
        for key in ("read_max", "read_after_checkpoint", "read_whole_path")
        if extracts.flag(key)
    ]
    if len(enabled_flags) > 1:
        raise ConfigError(f"{' and '.join(enabled_flags)} exclude each other")
    mode_by_flag = {"read_max": ReadMode.NEWEST, "read_whole_path": ReadMode.SNAPSHOT}
    read_mode = mode_by_flag.get(
        enabled_flags[0] if enabled_flags else None, ReadMode.INCREMENTAL
    )
    if extracts.required("src_format").lower() not in TABLE_FORMATS:
        return read_mode
    if read_mode is ReadMode.INCREMENTAL:
        raise ConfigError(
            "A source that is a table has no items to checkpoint; set read_max or read_whole_path"
        )
    return ReadMode.SNAPSHOT


def _parse_target(loads: _ConfigSection) -> TargetConfig:
    params = loads.section("load_params")
    table_type = loads.get("tgt_table_type", "managed").lower()
    if table_type not in ("managed", "external"):
        raise ConfigError(
            f"tgt_table_type must be managed or external, not {table_type!r}"
        )
    partition_by = tuple(
        month.into for month in _parse_month_partition(params)
    ) + params.names("partition_by")
    return TargetConfig(
        name=TableName(
            *map(loads.required, ("tgt_catalog", "tgt_schema", "tgt_table"))
        ),
        location=loads.required("tgt_location") if table_type == "external" else None,
        mode=_parse_write_mode(loads),
        format=params.get("format", "parquet").lower(),
        options=params.options("options"),
        partition_by=(
            partition_by
            if partition_by or params.get("partition_by") is not None
            else None
        ),
        overwrite_schema=params.flag("overwriteSchema")
        or params.section("options").flag("overwriteSchema"),
        atomic_overwrite=params.flag("atomic_overwrite"),
        load_until_drift=params.flag("load_until_drift"),
        stamp_load_id=params.flag("stamp_load_id"),
    )


def _parse_write_mode(loads: _ConfigSection) -> WriteMode:
    params = loads.section("load_params")
    mode_name = params.required("mode").lower()
    if mode_name not in WRITE_MODES:
        raise ConfigError(
            f"Unknown mode {mode_name!r}; known are {sorted(WRITE_MODES)}"
        )
    has_merge = bool(loads.section("merge").values)
    skip_seen_rows = params.flag("skip_seen_rows")
    if not (has_merge or skip_seen_rows):
        return WRITE_MODES[mode_name]
    if mode_name != "append" or (has_merge and skip_seen_rows):
        raise ConfigError(
            "merge and skip_seen_rows need mode append, and exclude each other"
        )
    return WriteMode.UPSERT if has_merge else WriteMode.APPEND_UNSEEN


def _parse_month_partition(params: _ConfigSection) -> tuple[DeriveMonth, ...]:
    """Return the transform that derives the month partition column, or an empty tuple if not configured."""
    section = params.section("partition_by_month")
    if not section.values:
        return ()
    return (
        DeriveMonth(
            (section.required("column"),),
            section.get("format", ISO_DATE),
            section.required("into"),
        ),
    )


def _parse_log(section: _ConfigSection, src_table: str) -> LoadLogConfig | None:
    if not section.values:
        return None
    return LoadLogConfig(
        name=TableName(*map(section.required, ("catalog", "schema", "table"))),
        file_field=section.get("file_field", "file_name"),
        table_field=section.get("table_field", "table_name"),
        feed_key=src_table.upper(),
        floor=(
            ""
            if section.flag("no_floor")
            else section.get("floor", src_table.lower() + INITIAL_CHECKPOINT_SUFFIX)
        ),
    )


def _parse_merge(section: _ConfigSection) -> MergeConfig:
    if not section.names("key") or not section.names("order_by"):
        raise ConfigError("merge.key and merge.order_by are required")
    return MergeConfig(
        key=section.names("key"),
        order_by=section.names("order_by"),
        delete_when=section.get("delete_when", "false"),
        buckets=section.positive("buckets", 64),
        key_span=section.positive("key_span"),
    )


def _parse_quarantine(
    section: _ConfigSection, target: TableName, merge: MergeConfig | None
) -> QuarantineConfig | None:
    """Parse quarantine settings. Upsert feeds always get a quarantine, since rows without a key cannot be merged."""
    if not section.values and merge is None:
        return None
    return QuarantineConfig(
        name=target._replace(table=section.get("table", f"{target.table}_quarantine")),
        key=section.names("key") + (merge.key if merge else ()),
        bad_dates=section.flag("bad_dates"),
    )


def _validate_feed_config(feed: Feed) -> None:
    read_mode = feed.source.selection
    target = feed.target
    if read_mode is ReadMode.INCREMENTAL and feed.log is None:
        raise ConfigError("An incremental feed needs extracts.checkpoint_info")
    if read_mode is ReadMode.CLONE and (feed.transforms or feed.quarantine):
        raise ConfigError(
            "A deep clone is an exact copy and takes neither transforms nor a quarantine"
        )
    if target.overwrite_schema and target.mode is not WriteMode.OVERWRITE:
        raise ConfigError(
            "overwriteSchema replaces the target's columns and needs mode overwrite"
        )
    if target.atomic_overwrite and (
        target.overwrite_schema or target.partition_by or target.location
    ):
        raise ConfigError(
            "atomic_overwrite is for a managed, unpartitioned table whose columns stay as they are"
        )
    if target.mode is WriteMode.UPSERT and target.partition_by:
        raise ConfigError(
            "A merged target is partitioned by its key; use merge.buckets instead of partition_by"
        )
    table_names = [
        str(config.name).lower()
        for config in (target, feed.log, feed.quarantine)
        if config
    ]
    if len(set(table_names)) < len(table_names):
        raise ConfigError("Target, load log and quarantine must be different tables")
