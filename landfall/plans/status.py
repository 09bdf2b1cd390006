"""Load status of each landed item in a feed."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from landfall.config import FeedLike, parse_feed
from landfall.errors import SchemaDriftError
from landfall.functions.layouts import (
    COLUMN_LIST_TYPE,
    column_list_literal,
    classify_schema_drift,
)
from landfall.functions.sql_text import column
from landfall.plans.load import get_pending_items
from landfall.plans.loader import Loader
from landfall.scratch import ScratchCache, materialize
from landfall.sources.batch import Batch, Layout
from landfall.sources.tables import local_table

_ITEM_METADATA_SCHEMA = (
    "item_name string, listed boolean, ready boolean, logged boolean, stored bigint, "
    f"file struct<sound:boolean, file_name:string, verdict:string, columns:{COLUMN_LIST_TYPE}>"
)


def item_status(spark: SparkSession, config: FeedLike) -> DataFrame:
    """Return ``item_name, verdict, outcome, rows_loaded`` for every item in a feed's landing folder.

    ``verdict`` is the schema check result for the item's first file with drift (``dropped``,
    ``added`` or ``mismatch``), or ``ok`` if there is none. ``outcome`` is one of:

    - ``loaded``: recorded in the load log.
    - ``skipped``: not logged, but at or before the checkpoint.
    - ``unfinished``: pending, but not yet fully delivered.
    - ``refused``: the first pending item with schema drift, unless it is blocked.
    - ``blocked``: sorts after a refused or unfinished item.
    - ``waiting``: pending and ready to load.
    - ``hidden``: has a name that Spark ignores.
    """
    loader = Loader(spark, parse_feed(config)).prepare()
    items = loader.reader.folder.items()
    ready_items = list(filter(loader.reader.folder.is_ready, items))
    with ScratchCache() as scratch:
        status = _build_status(
            loader, items, set(ready_items), _read(loader, ready_items, scratch)
        ).drop("source_columns")
    hidden_rows = [
        (name, "ok", "hidden", 0) for name in loader.reader.folder.hidden_names()
    ]
    return status.union(local_table(spark, hidden_rows, status.schema.toDDL()))


def load_and_report(spark: SparkSession, config: FeedLike) -> DataFrame:
    """Load pending items and report schema drift instead of raising. Useful when onboarding a new source.

    Returns the ``item_status`` of those items, with the ``source_columns`` of the file that each verdict
    refers to. Schema inference, if needed, runs once and is shared by the load and the report.
    """
    loader = Loader(spark, parse_feed(config)).prepare()
    loader.require_log()
    items, _ = get_pending_items(loader)
    with ScratchCache() as scratch:
        batch = _read(loader, loader.items_to_read(items), scratch)
        with suppress(SchemaDriftError):
            loader.finish(loader.load(batch, scratch, items=items))
        return _build_status(loader, items, set(items), batch)


def _read(loader: Loader, items: Sequence[str], scratch: ScratchCache) -> Batch:
    return loader.reader.read(items, scratch) if items else Batch.nothing(loader.spark)


def _build_status(
    loader: Loader, items: Sequence[str], ready_items: set[str], batch: Batch
) -> DataFrame:
    summary = (
        _build_item_metadata(loader, items, ready_items, batch)
        .groupBy("item_name")
        .agg(
            expr("bool_or(listed) AS listed"),
            expr("bool_or(ready) AS ready"),
            expr("bool_or(logged) AS logged"),
            expr("coalesce(min(file).verdict, 'ok') AS verdict"),
            expr("min(file).columns AS source_columns"),
            expr("coalesce(sum(stored), 0) AS rows_loaded"),
        )
    )
    summary = materialize(summary.filter("listed"), "item_status")

    is_pending = ~col("logged") & (col("item_name") > loader.require_log().checkpoint())
    blocking_item = (
        summary.filter(is_pending & ((col("verdict") != "ok") | ~col("ready")))
        .agg(F.min("item_name"))
        .scalar()
    )
    outcome = (
        when(col("logged"), "loaded")
        .when(~is_pending, "skipped")
        .when(~col("ready"), "unfinished")
        .when(col("item_name") == blocking_item, "refused")
        .when(col("item_name") > blocking_item, "blocked")
        .otherwise("waiting")
    )
    return summary.select(
        "item_name",
        "verdict",
        outcome.alias("outcome"),
        "rows_loaded",
        "source_columns",
    )


def _build_item_metadata(
    loader: Loader, items: Sequence[str], ready_items: set[str], batch: Batch
) -> DataFrame:
    """Union item metadata from the folder listing, load log, target table and source files as separate rows."""
    metadata_dfs = [
        local_table(
            loader.spark,
            ((item, True, item in ready_items, False, 0, None) for item in items),
            _ITEM_METADATA_SCHEMA,
        ),
        loader.require_log().entries().selectExpr("item_name", "true AS logged"),
    ]
    if loader.target.exists():
        target_by_item = loader.target.read().groupBy(
            column(loader.feed.source.lineage.item).alias("item_name")
        )
        metadata_dfs.append(target_by_item.agg(count("*").alias("stored")))
    if batch.file_layouts:
        verdict = classify_schema_drift(
            _expected_columns(loader, batch), col("columns")
        )
        file_status = struct(
            (verdict == "ok").alias("sound"),
            "file_name",
            verdict.alias("verdict"),
            "columns",
        )
        metadata_dfs.append(
            batch.file_layouts().select("item_name", file_status.alias("file"))
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metadata_dfs
    )


def _expected_columns(loader: Loader, batch: Batch) -> Column:
    """Return the column list to validate files against.

    Prefer the first item's columns if the target accepts them, since they are named as in the source files.
    """
    if loader.guard.drift_from_target(batch) is None:
        return column_list_literal(batch.layout.columns)
    return column_list_literal(
        Layout.of(
            loader.guard.source_columns(batch.lineage, batch.layout.names)
        ).columns
    )
