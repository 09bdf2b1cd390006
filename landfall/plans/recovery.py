"""Recovery jobs for a feed's tables. Each can be safely interrupted and rerun.

All of them use the lineage columns to delete an item's rows and, if needed, reload them. When the
target is partitioned by item (the default), only the affected items' partitions are touched.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from landfall.config import FeedLike, WriteMode, ReadMode, parse_feed
from landfall.errors import ConfigError
from landfall.functions.sql_text import column, quote_name
from landfall.operators.joins import is_one_of
from landfall.operators.reconcile import find_mismatched_items
from landfall.operators.screening import REASONS
from landfall.plans.load import load_pending_items
from landfall.plans.loader import Loader
from landfall.results import LoadResult, Outcome, new_load_id
from landfall.scratch import ScratchCache, materialize
from landfall.sinks.counted import verify_row_counts
from landfall.sinks.table import Table, count_by
from landfall.sources.batch import Batch, Layout
from landfall.sources.formats import LINE_READERS

_RELEASE_ID_PROPERTY = "landfall.release_id"


def restart_feed(spark: SparkSession, config: FeedLike) -> LoadResult:
    """Rerun a feed whose last run was interrupted between writing data and updating the load log.

    Only the log determines where to resume. Any target rows belonging to pending items were left
    by the interrupted run, and are replaced with the source data.
    """
    return load_pending_items(_prepare_loader(spark, config), replacing=lit(True))


def backfill_late_items(spark: SparkSession, config: FeedLike) -> LoadResult:
    """Load late-arriving items whose names sort before the checkpoint.

    Scheduled runs never pick these up. They are logged like any other item, but because they sort
    before the checkpoint, it does not change.
    """
    loader = _prepare_loader(spark, config)
    log = loader.require_log()
    folder = loader.reader.folder
    checkpoint = log.checkpoint()
    items_before_checkpoint = [
        item for item in folder.items_after(log.settings.floor) if item < checkpoint
    ]
    unlogged_items = sorted(
        set(items_before_checkpoint) - set(log.logged_among(items_before_checkpoint))
    )
    late_items = [
        item
        for item in unlogged_items
        if folder.is_ready(item) and folder.has_data(item)
    ]
    return loader.finish(loader.load_items(late_items, replacing=lit(True)))


def repair_items(spark: SparkSession, config: FeedLike) -> LoadResult:
    """Reload the logged items whose target rows differ from what a fresh load would produce.

    Items no longer in the landing folder cannot be reconciled and are left as is. The log is not modified.
    """
    loader = _prepare_loader(
        spark, config, unfit=(WriteMode.APPEND_UNSEEN, WriteMode.UPSERT)
    )
    items = loader.require_log().logged_among(loader.reader.folder.items())
    if items and loader.target.exists():
        item_column = loader.feed.source.lineage.item
        with ScratchCache() as scratch:
            expected_df = loader.accepted_rows(loader.reader.read(items, scratch))
            actual_df = loader.target.read().filter(
                is_one_of(spark, quote_name(item_column), items)
            )
            items = sorted(
                row[0]
                for row in find_mismatched_items(
                    expected_df, actual_df, item_column
                ).collect()
            )
    return loader.load_items(items, replacing=lit(True))


def release_quarantined(spark: SparkSession, config: FeedLike) -> LoadResult:
    """Revalidate quarantined rows against a corrected config, and move those that now pass to the target.

    Rows that still fail stay quarantined, untransformed, with updated reasons. Rows with a null item are skipped. The
    source files and load log are neither required nor modified. Moved rows carry the result's ``load_id``.

    The rows are first copied to a staging table, which is kept until row counts are verified. An interrupted release
    restarts from the staging table, so each released row ends up in the target exactly once.
    """
    feed = parse_feed(config)
    if feed.source.format in LINE_READERS:
        raise ConfigError(
            "Quarantined lines must be read again with their files; use repair_items"
        )
    feed = replace(feed, target=replace(feed.target, stamp_load_id=True))
    loader = _prepare_loader(
        spark, feed, unfit=(WriteMode.APPEND_UNSEEN, WriteMode.UPSERT)
    )
    lineage = feed.source.lineage
    quarantine = loader.require_quarantine()
    item_col = column(lineage.item)
    if not quarantine.exists():
        return LoadResult(Outcome.IDLE)
    staging, load_id = _stage_release_rows(quarantine, item_col)
    staged_df = staging.read().select(
        item_col,
        *(column(name) for name in staging.read().columns if name not in lineage),
    )
    staged_counts = count_by(staged_df, item_col)
    item_filter = is_one_of(spark, quote_name(lineage.item), staged_counts)
    batch = Batch(
        staged_df,
        Layout.of(staged_df.drop(lineage.item).schema),
        lineage=(lineage.item,),
    )
    # Fail fast if the config is incompatible with the tables, before any rows are deleted.
    loader.accepted_rows(batch)

    loader.discard(load_id)
    quarantine.remove_where(item_filter)
    expected_counts = staged_counts + count_by(
        loader.target.read().filter(item_filter), item_col
    )
    with ScratchCache() as scratch:
        result = loader.load(batch, scratch, load_id=load_id)
    target_counts, quarantine_counts = (
        count_by(table.read().filter(item_filter), item_col) for table in loader.tables
    )
    verify_row_counts(loader.target, expected_counts, target_counts + quarantine_counts)
    staging.drop()
    return result


def roll_back(spark: SparkSession, config: FeedLike, to: datetime) -> DataFrame:
    """Reset a feed's checkpoint to its value as of a UTC timestamp, so that later items are reloaded.

    Everything after that checkpoint is deleted from the log, target and quarantine. Returns
    ``item_name, rows_removed, log_rows_removed, new_checkpoint``. The log is rolled back first, so
    an interruption leaves the feed in the same state as any other interrupted run.
    """
    loader = _prepare_loader(spark, config, unfit=(WriteMode.UPSERT,))
    log = loader.require_log()
    item_col = column(loader.feed.source.lineage.item)
    checkpoint = log.checkpoint(as_of=to)

    item_rows_df = log.entries().select("item_name", lit(True).alias("from_log"))
    if loader.target.exists():
        item_rows_df = item_rows_df.union(
            loader.target.read().select(item_col, lit(False))
        )
    report_df = (
        item_rows_df.filter(col("item_name") > checkpoint)
        .groupBy("item_name")
        .agg(
            expr("count_if(NOT from_log) AS rows_removed"),
            expr("count_if(from_log) AS log_rows_removed"),
        )
    )
    report_df = materialize(
        report_df.withColumn("new_checkpoint", lit(checkpoint)), "rollback"
    )

    log.forget_after(checkpoint)
    for table in loader.tables:
        if table.exists():
            table.remove_where(item_col > checkpoint)
    return report_df


def _stage_release_rows(quarantine: Table, item_col: Column) -> tuple[Table, str]:
    """Get or create a release's staging table and load ID. The ID is set last and serves as a completion marker."""
    staging = quarantine.sibling("under_release")
    if not (staging.exists() and _RELEASE_ID_PROPERTY in staging.properties()):
        quarantined_df = quarantine.read().filter(item_col.isNotNull()).drop(REASONS)
        staging.redefine(quarantined_df, staging.expecting(quarantined_df.count()))
        staging.set_properties({_RELEASE_ID_PROPERTY: new_load_id()})
    return staging, staging.properties()[_RELEASE_ID_PROPERTY]


def _prepare_loader(
    spark: SparkSession, config: FeedLike, unfit: tuple[WriteMode, ...] = ()
) -> Loader:
    feed = parse_feed(config)
    mode = feed.target.mode
    if (
        not mode.accumulates
        or mode in unfit
        or feed.source.selection in (ReadMode.SNAPSHOT, ReadMode.CLONE)
    ):
        raise ConfigError(
            f"This job cannot work on a {feed.source.selection.value} feed that writes by {mode.value}"
        )
    return Loader(spark, feed).prepare()
