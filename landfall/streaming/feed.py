"""Run a feed as a file stream, with the same config, validation and tables as a scheduled run.

Spark's file source tracks every file it has processed, so no name checkpoint or lower bound applies:
late-arriving and irregularly named items are loaded too.

Spark may replay a micro-batch after a restart. To keep writes idempotent, each micro-batch tags its
rows with a load id built from the stream id and batch id. A replayed micro-batch is skipped if it is
in the load log; otherwise it first removes any rows left by its previous attempt. Every file thus
reaches the target, quarantine and log exactly once, and all remain plain tables usable by batch jobs.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from landfall import storage
from landfall.config import Feed, FeedLike, ReadMode, SourceConfig, parse_feed
from landfall.errors import ConfigError, LoadError, LocationOverlapError
from landfall.functions.items import item_name_from_path
from landfall.functions.sql_text import column, quote_name
from landfall.operators.joins import is_one_of
from landfall.plans.loader import Loader
from landfall.results import LoadResult, Outcome
from landfall.scratch import ScratchCache
from landfall.session import temporary_setting
from landfall.sinks.table import Table
from landfall.sources.batch import PATH, Batch

# The deduplication state for ``drop_repeats`` never expires, so keep it out of executor memory.
_STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


def stream_feed(
    spark: SparkSession, config: FeedLike, checkpoint_path: str
) -> list[LoadResult]:
    """Load every landed file that the stream has not processed yet, then stop. Return one result per micro-batch.

    ``checkpoint_path`` is a durable directory dedicated to this stream; the next call resumes from it.
    """
    results = []
    sink = _MicroBatchSink(_with_stream_defaults(parse_feed(config)), results.append)
    try:
        _start(spark, sink, checkpoint_path, availableNow=True).awaitTermination()
    except StreamingQueryException as error:
        if sink.refusal is None:
            raise
        raise sink.refusal from error
    finally:
        # Micro-batches are written in a separate session, so this session's cached file listings are stale.
        loader = Loader(spark, sink.feed)
        for table in (*loader.tables, loader.log.table):
            table.refresh()
    if not results and (hidden := loader.hidden_names()):
        return [LoadResult(Outcome.IDLE, hidden=hidden)]
    return results


def start_stream(
    spark: SparkSession,
    config: FeedLike,
    checkpoint_path: str,
    interval: str = "1 minute",
    on_load: Callable[[LoadResult], None] = lambda result: None,
) -> StreamingQuery:
    """Start a stream that polls for new files at the given trigger interval until it is stopped."""
    sink = _MicroBatchSink(_with_stream_defaults(parse_feed(config)), on_load)
    return _start(spark, sink, checkpoint_path, processingTime=interval)


class _MicroBatchSink:
    """A ``foreachBatch`` sink that runs the loader. Stores any ``LoadError``, as Spark propagates only its text."""

    def __init__(self, feed: Feed, on_load: Callable[[LoadResult], None]):
        self.feed = feed
        self.on_load = on_load
        self.stream_id: Future[str] = Future()
        self.refusal: LoadError | None = None
        self._may_be_replay = True
        self._took_over = False

    def __call__(self, scanned: DataFrame, batch_id: int) -> None:
        try:
            self._load(scanned, self.stream_id.result(), batch_id)
        except LoadError as error:
            self.refusal = error
            raise

    def _load(self, scanned: DataFrame, stream_id: str, batch_id: int) -> None:
        load_id = f"{stream_id}-{batch_id}"
        loader = Loader(scanned.sparkSession, self.feed).prepare(streaming=True)
        may_be_replay, self._may_be_replay = self._may_be_replay, False
        if may_be_replay and self._settle_earlier_attempt(loader, scanned, load_id):
            return
        row_load_id = coalesce(column(self.feed.source.lineage.load), lit(""))
        with ScratchCache() as scratch:
            batch, logged_items = self._read(loader, scanned, stream_id, scratch)
            # Orphaned rows come from this micro-batch's previous attempt, or from an interrupted run's unlogged items.
            is_logged = is_one_of(
                loader.spark, quote_name(self.feed.source.lineage.item), logged_items
            )
            is_orphaned = (row_load_id == load_id) | ~(
                row_load_id.startswith(stream_id) | is_logged
            )
            if may_be_replay:
                self._took_over = any(
                    _has_external_rows(table, loader.feed, stream_id)
                    for table in loader.tables
                )
            replace_condition = (
                is_orphaned if may_be_replay or self._took_over else None
            )
            result = loader.load(
                batch, scratch, replacing=replace_condition, load_id=load_id
            )
        self.on_load(loader.finish(result))

    def _read(
        self, loader: Loader, scanned: DataFrame, stream_id: str, scratch: ScratchCache
    ) -> tuple[Batch, list[str]]:
        """Return the micro-batch as a ``Batch``, along with the names of its items already in the load log.

        Items logged by other runs are skipped without being opened, so an existing feed can switch to streaming.
        """
        if self.feed.source.drop_repeats:
            batch = loader.reader.new_rows(scanned, scratch)
            return batch, loader.log.logged_among(list(batch.rows_landed or ()))
        item_by_path = dict(
            scanned.select(PATH, item_name_from_path(col(PATH))).collect()
        )
        logged_items = loader.log.logged_among(list(set(item_by_path.values())))
        skipped_items = set(
            loader.log.logged_among(logged_items, _is_external_load(stream_id))
        )
        paths = [
            loader.reader.folder.path_of(path)
            for path, item in item_by_path.items()
            if item not in skipped_items
        ]
        return (
            loader.reader.read_paths(paths, scratch)
            if paths
            else Batch.nothing(loader.spark)
        ), logged_items

    def _settle_earlier_attempt(
        self, loader: Loader, scanned: DataFrame, load_id: str
    ) -> bool:
        """Recover from a possible previous attempt, and return whether it loaded and logged this micro-batch."""
        is_logged = loader.log.has_load(load_id)
        if self.feed.source.drop_repeats and is_logged:
            # Force evaluation: the state store is only updated as the micro-batch's rows are read.
            scanned.count()
        elif self.feed.source.drop_repeats:
            # Deduplication is nondeterministic: the previous attempt may have kept rows of an item that now has none.
            loader.discard(load_id)
        return is_logged


def _start(
    spark: SparkSession, sink: _MicroBatchSink, checkpoint_path: str, **trigger
) -> StreamingQuery:
    if storage.paths_overlap(spark, checkpoint_path, sink.feed.source.path):
        raise LocationOverlapError(
            f"The stream's progress at {checkpoint_path} overlaps the source path"
        )
    loader = Loader(spark, sink.feed).prepare(streaming=True)
    stream_df = loader.reader.stream()
    if sink.feed.source.drop_repeats and _find_items_loaded_elsewhere(
        loader, checkpoint_path
    ):
        raise ConfigError(
            "drop_repeats cannot know what other runs loaded; use load_params.skip_seen_rows"
        )
    with ExitStack() as stack:
        for key, value in _state_settings(sink.feed.source).items():
            stack.enter_context(temporary_setting(spark, key, value))
        query = (
            stream_df.writeStream.foreachBatch(sink)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_path)
        )
    sink.stream_id.set_result(query.id)
    return query


def _state_settings(source: SourceConfig) -> dict[str, str]:
    """Return the state store settings for deduplication. A stream copies them from the session at startup."""
    settings = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _STATE_STORE_SETTINGS.items()
    }
    if source.state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(source.state_partitions)
    return settings if source.drop_repeats else {}


def _find_items_loaded_elsewhere(loader: Loader, checkpoint_path: str) -> list[str]:
    """Return the landed items logged by scheduled runs or other streams."""
    is_external = lit(True)
    metadata_path = f"{checkpoint_path}/metadata"
    if storage.exists(loader.spark, metadata_path):
        is_external = _is_external_load(
            json.loads(storage.read_text(loader.spark, metadata_path))["id"]
        )
    return loader.log.logged_among(loader.reader.folder.items(), is_external)


def _is_external_load(stream_id: str, load_id_col: str = "load_id") -> Column:
    return ~coalesce(column(load_id_col), lit("")).startswith(stream_id)


def _has_external_rows(table: Table, feed: Feed, stream_id: str) -> bool:
    if not table.exists():
        return False
    df = table.read()
    load_id_col = feed.source.lineage.load
    return not (
        df.filter(_is_external_load(stream_id, load_id_col))
        if load_id_col in df.columns
        else df
    ).isEmpty()


def _with_stream_defaults(feed: Feed) -> Feed:
    """Return the feed with per-row load ids enabled. By default, a new target is partitioned by load date."""
    if (
        feed.source.selection is not ReadMode.INCREMENTAL
        or not feed.target.mode.accumulates
    ):
        raise ConfigError("A stream needs an incremental feed in mode append")
    partition_by = (
        (feed.source.lineage.day,)
        if feed.target.partition_by is None
        else feed.target.partition_by
    )
    target = replace(
        feed.target,
        stamp_load_id=True,
        load_until_drift=False,
        partition_by=partition_by,
    )
    return replace(feed, target=target)
