"""Entry points for scheduled runs, which load a feed's pending data according to its config."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import replace
from itertools import islice, takewhile

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from landfall.config import Feed, FeedLike, ReadMode, find_feed, parse_feed
from landfall.errors import ConfigError, FeedsFailedError
from landfall.plans.clone import clone_table
from landfall.plans.loader import Loader
from landfall.results import LoadResult, Outcome
from landfall.scratch import ScratchCache
from landfall.sources.batch import Batch


def run_feed(spark: SparkSession, config: FeedLike) -> LoadResult:
    """Run a single feed once.

    Pending items are read in one scan and validated against the schema of the target, which is
    created if it does not exist. Rows are transformed and written in one job, then row counts are
    verified and the load is logged. If nothing is pending, nothing is written.
    """
    loader = Loader(spark, parse_feed(config)).prepare()
    read_mode = loader.feed.source.selection
    if read_mode is ReadMode.CLONE:
        return loader.finish(clone_table(loader.feed.source.table, loader.target))
    if read_mode is ReadMode.SNAPSHOT:
        with ScratchCache() as scratch:
            return loader.finish(
                loader.load(loader.reader.read_whole(scratch), scratch)
            )
    return load_pending_items(loader)


def run_named_feed(
    spark: SparkSession, config_root: str, system: str, database: str, table: str
) -> LoadResult:
    """Run the feed configured at ``<system>/<database>/<table>.json`` under ``config_root``, on any file system."""
    return run_feed(spark, find_feed(config_root, system, database, table, spark))


def catch_up_feed(spark: SparkSession, config: FeedLike) -> list[LoadResult]:
    """Run an incremental feed until nothing is pending, and return the results of the runs that wrote data.

    With ``max_batch_bytes``, a large backlog is processed in bounded batches. Each run advances the
    checkpoint, so only the failed batch needs reprocessing after a failure.
    """
    feed, results = parse_feed(config), []
    if feed.source.selection is not ReadMode.INCREMENTAL:
        raise ConfigError("Only an incremental feed has a backlog to catch up on")
    while (result := run_feed(spark, feed)).outcome is Outcome.WRITTEN:
        results.append(result)
    return results


def run_feeds(
    spark: SparkSession, configs: Iterable[FeedLike], max_parallel: int = 8
) -> list[LoadResult]:
    """Run several feeds concurrently and return their results in input order.

    All configs are validated first. Feeds that share a table or a checkpoint run sequentially.
    A failed feed does not stop the others; a ``FeedsFailedError`` raised at the end reports each feed's outcome.
    """
    feeds = [parse_feed(config) for config in configs]

    def run_after(feed: Feed, dependencies: list[Future]) -> LoadResult:
        wait(dependencies)
        return run_feed(spark, feed)

    futures: list[Future] = []
    with ThreadPoolExecutor(max_parallel) as pool:
        for feed in feeds:
            dependencies = [
                future
                for other, future in zip(feeds, futures)
                if _get_shared_resources(other) & _get_shared_resources(feed)
            ]
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(run_after), feed, dependencies
                )
            )
    outcomes = [future.exception() or future.result() for future in futures]
    if any(future.exception() for future in futures):
        raise FeedsFailedError([str(feed.target.name) for feed in feeds], outcomes)
    return outcomes


def load_rows(config: FeedLike, df: DataFrame) -> LoadResult:
    """Load a DataFrame, such as a table being migrated, through the feed's pipeline. The load log is not updated."""
    loader = Loader(df.sparkSession, parse_feed(config)).prepare()
    with ScratchCache() as scratch:
        return loader.load(Batch.whole(df), scratch)


def load_pending_items(loader: Loader, replacing: Column | None = None) -> LoadResult:
    items, checkpoint = get_pending_items(loader)
    return loader.finish(
        replace(loader.load_items(items, replacing), resumed_after=checkpoint)
    )


def get_pending_items(loader: Loader) -> tuple[list[str], str | None]:
    """Return ``(items, checkpoint)``: the latest item, or those after the checkpoint up to ``max_batch_bytes``.

    An incremental run stops before the first item that is not ready and excludes trailing empty items,
    so that the checkpoint does not advance past data that is still being uploaded.
    """
    source = loader.feed.source
    if source.selection not in (ReadMode.NEWEST, ReadMode.INCREMENTAL):
        raise ConfigError(
            f"A {source.selection.value} feed is loaded as a whole, and has no items to work on"
        )
    folder = loader.reader.folder
    if source.selection is ReadMode.NEWEST:
        complete_items = filter(
            folder.has_data, filter(folder.is_ready, reversed(folder.require_items()))
        )
        return list(islice(complete_items, 1)), None
    checkpoint = loader.require_log().checkpoint()
    items = takewhile(folder.is_ready, folder.items_after(checkpoint))
    if source.max_batch_bytes is not None:
        items = folder.leading_items(items, source.max_batch_bytes)
    return folder.up_to_last_data(list(items)), checkpoint


def _get_shared_resources(feed: Feed) -> set:
    tables = {str(sink.name).lower() for sink in (feed.target, feed.quarantine) if sink}
    if feed.source.selection is ReadMode.CLONE:
        tables.add(str(feed.source.table).lower())
    return tables | (
        {(str(feed.log.name).lower(), feed.log.feed_key)} if feed.log else set()
    )
