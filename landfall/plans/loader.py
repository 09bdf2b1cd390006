"""The load pipeline for one batch: validate the schema, transform, write and verify row counts.

Scheduled runs, recovery jobs and streams share this pipeline and differ only in how they select a batch.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall import storage
from landfall.config import Feed, WriteMode, ReadMode
from landfall.errors import (
    MalformedLinesError,
    ConfigError,
    LocationOverlapError,
    TargetExistsError,
)
from landfall.functions.sql_text import column
from landfall.operators.changes import get_new_records, with_content_digest
from landfall.operators.screening import ValidatedRows, ItemRowCounts, validate_rows
from landfall.plans.schema_guard import SchemaGuard
from landfall.results import ItemCounts, LoadResult, Outcome, new_load_id
from landfall.scratch import ScratchCache
from landfall.sinks.counted import CountingWriter
from landfall.sinks.keyed import KeyedTable
from landfall.sinks.load_log import LoadLog
from landfall.sinks.partitions import limit_partitions_per_scan_task
from landfall.sinks.table import Table
from landfall.sources.batch import BLANK, PROBLEM, RAW_LINE, Batch, Reader
from landfall.sources.formats import get_lineage_columns, open_reader

logger = logging.getLogger(__name__)


class Loader:
    """Binds a feed's source, tables and load log to a Spark session."""

    def __init__(self, spark: SparkSession, feed: Feed):
        self.spark = spark
        self.feed = feed
        target = feed.target
        self.target = Table(
            spark,
            target.name,
            target.format,
            target.location,
            feed.partition_by,
            target.options,
        )
        self.guard = SchemaGuard(feed, self.target)
        self.log = LoadLog(spark, feed.log) if feed.log else None
        self.quarantine = None
        if feed.quarantine:
            lineage_partition_columns = [
                name for name in feed.partition_by if name in feed.source.lineage
            ]
            self.quarantine = Table(
                spark, feed.quarantine.name, partition_by=lineage_partition_columns
            )

    @property
    def tables(self) -> list[Table]:
        """The target table and, if configured, the quarantine table."""
        return [table for table in (self.target, self.quarantine) if table]

    @cached_property
    def reader(self) -> Reader:
        rules = self.feed.quarantine
        may_reject = bool(rules and (rules.key or rules.bad_dates))
        return open_reader(
            self.spark, self.feed.source, self.guard.settled_types, may_reject
        )

    def require_quarantine(self) -> Table:
        if self.quarantine is None:
            raise ConfigError("This feed has no quarantine; set loads.quarantine")
        return self.quarantine

    def require_log(self) -> LoadLog:
        if self.log is None:
            raise ConfigError("This job needs a load log; set extracts.checkpoint_info")
        return self.log

    def prepare(self, streaming: bool = False) -> Loader:
        """Check preconditions to fail fast before reading any data, then refresh the tables."""
        if self.feed.source.drop_repeats and not streaming:
            raise ConfigError(
                "drop_repeats needs a stream's state; for other runs use load_params.skip_seen_rows"
            )
        location = self.feed.target.location
        source_path = self.feed.source.path
        if (
            location
            and source_path
            and storage.paths_overlap(self.spark, location, source_path)
        ):
            raise LocationOverlapError(
                f"The target location {location} overlaps the source path {source_path}"
            )
        self.target.require_database()
        if self.log:
            self.log.table.require_database()
        for table in self.tables:
            table.refresh()
        return self

    def items_to_read(self, items: Sequence[str]) -> Sequence[str]:
        """Return all items, or only the last with ``overwrite_schema``, since it would overwrite the others."""
        return items[-1:] if self.feed.target.overwrite_schema else items

    def load_items(
        self, items: Sequence[str], replacing: Column | None = None
    ) -> LoadResult:
        """Read and load the given items from the landing folder."""
        if not items:
            return LoadResult(Outcome.IDLE)
        to_read = self.items_to_read(items)
        num_partitions = (
            len(to_read)
            if self.feed.source.lineage.item in self.feed.partition_by
            else 1
        )
        with ScratchCache() as scratch, limit_partitions_per_scan_task(
            self.spark, num_partitions
        ):
            batch = self.reader.read(to_read, scratch)
            return self.load(batch, scratch, items=items, replacing=replacing)

    def load(
        self,
        batch: Batch,
        scratch: ScratchCache,
        *,
        items: Sequence[str] = (),
        replacing: Column | None = None,
        load_id: str | None = None,
    ) -> LoadResult:
        """Write a batch to the target and quarantine, and verify row counts. The caller updates the load log.

        ``items`` are reported even if they have no rows. Existing rows of the batch's items that match
        the ``replacing`` predicate are replaced by the new rows, which makes reloading idempotent.
        """
        mode = self.feed.target.mode
        load_id = load_id or new_load_id()
        if mode is WriteMode.ERROR and self.target.exists():
            raise TargetExistsError(
                f"{self.target.name} exists and the mode is 'error'"
            )
        if not batch.layout.columns:
            return LoadResult(Outcome.IDLE)
        target = self._target_for(batch)
        if mode is WriteMode.IGNORE:
            target.create(self._stamped(self._screen(batch).accepted(), load_id).schema)
            return LoadResult(Outcome.SKIPPED)

        drift_error = self.guard.check(
            batch, may_stop_early=self.feed.target.load_until_drift
        )
        if drift_error:
            items, batch = [
                item for item in items if item < drift_error.item
            ], batch.before_deviation()
        validated = self._screen(batch)
        row_counts = validated.tally(batch.item)
        row_counts = row_counts._replace(read=batch.rows_landed or row_counts.read)
        if row_counts.rejected.total() and not self.quarantine:
            raise MalformedLinesError(
                f"{row_counts.rejected.total()} lines are unfit; set loads.quarantine to keep them aside"
            )

        item_names = sorted({*items, *row_counts.read}) if batch.lineage else [None]
        is_snapshot = self.feed.source.selection is ReadMode.SNAPSHOT
        writer = CountingWriter(
            self.spark,
            self.feed.source.lineage,
            item_names,
            replacing,
            keep_all=is_snapshot,
        )
        accepted_df = self._stamped(validated.accepted(), load_id)
        loaded_counts = self._write_target(
            target, writer, batch, accepted_df, row_counts.accepted, scratch
        )
        quarantined_counts = Counter()
        if self.quarantine:
            write = writer.redefine if mode is WriteMode.OVERWRITE else writer.append
            quarantined_counts = write(
                self.quarantine,
                self._stamped(validated.rejected(), load_id),
                row_counts.rejected,
            )
        item_counts = tuple(
            _build_item_counts(
                item, row_counts, loaded_counts[item], quarantined_counts[item]
            )
            for item in item_names
        )
        return LoadResult(Outcome.WRITTEN, load_id, item_counts, drift_error)

    def hidden_names(self) -> tuple[str, ...]:
        """Return the hidden names in the landing folder, which Spark ignores, and log a warning if there are any."""
        names = (
            ()
            if self.feed.source.selection is ReadMode.CLONE
            else tuple(self.reader.folder.hidden_names())
        )
        if names:
            logger.warning(
                "%s: %d hidden names are not loaded, such as %r",
                self.target.name,
                len(names),
                names[0],
            )
        return names

    def finish(self, result: LoadResult) -> LoadResult:
        """Record a load in the log, advancing the checkpoint, then raise any deferred schema drift error.

        The log is written last, so the checkpoint never advances past unwritten data.
        """
        if self.log and result.counts:
            self.log.record(result)
        result = replace(result, hidden=self.hidden_names())
        logger.info("%s: %s", self.target.name, result.summary)
        if result.refusal:
            raise result.refusal
        return result

    def discard(self, load_id: str) -> None:
        """Delete the rows an incomplete load appended with this load ID. An upsert is rerun rather than undone."""
        load_id_column = self.feed.source.lineage.load
        for table in [self.quarantine] if self.feed.merge else self.tables:
            if table.exists() and load_id_column in table.read().columns:
                table.remove_where(column(load_id_column) == load_id)

    def accepted_rows(self, batch: Batch) -> DataFrame:
        """Return the rows that loading a batch would add to the target."""
        self.guard.check(batch)
        return self._screen(batch).accepted()

    def _screen(self, batch: Batch) -> ValidatedRows:
        quarantine = self.feed.quarantine
        rules = (
            {"key": quarantine.key, "reject_bad_dates": quarantine.bad_dates}
            if quarantine
            else {}
        )
        if PROBLEM not in batch.rows.columns:
            return validate_rows(batch.rows, self.feed.transforms, **rules)
        validated = validate_rows(
            batch.rows,
            self.feed.transforms,
            evidence=[*map(column, batch.lineage), col(RAW_LINE).alias("raw_line")],
            problem=col(PROBLEM),
            skip=col(PROBLEM).eqNullSafe(BLANK),
            **rules,
        )
        return ValidatedRows(validated.rows.drop(PROBLEM, RAW_LINE))

    def _target_for(self, batch: Batch) -> Table:
        """Return the target with the initial table properties to set if it is created from this batch."""
        return replace(self.target, first_properties=self.guard.properties_for(batch))

    def _stamped(self, df: DataFrame, load_id: str) -> DataFrame:
        """Add the load ID and load date columns the feed uses. A missing item partition column is added as null."""
        lineage = self.feed.source.lineage
        existing_columns = {name.lower() for name in df.columns}
        audit_columns = {}
        if self.feed.target.stamp_load_id:
            audit_columns[lineage.load] = lit(load_id)
        if lineage.day in self.feed.partition_by:
            audit_columns[lineage.day] = lit(datetime.now(timezone.utc).date())
        if (
            lineage.item in self.feed.partition_by
            and lineage.item.lower() not in existing_columns
        ):
            audit_columns[lineage.item] = lit(None).cast("string")
        reserved = [
            *audit_columns,
            *(
                [lineage.digest]
                if self.feed.target.mode is WriteMode.APPEND_UNSEEN
                else []
            ),
        ]
        if collisions := [
            name for name in reserved if name.lower() in existing_columns
        ]:
            raise ConfigError(
                f"The source has columns {collisions} of its own; set extracts.lineage_prefix"
            )
        return df.withColumns(audit_columns) if audit_columns else df

    def _write_target(
        self,
        target: Table,
        writer: CountingWriter,
        batch: Batch,
        df: DataFrame,
        accepted_counts: Counter,
        scratch: ScratchCache,
    ) -> Counter:
        """Write to the target in the configured mode and return the number of rows loaded per item."""
        settings = self.feed.target
        lineage = self.feed.source.lineage
        if settings.mode is WriteMode.UPSERT:
            return KeyedTable(target, self.feed.merge).merge(df, batch.item)
        if settings.mode is WriteMode.APPEND_UNSEEN:
            audit_columns = [
                name
                for name in (lineage.load, lineage.day)
                if name not in batch.layout.names
            ]
            lineage_columns = [
                name
                for name in (*get_lineage_columns(self.feed.source), *audit_columns)
                if name in df.columns
            ]
            incoming_df = with_content_digest(df, lineage_columns, lineage.digest)

            def stage_new_records(existing_df: DataFrame | None) -> DataFrame:
                return scratch.write(
                    get_new_records(
                        incoming_df,
                        existing_df,
                        lineage_columns,
                        lineage.digest,
                        accepted_counts.total(),
                    )
                )

            return writer.append_derived(target, incoming_df.schema, stage_new_records)
        if settings.overwrite_schema:
            return writer.redefine(target, df, accepted_counts)
        if settings.mode is WriteMode.OVERWRITE:
            overwrite = (
                writer.overwrite_atomically
                if settings.atomic_overwrite
                else writer.overwrite
            )
            return overwrite(target, df, accepted_counts)
        return writer.append(target, df, accepted_counts)


def _build_item_counts(
    item: str | None, row_counts: ItemRowCounts, loaded: int, quarantined: int
) -> ItemCounts:
    read = row_counts.read[item]
    return ItemCounts(
        item,
        read,
        loaded,
        quarantined,
        read - loaded - quarantined,
        row_counts.bad_date[item],
    )
