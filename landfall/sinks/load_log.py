"""The load log: one row per item per load, shared by all feeds. It is the only state persisted between runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from landfall.config import LoadLogConfig
from landfall.errors import CountMismatchError
from landfall.functions.dates import utc_timestamp_literal
from landfall.functions.sql_text import column, quote_name
from landfall.results import ItemCounts, LoadResult
from landfall.sinks.table import Table
from landfall.sources.tables import local_table

_DETAIL_COLUMNS = {
    "loaded_at": "timestamp_ntz",
    "load_id": "string",
    "load_order": "bigint",
    **dict.fromkeys(ItemCounts._fields[1:], "bigint"),
}
_MAX_WRITE_ATTEMPTS = 5


class LoadLog:
    """Reads and writes the load log entries of a single feed.

    An existing log table needs only the two configured columns. The other columns are added on the first
    write, and are null in earlier rows.
    """

    def __init__(self, spark: SparkSession, settings: LoadLogConfig):
        self.spark = spark
        self.settings = settings
        self.table = Table(spark, settings.name)

    def entries(self) -> DataFrame:
        """Return this feed's entries, with the configured columns aliased to ``item_name`` and ``table_name``.

        ``item_name`` is null where a source was loaded as a whole.
        """
        with self.table.lock:
            self.table.refresh()
            log_df = self.table.read() if self.table.exists() else self._as_rows([])
        existing = {name.lower() for name in log_df.columns}
        return log_df.filter(self._ours()).selectExpr(
            f"{quote_name(self.settings.file_field)} AS item_name",
            f"{quote_name(self.settings.table_field)} AS table_name",
            *(
                col if col in existing else f"CAST(NULL AS {dtype}) AS {col}"
                for col, dtype in _DETAIL_COLUMNS.items()
            ),
        )

    def checkpoint(self, as_of: datetime | None = None) -> str:
        """Return the maximum item name logged (before ``as_of`` in UTC, if given), or the configured floor if none."""
        if not self.table.exists():
            return self.settings.floor
        entries_df = self.entries()
        if as_of is not None:
            entries_df = entries_df.filter(
                F.col("loaded_at") < utc_timestamp_literal(as_of)
            )
        max_row = (
            entries_df.select("item_name").dropna().orderBy(desc("item_name")).first()
        )
        return self.settings.floor if max_row is None else max_row.item_name

    def logged_among(
        self, items: Sequence[str], condition: Column | str = "true"
    ) -> list[str]:
        """Return the given items that have a matching entry, sorted by name. The log is not collected to the driver."""
        if not (items and self.table.exists()):
            return []
        items_df = local_table(self.spark, zip(items), "item_name string")
        logged_df = (
            self.entries()
            .filter(condition)
            .join(items_df, "item_name", "left_semi")
            .select("item_name")
            .distinct()
        )
        return sorted(row.item_name for row in logged_df.collect())

    def has_load(self, load_id: str) -> bool:
        return (
            self.table.exists()
            and not self.entries().filter(F.col("load_id") == load_id).isEmpty()
        )

    def record(self, result: LoadResult) -> None:
        """Log all items of a load atomically by writing them to a single file.

        Spark applications that append to the same directory concurrently can delete each other's uncommitted
        files, sometimes silently. The entries are therefore read back, and the write is retried if they are missing.
        """
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        entries_df = self._as_rows(
            [
                (
                    counts.item,
                    self.settings.feed_key,
                    now,
                    result.load_id,
                    load_order,
                    *counts[1:],
                )
                for load_order, counts in enumerate(result.counts, start=1)
            ]
        )
        with self.table.lock:
            self.table.ensure(entries_df.schema)
            last_error = None
            for _ in range(_MAX_WRITE_ATTEMPTS):
                try:
                    self.table.append(entries_df.coalesce(1))
                except Py4JJavaError as error:
                    last_error = error
                if self.has_load(result.load_id):
                    return
        raise CountMismatchError(
            str(self.table.name), len(result.counts), 0
        ) from last_error

    def forget_after(self, checkpoint: str) -> None:
        """Delete this feed's entries whose item name sorts after ``checkpoint``. Other feeds are unaffected."""
        if self.table.exists():
            self.table.remove_where(
                self._ours() & (column(self.settings.file_field) > checkpoint)
            )

    def _ours(self) -> Column:
        return column(self.settings.table_field) == self.settings.feed_key

    def _as_rows(self, entries: Sequence[Sequence]) -> DataFrame:
        fields = {
            self.settings.file_field: "string",
            self.settings.table_field: "string",
            **_DETAIL_COLUMNS,
        }
        return local_table(
            self.spark,
            entries,
            ", ".join(f"{quote_name(name)} {fields[name]}" for name in fields),
        )
