"""Writes that read the table back and fail if any item's row count differs from the expected count."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from landfall.config import LineageColumns
from landfall.errors import CountMismatchError
from landfall.functions.sql_text import column, quote_name
from landfall.operators.joins import is_one_of
from landfall.sinks.partitions import cluster_by_partition
from landfall.sinks.table import Table, Verifier, count_by


class CountingWriter:
    """Writes one batch and verifies its row counts. Each write method returns the number of rows written per item.

    ``items`` lists the batch's item names in order, or is ``[None]`` if the batch is not split into items. Before
    an append, existing rows of those items are deleted where ``replacing`` is true. In an overwrite each
    item would replace the previous one, so only the last is written unless ``keep_all`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        lineage: LineageColumns,
        items: Sequence[str | None],
        replacing: Column | None = None,
        keep_all: bool = False,
    ):
        is_whole_source = None in items
        self._item = (
            lit(None).cast("string") if is_whole_source else column(lineage.item)
        )
        self._last_of_several = items[-1] if len(items) > 1 and not keep_all else None
        self._lineage = lineage
        self._replacing = replacing
        # Filtering on the batch's items lets scans prune the partitions and row groups of other items.
        self._scope = (
            lit(True)
            if is_whole_source
            else is_one_of(spark, quote_name(lineage.item), items)
        )

    def append(self, table: Table, df: DataFrame, expected: Counter) -> Counter:
        self._make_room(table, df.schema)
        return self._append(table, self._clustered(table, df), expected)

    def append_derived(
        self,
        table: Table,
        schema: StructType,
        transform: Callable[[DataFrame | None], DataFrame],
    ) -> Counter:
        """Append the rows, in any order, that ``transform`` derives from the existing rows (None for a new table)."""
        is_empty = self._make_room(table, schema)
        df = transform(None if is_empty else table.read())
        return self._append(
            table,
            cluster_by_partition(df, table.partition_by),
            count_by(df, self._item),
        )

    def overwrite(self, table: Table, df: DataFrame, expected: Counter) -> Counter:
        return self._replace(
            table,
            table.fill if table.ensure(df.schema) else table.overwrite,
            df,
            expected,
        )

    def overwrite_atomically(
        self, table: Table, df: DataFrame, expected: Counter
    ) -> Counter:
        """Overwrite the table without disrupting readers, including in-flight queries."""
        return self._replace(
            table,
            table.fill if table.ensure(df.schema) else table.rewrite,
            df,
            expected,
        )

    def redefine(self, table: Table, df: DataFrame, expected: Counter) -> Counter:
        return self._replace(table, table.redefine, df, expected)

    def _make_room(self, table: Table, schema: StructType) -> bool:
        is_empty = table.ensure(schema)
        if self._replacing is not None and not is_empty:
            table.remove_where(self._scope & self._replacing)
        return is_empty

    def _append(self, table: Table, df: DataFrame, expected: Counter) -> Counter:
        if not expected.total():
            return expected
        appended_counts = table.append_and_count(df, self._item, self._scope)
        return verify_row_counts(table, expected, appended_counts)

    def _replace(
        self,
        table: Table,
        write: Callable[[DataFrame, Verifier], object],
        df: DataFrame,
        expected: Counter,
    ) -> Counter:
        if last_item := self._last_of_several:
            df, expected = df.filter(self._item == last_item), Counter(
                {last_item: expected[last_item]}
            )
        write(
            self._clustered(table, df),
            lambda out: verify_row_counts(table, expected, count_by(out, self._item)),
        )
        return expected

    def _clustered(self, table: Table, df: DataFrame) -> DataFrame:
        """Cluster rows by partition. Scans already group rows by lineage, so only other columns need a shuffle."""
        return (
            df
            if set(table.partition_by) <= set(self._lineage)
            else cluster_by_partition(df, table.partition_by)
        )


def verify_row_counts(table: Table, expected: Counter, actual: Counter) -> Counter:
    for item in (*expected, *actual):
        if expected[item] != actual[item]:
            raise CountMismatchError(
                str(table.name), expected[item], actual[item], item
            )
    return actual
