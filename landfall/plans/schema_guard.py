"""Schema drift detection: fail a load when the source schema no longer matches the target's.

Spark would silently accept reordered columns or safe type changes. This check requires an exact,
positional match, because any source schema change warrants manual review.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql.types import DataType, StructField, StructType

from landfall.config import Feed
from landfall.errors import (
    ColumnAddedError,
    ColumnDroppedError,
    ColumnMismatchError,
    SchemaDriftError,
)
from landfall.sinks.keyed import KEYED_COLUMNS
from landfall.sinks.table import Table
from landfall.sources.batch import Batch, Columns, Layout

_SOURCE_TYPES_PROPERTY = "landfall.source_types"


class SchemaGuard:
    """Validates a feed's batches against the data columns of its target."""

    def __init__(self, feed: Feed, target: Table):
        self._feed = feed
        self._target = target
        inputs = {
            name.lower() for transform in feed.transforms for name in transform.columns
        }
        outputs = [name for transform in feed.transforms for name in transform.outputs]
        self._turned_to_text = {name.lower() for name in outputs}
        self._derived = [name for name in outputs if name.lower() not in inputs]

    def check(
        self, batch: Batch, may_stop_early: bool = False
    ) -> SchemaDriftError | None:
        """Raise on schema drift in any item. With ``may_stop_early``, drift after the first item is returned instead."""
        if self._feed.target.overwrite_schema:
            return None
        if drift := self.drift_from_target(batch):
            raise drift
        drift = batch.deviation and detect_schema_drift(
            batch.layout.columns, batch.deviation
        )
        if drift and (not may_stop_early or drift.item == batch.layout.item):
            raise drift
        return drift

    def drift_from_target(self, batch: Batch) -> SchemaDriftError | None:
        """Return any drift between the batch's first item and the source schema an existing target expects."""
        if not self._target.exists():
            return None
        expected = Layout.of(
            self.source_columns(batch.lineage, batch.layout.names)
        ).columns
        return detect_schema_drift(
            expected, batch.layout, self._target.describe().partition_columns
        )

    def source_columns(
        self, lineage_columns: Sequence[str], incoming_columns: Sequence[str] = ()
    ) -> StructType:
        """Derive the source schema from the target, restoring pre-transform types and excluding columns added on load.

        The reader adds ``lineage_columns``. Names in ``incoming_columns`` come from the source and are never excluded.
        """
        lineage = self._feed.source.lineage
        partition_columns = self._feed.partition_by
        added_columns = {
            *lineage_columns,
            lineage.load,
            lineage.day,
            lineage.digest,
            *self._derived,
            *(name for name in lineage if name in partition_columns),
        }
        added_columns = (
            added_columns | set(KEYED_COLUMNS if self._feed.merge else ())
        ) - set(incoming_columns)
        source_types = self._hidden_types()
        fields = [
            field
            for field in self._target.read().schema
            if field.name not in added_columns
        ]
        return StructType(
            [
                StructField(
                    field.name, source_types.get(field.name.lower(), field.dataType)
                )
                for field in fields
            ]
        )

    def settled_types(self, lineage_columns: Sequence[str]) -> dict[str, DataType]:
        """Return the source column types enforced by an existing target."""
        if self._feed.target.overwrite_schema or not self._target.exists():
            return {}
        return {
            field.name: field.dataType for field in self.source_columns(lineage_columns)
        }

    def properties_for(self, batch: Batch) -> dict[str, str]:
        """Build table properties recording the source types of columns that transforms convert to strings."""
        columns = ((name.lower(), dtype) for name, dtype in batch.layout.columns)
        source_types = {
            name: dtype
            for name, dtype in columns
            if name in self._turned_to_text and dtype != "string"
        }
        return (
            {_SOURCE_TYPES_PROPERTY: json.dumps(source_types)} if source_types else {}
        )

    def _hidden_types(self) -> dict[str, DataType]:
        """Return the source types of transformed columns from table properties, falling back to the declared schema."""
        if not self._turned_to_text:
            return {}
        declared_schema = (
            StructType.fromDDL(self._feed.source.schema)
            if self._feed.source.schema
            else ()
        )
        source_types = {field.name.lower(): field.dataType for field in declared_schema}
        stored_types = json.loads(
            self._target.properties().get(_SOURCE_TYPES_PROPERTY, "{}")
        )
        source_types.update(
            (name, DataType.fromDDL(dtype)) for name, dtype in stored_types.items()
        )
        return {
            name: dtype
            for name, dtype in source_types.items()
            if name in self._turned_to_text
        }


def detect_schema_drift(
    expected: Columns, layout: Layout, partition_columns: Sequence[str] = ()
) -> SchemaDriftError | None:
    """Return an error describing how a layout differs from the expected columns, or None if they match.

    Tables list partition columns last, so their position in the source is ignored.
    """
    if len(layout.columns) < len(expected):
        return ColumnDroppedError(layout.item)
    if len(layout.columns) > len(expected):
        return ColumnAddedError(layout.item)
    partition_order = {name: index for index, name in enumerate(partition_columns)}
    for expected_column, actual_column in zip(
        expected,
        sorted(layout.columns, key=lambda column: partition_order.get(column[0], -1)),
    ):
        if expected_column != actual_column:
            return ColumnMismatchError(
                layout.item, expected_column[0], actual_column[0]
            )
    return None
