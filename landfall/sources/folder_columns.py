"""Partition columns parsed from Hive-style ``name=value`` folders.

Spark's partition discovery requires a single root and skips files that sit next to partition folders. Parsing the
columns from each file's path lets one scan read every file in any directory tree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bool_and,
    get,
    lit,
    nullif,
    regexp_extract_all,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from landfall.functions.items import percent_decode
from landfall.functions.sql_text import column

# The placeholder Hive and Spark use for a null partition value.
_NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"

_INFERRED_TYPES = (IntegerType(), LongType(), DoubleType(), DateType(), StringType())


class FolderColumns:
    """Partition columns in a percent-encoded ``path``. Skips the first segment (the item) unless ``from_root``."""

    def __init__(self, path: Column, from_root: bool):
        pattern = lit(f"(?<={'^|' * from_root}/)([^/=]+)=([^/]*)(?=/)")

        def extract_group(group_index: int) -> Column:
            # Decode twice: the path is a URI, and the writer also escaped the partition name and value.
            matches = regexp_extract_all(path, pattern, group_index)
            return transform(matches, lambda part: percent_decode(percent_decode(part)))

        self.names = extract_group(1)
        self._values = extract_group(2)

    def types(
        self, files_df: DataFrame, names: Sequence[str], settled: Mapping[str, DataType]
    ) -> dict[str, DataType]:
        """Return each column's type from ``settled`` if all values cast to it, or else the first lossless type."""
        candidates = []
        for name in names:
            value = self._value(name)
            if name in settled:
                candidates.append(
                    (
                        name,
                        settled[name],
                        value.isNull() | value.try_cast(settled[name]).isNotNull(),
                    )
                )
            candidates += [
                (name, dtype, value.try_cast(dtype).cast("string").eqNullSafe(value))
                for dtype in _INFERRED_TYPES
            ]
        results = files_df.agg(
            *(bool_and(can_cast) for *_, can_cast in candidates)
        ).first()
        return {
            name: dtype
            for (name, dtype, _), can_cast in reversed(
                list(zip(candidates, results, strict=True))
            )
            if can_cast
        }

    def add_to(self, df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
        """Populate the partition columns from the path. Files without that partition folder keep their own values."""
        for name, dtype in types.items():
            partition_value = when(
                array_contains(self.names, name), self._value(name).cast(dtype)
            )
            df = df.withColumn(
                name,
                (
                    partition_value.otherwise(column(name))
                    if name in df.columns
                    else partition_value
                ),
            )
        return df

    def _value(self, name: str) -> Column:
        return nullif(
            get(self._values, array_position(self.names, name).cast("int") - 1),
            lit(_NULL_VALUE),
        )
