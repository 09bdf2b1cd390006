"""Infer a table schema from the JSON fields reported by ``count_fields_per_item``.

Keys that differ only in case map to one column, since column names are case-insensitive.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lower, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.errors import ConfigError
from landfall.functions.strict_json import JSON_KEYS_METADATA_KEY
from landfall.operators.json_fields import PathSteps

_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "integer": LongType(),
    "number": DoubleType(),
}


def infer_schema(item_fields_df: DataFrame) -> StructType:
    """Infer the schema of one item, with fields sorted by name to match Spark's schema inference.

    Each path gets its most common casing and type by line count; lines with another type do not conform to the
    schema. Both aggregations run on the executors, so only the schema itself is collected to the driver.
    """
    json_type = col("json_type")
    path_window = Window.partitionBy("place")
    type_counts_df = item_fields_df.groupBy(
        lower("steps").alias("place"), json_type
    ).agg(F.sum("line_count").alias("line_count"))
    should_widen = (json_type == "integer") & bool_or(json_type == "number").over(
        path_window
    )
    type_counts_df = type_counts_df.withColumn(
        "json_type", when(should_widen, "number").otherwise(json_type)
    ).filter(json_type != "null")
    canonical_paths_df = _most_common(
        item_fields_df.withColumn("place", lower("steps")), "steps"
    )
    root = _InferredField()
    for row in canonical_paths_df.join(
        _most_common(type_counts_df, "json_type"), "place", "left"
    ).collect():
        field, steps = root, json.loads(row.steps)
        for step in steps:
            field = field.children[None if step is None else _fold((step,))]
        field.name, field.json_type = steps[-1], row.json_type
    try:
        return root.members()
    except RecursionError:
        raise ConfigError(
            "These JSON lines nest deeper than a column can; declare extracts.src_schema"
        ) from None


def is_field_in_schema(schema: StructType) -> Column:
    """Return a condition that is true if a discovered field's path is in the schema, ignoring case."""
    return lower("steps").isin([_fold(steps) for steps in _iter_field_paths(schema)])


def with_key_variants(schema: StructType, fields_df: DataFrame) -> StructType:
    """Add every observed case variant of each key to its field's metadata, so that all of them populate the field."""
    key_variants = defaultdict(set)
    for row in (
        fields_df.filter(is_field_in_schema(schema))
        .select("steps")
        .distinct()
        .collect()
    ):
        key_variants[row.steps.lower()].add(json.loads(row.steps)[-1])
    return _with_key_metadata(schema, key_variants)


class _InferredField:
    """A schema tree node holding the most common name and JSON type at one path, plus its child fields."""

    def __init__(self):
        self.name = self.json_type = None
        self.children = defaultdict(_InferredField)

    def members(self) -> StructType:
        members = [
            self.children[key]
            for key in sorted(key for key in self.children if key is not None)
        ]
        return StructType(
            [StructField(member.name, member.data_type()) for member in members]
        )

    def data_type(self) -> DataType:
        if self.json_type == "array":
            return ArrayType(self.children.get(None, _InferredField()).data_type())
        if self.json_type == "object" and (struct := self.members()).fields:
            return struct
        return _SCALAR_TYPES.get(self.json_type, StringType())


def _iter_field_paths(
    data_type: DataType, steps: PathSteps = ()
) -> Iterator[PathSteps]:
    yield steps
    if isinstance(data_type, ArrayType):
        yield from _iter_field_paths(data_type.elementType, (*steps, None))
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_field_paths(field.dataType, (*steps, field.name))


def _with_key_metadata(
    data_type: DataType, key_variants: Mapping[str, set[str]], steps: PathSteps = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _with_key_metadata(data_type.elementType, key_variants, (*steps, None))
        )
    if not isinstance(data_type, StructType):
        return data_type
    struct = StructType()
    for field in data_type:
        field_steps = (*steps, field.name)
        keys = [field.name, *sorted(key_variants[_fold(field_steps)] - {field.name})]
        struct.add(
            field.name,
            _with_key_metadata(field.dataType, key_variants, field_steps),
            metadata={JSON_KEYS_METADATA_KEY: keys},
        )
    return struct


def _fold(steps: PathSteps) -> str:
    return json.dumps(steps).lower()


def _most_common(counts_df: DataFrame, value_col: str) -> DataFrame:
    """Return the value with the highest line count for each path (``place``). Ties go to the smallest value."""
    totals_df = counts_df.groupBy("place", value_col).agg(
        (-F.sum("line_count")).alias("rank")
    )
    return totals_df.groupBy("place").agg(
        F.min(F.struct("rank", value_col))[value_col].alias(value_col)
    )
