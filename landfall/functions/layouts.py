"""Schema comparison for column lists of type ``array<struct<col_name:string, col_type:string>>``.

Comparison is positional and uses exact string equality, so both case and column order matter.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

COLUMN_LIST_TYPE = "array<struct<col_name:string,col_type:string>>"


def column_list_literal(columns: Sequence[tuple[str, str]]) -> Column:
    """Build a column list literal from ``(name, type)`` pairs."""
    entries = [{"col_name": name, "col_type": data_type} for name, data_type in columns]
    return from_json(lit(json.dumps(entries)), COLUMN_LIST_TYPE)


def classify_schema_drift(table_columns: Column, source_columns: Column) -> Column:
    """Return ``dropped`` if the source has fewer columns, ``added`` if it has more, else ``mismatch`` or ``ok``."""
    table_size = size(table_columns)
    source_size = size(source_columns)
    return (
        when(source_size < table_size, "dropped")
        .when(source_size > table_size, "added")
        .when(source_columns.eqNullSafe(table_columns), "ok")
        .otherwise("mismatch")
    )


def diff_column_lists(table_columns: Column, source_columns: Column) -> Column:
    """Return ``(column_pos, in_table, in_source)`` for each position that differs, with null for a missing column."""
    pairs = zip_with(
        table_columns,
        source_columns,
        lambda tgt, src: struct(tgt.alias("ours"), src.alias("theirs")),
    )
    indexed_pairs = transform(
        pairs,
        lambda pair, index: struct(
            (index + 1).alias("column_pos"),
            pair["ours"].alias("in_table"),
            pair["theirs"].alias("in_source"),
        ),
    )
    return F.filter(
        indexed_pairs, lambda pair: ~pair["in_table"].eqNullSafe(pair["in_source"])
    )
