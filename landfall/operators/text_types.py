"""Type inference for delimited text, using every value rather than a sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    expr,
    length,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from landfall.functions.dates import ISO_DATE, is_valid_date
from landfall.functions.fields import split_fields

# Bit flags for the types a value can be parsed as, narrowest first.
_BIGINT, _DOUBLE, _DATE = 1, 2, 4
_TYPE_BITS = {"bigint": _BIGINT, "double": _DOUBLE, "date": _DATE}

_FILE_KEY = ["item_name", "file_name"]
_FIELD_KEY = [*_FILE_KEY, "width", "position"]


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``item_name, file_name, header``, where the header is the file's ``line_text`` with the lowest ``line_no``."""
    return lines_df.groupBy(*_FILE_KEY).agg(
        min_by("line_text", "line_no").alias("header")
    )


def infer_column_types(
    lines_df: DataFrame, headers_df: DataFrame, separator: str
) -> DataFrame:
    """Return the non-empty value count, maximum length and narrowest compatible type per item and column.

    ``lines_df`` holds ``item_name, file_name, line_text`` for all lines, including the headers.
    Lines whose field count differs from their header's are ignored.

    Values are aggregated by position before the join with the headers, so raw lines are never shuffled
    and a very large file does not become a hot key. Header fields are subtracted from the counts afterwards.
    """
    field_counts_df = (
        _fields(lines_df, "line_text", separator)
        .groupBy(*_FIELD_KEY, "fits", "length")
        .count()
    )
    header_fields_df = _fields(headers_df, "header", separator).withColumnsRenamed(
        {"value": "column_name", "fits": "name_fits", "length": "name_length"}
    )
    value_count = expr(
        "coalesce(count - int(fits = name_fits AND length = name_length), 0)"
    )
    column_stats_df = (
        header_fields_df.join(field_counts_df, _FIELD_KEY, "left")
        .groupBy("item_name", "column_name")
        .agg(
            F.sum(value_count).alias("filled_values"),
            coalesce(F.max(when(value_count > 0, col("length"))), lit(0)).alias(
                "max_length"
            ),
            bit_and(when(value_count > 0, col("fits"))).alias("fits"),
        )
    )
    candidate_types = [
        when(col("fits").bitwiseAND(bit) != 0, type_name)
        for type_name, bit in _TYPE_BITS.items()
    ]
    return column_stats_df.withColumn(
        "inferred_type", coalesce(*candidate_types, lit("string"))
    ).drop("fits")


def _fields(lines_df: DataFrame, line_col: str, separator: str) -> DataFrame:
    """Explode lines into one row per non-empty field.

    Each row has the line's field count (``width``) and the field's ``position``, ``value``, ``length``
    and bitmask of compatible types (``fits``).
    """
    value = col("value")
    return (
        lines_df.select(
            *_FILE_KEY, split_fields(col(line_col), separator).alias("fields")
        )
        .withColumn("width", size("fields"))
        .select(*_FILE_KEY, "width", posexplode("fields").alias("position", "value"))
        .filter(value != "")
        .withColumns({"fits": _compatible_type_mask(value), "length": length(value)})
    )


def _compatible_type_mask(value: Column) -> Column:
    return (
        # Numbers and dates start with '-' or a digit, so a range check skips pattern matching for other text.
        when(~value.between("-", ":"), 0)
        .when(value.rlike(r"\A-?[0-9]{1,18}+\z"), _BIGINT | _DOUBLE)
        .when(value.rlike(r"\A-?[0-9]++([.][0-9]++)?\z"), _DOUBLE)
        .when(is_valid_date(value, ISO_DATE), _DATE)
        .otherwise(0)
    )
