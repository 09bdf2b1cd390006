"""Data profiling statistics for inspecting each delivery before it is loaded.

All of them use map-side partial aggregation, so neither a very large item nor a dominant value becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from landfall.functions.dates import is_valid_date
from landfall.functions.sql_text import column, quote_name
from landfall.functions.text import normalize_code, is_blank
from landfall.operators.ordering import Ordering, with_preceding_aggregates

# Sketches of 2^14 hashes are exact up to that many keys and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts, maximum length and most frequent value per item and column."""
    value_counts_df = (
        _unpivot_columns(df, columns)
        .groupBy("item_name", "column_name", "value")
        .count()
    )
    value, count = col("value"), col("count")
    non_null_count = when(isnotnull(value), count).otherwise(0)
    return value_counts_df.groupBy("item_name", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(count - non_null_count).alias("null_count"),
        F.sum(when(is_blank(value), count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        F.min(struct(-non_null_count, value))["value"].alias("top_value"),
        F.max(non_null_count).alias("top_count"),
    )


def count_date_formats(
    df: DataFrame, columns: Sequence[str], patterns: Sequence[str]
) -> DataFrame:
    """Count values per item and column by format: ``missing``, ``blank``, the first matching pattern, or ``other``."""
    value = col("value")
    date_format = when(isnull(value), "missing").when(is_blank(value), "blank")
    for pattern in patterns:
        date_format = date_format.when(is_valid_date(value, pattern), pattern)
    by_format = _unpivot_columns(df, columns).groupBy(
        "item_name", "column_name", date_format.otherwise("other").alias("date_form")
    )
    item_row_count = F.sum("value_count").over(
        Window.partitionBy("item_name", "column_name")
    )
    return by_format.agg(F.count("*").alias("value_count")).withColumn(
        "value_share", col("value_count") / item_row_count
    )


def estimate_key_counts(
    df: DataFrame, key_cols: Mapping[str, str], running: str
) -> DataFrame:
    """Return each item's ``row_count`` and an approximate distinct count for each ``name: column`` in ``key_cols``.

    ``<running>_so_far`` is the cumulative estimate for the ``running`` key, in item name order. The rows
    are read once, and only sketches of bounded size are shuffled. A theta sketch keeps the smallest
    hashes, so estimates are unaffected by row order or duplicates.
    """

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        return theta_sketch_agg(
            when(isnotnull(column(name)), xxhash64(column(name))), _SKETCH_BITS
        )

    def union_sketches(name: str) -> Column:
        return theta_union_agg(name, _SKETCH_BITS)

    sketches_df = df.groupBy("item_name").agg(
        F.count("*").alias("row_count"),
        *(
            build_sketch(source_col).alias(name)
            for name, source_col in key_cols.items()
        ),
    )
    ordering = Ordering.of(
        df.select("item_name").distinct(), "item_name", row_weight=100
    )
    sketches_df = with_preceding_aggregates(
        sketches_df, [], ordering, earlier=(union_sketches, col(running))
    )
    cumulative_sketch = theta_union(coalesce("earlier", running), running, _SKETCH_BITS)
    return sketches_df.select(
        "item_name",
        "row_count",
        *(theta_sketch_estimate(name).alias(name) for name in key_cols),
        theta_sketch_estimate(cumulative_sketch).alias(f"{running}_so_far"),
    )


def find_unmatched_codes(
    references_df: DataFrame, extracts_df: DataFrame, code_col: str
) -> DataFrame:
    """Find referenced codes that are missing from the latest master extract, ignoring spaces.

    Returns the code, ``reference_count``, the ``first_item`` that references it and the last extract that
    contained it (``last_listed_in``). Both sides are aggregated to one row per code before the join.
    """
    normalized_code = normalize_code(column(code_col)).alias(code_col)
    referenced_codes_df = references_df.groupBy(normalized_code).agg(
        F.count("*").alias("reference_count"), F.min("item_name").alias("first_item")
    )
    master_codes_df = extracts_df.groupBy(normalized_code).agg(
        F.max("item_name").alias("last_listed_in")
    )
    is_current = col("last_listed_in") == extracts_df.agg(F.max("item_name")).scalar()
    return referenced_codes_df.join(master_codes_df, code_col, "left").filter(
        isnotnull(column(code_col)) & ~coalesce(is_current, lit(False))
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot(
        "item_name", [quote_name(name) for name in columns], "column_name", "value"
    )
