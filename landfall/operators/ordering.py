"""Running aggregates over groups that may be too large for one task.

A window partitioned by landing folder or feed sends each group to a single task, and the data is
skewed: a few folders hold most files. This module range-partitions rows into blocks of bounded
size, aggregates each block to one row, derives each block's starting offset from those rows, and
then runs the window per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from landfall.tuning import ROWS_PER_BLOCK

BLOCK = "__block"

# Oversampling keeps block sizes balanced. Once the total sample limit is reached, blocks grow instead.
_SAMPLES_PER_BLOCK = 20
_MAX_SAMPLES = 1_000_000

_IS_ROW = "__is_row"


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order. ``block`` computes each row's block index, or is None if one block is enough."""

    columns: tuple[str, ...]
    row_count: int
    block: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, *columns: str, row_weight: int = 1) -> Ordering:
        """Build an ordering with sampled block boundaries. Sampling only affects partitioning, never results.

        ``row_weight`` divides the block size; use it for rows much wider than a few name columns.
        """
        row_count = df.count()
        rows_per_block = max(ROWS_PER_BLOCK.of(df.sparkSession) // row_weight, 1)
        if row_count <= rows_per_block:
            return cls(columns, row_count)
        sort_keys_df = df.select(*columns)
        samples_per_block = min(_SAMPLES_PER_BLOCK, rows_per_block)
        sample_df = sort_keys_df.sample(
            min(samples_per_block / rows_per_block, _MAX_SAMPLES / row_count)
        )
        sorted_samples = sort_array(collect_list(struct(*columns)))
        boundaries_df = sample_df.agg(
            F.filter(
                sorted_samples,
                lambda _, index: index % samples_per_block == samples_per_block - 1,
            ).alias("cuts")
        )
        boundaries_json, boundary_count = boundaries_df.select(
            to_json("cuts"), size("cuts")
        ).first()
        # Sort again because JSON truncates timestamps to milliseconds, which can change the order.
        boundaries = sort_array(
            from_json(lit(boundaries_json), ArrayType(sort_keys_df.schema))
        )
        return cls(
            columns,
            row_count,
            _bisect_boundaries(struct(*columns), boundaries, boundary_count),
        )


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    ordering: Ordering,
    **aggregates: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add a column for each ``name=(agg_func, value)`` that aggregates the value over the group's preceding rows.

    Each function must ignore nulls and be able to merge its own partial results, like sum, max and sketch union.
    """
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    if ordering.block is None:
        return df.withColumns(aggregate_preceding(group_cols, ordering.columns))
    df = df.withColumns({BLOCK: ordering.block, _IS_ROW: lit(True)})
    block_totals_df = df.groupBy(*group_cols, BLOCK).agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
    )
    # Seed each block with an extra row aggregating all preceding blocks. It sorts first because _IS_ROW is null.
    offsets_df = block_totals_df.withColumns(aggregate_preceding(group_cols, [BLOCK]))
    blocks_df = df.unionByName(offsets_df, allowMissingColumns=True)
    blocks_df = blocks_df.withColumns(
        aggregate_preceding([*group_cols, BLOCK], [_IS_ROW, *ordering.columns])
    )
    return blocks_df.filter(_IS_ROW).drop(BLOCK, _IS_ROW)


def numbered(
    df: DataFrame, group_cols: Sequence[str], ordering: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = with_preceding_aggregates(
        df, group_cols, ordering, **{output_col: (F.sum, lit(1))}
    )
    return counted_df.withColumn(output_col, zeroifnull(output_col) + 1)


def _bisect_boundaries(
    value: Column, boundaries: Column, boundary_count: int
) -> Column:
    """Count the sorted boundaries that are less than or equal to the value, using binary search."""
    strides = lit([1 << power for power in range(boundary_count.bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundaries, index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
