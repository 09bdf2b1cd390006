"""Apply a feed's transforms, validate each row, and route it to the target or quarantine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from landfall.functions.sql_text import column, quote_name
from landfall.operators.transforms import Transform

REASONS = "reasons"

_REJECTED = "__rejected"
_BAD_DATE = "__bad_date"
_RAW_RECORD = "__evidence"
_SKIPPED = "__skipped"


class ItemRowCounts(NamedTuple):
    """Row counts per item."""

    read: Counter
    accepted: Counter
    rejected: Counter
    bad_date: Counter


class ValidatedRows:
    """Transformed rows with their validation results. Catalyst prunes any columns a consumer does not use."""

    def __init__(self, df: DataFrame):
        self.rows = df

    def accepted(self) -> DataFrame:
        """Return the transformed rows to write to the target."""
        return self.rows.filter(f"NOT ({_SKIPPED} OR {_REJECTED})").drop(
            _SKIPPED, _REJECTED, _BAD_DATE, _RAW_RECORD
        )

    def rejected(self) -> DataFrame:
        """Return the raw rows to quarantine, with all applicable rejection ``reasons``."""
        return self.rows.filter(_REJECTED).select(f"{_RAW_RECORD}.*")

    def tally(self, item_col: Column) -> ItemRowCounts:
        """Count rows per item by validation result. For columnar sources, only the validated columns are read."""
        conditions = ("true", f"NOT ({_SKIPPED} OR {_REJECTED})", _REJECTED, _BAD_DATE)
        item_counts = (
            self.rows.groupBy(item_col)
            .agg(*(expr(f"count_if({condition})") for condition in conditions))
            .collect()
        )
        return ItemRowCounts(
            *(
                Counter({row[0]: row[index] for row in item_counts})
                for index in range(1, len(conditions) + 1)
            )
        )


def validate_rows(
    df: DataFrame,
    transforms: Sequence[Transform],
    *,
    key: Sequence[str] = (),
    reject_bad_dates: bool = False,
    evidence: Sequence[Column] | None = None,
    problem: Column | None = None,
    skip: Column | None = None,
) -> ValidatedRows:
    """Apply transforms and reject rows with a null ``key`` column or, optionally, dates that would be nulled out.

    Dates are validated on the input to their transform, so an earlier step can fix them. If a row has
    a read error (``problem``), that is its only rejection reason. ``evidence`` selects the columns kept
    for rejected rows and defaults to all columns. Rows matching ``skip`` are counted but neither
    accepted nor rejected.
    """
    problem = lit(None).cast("string") if problem is None else problem
    skip = lit(False) if skip is None else skip
    df = df.withColumn(_RAW_RECORD, struct(*(evidence or map(quote_name, df.columns))))

    loss_reasons = {}
    for transform in transforms:
        for reason, condition in transform.losses().items():
            flag_col = f"__loss_{len(loss_reasons)}"
            df = df.withColumn(flag_col, condition)
            loss_reasons[flag_col] = reason
        df = transform.apply(df)

    checks = [("no_key", _any_of([isnull(column(name)) for name in key]))]
    if reject_bad_dates:
        checks += [(reason, col(flag_col)) for flag_col, reason in loss_reasons.items()]
    has_read_error = isnotnull(problem)
    is_rejected = ~skip & _any_of([has_read_error, *(failed for _, failed in checks)])
    failed_checks = array_compact(
        array(*(when(failed, reason) for reason, failed in checks))
    )
    reasons = when(has_read_error, array(problem)).otherwise(failed_checks)
    validation_cols = {
        _SKIPPED: skip,
        _REJECTED: is_rejected,
        _BAD_DATE: ~has_read_error
        & _any_of([col(flag_col) for flag_col in loss_reasons]),
        _RAW_RECORD: when(
            is_rejected, struct(f"{_RAW_RECORD}.*", reasons.alias(REASONS))
        ),
    }
    return ValidatedRows(df.withColumns(validation_cols).drop(*loss_reasons))


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions) if conditions else lit(False)
