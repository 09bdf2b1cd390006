"""Join helpers that check size before broadcasting a side that is usually small but unbounded."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct, to_json

from landfall.functions.sql_text import column, is_among, quote_name
from landfall.scratch import materialize
from landfall.sources.tables import local_table
from landfall.tuning import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_KEYS,
    MAX_LITERAL_NAMES,
    Limit,
)


def broadcast_if_few(
    df: DataFrame, upper_bound: int, limit: Limit = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint if the measured ``upper_bound`` is within ``limit``; otherwise return ``df`` unchanged."""
    return broadcast(df) if upper_bound <= limit.of(df.sparkSession) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_few``, but based on size in bytes so it suits rows of any width.

    Measuring the size runs a job that serializes the rows to JSON, so ``df`` should be cached.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast_if_few(df, size_bytes or 0, MAX_BROADCAST_BYTES)


def is_one_of(spark: SparkSession, expression: str, names: Collection[str]) -> Column:
    """Build a predicate that tests whether a SQL expression is in ``names``.

    Long lists use a join, in which case only their min/max range prunes the scan.
    """
    if len(names) <= MAX_LITERAL_NAMES.of(spark):
        return is_among(expression, names)
    names_df = broadcast_if_few(
        local_table(spark, zip(names), "__name string"), len(names)
    )
    return expr(expression).between(min(names), max(names)) & expr(expression).isin(
        names_df
    )


class NameFilter:
    """Filters rows by a list of names, such as item names.

    A short list becomes a literal filter, which enables file and partition pruning.
    A long list becomes a semi join, where adaptive query execution handles skewed names.
    """

    def __init__(self, names_df: DataFrame):
        max_literals = MAX_LITERAL_NAMES.of(names_df.sparkSession)
        self._names = names_df.toDF("__name").dropna().distinct()
        collected_names = [row[0] for row in self._names.take(max_literals + 1)]
        self._literals = (
            collected_names if len(collected_names) <= max_literals else None
        )
        if self._literals is None:
            materialized_df = materialize(self._names, "names")
            self._names = broadcast_if_few(materialized_df, materialized_df.count())

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        if self._literals is None:
            return df.join(self._names, column(name) == col("__name"), "left_semi")
        return df.filter(is_among(quote_name(name), self._literals))
