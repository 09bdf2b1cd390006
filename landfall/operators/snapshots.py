"""Change detection and version history for each key across successive full snapshots.

Each ``item_name`` is one snapshot. Rows with a null key are ignored, but their snapshot still counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    grouping,
    isnotnull,
    lag,
    lit,
    max_by,
    size,
    struct,
    when,
)

from landfall.functions.digests import DIGEST_COLUMNS, with_digest
from landfall.functions.sql_text import column, quote_name
from landfall.operators.joins import broadcast_if_few
from landfall.operators.ordering import Ordering, with_preceding_aggregates
from landfall.scratch import materialize

# Bit flags marking presence in the old snapshot, the new snapshot, or both.
_OLD, _NEW, _BOTH = 1, 2, 3


def get_latest_items(snapshots_df: DataFrame, count: int) -> list[str]:
    """Return the latest item names in descending order. Filtering on them as literals enables data skipping."""
    return [
        row.item_name
        for row in snapshots_df.select("item_name")
        .distinct()
        .orderBy(desc("item_name"))
        .take(count)
    ]


def find_conflicting_keys(
    snapshots_df: DataFrame, key_col: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Find keys with conflicting attributes within a snapshot. Returns ``item_name``, the key, ``row_count, variants``."""
    digests_df = with_digest(
        snapshots_df.filter(isnotnull(column(key_col))), attribute_cols
    )
    variants_df = digests_df.groupBy("item_name", column(key_col), *DIGEST_COLUMNS).agg(
        F.count("*").alias("__rows")
    )
    by_key = variants_df.groupBy("item_name", column(key_col))
    return by_key.agg(
        F.sum("__rows").alias("row_count"), F.count("*").alias("variants")
    ).filter("variants > 1")


def diff_latest_snapshots(
    snapshots_df: DataFrame, key_col: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return the keys ``inserted``, ``deleted`` or ``updated`` in the latest snapshot, with their ``changed_columns``.

    Keys may be duplicated, so an attribute counts as changed when its set of values differs. The sets are
    never collected: each value is a separate row, flagged with the snapshots that contain it. Most keys are
    unchanged, so a digest comparison filters them out before rows are expanded per attribute.
    """
    latest_items = get_latest_items(snapshots_df, 2)
    latest_df = snapshots_df.filter(
        col("item_name").isin(latest_items) & isnotnull(column(key_col))
    )
    latest_df = latest_df.withColumn(
        "__side", when(col("item_name").isin(latest_items[:1]), _NEW).otherwise(_OLD)
    )
    digests_df = (
        with_digest(latest_df, attribute_cols)
        .groupBy(column(key_col), *DIGEST_COLUMNS)
        .agg(bit_or("__side").alias("__sides"))
    )
    candidates_df = latest_df.join(
        digests_df.filter(col("__sides") != _BOTH).select(column(key_col)).distinct(),
        [key_col],
        "left_semi",
    )
    attribute_values_df = candidates_df.groupingSets(
        [[column(key_col), column(name)] for name in attribute_cols],
        column(key_col),
        *map(column, attribute_cols),
    ).agg(
        bit_or("__side").alias("__sides"),
        coalesce(
            *(when(grouping(column(name)) == 0, name) for name in attribute_cols)
        ).alias("__attribute"),
    )
    changes_df = attribute_values_df.groupBy(column(key_col)).agg(
        bit_or("__sides").alias("sides"),
        collect_set(when(col("__sides") != _BOTH, col("__attribute"))).alias("changed"),
    )
    in_both = col("sides") == _BOTH
    return changes_df.filter(size("changed") > 0).select(
        column(key_col),
        when(in_both, "updated")
        .when(col("sides") == _NEW, "inserted")
        .otherwise("deleted")
        .alias("change_type"),
        F.filter(
            lit(list(attribute_cols)),
            lambda name: in_both & array_contains("changed", name),
        ).alias("changed_columns"),
    )


def build_version_history(
    snapshots_df: DataFrame, key_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and range of consecutive snapshots with unchanged values.

    Returns the key, ``version_no``, the tracked columns, ``valid_from`` and ``valid_to``, which is the first
    snapshot after the range, or null. Keys are deduplicated within a snapshot by keeping the row whose
    tracked values sort last. This leaves one row per key and snapshot, which bounds the window partitions.
    """
    item_sequence_df = _build_item_sequence(snapshots_df)
    states_df = (
        snapshots_df.filter(isnotnull(column(key_col)))
        .groupBy(column(key_col), "item_name")
        .agg(F.max(struct(*map(quote_name, tracked_cols))).alias("__state"))
        .join(item_sequence_df, "item_name")
    )
    key_window = Window.partitionBy(column(key_col)).orderBy("item_name")
    is_consecutive = lag("next_item").over(key_window).eqNullSafe(col("item_name"))
    is_unchanged = lag("__state").over(key_window).eqNullSafe(col("__state"))
    flagged_df = states_df.withColumn("__starts", ~(is_consecutive & is_unchanged))
    versions_df = (
        flagged_df.withColumn(
            "version_no", count_if("__starts").over(key_window).cast("int")
        )
        .groupBy(column(key_col), "version_no", "__state")
        .agg(
            F.min("item_name").alias("valid_from"),
            max_by("next_item", "item_name").alias("valid_to"),
        )
    )
    return versions_df.select(
        column(key_col), "version_no", "__state.*", "valid_from", "valid_to"
    )


def _build_item_sequence(snapshots_df: DataFrame) -> DataFrame:
    """Pair each ``item_name`` with its ``next_item``, which is null for the latest item."""
    item_names_df = materialize(snapshots_df.select("item_name").distinct(), "extracts")
    ordering = Ordering.of(item_names_df, "item_name")
    with_previous_df = with_preceding_aggregates(
        item_names_df, [], ordering, previous=(F.max, col("item_name"))
    )
    item_pairs_df = with_previous_df.selectExpr(
        "stack(2, previous, item_name, item_name, NULL) AS (item_name, next_item)"
    )
    item_sequence_df = item_pairs_df.groupBy("item_name").agg(
        F.max("next_item").alias("next_item")
    )
    return broadcast_if_few(item_sequence_df, ordering.row_count)
