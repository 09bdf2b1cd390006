"""Reconcile landed data against stored data and detect duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exists, expr, lit, when, zeroifnull

from landfall.functions.digests import DIGEST_COLUMNS, with_digest
from landfall.functions.sql_text import column, quote_name
from landfall.operators.joins import NameFilter


def reconcile_item_counts(
    landed_df: DataFrame, stored_df: DataFrame, logged_df: DataFrame
) -> DataFrame:
    """Compare pre-load and post-load row counts for every logged or stored ``item_name``.

    The three inputs are tagged and counted in one pass, so each task shuffles one row per item.
    """
    dfs_by_side = {"landed": landed_df, "stored": stored_df, "logged": logged_df}
    tagged_landed_df, tagged_stored_df, tagged_logged_df = (
        df.select("item_name", lit(side).alias("side"))
        for side, df in dfs_by_side.items()
    )
    counts_df = (
        tagged_landed_df.union(tagged_stored_df)
        .union(tagged_logged_df)
        .dropna()
        .groupBy("item_name")
        .agg(
            expr("bool_or(side = 'logged') AS logged"),
            expr("count_if(side = 'landed') AS pre_load_cnt"),
            expr("count_if(side = 'stored') AS post_load_cnt"),
        )
    )
    count_diff = col("pre_load_cnt") - col("post_load_cnt")
    status = (
        when(col("pre_load_cnt") == 0, "no_source")
        .when(count_diff == 0, "ok")
        .otherwise("mismatch")
    )
    return counts_df.filter("logged OR post_load_cnt > 0").withColumns(
        {"cnt_diff": count_diff, "status": status}
    )


def reconcile_item_totals(
    landed_df: DataFrame, stored_df: DataFrame, amount: str, unit: str
) -> DataFrame:
    """Compare exact sums of ``amount`` (``landed_total`` and ``stored_total``) per ``item_name`` and ``unit``.

    Only three columns are read, which makes this far cheaper than comparing rows.
    """
    total_exprs = [
        zeroifnull(F.sum(when(col(f"{side}_copies") == 1, column(amount)))).alias(
            f"{side}_total"
        )
        for side in ("landed", "stored")
    ]
    totals_df = (
        _union_landed_and_stored(landed_df, stored_df)
        .groupBy("item_name", column(unit))
        .agg(*total_exprs)
    )
    return totals_df.withColumn("balanced", col("landed_total") == col("stored_total"))


def find_mismatched_items(
    landed_df: DataFrame, stored_df: DataFrame, item_col: str = "item_name"
) -> DataFrame:
    """Find landed items whose stored rows differ in content or in number of duplicates.

    Only partial aggregates are shuffled: each task adds the digests of landed rows and subtracts those
    of stored rows, so a matching item sums to zero.
    """
    by_item = with_digest(
        _union_landed_and_stored(landed_df, stored_df), landed_df.columns
    ).groupBy(column(item_col))
    fingerprint_diff_df = by_item.agg(
        F.max("landed_copies").alias("landed"),
        _aggregate_fingerprint(expr("landed_copies - stored_copies")),
    )
    return fingerprint_diff_df.filter(
        (col("landed") > 0) & exists("fingerprint", lambda total: total != 0)
    ).select(column(item_col))


def find_row_differences(
    landed_df: DataFrame, stored_df: DataFrame, item_col: str = "item_name"
) -> DataFrame:
    """Return the distinct rows of landed items where ``landed_copies`` and ``stored_copies`` differ.

    Only the rows of mismatched items are shuffled, and they are compared by value.
    """
    mismatch_filter = NameFilter(find_mismatched_items(landed_df, stored_df, item_col))
    combined_df = _union_landed_and_stored(
        mismatch_filter.keep(landed_df, item_col),
        mismatch_filter.keep(stored_df, item_col),
    )
    count_exprs = [
        F.sum(name).alias(name) for name in ("landed_copies", "stored_copies")
    ]
    return (
        combined_df.groupBy(*map(quote_name, landed_df.columns))
        .agg(*count_exprs)
        .filter("landed_copies != stored_copies")
    )


def find_redeliveries(landed_df: DataFrame) -> DataFrame:
    """Count each item's rows already seen in an earlier ``item_name``, and identify the item it duplicates, if any.

    Rows are shuffled as digests, and items are grouped by fingerprint to avoid pairwise comparison.
    """
    content_cols = [name for name in landed_df.columns if name != "item_name"]
    digest_counts_df = (
        with_digest(landed_df, content_cols)
        .groupBy("item_name", *DIGEST_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    # The aggregation above limits each window partition to one row per item, even for heavily duplicated rows.
    seen_before = col("item_name") > F.min("item_name").over(
        Window.partitionBy(*DIGEST_COLUMNS)
    )
    item_stats_df = (
        digest_counts_df.withColumn(
            "seen", when(seen_before, col("copies")).otherwise(0)
        )
        .groupBy("item_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("seen").alias("rows_seen_before"),
            _aggregate_fingerprint(col("copies")),
        )
    )
    original_item = F.min("item_name").over(Window.partitionBy("fingerprint"))
    return item_stats_df.withColumn(
        "copy_of", when(original_item < col("item_name"), original_item)
    ).drop("fingerprint")


def _union_landed_and_stored(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    quoted_cols = [quote_name(name) for name in landed_df.columns]
    return landed_df.selectExpr(
        *quoted_cols, "1 AS landed_copies", "0 AS stored_copies"
    ).union(stored_df.selectExpr(*quoted_cols, "0", "1"))


def _aggregate_fingerprint(weight: Column) -> Column:
    """Build an order-independent fingerprint from the weighted row count and exact sums of both digest halves."""
    digest_sums = (
        F.sum(col(digest_col).cast("decimal(19,0)") * weight)
        for digest_col in DIGEST_COLUMNS
    )
    return array(F.sum(weight), *digest_sums).alias("fingerprint")
