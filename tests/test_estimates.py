"""Test approximate and forecast reports against exact values and a simple baseline."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, when

from landfall.operators.profiling import estimate_key_counts
from landfall.reports.deliveries import FORECAST_FROM, file_size_forecast
from landfall.reports.postings import approx_item_key_counts
from landfall.reports.progress import load_delay_quantiles
from landfall.sources.tables import read_table, table_path
from tests.comparison import assert_matches_sql, run_sql

EXACT_KEY_COUNTS = """
SELECT item_name, count(*) AS row_count, count(DISTINCT doc_no) AS docs, count(DISTINCT partner_id) AS partners,
    count(DISTINCT material_code) AS materials,
    (SELECT count(DISTINCT doc_no) FROM landed_postings AS upto WHERE upto.item_name <= own.item_name) AS docs_so_far
FROM landed_postings AS own GROUP BY 1
"""

SORTED_DELAYS = """
SELECT feed_id, list_sort(list((epoch_us(loaded_at) - epoch_us(arrived_at)) / 1e6)) AS delays
FROM feed_configs
JOIN (SELECT src_path, item_name, max(modified_at) AS arrived_at FROM landing_files GROUP BY ALL) USING (src_path)
JOIN (SELECT table_name, file_name, min(loaded_at) AS loaded_at FROM load_log GROUP BY ALL)
    ON table_name = upper(src_table) AND file_name = item_name AND loaded_at IS NOT NULL
GROUP BY 1
"""


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_tables) -> str:
    return odd_tables if request.param == "odd" else str(data_root / "sf0.01")


def test_key_counts_are_exact_within_sketch_capacity(spark, data_dir, both_plans):
    assert_matches_sql(
        approx_item_key_counts(spark, data_dir), EXACT_KEY_COUNTS, data_dir
    )


def test_large_key_counts_are_within_tolerance_and_ignore_duplicates(spark):
    source_df = spark.range(300_000).selectExpr(
        "string(id DIV 100000) AS item_name", "id % 250000 AS doc"
    )
    estimates, estimates_with_duplicates = (
        sorted(
            estimate_key_counts(df, {"docs": "doc"}, running="docs")
            .drop("row_count")
            .collect()
        )
        for df in (source_df, source_df.union(source_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert [row.docs for row in estimates] == pytest.approx([100_000] * 3, rel=0.03)
    assert [row.docs_so_far for row in estimates] == pytest.approx(
        [100_000, 200_000, 250_000], rel=0.03
    )


def test_delay_quantile_rank_error_is_within_one_percent(spark, data_root, odd_tables):
    for data_dir in (odd_tables, str(data_root / "sf0.1")):
        exact = {
            row["feed_id"]: row["delays"]
            for row in run_sql(SORTED_DELAYS, data_dir).to_pylist()
        }
        actual = load_delay_quantiles(spark, data_dir).collect()
        assert {row.feed_id: row.item_count for row in actual} == {
            feed: len(delays) for feed, delays in exact.items()
        }
        for feed_id, count, *quantiles in actual:
            for prob, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
                low = max(math.floor((prob - 0.01) * count), 1)
                high = min(math.ceil((prob + 0.01) * count), count)
                assert exact[feed_id][low - 1] <= value <= exact[feed_id][high - 1]


def log_size(file) -> float:
    return math.log1p(max(file.size_bytes, 0))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline_on_holdout_files(spark, data_root, size):
    data_dir = str(data_root / size)
    files = read_table(spark, data_dir, "landing_files").drop("file_columns").collect()
    training_sizes = defaultdict(list)
    for file in (file for file in files if file.modified_at < FORECAST_FROM):
        training_sizes[file.src_path].append(log_size(file))
        training_sizes[file.src_path, file.modified_at.weekday() >= 5].append(
            log_size(file)
        )
    means = {key: fmean(sizes) for key, sizes in training_sizes.items()}
    holdout = [
        file
        for file in files
        if file.modified_at >= FORECAST_FROM and file.src_path in means
    ]
    baseline = [
        means.get(
            (file.src_path, file.modified_at.weekday() >= 5), means[file.src_path]
        )
        for file in holdout
    ]

    forecast = file_size_forecast(spark, data_dir).collect()
    errors = [abs(log_size(row) - row.expected_log_size) for row in forecast]
    assert sorted(row.file_path for row in forecast) == sorted(
        file.file_path for file in holdout
    )
    assert [row.suspicious for row in forecast] == [
        error > math.log(10) for error in errors
    ]
    assert fmean(errors) <= fmean(
        abs(log_size(file) - mean) for file, mean in zip(holdout, baseline)
    )


def test_holdout_files_do_not_leak_into_forecast(spark, odd_tables, tmp_path):
    is_holdout = col("modified_at") >= lit(FORECAST_FROM.isoformat()).cast(
        "timestamp_ntz"
    )
    files_df = read_table(spark, odd_tables, "landing_files")
    files_df = files_df.withColumn(
        "size_bytes", when(is_holdout, 0).otherwise(col("size_bytes"))
    )
    files_df.repartition(3).write.parquet(table_path(str(tmp_path), "landing_files"))
    original, zeroed = (
        dict(
            file_size_forecast(spark, folder)
            .select("file_path", "expected_log_size")
            .collect()
        )
        for folder in (odd_tables, str(tmp_path))
    )
    assert (
        original == zeroed
        and all(map(math.isfinite, original.values()))
        and "/in/new/x" not in original
    )
