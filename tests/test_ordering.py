"""Test that block-wise ordered operations match a single sequential pass, regardless of block boundaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landfall.operators.ordering import Ordering, numbered, with_preceding_aggregates
from landfall.operators.packing import pack_runs
from landfall.sources.tables import local_table
from landfall.tuning import ROWS_PER_BLOCK
from tests.comparison import assert_same_rows
from tests.site import session_settings


@pytest.fixture(params=[1, 9, 200, 10_000])
def rows_per_block(request, spark):
    with session_settings(spark, {ROWS_PER_BLOCK.key: request.param}):
        yield


def test_running_aggregates(spark, rows_per_block):
    rng = random.Random(5)
    names = ["hot", "hot", "cold", None]
    values = [None, *range(99)]
    rows = [(rng.choice(names), i, rng.choice(values)) for i in range(500)]
    df = local_table(
        spark, rows, "name string, place bigint, value bigint"
    ).repartition(3)
    ordering = Ordering.of(df, "place")
    actual_df = numbered(
        with_preceding_aggregates(df, ["name"], ordering, top=(F.max, col("value"))),
        ["name"],
        ordering,
        "rank",
    )

    def build_expected_row(row: tuple) -> tuple:
        preceding_values = [
            other[2] for other in rows if other[0] == row[0] and other[1] < row[1]
        ]
        return (
            *row,
            max(
                (value for value in preceding_values if value is not None), default=None
            ),
            len(preceding_values) + 1,
        )

    assert_same_rows(actual_df.collect(), [build_expected_row(row) for row in rows])


def test_block_sizes_are_bounded(spark):
    names_df = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, md5(string(id)), 'orders_2024-' || id) AS name"
    )
    with session_settings(spark, {ROWS_PER_BLOCK.key: 500}):
        block_sizes = [
            row["count"]
            for row in names_df.groupBy(Ordering.of(names_df, "name").block)
            .count()
            .collect()
        ]
    assert len(block_sizes) > 100 and max(block_sizes) < 5_000


def test_pack_runs_matches_sequential_packing(spark, rows_per_block):
    rng = random.Random(6)
    sizes_by_feed = {
        1: [0, 1, 30, 50, 100, 101, 250],
        2: [1],
        3: [0],
        4: [-60, -1, 0, 40, 70, 130],
        5: [100],
    }
    items = [
        (feed_id, f"item_{i:04}", rng.choice(sizes_by_feed[feed_id]))
        for feed_id in sizes_by_feed
        for i in range(400)
    ]
    expected = []
    for feed_id, name, size in items:
        if expected and expected[-1][0] == feed_id and expected[-1][5] + size <= 100:
            expected[-1][3:] = name, expected[-1][4] + 1, expected[-1][5] + size
        else:
            expected.append(
                [
                    feed_id,
                    (
                        expected[-1][1] + 1
                        if expected and expected[-1][0] == feed_id
                        else 1
                    ),
                    name,
                    name,
                    1,
                    size,
                ]
            )
    df = local_table(
        spark,
        rng.sample(items, len(items)),
        "feed_id bigint, item_name string, total_bytes bigint",
    )
    df = df.repartition(3)
    assert_same_rows(
        pack_runs(df, Ordering.of(df, "item_name"), 100).collect(), expected
    )
