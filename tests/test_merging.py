"""Test appends that depend on existing rows: merging by key and deduplicating against the target."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from landfall import compact_target, load_rows, read_target, run_feed, tuning
from landfall.errors import CountMismatchError, TableLayoutError
from landfall.sinks import keyed
from landfall.sinks.table import Table, count_by
from landfall.sources.tables import local_table
from tests.comparison import assert_same_rows
from tests.site import SimulatedCrash, day, session_settings, stop

MERGE = {
    "key": ["id"],
    "order_by": ["at"],
    "delete_when": "op IN ('D', 'd')",
    "buckets": 4,
}


def land_changes(site, item: str, changes: list[tuple]) -> None:
    ids, times, ops = zip(*changes)
    site.land(
        item,
        id=pa.array(ids, pa.int64()),
        at=pa.array(times, pa.int64()),
        op=site.texts(ops),
    )


@pytest.mark.parametrize(
    "folding",
    [{}, {tuning.MIN_COMPACTION_BYTES.key: 0}, {tuning.MAX_CHANGE_FILES.key: 2}],
)
def test_incremental_merge_matches_full_recompute(site, both_plans, folding):
    rng, all_changes = random.Random(3), []
    config = site.config(loads={"merge": MERGE})
    for day_num in (1, 2, 3):
        changes = [
            (
                rng.choice([None, 0, 0, 0, *range(30)]),
                rng.choice([None, 1, 2, 3]),
                rng.choice([None, *"NUDd"]),
            )
            for _ in range(40)
        ]
        land_changes(site, day(day_num), changes)
        with session_settings(site.spark, folding):
            run_feed(site.spark, config)
        all_changes += [(day(day_num), *change) for change in changes]

    sorted_changes = sorted(
        all_changes, key=lambda row: (row[2] or 0, row[0], row[3] or "")
    )
    latest_by_key = {row[1]: row for row in sorted_changes if row[1] is not None}
    assert_same_rows(
        read_target(site.spark, config).collect(),
        [r for r in latest_by_key.values() if r[3] not in ("D", "d")],
    )
    assert_same_rows(
        site.rows(table="orders_quarantine"),
        [(*r, ["no_key"]) for r in all_changes if r[1] is None],
    )


@pytest.mark.parametrize("folding", [{}, {tuning.MIN_COMPACTION_BYTES.key: 0}])
def test_rows_sorted_per_task_are_bounded_under_key_skew(
    site, monkeypatch, both_plans, folding
):
    def spy_latest_per_key(
        changes_df: DataFrame, *args, latest_per_key=keyed.latest_per_key
    ) -> DataFrame:
        task_row_counts.extend(
            count_by(
                changes_df.select(spark_partition_id().alias("task")), col("task")
            ).values()
        )
        return latest_per_key(changes_df, *args)

    task_row_counts = []
    config = site.config(loads={"merge": MERGE})
    monkeypatch.setattr(keyed, "latest_per_key", spy_latest_per_key)
    with session_settings(site.spark, {tuning.ROWS_PER_SORT.key: 100, **folding}):
        land_changes(
            site,
            day(1),
            [(key, 1, "N") for key in range(2000)]
            + [(0, i % 9, "U") for i in range(3000)],
        )
        run_feed(site.spark, config)
        land_changes(
            site, day(2), [(key, 2, "U" if key % 4 else "D") for key in range(2000)] * 2
        )
        run_feed(site.spark, config)
        current_rows = read_target(site.spark, config).collect()
    assert_same_rows(
        current_rows,
        [
            (day(1), 0, 8, "U"),
            *((day(2), key, 2, "U") for key in range(2000) if key % 4),
        ],
    )
    assert site.logged("rows_loaded", "rows_skipped") == [
        (day(1), 2000, 3000),
        (day(2), 2000, 2000),
    ]
    assert max(task_row_counts) <= 150


def test_merge_appends_changes_without_rewriting_files(site):
    config = site.config(loads={"merge": {**MERGE, "buckets": 64, "key_span": 100}})
    load_rows(
        config,
        local_table(
            site.spark,
            [(key, 1, "N") for key in range(300)],
            "id bigint, at bigint, op string",
        ),
    )
    files_before = site.files()
    land_changes(site, day(1), [(200, 2, "D"), (250, 0, "D"), (299, 2, "U")])
    run_feed(site.spark, config)
    assert (
        len(files_before) == 3
        and files_before < site.files()
        and site.table().read().count() == 303
    )
    current_df = (
        read_target(site.spark, config)
        .filter("id IN (0, 200, 250, 299)")
        .select("id", "op", "item_name")
    )
    assert sorted(current_df.collect()) == [
        (0, "N", None),
        (250, "N", None),
        (299, "U", day(1)),
    ]

    land_changes(site, day(2), [(0, 2, "U")])
    with pytest.raises(TableLayoutError, match="bucketing"):
        run_feed(site.spark, site.config(loads={"merge": MERGE}))


def test_merge_with_row_loss_fails_before_updating_load_log(site, monkeypatch):
    config = site.config(loads={"merge": MERGE})
    original_append = Table.append
    land_changes(site, day(1), [(key, 1, "N") for key in range(100)])
    monkeypatch.setattr(
        Table, "append", lambda table, df: original_append(table, df.filter("id < 50"))
    )
    with pytest.raises(CountMismatchError):
        run_feed(site.spark, config)
    assert site.logged() == []


@pytest.mark.parametrize("failure", ["stop", "loss"])
def test_failed_compaction_preserves_current_rows_and_can_be_retried(
    site, monkeypatch, failure
):
    config = site.config(loads={"merge": MERGE})
    original_append = Table.append
    for day_num in (1, 2):
        land_changes(
            site,
            day(day_num),
            [(key, day_num, "D" if key == 4 else "U") for key in range(0, 20, day_num)],
        )
        run_feed(site.spark, config)
    expected = read_target(site.spark, config).collect()
    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedCrash, CountMismatchError)
    ):
        patch.setattr(Table, "drop_partitions", stop)
        patch.setattr(
            Table,
            "append",
            lambda table, df: original_append(
                table, df.filter(f"id < 9 OR '{failure}' = 'stop'")
            ),
        )
        compact_target(site.spark, config)
    assert_same_rows(read_target(site.spark, config).collect(), expected)
    compact_target(site.spark, config)
    assert_same_rows(read_target(site.spark, config).collect(), expected)
    assert site.rows("id") == list(range(20))


def test_merge_breaks_ties_on_non_orderable_columns(site):
    config = site.config(loads={"merge": MERGE})
    for tags in ("map('a', 2)", "map('a', 1)"):
        load_rows(
            config,
            site.sql(f"SELECT 1 AS id, 1 AS at, 'U' AS op, array({tags}) AS tags"),
        )
    assert read_target(site.spark, config).collect() == [(1, 1, "U", [{"a": 2}])]


def test_skip_seen_rows_appends_only_new_rows(site, both_plans):
    config = site.config(skip_seen_rows=True)
    site.land(day(1), a=["x", "x", None], b=[None, None, "y"])
    run_feed(site.spark, site.config())
    site.land(day(2), a=["x", None, None, "X"], b=[None, "x", "x", ""])
    site.land(day(3), a=[None, "y"], b=["x", None])
    site.land(day(4), a=["y", None], b=[None, "y"])
    run_feed(site.spark, config)
    assert site.rows("item_name", "a", "b")[3:] == [
        (day(2), None, "x"),
        (day(2), "X", ""),
        (day(3), "y", None),
    ]
    counts = site.logged("rows_loaded", "rows_skipped")
    assert counts == [(day(1), 3, 0), (day(2), 2, 2), (day(3), 1, 1), (day(4), 0, 2)]
    site.land(day(5), a=["y", "z"], b=site.texts([None, None]))
    assert run_feed(site.spark, config).rows_loaded == 1


@pytest.mark.parametrize("partition_by", [None, []])
def test_deduplicates_against_rows_loaded_outside_feed(site, partition_by):
    config = site.config(skip_seen_rows=True, partition_by=partition_by)
    load_rows(config, site.sql("SELECT 'migrated' AS item_name, 1L AS id"))
    site.land(day(1), id=[1, 2])
    run_feed(site.spark, config)
    assert site.rows("id", "item_name") == [(1, "migrated"), (2, day(1))]
