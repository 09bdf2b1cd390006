"""Test properties that results on small datasets cannot verify: query plan structure and tolerance of executor loss."""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from landfall import repair_items, restart_feed, run_feed, stream_feed, tuning
from landfall.operators import joins
from landfall.operators.changes import (
    latest_per_key,
    get_new_records,
    with_content_digest,
)
from landfall.reports import postings
from landfall.reports.index import FLEET_REPORTS
from landfall.scratch import ScratchCache
from landfall.sinks.load_log import LoadLog
from landfall.sinks.partitions import unsorted_writes
from landfall.sinks.table import Table
from tests.site import (
    SimulatedCrash,
    day,
    require_incremental_write,
    session_settings,
    stop,
)

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    tuning.MAX_BROADCAST_KEYS.key: 0,
    tuning.MAX_BROADCAST_FEEDS.key: 0,
}


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def before_each_append(monkeypatch, callback) -> None:
    original_append = Table.append

    def append_with_callback(table: Table, df: DataFrame) -> None:
        callback(table, df)
        original_append(table, df)

    monkeypatch.setattr(Table, "append", append_with_callback)


def test_append_uses_single_scan_without_shuffle_or_python_udfs(
    site, monkeypatch, plan_of
):
    plans = {}
    before_each_append(
        monkeypatch, lambda table, df: plans.update({table.name.table: plan_of(df)})
    )
    for day_num in (1, 2, 3):
        site.land(day(day_num), due=["05/01/2024"])
    transforms = {
        "standardize_date": {
            "Column_List": ["due"],
            "params": {"dt_src_format": "dd/MM/yyyy"},
        }
    }
    run_feed(site.spark, site.config(transforms=transforms, partition_by="item_name"))
    assert plans["orders"].count("ReadSchema") == 1
    assert "Exchange" not in plans["orders"] and "Python" not in plans["orders"]


def test_append_writes_incrementally_while_reading(site, monkeypatch):
    def append_with_incremental_check(
        table: Table, df: DataFrame, original_append=Table.append
    ) -> None:
        original_append(
            table,
            (
                require_incremental_write(df, table.describe().location)
                if table.name.table == "orders"
                else df
            ),
        )

    monkeypatch.setattr(Table, "append", append_with_incremental_check)
    for day_num in (1, 2, 3):
        site.land(day(day_num), id=range(5000))
    run_feed(site.spark, site.config())
    assert site.table().describe().partition_columns == ["item_name"]
    assert site.rows() == [
        (day(day_num), key) for day_num in (1, 2, 3) for key in range(5000)
    ]


def test_task_writes_one_file_per_partition_beyond_open_file_limit(site):
    site.sql(
        "CREATE TABLE $.orders (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )
    with session_settings(site.spark, {tuning.MAX_OPEN_FILES.key: 2}):
        site.table().append(
            site.spark.range(0, 100, 1, 1).selectExpr("id", "nullif(id % 7, 0) AS part")
        )
    assert (
        site.rows() == [(key, key % 7 or None) for key in range(100)]
        and len(site.files()) == 7
    )


@pytest.mark.parametrize(
    "file_format, task_bytes",
    [("parquet", "128m"), ("parquet", "1g"), ("delimited", "128m")],
)
def test_large_backlog_stays_below_open_file_limit_per_task(
    site, file_format, task_bytes
):
    days = range(1, 32)
    for day_num in days:
        if file_format == "parquet":
            site.land(day(day_num), id=[day_num])
        else:
            site.land_text(day(day_num), str(day_num))
    partition_settings = {
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.maxPartitionBytes": task_bytes,
    }
    with session_settings(site.spark, partition_settings):
        original_conf = site.spark.conf.getAll
        run_feed(
            site.spark,
            site.config(
                extracts={"src_format": file_format, "src_schema": "id bigint"}
            ),
        )
        assert site.spark.conf.getAll == original_conf
    files_per_task = Counter(Path(file).name.split("-")[1] for file in site.files())
    assert max(files_per_task.values()) == tuning.MAX_OPEN_FILES.default - 1
    assert site.rows("item_name", "id") == [(day(day_num), day_num) for day_num in days]
    assert site.logged("rows_loaded") == [(day(day_num), 1) for day_num in days]


def test_deduplicated_rows_are_repartitioned_by_item_before_write(site):
    for day_num in (1, 2, 3):
        site.land(day(day_num), id=range(day_num, 300, 3))
    with session_settings(
        site.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_feed(site.spark, site.config(skip_seen_rows=True))
    assert site.rows("id") == list(range(1, 300)) and len(site.files()) == 3


def test_concurrent_writes_share_conf_and_last_to_exit_restores_it(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), ThreadPoolExecutor(
        1
    ) as pool, ExitStack() as stack:
        with unsorted_writes(spark):
            write_conf = spark.conf.getAll
            pool.submit(stack.enter_context, unsorted_writes(spark)).result(timeout=30)
        assert spark.conf.getAll == write_conf != original_conf
        stop()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", FLEET_REPORTS)
def test_fleet_reports_need_neither_broadcasts_nor_cross_joins(
    spark, odd_tables, plan_of, name
):
    with session_settings(spark, NO_BROADCASTS):
        plan = plan_of(FLEET_REPORTS[name](spark, odd_tables))
    assert "Broadcast" not in plan and "CartesianProduct" not in plan


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark, plan_of):
    changes_df = spark.range(100).selectExpr("id % 3 AS key", "id AS at")
    plan_tree = plan_of(latest_per_key(changes_df, ["key"], ["at"])).partition("\n\n")[
        0
    ]
    assert "WindowGroupLimit" in plan_tree.partition("Exchange")[2]


@pytest.mark.parametrize(
    "report",
    [postings.count_reconcile, postings.control_totals, postings.overtaken_changes],
)
def test_audit_reports_prune_wide_columns(spark, odd_tables, plan_of, report):
    assert "memo" not in plan_of(report(spark, odd_tables))


def test_only_digests_of_stored_rows_are_shuffled(spark, plan_of, tmp_path):
    incoming_df = with_content_digest(
        spark.range(9).selectExpr("'a' AS item", "string(id) AS memo"),
        ["item"],
        "digest",
    )
    incoming_df.write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    with session_settings(spark, NO_BROADCASTS):
        plan = plan_of(get_new_records(incoming_df, stored_df, ["item"], "digest", 9))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len(shuffle_inputs) == 2
        and sum("memo" in columns for columns in shuffle_inputs) == 1
    )


def test_long_item_lists_use_joins_instead_of_literals(site, monkeypatch):
    literal_counts = []
    original_is_among = joins.is_among
    monkeypatch.setattr(
        joins,
        "is_among",
        lambda name, values: literal_counts.append(len(values))
        or original_is_among(name, values),
    )
    config = site.config(extracts={"src_schema": "id bigint"})
    for day_num in (1, 2, 3):
        site.land(day(day_num), id=[day_num])
    with session_settings(site.spark, {tuning.MAX_LITERAL_NAMES.key: 2}):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(LoadLog, "record", stop)
            run_feed(site.spark, config)
        restart_feed(site.spark, config)
        assert repair_items(site.spark, config).items == []
        for day_num in (4, 5, 6):
            site.land(day(day_num), id=[day_num])
        stream_feed(site.spark, config, str(site.root / "progress"))
    assert site.rows("id") == [1, 2, 3, 4, 5, 6] and max(literal_counts, default=0) <= 2


@pytest.mark.parametrize("file_format", ["csv", "delimited"])
def test_large_text_files_load_without_caching(site, monkeypatch, file_format):
    cached_row_counts = []
    original_cache = ScratchCache.cache
    monkeypatch.setattr(
        ScratchCache,
        "cache",
        lambda scratch, df: cached_row_counts.append(df.count())
        or original_cache(scratch, df),
    )
    site.land_text(day(1), "n", "unfit", *map(str, range(300)))
    options = {"header": True, "mode": "DROPMALFORMED"}
    extracts = {
        "src_format": file_format,
        "src_schema": "n bigint",
        "read_options": options,
        "read_whole_path": True,
    }
    with session_settings(site.spark, {tuning.MAX_CACHED_BYTES.key: 100}):
        run_feed(
            site.spark,
            site.config(
                extracts=extracts, loads={"quarantine": {"table": "quarantine"}}
            ),
        )
    assert site.rows("n") == list(range(300)) and max(cached_row_counts, default=0) <= 1


@pytest.mark.parametrize("cached_bytes", [0, 10_000])
@pytest.mark.parametrize("streaming", [False, True])
def test_line_numbers_are_stable_after_cache_loss_and_split_size_change(
    site, monkeypatch, streaming, cached_bytes
):
    def simulate_executor_loss(*_) -> None:
        for rdd in list(site.spark.sparkContext._jsc.getPersistentRDDs().values()):
            rdd.unpersist(True)
        site.spark.conf.set("spark.sql.files.maxPartitionBytes", 333)

    before_each_append(monkeypatch, simulate_executor_loss)
    site.land_text(
        day(1),
        "n",
        *(f"{line_no}" if line_no % 50 else "unfit" for line_no in range(2, 400)),
    )
    extracts = {
        "src_format": "delimited",
        "src_schema": "n bigint",
        "read_options": {"header": True},
    }
    config = site.config(
        extracts=extracts, loads={"quarantine": {"table": "quarantine"}}
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": 200,
        tuning.MAX_CACHED_BYTES.key: cached_bytes,
    }
    with session_settings(site.spark, settings):
        if streaming:
            stream_feed(site.spark, config, str(site.root / "progress"))
        else:
            run_feed(site.spark, config)
    assert site.rows("line_no", "n") == [
        (line_no, line_no) for line_no in range(2, 400) if line_no % 50
    ]
    assert site.rows("line_no", table="quarantine") == list(range(50, 400, 50))


def test_failed_task_attempt_leaves_no_partial_output(site, monkeypatch):
    @udf("boolean")
    def fail_first_attempt(row_id):
        assert row_id < 19_000 or TaskContext.get().attemptNumber() > 0
        return True

    def append_with_task_failure(
        table: Table, df: DataFrame, original_append=Table.append
    ) -> None:
        original_append(
            table,
            df.filter(fail_first_attempt("id")) if table.name.table == "orders" else df,
        )

    monkeypatch.setattr(Table, "append", append_with_task_failure)
    site.land(day(1), id=range(20_000))
    run_feed(site.spark, site.config())
    assert site.rows("id") == list(range(20_000)) and site.logged("rows_loaded") == [
        (day(1), 20_000)
    ]


def test_scratch_cache_is_released_on_context_exit(spark):
    with ScratchCache() as scratch:
        files = scratch.write(spark.range(3)).inputFiles()
        assert scratch.cache(spark.range(3)).count() == 3
        assert all(Path(file.removeprefix("file://")).exists() for file in files)
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
