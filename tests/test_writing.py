"""Tests for save modes, table types, partitioning and row count reconciliation."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from landfall import ItemCounts, Outcome, run_feed, run_feeds
from landfall.errors import (
    ConfigError,
    CountMismatchError,
    EmptySourceError,
    FeedsFailedError,
    LocationOverlapError,
    TableLayoutError,
    TargetExistsError,
)
from landfall.sinks.table import Table
from tests.site import day, session_settings

STANDARDIZE_DATES = {
    "standardize_date": {
        "Column_List": ["due"],
        "params": {"dt_src_format": "dd/MM/yyyy"},
    }
}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_special_column_names_and_nested_values_round_trip(site, table_format):
    columns = {
        "/BIC/X": [Decimal("9999999999999.99"), None, None],
        "a b": [date(1, 1, 1), date(9999, 12, 31), None],
        "c.d": [datetime(2024, 3, 31, 2, 30, 0, 123456), None, None],
        "e`f": [{"x y": 1}, {"x y": None}, None],
        "select": [["b", None, "a"], [], None],
        "nulls": pa.nulls(3, pa.string()),
    }
    config = site.config(format=table_format)
    for number in (1, 2):
        site.land(day(number), **columns)
        run_feed(site.spark, config)
    target_df = site.table().read().filter(f"item_name = '{day(2)}'").drop("item_name")
    assert target_df.toArrow().to_pydict() == pa.table(columns).to_pydict()
    assert site.table().describe().provider == table_format


def test_backtick_in_nested_field_name_raises_for_orc(site):
    site.land(day(1), size=[{"x`y": 1}])
    with pytest.raises(TableLayoutError, match="backtick"):
        run_feed(site.spark, site.config(format="orc"))
    assert not site.table().exists()


@pytest.mark.parametrize("partition_by", [[], ["item_name"]])
def test_overwrite_keeps_latest_item_and_logs_all_items(site, partition_by):
    config = site.config("overwrite", partition_by=partition_by)
    site.land(day(1), id=[1])
    run_feed(site.spark, config)
    site.land(day(2), id=[2, 2])
    site.land(day(3), id=[3])
    with session_settings(
        site.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        run_feed(site.spark, config)
        assert (
            site.spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower()
            == "dynamic"
        )
    assert site.rows("id") == [3]
    assert site.logged("rows_read", "rows_loaded") == [
        (day(1), 1, 1),
        (day(2), 2, 0),
        (day(3), 1, 1),
    ]


@pytest.mark.parametrize(
    "layout", ["managed", "external", "partitioned", "redefined", "redefined external"]
)
def test_overwrite_with_corrupt_file_leaves_target_unchanged(site, layout):
    loads = (
        {"tgt_table_type": "external", "tgt_location": str(site.root / "table")}
        if "external" in layout
        else {}
    )
    partition_by = ["item_name"] if layout == "partitioned" else []
    config = site.config(
        "overwrite",
        loads=loads,
        partition_by=partition_by,
        overwriteSchema="redefined" in layout,
    )
    site.land(day(1), id=[1])
    run_feed(site.spark, config)
    site.land(day(2), id=[2, 3])
    site.damage(day(2))
    with session_settings(
        site.spark, {"spark.sql.files.ignoreCorruptFiles": True}
    ), pytest.raises(Py4JJavaError):
        run_feed(site.spark, config)
    assert (site.rows("id"), site.logged()) == ([1], [day(1)])
    site.land(day(2), id=[2, 3])
    run_feed(site.spark, config)
    assert site.rows("id") == [2, 3]
    assert {row.tableName for row in site.sql("SHOW TABLES IN $").collect()} == {
        "orders",
        "load_log",
    }


def test_overwrite_preserves_table_format_properties_and_location(site):
    site.sql(
        "CREATE TABLE $.orders (item_name string, id bigint) USING orc TBLPROPERTIES (team = 'finance')"
    )
    site.land(day(1), id=[1])
    run_feed(site.spark, site.config("overwrite"))
    assert (site.table().describe().provider, site.table().properties()) == (
        "orc",
        {"team": "finance"},
    )
    assert site.rows("id") == [1] and site.table().describe().location.endswith(
        "/orders"
    )


def test_failed_atomic_overwrite_preserves_existing_rows(site, monkeypatch):
    config = site.config("overwrite", atomic_overwrite=True)
    original_rewrite = Table.rewrite
    site.land(day(1), id=[1])
    run_feed(site.spark, config)
    site.land(day(2), id=[2])
    site.land(day(3), id=[3, 4])
    with monkeypatch.context() as patch, pytest.raises(CountMismatchError):
        patch.setattr(
            Table,
            "rewrite",
            lambda table, df, verify: original_rewrite(
                table, df.filter("id != 3"), verify
            ),
        )
        run_feed(site.spark, config)
    assert site.rows("id") == [1]
    run_feed(site.spark, config)
    assert site.rows("id") == [3, 4]


def test_ignore_mode_creates_empty_target(site):
    site.land(day(1), id=[1])
    assert run_feed(site.spark, site.config("ignore")).outcome is Outcome.SKIPPED
    assert (site.table().read().columns, site.rows(), site.logged()) == (
        ["item_name", "id"],
        [],
        [],
    )


def test_error_mode_raises_if_target_exists(site):
    site.land(day(1), id=[1])
    run_feed(site.spark, site.config("errorifexists"))
    site.land(day(2), id=[2])
    with pytest.raises(TargetExistsError):
        run_feed(site.spark, site.config("error"))
    assert (site.rows("id"), site.logged()) == ([1], [day(1)])


def test_missing_lineage_column_is_added_to_existing_table(site):
    site.sql("CREATE TABLE $.orders USING parquet AS SELECT 0L AS id")
    site.land(day(1), id=[1])
    run_feed(site.spark, site.config())
    assert site.rows() == [(None, 0), (day(1), 1)]


def test_lineage_prefix_resolves_source_column_collisions(site):
    site.land(day(1), item_name=["pencil"], load_id=[7])
    with pytest.raises(ConfigError, match="lineage_prefix"):
        run_feed(site.spark, site.config())
    run_feed(site.spark, site.config(extracts={"lineage_prefix": "_"}))
    assert site.rows("_item_name", "item_name", "load_id") == [(day(1), "pencil", 7)]


def test_external_table_is_written_to_configured_location(site):
    location = site.root / "landing 2"
    config = site.config(
        loads={"tgt_table_type": "External", "tgt_location": str(location)}
    )
    for number in (1, 2):
        site.land(day(number), id=[number])
        run_feed(site.spark, config)
    assert site.table().describe().external
    site.sql("DROP TABLE $.orders")
    assert sorted(site.spark.read.parquet(str(location)).collect()) == [
        (1, day(1)),
        (2, day(2)),
    ]


@pytest.mark.parametrize(
    "location", ["{landing}", "file://{landing}//", "{landing}/table", "{landing}/.."]
)
def test_target_location_overlapping_source_raises(site, location):
    loads = {
        "tgt_table_type": "external",
        "tgt_location": location.format(landing=site.landing),
    }
    with pytest.raises(LocationOverlapError):
        run_feed(site.spark, site.config(loads=loads))


def test_monthly_partitions_without_new_rows_are_unchanged(site):
    config = site.config(
        transforms=STANDARDIZE_DATES,
        partition_by_month={"column": "due", "into": "month"},
    )
    site.land(day(1), due=["05/01/2024", "05/12/2023"], id=[1, 2])
    run_feed(site.spark, config)
    files_before = site.files()
    site.land(day(2), due=["31/12/2023", "n/a"], id=[3, 4])
    run_feed(site.spark, config)
    assert site.rows("id", "month") == [
        (1, "2024-01"),
        (2, "2023-12"),
        (3, "2023-12"),
        (4, "unknown"),
    ]
    assert files_before < site.files()
    assert not any("month=2024-01" in file for file in site.files() - files_before)


def test_invalid_rows_are_quarantined_with_raw_values(site):
    site.land(
        day(1),
        id=[1, None, 3, None, 5],
        due=["05/01/2024", "05/01/2024", "31/04/2024", "", None],
    )
    config = site.config(
        transforms=STANDARDIZE_DATES,
        loads={"quarantine": {"key": ["id"], "bad_dates": True}},
    )
    assert run_feed(site.spark, config).counts == (ItemCounts(day(1), 5, 2, 3, 0, 2),)
    assert site.rows("id", "due") == [(1, "2024-01-05"), (5, None)]
    assert site.rows(table="orders_quarantine") == [
        (day(1), None, "", ["no_key", "bad_due"]),
        (day(1), None, "05/01/2024", ["no_key"]),
        (day(1), 3, "31/04/2024", ["bad_due"]),
    ]


def test_row_count_mismatch_fails_run_before_logging(site, monkeypatch):
    original_append = Table.append
    monkeypatch.setattr(
        Table, "append", lambda table, df: original_append(table, df.filter("id != 3"))
    )
    site.land(day(1), id=[1])
    site.land(day(2), id=[2, 3, 3])
    with pytest.raises(CountMismatchError) as exc_info:
        run_feed(site.spark, site.config())
    assert (exc_info.value.item, exc_info.value.difference, site.logged()) == (
        day(2),
        2,
        [],
    )


@pytest.mark.parametrize("partition_by", [[], ["item_name"]])
def test_append_row_count_reads_only_new_files_regardless_of_mtime(
    site, monkeypatch, partition_by
):
    def append_and_reset_mtimes(table: Table, df, original_append=Table.append) -> None:
        original_append(table, df)
        for file in table.read().inputFiles():
            os.utime(file.removeprefix("file://"), (0, 0))
        table.refresh()

    site.land(day(1), id=[1])
    run_feed(site.spark, site.config(partition_by=partition_by))
    (old_file,) = (Path(file.removeprefix("file://")) for file in site.files())
    old_file.write_text("made-up damage, which fails any job that opens this file")
    monkeypatch.setattr(Table, "append", append_and_reset_mtimes)
    site.land(day(2), id=[2, 2])
    assert run_feed(site.spark, site.config(partition_by=partition_by)).rows_loaded == 2


def test_load_log_append_is_retried_after_lost_write(site, monkeypatch):
    original_append, dropped_writes = Table.append, []

    def lossy_append(table: Table, df) -> None:
        if table.name.table == "load_log" and not dropped_writes:
            dropped_writes.append(df)
        else:
            original_append(table, df)

    monkeypatch.setattr(Table, "append", lossy_append)
    site.land(day(1), id=[1])
    run_feed(site.spark, site.config())
    assert dropped_writes and site.logged() == [day(1)]


def clone_config(site, source: str = "source", **loads) -> dict:
    extracts = {
        "deep_clone": "true",
        "src_database": site.workspace.database,
        "src_table": source,
    }
    return {
        "extracts": extracts,
        "loads": {**site.workspace.loads("orders", "overwrite"), **loads},
    }


def test_deep_clone_replaces_target_with_independent_copy(site):
    site.sql("CREATE TABLE $.orders USING parquet AS SELECT 'old' AS other")
    values_sql = "VALUES (1, 'a'), (1, 'a'), (2, NULL) AS t(id, part)"
    site.sql(f"CREATE TABLE $.source USING orc PARTITIONED BY (part) AS {values_sql}")
    assert run_feed(site.spark, clone_config(site)).rows_loaded == 3
    site.sql("DROP TABLE $.source")
    assert site.rows() == [(1, "a"), (1, "a"), (2, None)]
    assert site.table().describe()[:2] == (["part"], "parquet")


def test_deep_clone_raises_for_overlapping_or_missing_source(site):
    site.sql("CREATE TABLE $.source USING parquet AS SELECT 1 AS id")
    nested_target = {
        "tgt_table_type": "external",
        "tgt_location": site.table("source").describe().location + "/copy",
    }
    for config in (
        clone_config(site, tgt_table="SOURCE"),
        clone_config(site, **nested_target),
    ):
        with pytest.raises(LocationOverlapError):
            run_feed(site.spark, config)
    with pytest.raises(EmptySourceError):
        run_feed(site.spark, clone_config(site, "absent"))
    assert site.rows("id", table="source") == [1]


def test_failed_feed_does_not_block_other_feeds(site):
    site.land(day(1), id=[1])
    configs = [
        site.config(
            extracts={"src_table": name, "read_max": True, **extracts},
            loads={"tgt_table": name},
        )
        for name, extracts in (
            ("a", {}),
            ("b", {"src_path": str(site.root / "nowhere")}),
            ("c", {}),
            ("d", {}),
        )
    ]
    with pytest.raises(FeedsFailedError, match="1 of 4") as exc_info:
        run_feeds(site.spark, configs)
    assert isinstance(exc_info.value.outcomes[1], EmptySourceError)
    assert site.logged("table_name") == [(day(1), "A"), (day(1), "C"), (day(1), "D")]


def test_feeds_with_shared_checkpoint_run_sequentially(site):
    site.land(day(1), id=[1])
    results = run_feeds(
        site.spark, [site.config(), site.config(loads={"tgt_table": "other"})]
    )
    assert [result.outcome for result in results] == [Outcome.WRITTEN, Outcome.IDLE]
