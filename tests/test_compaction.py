from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from landfall import compact_log, compact_target, run_feed, superseded_folders
from landfall.errors import CountMismatchError, TableLayoutError
from landfall.plans.compaction import CompactionResult
from landfall.sinks.table import Table
from tests.site import day


def create_fragmented_table(site, config: dict, regions: list[str | None]) -> None:
    for day_number, region in enumerate(regions, start=1):
        site.land(
            day(day_number),
            id=[day_number, day_number, None],
            region=site.texts([region] * 3),
        )
        run_feed(site.spark, config)


def test_unpartitioned_table_compacts_to_one_file_and_accepts_appends(site):
    config = site.config(partition_by=[])
    create_fragmented_table(site, config, ["north"] * 3)
    rows, old_files = site.rows(), site.files()

    result = compact_target(site.spark, config)
    assert (
        result.files_rewritten,
        result.rows_rewritten,
        site.rows(),
        len(site.files()),
    ) == (3, 9, rows, 1)
    assert all(Path(file.removeprefix("file://")).exists() for file in old_files)
    assert compact_target(site.spark, config) == CompactionResult()

    site.land(day(4), id=[4], region=["south"])
    run_feed(site.spark, config)
    assert compact_target(site.spark, config).rows_rewritten == 10
    old_folders = superseded_folders(site.spark, config)
    assert len(old_folders) == 2 and result.superseded_folder in old_folders
    site.land(day(5), id=[5])
    with pytest.raises(TableLayoutError, match="superseded folder"):
        run_feed(site.spark, site.config("overwrite", overwriteSchema=True))
    assert len(site.rows()) == 10


def test_target_file_size_determines_file_count(site):
    site.spark.range(0, 60, numPartitions=6).write.saveAsTable(str(site.table().name))
    total_bytes = sum(
        Path(file.removeprefix("file://")).stat().st_size for file in site.files()
    )
    compact_target(site.spark, site.config(), file_bytes=total_bytes // 2 + 1)
    assert (site.rows("id"), len(site.files())) == (list(range(60)), 2)


def test_only_fragmented_partitions_are_rewritten(site):
    config = site.config(partition_by="region")
    create_fragmented_table(site, config, ["north", "north", None, None, "south"])
    rows = site.rows()
    south_files = {file for file in site.files() if "south" in file}
    assert compact_target(site.spark, config) == CompactionResult(4, 12)
    assert (site.rows(), len(site.files())) == (rows, 3) and south_files < site.files()


def test_rewrite_with_count_mismatch_leaves_table_unchanged(site):
    site.spark.range(4).write.saveAsTable(str(site.table().name))
    files = site.files()
    with pytest.raises(CountMismatchError):
        site.table().rewrite(
            site.table().read().filter("id > 0"), site.table().expecting(4)
        )
    assert site.files() == files


def test_partition_rewrite_validates_retained_row_count(site, monkeypatch):
    table = site.table()
    original_overwrite = Table.overwrite_partitions
    site.spark.range(8).selectExpr("id", "id % 2 AS part").write.saveAsTable(
        str(table.name), partitionBy="part"
    )
    table.remove_where(col("id") == 0)
    assert site.rows("id") == list(range(1, 8))
    monkeypatch.setattr(
        Table,
        "overwrite_partitions",
        lambda target, df: original_overwrite(target, df.limit(1)),
    )
    with pytest.raises(CountMismatchError):
        table.remove_where(col("id") == 1)


def test_few_small_files_do_not_trigger_rewrite_of_full_files(site):
    def append_rows(num_rows: int, num_files: int) -> None:
        df = site.spark.range(0, num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id) AS id"
        )
        df.write.saveAsTable(str(site.table().name), mode="append")

    append_rows(10_000, 1)
    full_file_bytes = max(
        Path(file.removeprefix("file://")).stat().st_size for file in site.files()
    )
    append_rows(1, 1)
    assert (
        compact_target(site.spark, site.config(), file_bytes=full_file_bytes + 2000)
        == CompactionResult()
    )
    append_rows(120_000, 12)
    append_rows(2, 2)
    assert (
        compact_target(site.spark, site.config(), file_bytes=full_file_bytes + 2000)
        == CompactionResult()
    )


def test_log_compaction_preserves_concurrently_appended_entry(site, monkeypatch):
    config, rewrite = site.config(), Table.rewrite
    create_fragmented_table(site, config, ["north"] * 3)
    site.land(day(4), id=[4], region=["south"])

    def rewrite_with_concurrent_load(table: Table, df, verify, late) -> str:
        return rewrite(
            table,
            df,
            lambda written: (verify(written), run_feed(site.spark, config)),
            late,
        )

    monkeypatch.setattr(Table, "rewrite", rewrite_with_concurrent_load)
    assert compact_log(site.spark, config).files_rewritten == 3
    assert (
        site.logged() == [day(day_number) for day_number in (1, 2, 3, 4)]
        and len(site.files("load_log")) == 2
    )
    assert run_feed(site.spark, config).items == []


def test_log_compaction_aborts_if_checkpoint_would_change(site, monkeypatch):
    config, rewrite = site.config(), Table.rewrite
    create_fragmented_table(site, config, ["north"] * 3)
    files = site.files("load_log")
    monkeypatch.setattr(
        Table,
        "rewrite",
        lambda log, df, verify, late: rewrite(log, df.replace(day(3), "z"), verify),
    )
    with pytest.raises(CountMismatchError):
        compact_log(site.spark, config)
    assert site.files("load_log") == files
