"""Tests for source item selection and load log entries."""

from __future__ import annotations

import json

import pytest

from landfall import Outcome, catch_up_feed, item_status, run_feed, run_named_feed
from landfall.errors import ConfigError, DatabaseNotFoundError, EmptySourceError
from tests.site import day


def test_incremental_run_resumes_from_load_log(site):
    site.land(day(1), id=[1, 1])
    site.land(day(2), id=[2])
    first = run_feed(site.spark, site.config())
    site.land(day(3), id=[3])
    second = run_feed(site.spark, site.config())

    assert (first.items, first.resumed_after) == (
        [day(1), day(2)],
        "orders_2023-01-01T01:01:01.1644818Z",
    )
    assert (second.items, second.resumed_after) == ([day(3)], day(2))
    assert site.rows() == [(day(1), 1), (day(1), 1), (day(2), 2), (day(3), 3)]
    assert site.logged("table_name", "load_order", "rows_loaded") == [
        (day(1), "ORDERS", 1, 2),
        (day(2), "ORDERS", 2, 1),
        (day(3), "ORDERS", 1, 1),
    ]

    files = site.files() | site.files("load_log")
    assert run_feed(site.spark, site.config()).outcome is Outcome.IDLE
    assert site.files() | site.files("load_log") == files


def test_items_at_or_before_checkpoint_are_not_read(site):
    site.sql(
        f"CREATE TABLE $.log USING parquet AS VALUES ('{day(2)}', 'ORDERS') AS t(`landed file`, source)"
    )
    for skipped_item in (
        "orders_2022-12-31T000000Z",
        "ORDERS_2024-02-01T000000Z",
        day(1),
        day(2),
    ):
        site.land_unreadable(skipped_item)
    site.land(day(3), id=[3])
    checkpoint_info = site.workspace.checkpoint_info(
        "log", file_field="landed file", table_field="source"
    )
    assert run_feed(
        site.spark, site.config(extracts={"checkpoint_info": checkpoint_info})
    ).items == [day(3)]
    assert site.rows("landed file", "rows_loaded", table="log") == [
        (day(2), None),
        (day(3), 1),
    ]


def test_checkpoint_requires_exact_feed_name_match(site):
    entries = "('zzz', 'RETURNS'), ('zzz', 'orders'), ('zzz', 'ORDERS '), ('zzz', NULL), (NULL, 'ORDERS')"
    site.sql(
        f"CREATE TABLE $.load_log USING parquet AS VALUES {entries} AS t(file_name, table_name)"
    )
    site.land(day(1), id=[1])
    assert run_feed(site.spark, site.config()).items == [day(1)]


def test_special_characters_in_item_names_are_preserved(site):
    site.landing = site.root / "in box+[1]%20"
    folders = [
        f"{day(1)} copy+1",
        f"{day(2)}_100%25",
        f"{day(3)}_[a]{{b,c}}*?",
        f"{day(4)}_ü'${{x}}",
        f"{day(5)}:00",
    ]
    top_level_file = "orders_2024-01-06T02:00:00.0000000Z.parquet"
    for number, name in enumerate(folders):
        site.land(name, "deeper/part-0.parquet", id=[number])
    site.land(top_level_file, None, id=[5])
    site.land_text("_SUCCESS", file=None)
    site.land_unreadable(".unfinished")
    run_feed(site.spark, site.config())
    assert site.rows() == [
        (name, number) for number, name in enumerate([*folders, top_level_file])
    ]
    assert site.logged() == [*folders, top_level_file]


def test_empty_items_are_logged(site):
    site.land(day(1), id=[1])
    (site.landing / day(2)).mkdir()
    site.land(day(3), id=[3])
    run_feed(site.spark, site.config())
    assert site.logged("rows_loaded") == [(day(1), 1), (day(2), 0), (day(3), 1)]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
@pytest.mark.parametrize("content", ["_temporary/0/part-0.parquet", "_STARTED"])
def test_in_progress_item_is_deferred_until_complete(site, mode, content):
    site.land(day(2), id=[2])
    site.land(day(3), content, id=[3])
    assert run_feed(site.spark, site.config(mode)).items == [day(2)]
    assert run_feed(
        site.spark, site.config("overwrite", extracts={"read_max": True})
    ).items == [day(2)]
    site.land(day(3), id=[3])
    site.land_text(day(3), file="_SUCCESS")
    assert run_feed(site.spark, site.config(mode)).items == [day(3)]
    assert site.rows("id") == ([2, 3] if mode == "append" else [3])


def test_in_progress_write_blocks_later_items_and_hidden_items_are_reported(site):
    site.land(day(1), "_temporary/0/part-0.parquet", id=[1])
    site.land(day(2), id=[2])
    site.land("_resend", id=[3])
    site.land_text("_SUCCESS", file=None)
    result = run_feed(site.spark, site.config())
    assert (result.outcome, result.hidden) == (Outcome.IDLE, ("_resend",))
    outcomes = dict(
        item_status(site.spark, site.config()).select("item_name", "outcome").collect()
    )
    assert outcomes == {day(1): "unfinished", day(2): "blocked", "_resend": "hidden"}


def test_run_is_idle_when_batch_has_no_files(site):
    (site.landing / day(1)).mkdir()
    assert run_feed(site.spark, site.config()).outcome is Outcome.IDLE
    assert site.logged() == []


def test_read_max_loads_latest_item_regardless_of_checkpoint(site):
    site.land_unreadable(day(1))
    site.land(day(2), id=[2])
    config = site.config(extracts={"read_max": "true"})
    run_feed(site.spark, config)
    run_feed(site.spark, config)
    assert site.rows("id") == [2, 2]
    assert site.logged() == [day(2), day(2)]


def test_snapshot_reads_whole_path_without_lineage_columns(site):
    site.land("region=north", id=[1])
    site.land("region=south", id=[2])
    config = site.config("overwrite", extracts={"read_whole_path": True})
    run_feed(site.spark, config)
    run_feed(site.spark, config)
    assert site.rows() == [(1, "north"), (2, "south")]
    assert site.logged("rows_loaded") == [(None, 2), (None, 2)]


@pytest.mark.parametrize("schema", [None, "id bigint"])
def test_snapshot_reads_files_recursively(site, schema):
    config = site.config(
        "overwrite", extracts={"read_whole_path": True, "src_schema": schema}
    )
    site.land("one", id=[1])
    site.land("two", "deep/er/part-0.parquet", id=[2])
    assert run_feed(site.spark, config).rows_loaded == 2
    site.land("loose.parquet", None, id=[3])
    run_feed(site.spark, config)
    assert site.rows("id") == [1, 2, 3]


def test_snapshot_reads_top_level_files_alongside_partition_directories(site):
    site.land("code=007", id=[1])
    site.land("code=a%2Fb c+", id=[2])
    site.land("code=__HIVE_DEFAULT_PARTITION__", id=[3])
    site.land("loose.parquet", None, id=[4], code=["own"])
    run_feed(site.spark, site.config("overwrite", extracts={"read_whole_path": True}))
    assert site.rows() == [(1, "007"), (2, "a/b c+"), (3, None), (4, "own")]


def test_json_lines_snapshot_overwrite_includes_all_items(site):
    for number in (1, 2):
        site.land_text(day(number), f'{{"id": {number}}}')
    extracts = {
        "read_whole_path": True,
        "src_format": "json_lines",
        "src_schema": "id bigint",
    }
    run_feed(site.spark, site.config("overwrite", extracts=extracts))
    assert site.rows("id") == [1, 2]


def test_run_named_feed_loads_config_by_name(site):
    config_dir = site.root / "configs" / "shop" / "sales"
    config_dir.mkdir(parents=True)
    (config_dir / "orders.json").write_text(json.dumps(site.config(format="orc")))
    site.land(day(1), id=[1])
    config_root = (site.root / "configs").as_uri()
    assert run_named_feed(site.spark, config_root, "shop", "sales", "orders").items == [
        day(1)
    ]
    assert all(file.endswith(".orc") for file in site.files())
    with pytest.raises(ConfigError, match="sales/returns.json"):
        run_named_feed(site.spark, config_root, "shop", "sales", "returns")


def test_size_limited_runs_process_backlog_in_order(site):
    for number, size in enumerate((30, 4, 4, 4), start=1):
        site.land_text(day(number), "x" * size)
    config = site.config(extracts={"src_format": "text", "max_batch_bytes": 10})
    items_per_run = [run_feed(site.spark, config).items for _ in range(4)]
    assert items_per_run == [[day(1)], [day(2), day(3)], [day(4)], []]


def test_empty_item_does_not_block_size_limited_runs(site):
    site.land_text(day(1), "finished", file="_SUCCESS")
    site.land_text(day(2), "x" * 30)
    config = site.config(extracts={"src_format": "text", "max_batch_bytes": 10})
    assert run_feed(site.spark, config).items == [day(1), day(2)]


def test_catch_up_feed_runs_until_no_items_are_pending(site):
    for number in (1, 2, 3):
        site.land_text(day(number), "xxxx")
    results = catch_up_feed(
        site.spark, site.config(extracts={"src_format": "text", "max_batch_bytes": 10})
    )
    assert [result.items for result in results] == [[day(1), day(2)], [day(3)]]
    with pytest.raises(ConfigError, match="incremental"):
        catch_up_feed(site.spark, site.config(extracts={"read_max": True}))


def test_missing_ready_marker_blocks_later_items(site):
    for number in (1, 2, 3, 4):
        site.land(day(number), id=[number])
    for number in (1, 3):
        site.land_text(day(number), file="_SUCCESS")
    extracts = {"ready_marker": "_SUCCESS"}
    assert run_feed(site.spark, site.config(extracts=extracts)).items == [day(1)]
    site.land_text(day(2), file="_SUCCESS")
    assert run_feed(site.spark, site.config(extracts=extracts)).items == [
        day(2),
        day(3),
    ]
    assert run_feed(
        site.spark, site.config(extracts={**extracts, "read_max": True})
    ).items == [day(3)]


@pytest.mark.parametrize("flag", ["read_max", "read_whole_path"])
def test_empty_source_raises_only_for_non_incremental_loads(site, flag):
    site.land_text("_SUCCESS", file=None)
    with pytest.raises(EmptySourceError, match="is empty"):
        run_feed(site.spark, site.config(extracts={flag: True}))
    assert run_feed(site.spark, site.config()).outcome is Outcome.IDLE
    assert not site.table().exists()


def test_missing_source_path_raises(site):
    with pytest.raises(EmptySourceError, match="does not exist"):
        run_feed(
            site.spark, site.config(extracts={"src_path": str(site.root / "nowhere")})
        )


@pytest.mark.parametrize("setting", ["tgt_schema", "tgt_catalog"])
def test_missing_target_database_raises(site, setting):
    site.land(day(1), id=[1])
    with pytest.raises(DatabaseNotFoundError, match="nowhere"):
        run_feed(site.spark, site.config(loads={setting: "nowhere"}))


def test_item_status_reports_schema_drift_and_outcome_per_item(site):
    site.land(day(2), id=[2, 2])
    run_feed(site.spark, site.config())
    site.land(day(1), id=[1])
    site.land(day(3), id=[3])
    site.land(day(4), id=[4], more=[0])
    site.land(day(5), id=["5"])
    assert sorted(item_status(site.spark, site.config()).collect()) == [
        (day(1), "ok", "skipped", 0),
        (day(2), "ok", "loaded", 2),
        (day(3), "ok", "waiting", 0),
        (day(4), "added", "refused", 0),
        (day(5), "mismatch", "blocked", 0),
    ]
