from __future__ import annotations

from datetime import datetime, timezone

import pytest

from landfall import (
    backfill_late_items,
    release_quarantined,
    repair_items,
    restart_feed,
    roll_back,
    run_feed,
)
from landfall.errors import ConfigError, TableLayoutError
from landfall.sinks.load_log import LoadLog
from landfall.sinks.table import Table
from tests.site import SimulatedCrash, day, stop


@pytest.fixture(params=["unpartitioned", "default", "by region", "default external"])
def config(request, site) -> dict:
    """Return the feed config for each target table layout, since each layout deletes rows differently."""
    partition_by = {"unpartitioned": [], "by region": ["region"]}.get(request.param)
    external_options = {
        "tgt_table_type": "external",
        "tgt_location": str(site.root / "table"),
    }
    return site.config(
        partition_by=partition_by,
        loads=external_options if "external" in request.param else {},
    )


def land(site, item: str, *ids: int) -> None:
    regions = [("north", "so/uth's", None)[row_id % 3] for row_id in ids]
    site.land(item, id=list(ids), region=site.texts(regions))


def insert(site, item: str | None, row_id: int) -> None:
    row_df = site.spark.sql(
        "SELECT string(:item) AS item_name, bigint(:id) AS id",
        {"item": item, "id": row_id},
    )
    site.table().append(row_df)


def test_restart_does_not_lose_or_duplicate_rows(site, config, monkeypatch):
    land(site, day(1), 0, 1)
    run_feed(site.spark, config)
    insert(site, None, 99)
    land(site, f"{day(2)} copy+1", 2, 3, 3)
    write_step = (Table, "append")
    log_step = (LoadLog, "record")
    for job, crash_point in (
        (run_feed, log_step),
        (restart_feed, write_step),
        (restart_feed, log_step),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*crash_point, stop)
            job(site.spark, config)
    restart_feed(site.spark, config)
    assert site.rows("id") == [0, 1, 2, 3, 3, 99]
    assert site.logged() == [day(1), f"{day(2)} copy+1"]


def test_rollback_allows_reloading_later_items(site, config):
    land(site, day(1), 0, 1)
    run_feed(site.spark, config)
    cutoff = datetime.now(timezone.utc)
    land(site, day(2), 2, 3)
    run_feed(site.spark, config)
    insert(site, day(3), 4)
    insert(site, None, 99)
    site.sql(
        "INSERT INTO $.load_log (file_name, table_name) VALUES ('zzz', 'RETURNS'), (NULL, 'ORDERS')"
    )

    assert sorted(roll_back(site.spark, config, cutoff).collect()) == [
        (day(2), 2, 1, day(1)),
        (day(3), 1, 0, day(1)),
    ]
    assert (site.rows("id"), site.logged()) == ([0, 1, 99], [None, day(1), "zzz"])
    assert roll_back(site.spark, config, cutoff).isEmpty()
    run_feed(site.spark, config)
    assert site.rows("id") == [0, 1, 2, 3, 99]


def test_restart_replaces_quarantined_rows(site, monkeypatch):
    config = site.config(loads={"quarantine": {"key": "id"}})
    site.land(day(1), id=[1, None])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LoadLog, "record", stop)
        run_feed(site.spark, config)
    restart_feed(site.spark, config)
    assert (site.rows("id"), site.rows("id", table="orders_quarantine")) == (
        [1],
        [None],
    )


def test_backfill_loads_only_late_arriving_items(site):
    config = site.config()
    assert backfill_late_items(site.spark, config).items == []
    land(site, day(3), 3)
    run_feed(site.spark, config)
    files_before = site.files()
    land(site, day(2), 2, 2)
    insert(site, day(2), 99)
    site.land_unreadable("orders_2022-01-01T000000Z")
    site.land_unreadable(day(4))
    site.land_text(day(1), file="_STARTED")

    assert backfill_late_items(site.spark, config).items == [day(2)]
    assert (site.rows("id"), site.logged()) == ([2, 2, 3], [day(2), day(3)])
    assert files_before < site.files()
    assert backfill_late_items(site.spark, config).items == []


def test_repair_reloads_only_corrupted_items(site):
    config = site.config(
        partition_by="item_name",
        transforms={"remove_spaces": {"Column_List": ["note"]}},
    )
    for day_num in range(1, 7):
        site.land(day(day_num), note=["a a", "a a", None])
    run_feed(site.spark, config)
    corrupt_notes_by_day = {
        2: "'aa', NULL, NULL",
        3: "'aa', 'aa', ''",
        4: "'aa', 'aa', NULL, 'aa', 'aa', NULL",
        7: "'unlogged'",
    }
    for day_num, notes in corrupt_notes_by_day.items():
        site.sql(
            f"INSERT OVERWRITE $.orders PARTITION (item_name = '{day(day_num)}') SELECT explode(array({notes}))"
        )
    site.sql(f"ALTER TABLE $.orders DROP PARTITION (item_name = '{day(5)}')")
    (site.landing / day(6)).rename(site.root / "archived")
    unaffected_files = {
        file for file in site.files() if any(day(n) in file for n in (1, 6, 7))
    }
    log_files = site.files("load_log")

    assert repair_items(site.spark, config).items == [day(2), day(3), day(4), day(5)]
    assert site.rows("note") == [*[None] * 6, *["aa"] * 12, "unlogged"]
    assert unaffected_files < site.files() and site.files("load_log") == log_files
    assert repair_items(site.spark, config).items == []


def test_repair_with_corrected_config_releases_quarantined_rows(site):
    date_transform = {
        "standardize_date": {
            "Column_List": ["due"],
            "params": {"dt_src_format": "dd/MM/yyyy"},
        }
    }
    settings = {
        "loads": {"quarantine": {"bad_dates": True}},
        "partition_by": "item_name",
    }
    site.land(day(1), due=["01/01/2024"])
    site.land(day(2), due=["02/01/2024", " 03/01/2024", "n/a"])
    run_feed(site.spark, site.config(transforms=date_transform, **settings))
    corrected_config = site.config(
        transforms={"remove_spaces": {"Column_List": ["due"]}, **date_transform},
        **settings,
    )
    assert repair_items(site.spark, corrected_config).items == [day(2)]
    assert site.rows("due") == ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert site.rows("due", table="orders_quarantine") == ["n/a"]


@pytest.mark.parametrize(
    "stopped_at", [None, "remove_where", "append_and_count", "drop"]
)
def test_quarantine_release_moves_rows_exactly_once_despite_crashes(
    site, monkeypatch, stopped_at
):
    date_transform = {
        "standardize_date": {
            "Column_List": ["due"],
            "params": {"dt_src_format": "dd/MM/yyyy"},
        }
    }
    load_options = {"quarantine": {"key": "id", "bad_dates": True}}
    site.land(
        day(1),
        id=[1, 2, 2, None, 4],
        due=["02/01/2024", " 03/01/2024", " 03/01/2024", " 04/01/2024", "n/a"],
    )
    run_feed(site.spark, site.config(transforms=date_transform, loads=load_options))
    site.land_unreadable(day(1))
    corrected_config = site.config(
        transforms={"remove_spaces": {"Column_List": ["due"]}, **date_transform},
        loads=load_options,
    )
    if stopped_at:
        original_method = getattr(Table, stopped_at)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(
                Table,
                stopped_at,
                lambda *args: stop(stopped_at != "drop" and original_method(*args)),
            )
            release_quarantined(site.spark, corrected_config)
    assert [
        release_quarantined(site.spark, corrected_config).rows_loaded for _ in range(2)
    ] == [2, 0]
    assert site.rows("id", "due") == [
        (1, "2024-01-02"),
        (2, "2024-01-03"),
        (2, "2024-01-03"),
    ]
    assert site.rows("due", "reasons", table="orders_quarantine") == [
        (" 04/01/2024", ["no_key"]),
        ("n/a", ["bad_due"]),
    ]
    assert site.logged() == [day(1)]


def test_restart_rejects_rewrite_of_unpartitioned_external_table(site):
    external_options = {
        "tgt_table_type": "external",
        "tgt_location": str(site.root / "table"),
    }
    config = site.config(loads=external_options, partition_by=[])
    land(site, day(1), 0)
    run_feed(site.spark, config)
    land(site, day(2), 3)
    insert(site, day(2), 99)
    with pytest.raises(TableLayoutError):
        restart_feed(site.spark, config)
    assert site.rows("id") == [0, 99]


def test_backfill_rejects_overwrite_mode(site):
    with pytest.raises(ConfigError, match="overwrite"):
        backfill_late_items(site.spark, site.config("overwrite"))
