"""End-to-end CLI tests, from config files to reports on a snapshot of all feeds."""

from __future__ import annotations

import json

import pytest

from landfall.cli import main
from tests.site import day


@pytest.fixture
def run(site, capsys):
    """Return a CLI runner that accepts configs as dicts and returns the parsed JSON output, or stderr on failure."""

    def run_cli(*args, status: int = 0) -> list[dict] | str:
        argv = []
        for index, arg in enumerate(args):
            if isinstance(arg, dict):
                (site.root / f"{index}.json").write_text(json.dumps(arg))
                arg = site.root / f"{index}.json"
            argv.append(str(arg))
        assert main(argv) == status
        captured = capsys.readouterr()
        return (
            captured.err
            if status
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_cli


def test_feed_lifecycle_from_first_run_to_rollback(site, run):
    site.land(day(2), id=[1])
    site.land(day(2), "part-1.parquet", id=[2])
    (result,) = run("run", site.config())
    assert (result["outcome"], result["items"][0]["rows_loaded"]) == ("written", 2)
    site.land(day(1), id=[3])
    assert [item["item"] for item in run("backfill", site.config())[0]["items"]] == [
        day(1)
    ]
    assert run("compact", site.config())[0]["files_rewritten"] == 2
    assert run("compact-log", site.config())[0]["files_rewritten"] == 2
    assert [
        folder.rpartition("/")[2] for folder in run("superseded", site.config())
    ] == ["load_log"]
    assert run("catch-up", site.config()) == []
    assert sorted(
        row["rows_removed"] for row in run("rollback", site.config(), "2024-01-01")
    ) == [1, 2]


def test_error_prints_message_and_exits_with_status_1(site, run):
    assert run("run", site.root / "absent.json", status=1).startswith(
        "ConfigNotFoundError"
    )


def test_reports_run_on_snapshot_of_real_feeds(site, run):
    site.land(day(1), id=[1])
    run("run", site.config())
    site.land(f"{day(2)} copy+1", id=[2], more=["x"])
    site.land_unreadable(day(3))
    bad_config = site.config(
        "merge",
        extracts={"src_path": str(site.root / "nowhere")},
        loads={"tgt_schema": "nowhere"},
    )
    snapshot = site.root / "snapshot"
    run("snapshot", snapshot, site.config(), bad_config)

    plan = sorted(
        (row["load_order"], row["item_name"])
        for row in run("report", "load_plan", snapshot)
    )
    assert plan == [(1, f"{day(2)} copy+1"), (2, day(3))]
    verdicts = sorted(
        (row["file_path"], row["verdict"])
        for row in run("report", "schema_drift_verdicts", snapshot)
    )
    assert [verdict for _, verdict in verdicts] == ["ok", "added", "unknown"]
    run("report", "config_preflight", snapshot, "--output", site.root / "problems")
    problems = site.spark.read.parquet(str(site.root / "problems")).collect()
    assert sorted(problems) == [
        (2, "bad_mode"),
        (2, "empty_source"),
        (2, "schema_not_found"),
    ]
    purgeable = run("report", "landing_purge_list", snapshot, "--cutoff", "9999-01-01")
    assert [row["item_name"] for row in purgeable] == [day(1)]


def test_load_plan_respects_read_mode_and_floor_per_feed(site, run):
    site.land("early", id=[1])
    site.land(day(2), id=[2])
    overrides = [
        {"read_whole_path": True},
        {"checkpoint_info": site.workspace.checkpoint_info(no_floor=True)},
        {"checkpoint_info": site.workspace.checkpoint_info(floor=day(2))},
    ]
    run(
        "snapshot",
        site.root / "snapshot",
        *(site.config(extracts=extracts) for extracts in overrides),
    )
    plan = sorted(
        (row["feed_id"], row["item_name"])
        for row in run("report", "load_plan", site.root / "snapshot")
    )
    assert plan == [(1, None), (2, "early"), (2, day(2))]
