from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from landfall import read_target, run_feed, start_stream, stream_feed
from landfall.errors import ColumnAddedError, ConfigError, LocationOverlapError
from landfall.sinks.load_log import LoadLog
from tests.site import day, stop

ONE_FILE_AT_A_TIME = {"maxFilesPerTrigger": 1}


def run_stream(site, config: dict) -> list:
    return stream_feed(site.spark, config, str(site.root / "progress"))


def source_with_schema(schema: str = "id bigint", **options) -> dict:
    return {"src_schema": schema, "read_options": options}


def test_each_file_is_loaded_exactly_once_regardless_of_name_or_batch(site):
    config = site.config(extracts=source_with_schema(**ONE_FILE_AT_A_TIME))
    site.land(day(2), id=[1, 1])
    site.land(day(2), "part-1.parquet", id=[2])
    assert len(run_stream(site, config)) == 2
    site.land("OLD 2020+1", id=[3])
    site.land(day(2), "part-2.parquet", id=[4])
    run_stream(site, config)
    assert run_stream(site, config) == []
    assert site.rows("id", "item_name") == [
        (1, day(2)),
        (1, day(2)),
        (2, day(2)),
        (3, "OLD 2020+1"),
        (4, day(2)),
    ]
    assert site.logged("rows_loaded") == [
        ("OLD 2020+1", 1),
        (day(2), 1),
        (day(2), 1),
        (day(2), 2),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json_lines", "deduplicated"])
def test_file_with_old_modification_time_is_loaded_exactly_once(site, file_format):
    extracts = {
        "json_lines": {"src_format": "json_lines"},
        "deduplicated": {"drop_repeats": True},
    }.get(file_format, {})
    config = site.config(
        extracts={**source_with_schema(), **extracts, "state_partitions": 1}
    )
    for number, age in ((1, timedelta(0)), (2, timedelta(days=30))):
        if file_format == "json_lines":
            site.land_text(day(number), f'{{"id": {number}}}', file=None)
        else:
            site.land(day(number), None, id=[number])
        os.utime(site.landing / day(number), ((datetime.now() - age).timestamp(),) * 2)
        run_stream(site, config)
    assert run_stream(site, config) == [] and site.rows("id") == [1, 2]


def test_target_is_partitioned_by_load_day_not_micro_batch(site):
    for number in (1, 2, 3):
        site.land(day(number), f"region={number}/part-0.parquet", id=[number])
    run_stream(
        site,
        site.config(
            extracts=source_with_schema(
                "id bigint, region string", **ONE_FILE_AT_A_TIME
            )
        ),
    )
    assert (
        site.rows("region") == ["1", "2", "3"] and len(set(site.rows("load_id"))) == 3
    )
    assert (
        site.sql("SHOW PARTITIONS $.orders").count()
        == len(set(site.rows("load_day")))
        < 3
    )


def test_hidden_item_is_reported(site):
    site.land("_resend", id=[1])
    assert [
        result.hidden
        for result in run_stream(site, site.config(extracts=source_with_schema()))
    ] == [("_resend",)]


@pytest.mark.parametrize("logged_before_stop", [False, True])
@pytest.mark.parametrize("partition_by", [None, ["item_name"]])
def test_micro_batch_replay_is_idempotent(
    site, monkeypatch, logged_before_stop, partition_by
):
    config = site.config(
        extracts=source_with_schema(),
        loads={"quarantine": {"key": "id"}},
        partition_by=partition_by,
    )
    site.land(day(1), id=[1])
    run_stream(site, config)
    site.land(day(1), "part-1.parquet", id=[2, None])
    original_record = LoadLog.record
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            LoadLog,
            "record",
            lambda *args: stop(logged_before_stop and original_record(*args)),
        )
        run_stream(site, config)
    run_stream(site, config)
    assert (site.rows("id"), site.rows("id", table="orders_quarantine")) == (
        [1, 2],
        [None],
    )
    assert site.logged("rows_read") == [(day(1), 1), (day(1), 2)]


def test_stream_resumes_after_batch_runs(site):
    config = site.config(extracts=source_with_schema())
    site.land(day(2), id=[2])
    run_feed(site.spark, config)
    site.sql(f"INSERT INTO $.orders (item_name, id) VALUES ('{day(3)}', 3), (NULL, 99)")
    site.land_unreadable(day(2))
    site.land(day(1), id=[1])
    site.land(day(3), id=[3, 4])
    run_stream(site, config)
    assert (site.rows("id"), site.logged()) == (
        [1, 2, 3, 4, 99],
        [day(1), day(2), day(3)],
    )

    site.land(day(4), id=[5])
    run_feed(site.spark, config)
    run_stream(site, config)
    assert site.rows("id") == [1, 2, 3, 4, 5, 99]


def test_skip_seen_rows_deduplicates_across_restarts(site):
    config = site.config(extracts=source_with_schema(), skip_seen_rows=True)
    site.land(day(2), id=[1, 1, None])
    run_stream(site, config)
    site.land(day(1), id=[None, 1, 2])
    run_stream(site, config)
    assert site.rows("id") == [None, 1, 2]


@pytest.mark.parametrize("logged_before_stop", [False, True])
def test_stateful_deduplication_persists_across_restarts_and_replays(
    site, monkeypatch, logged_before_stop
):
    config = site.config(
        extracts={
            **source_with_schema("a string, b string"),
            "drop_repeats": True,
            "state_partitions": 2,
        }
    )
    site.land(day(2), a=["x", "x", None], b=[None, None, "x"])
    run_stream(site, config)
    site.land(day(1), a=["x", "", "X", "X"], b=[None, "x", None, None])
    original_record = LoadLog.record
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            LoadLog,
            "record",
            lambda *args: stop(logged_before_stop and original_record(*args)),
        )
        run_stream(site, config)
    site.land(day(3), a=["X", None], b=[None, "x"])
    run_stream(site, config)
    expected = [
        (day(1), "", "x"),
        (day(1), "X", None),
        (day(2), None, "x"),
        (day(2), "x", None),
    ]
    assert site.rows("item_name", "a", "b") == expected
    counts = site.logged("rows_read", "rows_loaded", "rows_skipped")
    assert counts == [(day(1), 4, 2, 2), (day(2), 3, 2, 1), (day(3), 2, 0, 2)]
    assert len(list(site.root.glob("progress/state/0/[0-9]*"))) == 2


def test_replay_keeps_one_row_when_a_different_duplicate_is_retained(site, monkeypatch):
    config = site.config(
        extracts={**source_with_schema(), "drop_repeats": True, "state_partitions": 1}
    )
    site.land(day(1), id=[1])
    site.land(day(2), id=[1])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LoadLog, "record", stop)
        run_stream(site, config)
    ((retained_item, _, load_id, load_day),) = site.rows()
    (duplicate_item,) = {day(1), day(2)} - {retained_item}
    site.sql(
        f"INSERT OVERWRITE $.orders VALUES ('{duplicate_item}', 1, '{load_id}', DATE '{load_day}')"
    )
    run_stream(site, config)
    assert site.rows("id") == [1]


def test_stateful_deduplication_is_incompatible_with_batch_runs(site):
    config = site.config(extracts={**source_with_schema(), "drop_repeats": True})
    site.land(day(1), id=[1])
    with pytest.raises(ConfigError, match="needs a stream"):
        run_feed(site.spark, config)
    run_feed(site.spark, site.config())
    with pytest.raises(ConfigError, match="other runs"):
        run_stream(site, config)


def test_merge_handles_out_of_order_changes(site):
    merge = {"key": "id", "order_by": "at", "delete_when": "gone", "buckets": 2}
    config = site.config(
        extracts=source_with_schema("id bigint, at bigint, gone boolean"),
        loads={"merge": merge},
    )
    site.land(day(2), id=[1, 2, 3], at=[5, 5, 5], gone=[True, True, False])
    run_stream(site, config)
    site.land(day(1), id=[1, 2, 3], at=[4, 6, 4], gone=[False, False, True])
    run_stream(site, config)
    assert sorted(read_target(site.spark, config).select("id", "at").collect()) == [
        (2, 6),
        (3, 5),
    ]


def test_raw_json_lines_are_streamed_with_lineage_columns(site):
    site.land_text(day(1), '{"a": 1} ', "", "17")
    run_stream(
        site,
        site.config(
            extracts={"src_format": "json_lines"},
            loads={"quarantine": {"table": "quarantine"}},
        ),
    )
    assert site.rows("item_name", "file_name", "line_no", "value") == [
        (day(1), "part-0.txt", 1, '{"a": 1} ')
    ]
    assert site.rows("line_no", "raw_line", "reasons", table="quarantine") == [
        (3, "17", ["malformed"])
    ]
    assert site.logged("rows_loaded", "rows_quarantined", "rows_skipped") == [
        (day(1), 1, 1, 1)
    ]


def test_files_are_validated_against_explicit_schema(site):
    site.land(day(1), id=[1], more=[0])
    with pytest.raises(ColumnAddedError):
        run_stream(site, site.config(extracts=source_with_schema()))
    assert not site.table().exists()


def test_running_stream_picks_up_new_files(site):
    results = []
    config = site.config(extracts=source_with_schema())
    query = start_stream(
        site.spark,
        config,
        str(site.root / "progress"),
        "100 milliseconds",
        results.append,
    )
    try:
        for number in (1, 2):
            site.land(f"_{number}", id=[number])
            (site.landing / f"_{number}").rename(site.landing / day(number))
            query.processAllAvailable()
    finally:
        query.stop()
    assert [result.items for result in results] == [[day(1)], [day(2)]]
    assert read_target(site.spark, config).count() == 2


def test_invalid_streaming_config_raises(site):
    with pytest.raises(ConfigError, match="src_schema"):
        run_stream(site, site.config())
    with pytest.raises(ConfigError, match="mode append"):
        run_stream(site, site.config("overwrite", extracts=source_with_schema()))
    with pytest.raises(LocationOverlapError):
        stream_feed(
            site.spark,
            site.config(extracts=source_with_schema()),
            str(site.landing / "progress"),
        )
