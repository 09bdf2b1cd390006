"""Tests for formats loaded by Spark's built-in readers with the configured read options."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from landfall import run_feed
from landfall.errors import ColumnAddedError, ColumnDroppedError
from tests.site import day


def test_reads_quoted_csv_with_explicit_schema(site):
    site.land_text(day(1), "id;note", '1;"a;b', 'c"', "2;")
    options = {"sep": ";", "header": True, "multiLine": True}
    extracts = {
        "src_format": "csv",
        "src_schema": "id int, note string",
        "read_options": options,
    }
    run_feed(site.spark, site.config(extracts=extracts))
    assert site.rows() == [(day(1), 1, "a;b\nc"), (day(1), 2, None)]


def test_csv_header_must_match_explicit_schema(site):
    site.land_text(day(1), "note,code", "a,b")
    extracts = {
        "src_format": "csv",
        "src_schema": "code string, note string",
        "read_options": {"header": True},
    }
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        run_feed(site.spark, site.config(extracts=extracts))
    assert not site.table().exists()


def test_snapshot_detects_column_added_in_only_some_files(site):
    config = site.config("overwrite", extracts={"read_whole_path": True})
    site.land("a.parquet", None, id=[1])
    run_feed(site.spark, config)
    site.land("b.parquet", None, id=[2], more=[0])
    with pytest.raises(ColumnAddedError):
        run_feed(site.spark, config)


def test_dropped_malformed_rows_do_not_cause_count_mismatch(site):
    site.land_text(day(1), "1,a", "x,b", "3,c,surplus")
    extracts = {
        "src_format": "csv",
        "src_schema": "id int, note string",
        "read_options": {"mode": "DROPMALFORMED"},
    }
    run_feed(site.spark, site.config(extracts=extracts))
    assert site.rows() == [(day(1), 1, "a")]


def test_csv_schema_is_inferred_per_item(site):
    site.land_text(day(1), "id,note", "1,a")
    site.land_text(day(2), "id", "2")
    extracts = {
        "src_format": "csv",
        "read_options": {"header": True, "inferSchema": True},
    }
    with pytest.raises(ColumnDroppedError, match=day(2)):
        run_feed(site.spark, site.config(extracts=extracts, load_until_drift=True))
    assert site.rows() == [(day(1), 1, "a")]


def test_reads_json_and_xml(site):
    site.land_text(day(1), '{"id": 1, "tags": ["a"]}', file="rows.json")
    site.land_text(day(1), "<rows><row><id>2</id></row></rows>", file="rows.xml")
    for fmt, options in (("json", {}), ("xml", {"rowTag": "row"})):
        extracts = {
            "src_format": fmt,
            "read_max": True,
            "read_options": {"pathGlobFilter": f"*.{fmt}", **options},
        }
        run_feed(site.spark, site.config(extracts=extracts, loads={"tgt_table": fmt}))
    assert (site.rows(table="json"), site.rows(table="xml")) == (
        [(day(1), 1, ["a"])],
        [(day(1), 2)],
    )


def test_partition_columns_within_items_are_preserved(site):
    site.land(day(1), "region=north/part-0.parquet", id=[1])
    site.land(day(1), "region=south/part-0.parquet", id=[2])
    site.land(day(2), "region=north/part-0.parquet", id=[3])
    run_feed(site.spark, site.config())
    assert site.rows() == [
        (day(1), 1, "north"),
        (day(1), 2, "south"),
        (day(2), 3, "north"),
    ]
    site.land(day(3), "region=north/hour=3/part-0.parquet", id=[4])
    with pytest.raises(ColumnAddedError):
        run_feed(site.spark, site.config())
