from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest
from pyarrow import orc

from landfall import run_feed
from landfall.errors import ColumnAddedError, ColumnDroppedError, ColumnMismatchError
from landfall.functions.layouts import column_list_literal, classify_schema_drift
from landfall.plans.schema_guard import detect_schema_drift
from landfall.sources import footers
from landfall.sources.batch import Layout
from tests.site import day

BASELINE_COLUMNS = {"id": [1], "name": ["a"]}
DRIFT_CASES = {
    "dropped": ({"id": [1]}, ColumnDroppedError, None, None),
    "added": ({**BASELINE_COLUMNS, "more": [0]}, ColumnAddedError, None, None),
    "renamed": (
        {"id": [1], "/BIC/NAME": ["a"]},
        ColumnMismatchError,
        "name",
        "/BIC/NAME",
    ),
    "recased": ({"ID": [1], "name": ["a"]}, ColumnMismatchError, "id", "ID"),
    "retyped": (
        {"id": pa.array([1], pa.int32()), "name": ["a"]},
        ColumnMismatchError,
        "id",
        "id",
    ),
    "swapped": ({"name": ["a"], "id": [1]}, ColumnMismatchError, "id", "name"),
}


@pytest.mark.parametrize("drift", DRIFT_CASES)
def test_schema_drift_in_one_file_fails_entire_batch(site, drift):
    columns, error_type, table_column, source_column = DRIFT_CASES[drift]
    for day_num in (1, 2, 3):
        site.land(day(day_num), **BASELINE_COLUMNS)
    site.land(day(2), "part-1.parquet", **columns)
    with pytest.raises(error_type) as exc_info:
        run_feed(site.spark, site.config())
    error = exc_info.value
    assert (error.item, error.table_column, error.source_column) == (
        day(2),
        table_column,
        source_column,
    )
    assert not site.table().exists() and site.logged() == []


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_schema_drift_leaves_target_and_load_log_unchanged(site, mode):
    config = site.config(mode, transforms={"remove_spaces": {"Column_List": ["name"]}})
    site.land(day(1), **BASELINE_COLUMNS)
    run_feed(site.spark, config)
    files_before = site.files() | site.files("load_log")
    for columns, error_type, _, _ in DRIFT_CASES.values():
        site.land(day(2), **columns)
        with pytest.raises(error_type):
            run_feed(site.spark, config)
    assert site.files() | site.files("load_log") == files_before


def test_load_until_drift_loads_only_items_before_drift(site):
    site.land(day(1), **BASELINE_COLUMNS)
    site.land(day(2), id=["text"], name=["a"])
    site.land(day(3), **BASELINE_COLUMNS)
    for _ in range(2):
        with pytest.raises(ColumnMismatchError, match=day(2)):
            run_feed(site.spark, site.config(load_until_drift=True))
        assert site.rows("item_name") == site.logged() == [day(1)]


def test_overwrite_schema_accepts_new_schema(site):
    site.land(day(1), **BASELINE_COLUMNS)
    run_feed(site.spark, site.config("overwrite"))
    site.land(day(2), id=[2])
    site.land(day(3), **{"/BIC/ID": ["3"]})
    run_feed(site.spark, site.config("overwrite", overwriteSchema="true"))
    assert site.table().read().dtypes == [
        ("item_name", "string"),
        ("/BIC/ID", "string"),
    ]
    assert (site.rows(), site.logged()) == ([(day(3), "3")], [day(1), day(2), day(3)])


def test_transformed_and_partition_columns_are_not_flagged_as_drift(site):
    date_transform = {
        "standardize_date": {
            "Column_List": ["DUE"],
            "params": {"dt_src_format": "yyyyMMdd"},
        }
    }
    for day_num in (1, 2):
        site.land(day(day_num), region=["north"], due=[20240100 + day_num])
        run_feed(
            site.spark, site.config(transforms=date_transform, partition_by="region")
        )
    assert site.rows() == [
        (day(1), "2024-01-01", "north"),
        (day(2), "2024-01-02", "north"),
    ]


def test_detects_schema_drift_in_orc_footers(site):
    for day_num, columns in enumerate(
        (BASELINE_COLUMNS, BASELINE_COLUMNS, {"id": [1]}), start=1
    ):
        orc.write_table(pa.table(columns), site.landing / f"{day(day_num)}.orc")
    with pytest.raises(ColumnDroppedError, match=day(3)):
        run_feed(
            site.spark,
            site.config(extracts={"src_format": "orc"}, load_until_drift=True),
        )
    assert site.rows("id", "name") == [(1, "a"), (1, "a")]


@pytest.mark.parametrize("drift", ["added", "dropped", "swapped"])
def test_validates_each_file_when_arrow_cannot_access_filesystem(
    site, monkeypatch, drift
):
    monkeypatch.setattr(footers, "_ARROW_SCHEMES", {"file": "unreachable"})
    site.land(day(1), **BASELINE_COLUMNS)
    site.land(day(2), **BASELINE_COLUMNS)
    site.land(day(2), "part-1.parquet", **DRIFT_CASES[drift][0])
    with pytest.raises(DRIFT_CASES[drift][1], match=day(2)):
        run_feed(site.spark, site.config())


@pytest.mark.parametrize("first", ["20240101", 20240101])
@pytest.mark.parametrize("runs", [1, 2])
def test_transform_does_not_mask_source_type_change(site, first, runs):
    date_transform = {
        "standardize_date": {
            "Column_List": ["due"],
            "params": {"dt_src_format": "yyyyMMdd"},
        }
    }
    config = site.config("overwrite", transforms=date_transform)
    for day_num in (1, 2):
        site.land(day(day_num), due=[first])
        if runs == 2:
            run_feed(site.spark, config)
    site.land(day(3), due=[date(2024, 1, 3)])
    with pytest.raises(ColumnMismatchError, match=day(3)):
        run_feed(site.spark, config)
    assert (
        (site.rows("due"), site.logged()) == (["2024-01-01"], [day(1), day(2)])
        if runs == 2
        else not site.logged()
    )


@pytest.mark.parametrize("schema", [None, "id bigint, name string"])
def test_schema_drift_in_one_file_fails_snapshot_load(site, schema):
    config = site.config(
        "overwrite", extracts={"read_whole_path": True, "src_schema": schema}
    )
    site.land("a", **BASELINE_COLUMNS)
    run_feed(site.spark, config)
    files_before = site.files() | site.files("load_log")
    for columns, error_type, _, _ in DRIFT_CASES.values():
        site.land("b", **columns)
        with pytest.raises(error_type):
            run_feed(site.spark, config)
    assert site.files() | site.files("load_log") == files_before


def test_schema_guard_and_reports_classify_drift_consistently(spark):
    target_schema = (("a", "int"), ("b", "string"))
    source_schemas = [
        target_schema,
        target_schema[:1],
        (*target_schema, ("c", "int")),
        target_schema[::-1],
        (("A", "int"), target_schema[1]),
        (),
    ]
    drift_df = spark.range(1).select(
        *(
            classify_schema_drift(
                column_list_literal(target_schema), column_list_literal(source_schema)
            )
            for source_schema in source_schemas
        )
    )
    assert list(drift_df.first()) == [
        getattr(
            detect_schema_drift(target_schema, Layout(source_schema)), "verdict", "ok"
        )
        for source_schema in source_schemas
    ]
