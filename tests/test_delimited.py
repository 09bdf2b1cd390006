"""Tests for the ``delimited`` format. All input lines are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import gzip
from datetime import date
from decimal import Decimal

import pytest

from landfall import ItemCounts, Outcome, item_status, load_and_report, run_feed
from landfall.errors import MalformedLinesError, ColumnMismatchError, InvalidHeaderError
from landfall.sources import footers
from tests.site import day, session_settings

QUARANTINE = {"quarantine": {"table": "quarantine"}}


def delimited_source(schema: str | None = None, **options) -> dict:
    return {
        "src_format": "delimited",
        "src_schema": schema,
        "read_options": {"sep": "|", "header": True, **options},
    }


def test_every_line_is_loaded_skipped_or_quarantined_with_reason(site):
    lines = [
        '007| "a |-1.5',
        "",
        "||",
        "1|b",
        "1|b|1|",
        "1.0|b|1",
        " 1|b|1",
        "1|b|1.005",
        "1|b|1000",
    ]
    lines.append("id|/BIC/N|Max Sum")
    site.land_text(day(1), "id|/BIC/N|Max Sum", *lines, file="a.txt")
    site.land_text(day(1), "ID|/BIC/N|Max Sum", "1|b|1", "", file="b.txt")
    site.land_text(day(1), "id|/BIC/N|Max Sum", file="c.txt")
    config = site.config(
        extracts=delimited_source("id bigint, `/BIC/N` string, `Max Sum` decimal(5,2)"),
        loads=QUARANTINE,
    )

    assert run_feed(site.spark, config).counts == (ItemCounts(day(1), 12, 2, 8, 2, 0),)
    assert site.read().columns == [
        "item_name",
        "file_name",
        "line_no",
        "id",
        "/BIC/N",
        "Max Sum",
    ]
    assert site.rows() == [
        (day(1), "a.txt", 2, 7, ' "a ', Decimal("-1.50")),
        (day(1), "a.txt", 4, None, None, None),
    ]
    assert site.rows(
        "file_name", "line_no", "raw_line", "reasons", table="quarantine"
    ) == [
        *(
            ("a.txt", line_no, lines[line_no - 2], ["field_count"])
            for line_no in (5, 6)
        ),
        *(
            ("a.txt", line_no, lines[line_no - 2], ["number"])
            for line_no in range(7, 12)
        ),
        ("b.txt", 2, "1|b|1", ["header"]),
    ]


def test_headerless_file_with_column_pattern(site):
    site.land_text(day(1), "1|2024-02-29", "-1|2024-02-29", "1|2023-02-29", file=None)
    extracts = delimited_source(
        "id int, due date", header=False, **{"pattern.id": "[0-9]+"}
    )
    run_feed(site.spark, site.config(extracts=extracts, loads=QUARANTINE))
    assert site.rows() == [(day(1), day(1), 1, 1, date(2024, 2, 29))]
    assert site.rows("line_no", "reasons", table="quarantine") == [
        (2, ["number"]),
        (3, ["type"]),
    ]


def test_malformed_lines_raise_without_quarantine(site):
    site.land_text(day(1), "id", "x")
    with pytest.raises(MalformedLinesError):
        run_feed(site.spark, site.config(extracts=delimited_source("id int")))
    assert not site.table().exists()


def test_empty_files_load_nothing(site):
    site.land_text(day(1))
    assert (
        run_feed(site.spark, site.config(extracts=delimited_source())).outcome
        is Outcome.IDLE
    )


def test_line_numbers_are_correct_across_file_splits(site, both_plans):
    lines = [
        "n|pad",
        *(f"{number}|{'é' * (number * 37 % 700)}" for number in range(2, 120)),
    ]
    site.land_text(day(1), *lines, file="split.txt")
    site.land_text(day(1), *(f"{line}\r" for line in lines[:40]), file="windows.txt")
    (site.landing / day(1) / "whole.txt.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": 1024,
        "spark.sql.files.openCostInBytes": 1,
    }
    with session_settings(site.spark, small_split_settings):
        run_feed(
            site.spark, site.config(extracts=delimited_source("n bigint, pad string"))
        )
    rows = site.rows("line_no", "n")
    assert len(rows) == 118 + 39 + 118 and all(line_no == n for line_no, n in rows)


def test_columns_are_matched_by_header_per_file(site):
    site.land_text(day(1), "id|name", "1|a", "2")
    site.land_text(day(2), "NAME|Shop||id|name|shop", "b|x|y|3|second|", "||||| z")
    site.land_text(day(3), "ıd|name", "4|c")
    extracts = delimited_source(
        "id int, name string", matchColumns="name", extrasColumn="extras"
    )
    run_feed(site.spark, site.config(extracts=extracts, loads=QUARANTINE))
    assert site.rows("item_name", "line_no", "id", "name", "extras") == [
        (day(1), 2, 1, "a", []),
        (day(2), 2, 3, "b", ["Shop=x"]),
        (day(2), 3, None, None, ["shop= z"]),
        (day(3), 2, None, "c", ["ıd=4"]),
    ]
    assert site.rows("raw_line", "reasons", table="quarantine") == [
        ("2", ["field_count"])
    ]


def test_drift_is_detected_from_headers_without_declared_schema(site):
    site.land_text(day(1), "a|b", "1", "1|2|3")
    site.land_text(day(2), "a|b", "4|5", file="1.txt")
    site.land_text(day(2), "a|B", file="2.txt")
    site.land_text(day(2), "a", file="3.txt")
    site.land_text(day(3), "a|b|c", "6|7|8")
    config = site.config(
        extracts=delimited_source(raggedLines=True), load_until_drift=True
    )
    with pytest.raises(ColumnMismatchError, match=day(2)):
        run_feed(site.spark, config)
    assert site.rows("a", "b") == [("1", None), ("1", "2")]
    assert sorted(item_status(site.spark, config).collect()) == [
        (day(1), "ok", "loaded", 2),
        (day(2), "mismatch", "refused", 0),
        (day(3), "added", "blocked", 0),
    ]


def test_invalid_headers_are_rejected_or_repaired(site):
    site.land_text(day(1), "a||A|b", "1|2|3|4")
    with pytest.raises(InvalidHeaderError):
        run_feed(site.spark, site.config(extracts=delimited_source()))
    run_feed(site.spark, site.config(extracts=delimited_source(repairHeader=True)))
    assert site.rows("a_c0", "_c1", "A_c2", "b") == [("1", "2", "3", "4")]


def test_schema_inferred_from_first_item_is_enforced_on_later_items(site):
    config = site.config(
        extracts=delimited_source(inferSchema=True), load_until_drift=True
    )
    site.land_text(day(1), "id|price|due|note", "1|1.5|2024-01-01|a", "2|2||")
    site.land_text(day(2), "id|price|due|note", "3|3||7")
    run_feed(site.spark, config)
    site.land_text(day(3), "id|price|due|note", "|4||08")
    site.land_text(day(4), "id|price|due|note", "4.5|4||")
    with pytest.raises(ColumnMismatchError, match=day(4)):
        run_feed(site.spark, config)
    data_columns = site.read().dtypes[3:]
    assert data_columns == [
        ("id", "bigint"),
        ("price", "double"),
        ("due", "date"),
        ("note", "string"),
    ]
    assert site.rows("price", "note") == [
        (1.5, "a"),
        (2.0, None),
        (3.0, "7"),
        (4.0, "08"),
    ]


def test_new_source_loads_until_drift_and_reports_item_status(site):
    for day_number, lines in enumerate(
        (["id|kg", "1|2"], ["id|kg", "2|2.5"], ["id", "x"]), start=1
    ):
        site.land_text(day(day_number), *lines)
    config = site.config(
        extracts=delimited_source(inferSchema=True), load_until_drift=True
    )
    assert sorted(load_and_report(site.spark, config).collect()) == [
        (day(1), "ok", "loaded", 1, [("id", "bigint"), ("kg", "bigint")]),
        (day(2), "mismatch", "refused", 0, [("id", "bigint"), ("kg", "double")]),
        (day(3), "dropped", "blocked", 0, [("id", "string")]),
    ]
    assert (site.rows("id", "kg"), site.logged()) == ([(1, 2)], [day(1)])


@pytest.mark.parametrize("reachable", [True, False])
def test_headers_are_read_identically_with_and_without_arrow(
    site, monkeypatch, reachable
):
    monkeypatch.setattr(
        footers, "_ARROW_SCHEMES", {} if reachable else {"file": "unreachable"}
    )
    long_name = "n" * 40_000
    site.land_text(day(1), f"\N{BYTE ORDER MARK}id,{long_name}\r", "1,a\r")
    (site.landing / f"{day(2)}.gz").write_bytes(
        gzip.compress(f"id,{long_name}\n2,b".encode())
    )
    (site.landing / f"{day(3)}.gz").write_bytes(gzip.compress(b""))
    (site.landing / day(4)).write_text(f"id,{long_name}")
    run_feed(
        site.spark,
        site.config(
            extracts={"src_format": "delimited", "read_options": {"header": True}}
        ),
    )
    assert site.rows("id", long_name) == [("1", "a"), ("2", "b")]
