"""Test every report against its reference SQL, using both sample and edge-case tables."""

from __future__ import annotations

from importlib.resources import files

import pytest

from landfall import reports
from landfall.reports import (
    deliveries,
    drift,
    materials,
    get_report_sql,
    planning,
    postings,
    progress,
    text_feeds,
)
from tests.comparison import assert_matches_sql

MODULES = (deliveries, drift, materials, planning, postings, progress, text_feeds)
REPORT_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in files(reports).iterdir()
    if file.name.endswith(".sql")
)


def check(spark, name: str, data_dir: str) -> None:
    (report,) = (getattr(module, name) for module in MODULES if hasattr(module, name))
    assert_matches_sql(report(spark, data_dir), get_report_sql(name), data_dir)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_sql_on_sample_tables(spark, data_root, name):
    check(spark, name, str(data_root / "sf0.01"))


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_sql_on_edge_case_tables(spark, odd_tables, both_plans, name):
    check(spark, name, odd_tables)
