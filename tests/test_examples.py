"""Verify that the README is up to date and that its code and the example configs work as written."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from landfall import read_feed
from landfall.reports.index import REPORTS

REPOSITORY = Path(__file__).resolve().parent.parent
README = (REPOSITORY / "README.md").read_text(encoding="utf-8")


def test_quick_start_loads_data_exactly_once(spark):
    (code,) = re.findall(r"## Quick start\s+```python\n(.*?)```", README, re.DOTALL)
    exec(code, {})
    assert sorted(spark.table("demo.orders").select("code", "due").collect()) == [
        ("A1", "2024-01-05"),
        ("B2", None),
    ]


def test_readme_lists_every_report():
    assert [name for name in REPORTS if f"`{name}`" not in README] == []


@pytest.mark.parametrize(
    "path",
    sorted(REPOSITORY.glob("examples/feeds/*/*/*.json")),
    ids=lambda path: path.stem,
)
def test_example_configs_are_valid(path):
    assert read_feed(path).source.table.table == path.stem
