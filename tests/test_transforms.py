from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, upper

from landfall.errors import ConfigError
from landfall.functions.dates import is_invalid_date, parse_date, reformat_date
from landfall.operators.transforms import (
    TRANSFORMS,
    RemoveSpaces,
    StandardizeDate,
    Transform,
    parse_transforms,
)
from landfall.sources.tables import local_table
from tests.site import session_settings


def transform_values(spark, transform: Transform, values) -> list:
    return [
        row[0]
        for row in transform.apply(
            local_table(spark, zip(values), "`Due On` string")
        ).collect()
    ]


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "dd/MM/yyyy",
            "yyyy-MM-dd",
            {"29/02/2024": "2024-02-29", "10/10/1582": "1582-10-10"},
        ),
        (
            "dd/MM/yyyy",
            "yyyy-MM-dd",
            {"01/01/0001": "0001-01-01", "31/12/9999": "9999-12-31"},
        ),
        (
            "dd/MM/yyyy",
            "yyyy-MM-dd",
            dict.fromkeys(
                [None, "", "29/02/2100", "01/01/0000", "1/1/2024", "01/01/2024\n"]
            ),
        ),
        (
            "yyyyMMdd",
            "dd.MM.yyyy",
            {"20111230": "30.12.2011", "00000000": None, "202401011": None},
        ),
        ("dd.MM.yyyy", "yyyyMM", {"05.01.2024": "202401", "05x01x2024": None}),
        ("yyyy-MM-dd", "d MMM yy", {"2024-01-05": "5 Jan 24", "2024-1-5": None}),
        (
            "d MMM yyyy HH:mm",
            "yyyy-MM-dd'T'HH:mm",
            {"5 Jan 2024 13:07": "2024-01-05T13:07", "n/a": None},
        ),
    ],
)
def test_standardize_date_reformats_valid_dates_and_nulls_invalid_ones(
    spark, source, target, cases
):
    # This time zone skipped 30 December 2011 altogether.
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert transform_values(
            spark, StandardizeDate(("Due On",), source, target), cases
        ) == list(cases.values())


def test_date_functions_match_python_datetime(spark):
    expected = [(None, None, None, False)]
    for year, month, day in product(
        (0, 1, 1582, 1900, 2000, 2023, 2024, 9999), range(14), range(33)
    ):
        try:
            iso_date = date(year, month, day).isoformat()
        except ValueError:
            iso_date = None
        expected.append(
            (f"{day:02}.{month:02}.{year:04}", iso_date, iso_date, iso_date is None)
        )
    text_col, pattern = col("text"), "dd.MM.yyyy"
    result_cols = parse_date(text_col, pattern).cast("string"), reformat_date(
        text_col, pattern, "yyyy-MM-dd"
    )
    df = local_table(spark, [row[:1] for row in expected], "text string")
    assert (
        df.select(text_col, *result_cols, is_invalid_date(text_col, pattern)).collect()
        == expected
    )


def test_remove_spaces_preserves_other_whitespace(spark):
    whitespace = "\t\n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"
    assert transform_values(
        spark, RemoveSpaces(("Due On",)), [" a b ", "  ", None, whitespace]
    ) == ["ab", "", None, whitespace]


def test_column_resolution_is_case_insensitive_and_preserves_names(spark):
    df = local_table(spark, [], "`Due On` string")
    assert RemoveSpaces(("DUE ON",)).apply(df).columns == ["Due On"]
    with pytest.raises(ConfigError, match="paid"):
        RemoveSpaces(("paid",)).apply(df)


def test_config_can_reference_custom_transform(spark, monkeypatch):
    class UpperCase(Transform):
        def convert(self, text_col: Column) -> Column:
            return upper(text_col)

    monkeypatch.setitem(TRANSFORMS, "upper_case", UpperCase)
    (transform,) = parse_transforms({"upper_case": {"Column_List": ["Due On"]}})
    assert transform_values(spark, transform, ["soon", None]) == ["SOON", None]
