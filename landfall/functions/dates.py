"""Strict parsing and reformatting of date strings.

Patterns use Spark's datetime syntax. Nearly all feeds use fixed-width patterns (``yyyy``, ``MM``,
``dd`` and separators), which are handled by character position. This is faster than a date parser
and does not depend on the session's time zone, ANSI mode or parser policy.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    isnotnull,
    lit,
    substring,
    to_date,
    try_to_timestamp,
    when,
)

ISO_DATE = "yyyy-MM-dd"

# Filter out most invalid dates before casting, because failed casts are slow.
_DATE_FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}
_DATE_SEPARATORS = set("-/._, ")


def parse_date(col: Column, pattern: str) -> Column:
    """Parse a string column as a date. Return null unless the entire value is a valid date in ``pattern``."""
    if not _is_fixed_width_full_date(pattern):
        return to_date(try_to_timestamp(col, lit(pattern)))
    return when(
        _matches_date_pattern(col, pattern),
        _reorder_date_fields(col, pattern, ISO_DATE).try_cast("date"),
    )


def is_valid_date(col: Column, pattern: str) -> Column:
    """Return whether ``parse_date`` would succeed, or null for null. Fixed-width dates on days 1-28 skip parsing."""
    if not _is_fixed_width_full_date(pattern):
        return when(isnotnull(col), isnotnull(parse_date(col, pattern)))
    day_at_most_28 = _reorder_date_fields(col, pattern, "dd") <= "28"
    return _matches_date_pattern(col, pattern) & (
        day_at_most_28 | isnotnull(parse_date(col, pattern))
    )


def is_invalid_date(col: Column, pattern: str) -> Column:
    """Return true for non-null values, including empty strings, that are not valid dates in ``pattern``."""
    return is_valid_date(col, pattern).eqNullSafe(False)


def reformat_date(col: Column, source_pattern: str, target_pattern: str) -> Column:
    """Convert a date string from ``source_pattern`` to ``target_pattern``. Unparseable values become null."""
    if not _is_fixed_width_full_date(source_pattern):
        return date_format(try_to_timestamp(col, lit(source_pattern)), target_pattern)
    if not _is_fixed_width_pattern(target_pattern):
        return date_format(parse_date(col, source_pattern), target_pattern)
    return when(
        is_valid_date(col, source_pattern),
        _reorder_date_fields(col, source_pattern, target_pattern),
    )


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC, matching the load log. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _tokenize_pattern(pattern: str) -> list[str]:
    """Split a pattern into tokens: runs of the same letter and individual non-letter characters."""
    return [
        match.group() for match in re.finditer(r"([A-Za-z])\1*|.", pattern, re.DOTALL)
    ]


def _is_fixed_width_pattern(pattern: str) -> bool:
    return all(
        token in _DATE_FIELD_REGEXES or token in _DATE_SEPARATORS
        for token in _tokenize_pattern(pattern)
    )


def _is_fixed_width_full_date(pattern: str) -> bool:
    return _is_fixed_width_pattern(pattern) and all(
        pattern.count(field) == 1 for field in _DATE_FIELD_REGEXES
    )


def _matches_date_pattern(col: Column, pattern: str) -> Column:
    regex = "".join(
        _DATE_FIELD_REGEXES.get(token) or re.escape(token)
        for token in _tokenize_pattern(pattern)
    )
    return col.rlike(rf"\A{regex}\z")


def _reorder_date_fields(
    col: Column, source_pattern: str, target_pattern: str
) -> Column:
    parts = [
        (
            substring(col, source_pattern.index(token) + 1, len(token))
            if token in _DATE_FIELD_REGEXES
            else lit(token)
        )
        for token in _tokenize_pattern(target_pattern)
    ]
    return concat(*parts)
