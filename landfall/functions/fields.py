"""Field extraction and strict type conversion for unquoted delimited text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullif, split, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
)

from landfall.functions.dates import ISO_DATE, parse_date


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on every separator, with no quote handling or trimming."""
    return split(line, re.escape(separator))


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or the index is out of range."""
    return nullif(get(fields, index), lit(""))


def parse_typed_field(
    col: Column, data_type: DataType, pattern: str | None = None
) -> Column:
    """Parse the entire string as ``data_type``, returning null if invalid. Unlike a cast, never trim or round.

    ``pattern`` is a regular expression that overrides the type's default format.
    """
    if pattern is None and isinstance(data_type, DateType):
        return parse_date(col, ISO_DATE)
    pattern = pattern or _default_type_regex(data_type)
    value = col.try_cast(data_type)
    return value if pattern is None else when(col.rlike(rf"\A(?:{pattern})\z"), value)


def _default_type_regex(data_type: DataType) -> str | None:
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return f"-?[0-9]+([.][0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, (IntegralType, DecimalType)):
        return "-?[0-9]+"
    if isinstance(data_type, FractionalType):
        return "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?"
    return None
