"""Reference implementation of strict JSON parsing, applied line by line with Python's parser."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType


def parse_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode(line: str, schema: StructType) -> tuple[tuple | None, str | None]:
    """Parse a line against the schema and return ``(record, None)`` or ``(None, error_reason)``."""
    value = parse_object(line)
    if value is None:
        return None, "malformed"
    try:
        return _coerce_to_type(value, schema), None
    except TypeError:
        return None, "type"


def profile_fields(lines: Iterable[tuple[str, str]]) -> list[tuple]:
    field_items = defaultdict(list)
    for item, line in lines:
        for field in set(_walk(parse_object(line), "$")):
            field_items[field].append(item)
    return [
        (*field, len(items), min(items), max(items))
        for field, items in field_items.items()
        if field[0] != "$"
    ]


def _coerce_to_type(value, data_type: DataType):
    if value is None:
        return None
    if (
        type(value)
        is not {StructType: dict, ArrayType: list, LongType: int, StringType: str}[
            type(data_type)
        ]
    ):
        raise TypeError
    if isinstance(value, int) and not -(2**63) <= value < 2**63:
        raise TypeError
    if isinstance(value, dict):
        return tuple(
            _coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        )
    return (
        [_coerce_to_type(element, data_type.elementType) for element in value]
        if isinstance(value, list)
        else value
    )


def _walk(value, path: str) -> Iterator[tuple[str, str]]:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "number",
    }
    yield path, json_types.get(type(value), "null")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from _walk(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from _walk(element, f"{path}[]")
