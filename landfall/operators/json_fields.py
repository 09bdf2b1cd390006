"""Discover the fields in JSON lines, at any nesting depth.

Spark's JSON functions need a schema or a fixed path, so lines are traversed by a small Python
parser. To minimize its input, Spark first masks all values, reducing each line to its shape, and
counts the lines per shape.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from landfall.functions.strict_json import STRING_BODY_REGEX
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The path to a value as a sequence of keys, with None for each array element.
PathSteps = tuple[str | None, ...]

_FIELD_COLUMNS = ("item_name", "field_path", "steps", "json_type")

_WHITESPACE_REGEX = r"[ \t\n\r]*+"
_TOKEN = re.compile(
    rf'{_WHITESPACE_REGEX}(?:(?P<key>"{STRING_BODY_REGEX}"){_WHITESPACE_REGEX}:|(?P<string>"{STRING_BODY_REGEX}")|(?P<boolean>true|false)|(?P<null>null)'
    r"|(?P<integer>-?0(?![.eE]))|(?P<number>-?0(?:\.0)?(?:[eE][-+]?0)?)"
    r"|(?P<object>\{)|(?P<array>\[)|(?P<object_end>\})|(?P<array_end>\])|(?P<comma>,)|(?P<error>.))",
    re.DOTALL,
)
_JSON_VALUE_TYPES = frozenset(
    {"object", "array", "string", "boolean", "null", "integer", "number"}
)


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Return the line count and first and last item per ``field_path`` and ``json_type``, ignoring invalid lines."""
    return (
        _count_fields(lines_df, by_steps=False)
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("item_name").alias("first_item"),
            F.max("item_name").alias("last_item"),
        )
    )


def count_fields_per_item(lines_df: DataFrame) -> DataFrame:
    """Count the lines containing each field, returning ``item_name, field_path, steps, json_type, line_count``.

    ``steps`` is a JSON list of keys, with null for array elements. Unlike ``field_path``, it
    distinguishes the key ``a.b`` from the key ``b`` nested in ``a``.
    """
    return (
        _count_fields(lines_df, by_steps=True)
        .groupBy(*_FIELD_COLUMNS)
        .agg(F.sum("line_count").alias("line_count"))
    )


def mask_json_values(line: Column) -> Column:
    """Replace string values with empty strings and numbers with zeros. Keys and JSON validity are unchanged."""
    masked_strings = regexp_replace(
        line,
        rf'\G((?:[^"]++|"{STRING_BODY_REGEX}"{_WHITESPACE_REGEX}:)*+)"{STRING_BODY_REGEX}"',
        '$1""',
    )
    digits_regex = r"(?<=[.eE+]|[eE]-)[0-9]++|0|[1-9][0-9]*+"
    return regexp_replace(
        masked_strings,
        rf'\G(?<before>(?:[^"0-9]++|"{STRING_BODY_REGEX}")*+)(?:{digits_regex})',
        "${before}0",
    )


def _count_fields(lines_df: DataFrame, by_steps: bool) -> DataFrame:
    schema = ", ".join(
        [*(f"{name} string" for name in _FIELD_COLUMNS), "line_count bigint"]
    )
    shape_counts_df = lines_df.groupBy(
        "item_name", mask_json_values(col("line_text")).alias("shape")
    ).count()
    return shape_counts_df.mapInArrow(
        lambda batches: (_count_batch_fields(batch, by_steps) for batch in batches),
        schema,
    )


def _count_batch_fields(batch: pa.RecordBatch, by_steps: bool) -> pa.RecordBatch:
    @cache
    def extract_fields(shape: str) -> set[tuple]:
        fields = _iter_fields(_parse(shape or ""))
        return {
            (
                _format_field_path(steps),
                json.dumps(steps) if by_steps else None,
                json_type,
            )
            for steps, json_type in fields
        }

    counts = Counter()
    for item_name, shape, line_count in zip(
        *(values.to_pylist() for values in batch.columns)
    ):
        counts.update(
            {(item_name, *field): line_count for field in extract_fields(shape)}
        )
    key_arrays = [
        pa.array([key[index] for key in counts], pa.string())
        for index in range(len(_FIELD_COLUMNS))
    ]
    return pa.record_batch(
        [*key_arrays, pa.array(counts.values(), pa.int64())],
        [*_FIELD_COLUMNS, "line_count"],
    )


def _parse(shape: str) -> dict:
    """Parse a shape into ``{key or index: (JSON type, members)}``, or ``{}`` if it is not a single valid object.

    The parser is iterative because Python's JSON decoder hits the recursion limit on deeply nested lines.
    """
    root, key, expected_tokens = {}, None, {"object"}
    stack = [("line", root)]
    for token in _TOKEN.finditer(shape.rstrip(" \t\n\r")):
        token_type = token.lastgroup
        if token_type not in expected_tokens:
            return {}
        if token_type in _JSON_VALUE_TYPES:
            container_type, members = stack[-1]
            value = members[key if container_type == "object" else len(members)] = (
                token_type,
                {},
            )
            if token_type in ("object", "array"):
                stack.append(value)
        elif token_type.endswith("_end"):
            stack.pop()
        container_type = stack[-1][0]
        member_tokens = {"key"} if container_type == "object" else _JSON_VALUE_TYPES
        if token_type == "key":
            key = json.loads(token["key"])
            expected_tokens = _JSON_VALUE_TYPES
        elif token_type == "comma":
            expected_tokens = member_tokens
        else:
            expected_tokens = (
                set()
                if container_type == "line"
                else {
                    f"{container_type}_end",
                    *(member_tokens if token_type == container_type else ["comma"]),
                }
            )
    return {} if expected_tokens else root[0][1]


def _iter_fields(root: dict) -> Iterator[tuple[PathSteps, str]]:
    """Yield the path and JSON type of every value nested in an object."""
    stack = [((), root)]
    while stack:
        steps, members = stack.pop()
        for key, (json_type, children) in members.items():
            child_steps = (*steps, key if isinstance(key, str) else None)
            yield child_steps, json_type
            stack.append((child_steps, children))


def _format_field_path(steps: PathSteps) -> str:
    path = "$" + "".join("[]" if step is None else f".{step}" for step in steps)
    # A key may contain a lone surrogate, which cannot be encoded as UTF-8.
    return path.encode("utf-8", "replace").decode("utf-8")
