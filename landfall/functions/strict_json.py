"""Strict decoding of JSON lines with ``from_json``.

By default, ``from_json`` ignores trailing content after the first value and coerces numbers, booleans
and objects to text where a string is declared. Two preprocessing steps make both cases detectable:

* Every string and key is prefixed with a space. The first character of a value read as text (a *node*)
  then identifies its JSON type: a space, ``{``, ``[``, a digit or ``-``, ``t`` or ``f``.
* The line is wrapped in an array and followed by a sentinel. The sentinel's key has no leading space,
  so the input cannot spoof it; it is the second element only if the line has exactly one value.

Each line is parsed once, down to its scalar nodes. Only lines that fail are parsed again level by level,
which distinguishes malformed JSON from a type mismatch and resolves duplicate keys to their last value.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    forall,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from landfall.errors import ConfigError

# Field metadata listing a field's source JSON keys (default: its name). The first non-null value is used.
JSON_KEYS_METADATA_KEY = "json_keys"

# Matches the content between the quotes of a JSON string. Behaves the same in Java and Python.
STRING_BODY_REGEX = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# JSON itself has no size limits. The parser's key length limit is not configurable, so overlong keys are replaced.
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_MAX_KEY_LENGTH = 10_000
_OVERLONG_KEY_REGEX = rf'\G((?:[^"]++|"[^"]{{0,{_MAX_KEY_LENGTH}}}+"|"[^"]*+"(?!\s*+:))*+)"{STRING_BODY_REGEX}"'
_OPENING_BRACKETS = {StructType: "{", ArrayType: "["}


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one strictly valid JSON object."""
    # ``exists`` binds the parsed line to a lambda variable, which avoids parsing it again on each reference.
    return exists(
        array(_parse_line(line, StructType(), deep=False)),
        lambda parsed: _get_root_members(parsed).isNotNull(),
    )


def decode_json_objects(df: DataFrame, line: Column, schema: StructType) -> DataFrame:
    """Decode each line into the columns ``record`` and ``problem``, exactly one of which is null.

    ``problem`` is ``malformed`` if the line is not exactly one valid object, and ``type`` if a
    declared field has the wrong JSON type. Missing fields are null, undeclared keys are ignored,
    keys are case-sensitive and duplicate keys resolve to their last value.
    """
    deep_members = col("__whole")
    shallow_members = col("__top_level")
    parsed_df = (
        df.withColumn("__whole", _parse_line(line, schema, deep=True))
        .withColumn("__whole", _get_root_members(deep_members))
        .withColumn(
            "__top_level",
            when(deep_members.isNull(), _parse_line(line, schema, deep=False)),
        )
        .withColumn("__top_level", _get_root_members(shallow_members))
    )
    record = coalesce(
        when(
            _content_matches_type(deep_members, schema, deep=True),
            _extract_content_value(deep_members, schema, deep=True),
        ),
        when(
            _content_matches_type(shallow_members, schema, deep=False),
            _extract_content_value(shallow_members, schema, deep=False),
        ),
    )
    problem = when(deep_members.isNull() & shallow_members.isNull(), "malformed").when(
        isnull("record"), "type"
    )
    return (
        parsed_df.withColumn("record", record)
        .withColumn("problem", problem)
        .drop("__whole", "__top_level")
    )


def _parse_line(line: Column, schema: StructType, deep: bool) -> Column:
    # Rewrite escaped backslashes and quotes as Unicode escapes so that every remaining quote delimits a string.
    # The space added after a closing quote is insignificant whitespace.
    for escaped in ("\\", '"'):
        line = replace(line, lit("\\" + escaped), lit(f"\\u{ord(escaped):04x}"))
    # No column maps to a key this long, so it is safe to substitute a placeholder that also maps to no column.
    line = regexp_replace(line, _OVERLONG_KEY_REGEX, r'$1"\\u0000"')
    wrapped = concat(
        lit('{"values":['), replace(line, lit('"'), lit('" ')), lit(',{"end":1}]}')
    )
    parse_type, aliased_type = (
        StructType()
        .add("values", ArrayType(root_type.add("end", "string")))
        .add("corrupt", "string")
        for root_type in _node_types(schema, deep)
    )
    return from_json(
        wrapped, parse_type, _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS
    ).cast(aliased_type)


def _get_root_members(parsed: Column) -> Column:
    """Return the members of the root object, or null if the line did not parse as exactly one object."""
    values = parsed["values"]
    return when(
        parsed["corrupt"].isNull() & get(values, 1)["end"].isNotNull(), get(values, 0)
    )


def _get_node_content(node: Column, data_type: DataType, deep: bool) -> Column:
    """Return a container's members or a scalar's value, or null if the node is null or has the wrong JSON type."""
    if type(data_type) not in _OPENING_BRACKETS:
        return _extract_scalar(node, data_type)
    if deep:
        return node
    parse_type, aliased_type = _node_types(data_type, deep=False)
    return when(
        node.startswith(_OPENING_BRACKETS[type(data_type)]),
        from_json(node, parse_type, _UNLIMITED_JSON_OPTIONS).cast(aliased_type),
    )


def _content_matches_type(content: Column, data_type: DataType, deep: bool) -> Column:
    """Check that the content is non-null and that every nested member is null or matches its declared type."""

    def is_valid_node(node: Column, node_type: DataType) -> Column:
        return node.isNull() | _content_matches_type(
            _get_node_content(node, node_type, deep), node_type, deep
        )

    member_checks = []
    if isinstance(data_type, StructType):
        member_checks = [
            is_valid_node(_get_member(content, field), field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        member_checks = [
            forall(content, lambda node: is_valid_node(node, data_type.elementType))
        ]
    return reduce(and_, member_checks, content.isNotNull())


def _extract_content_value(content: Column, data_type: DataType, deep: bool) -> Column:
    def extract_value(node: Column, node_type: DataType) -> Column:
        return _extract_content_value(
            _get_node_content(node, node_type, deep), node_type, deep
        )

    if isinstance(data_type, StructType):
        members = (
            extract_value(_get_member(content, field), field.dataType).alias(field.name)
            for field in data_type
        )
        return when(content.isNotNull(), struct(*members))
    if isinstance(data_type, ArrayType):
        return transform(
            content, lambda node: extract_value(node, data_type.elementType)
        )
    return content


def _extract_scalar(node: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (IntegralType, FractionalType)):
        return when(~node.startswith(" "), node.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return when(node.isin("true", "false"), node == "true")
    if isinstance(data_type, (StringType, DateType, TimestampType, TimestampNTZType)):
        return when(node.startswith(" "), substr(node, lit(2)).try_cast(data_type))
    raise ConfigError(
        f"JSON lines cannot be checked against the type {data_type.simpleString()}"
    )


def _node_types(container_type: DataType, deep: bool) -> tuple[DataType, DataType]:
    """Return two node schemas for a container: one with JSON keys for parsing, one with unambiguous field aliases."""

    def get_member_types(member_type: DataType) -> tuple[DataType, DataType]:
        return (
            _node_types(member_type, deep)
            if deep and type(member_type) in _OPENING_BRACKETS
            else (StringType(), StringType())
        )

    if isinstance(container_type, ArrayType):
        return tuple(map(ArrayType, get_member_types(container_type.elementType)))
    parse_type = StructType()
    aliased_type = StructType()
    for field in container_type:
        field_parse_type, field_aliased_type = get_member_types(field.dataType)
        for key, alias in _get_key_aliases(field).items():
            parse_type.add(key, field_parse_type)
            aliased_type.add(alias, field_aliased_type)
    return parse_type, aliased_type


def _get_member(members: Column, field: StructField) -> Column:
    return coalesce(*(members[alias] for alias in _get_key_aliases(field).values()))


def _get_key_aliases(field: StructField) -> dict[str, str]:
    """Map a field's space-prefixed JSON keys to aliases that are unique under case-insensitive resolution."""
    first, *others = (
        f" {key}" for key in field.metadata.get(JSON_KEYS_METADATA_KEY, [field.name])
    )
    return {first: first, **{key: f"{index}{key}" for index, key in enumerate(others)}}
