"""Row hashes and sort keys for any column type. Comparing hashes avoids shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, sha2, struct, to_json, unhex, xxhash64
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from landfall.functions.sql_text import column

# The two 64-bit halves of a digest, each hashed with a different seed.
DIGEST_COLUMNS = ("__digest_high", "__digest_low")

# By default, to_json truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_digest(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add a 128-bit digest of the given columns, split across the two ``DIGEST_COLUMNS``.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    values = [_to_hashable_column(df.schema[name]) for name in column_names]
    # Spark's hash functions skip nulls, so also hash which columns are null.
    is_null = [column(name).isNull() for name in column_names]
    return df.withColumns(
        {
            name: xxhash64(lit(seed), *values, *is_null)
            for seed, name in enumerate(DIGEST_COLUMNS)
        }
    )


def content_sha256(column_names: Sequence[str]) -> Column:
    """Hash the given columns with SHA-256. Safe to persist: independent of column order and session settings."""
    options = {**_LOSSLESS_JSON_OPTIONS, "timeZone": "UTC", "ignoreNullFields": "true"}
    row_json = to_json(struct(*map(column, sorted(column_names))), options)
    return unhex(sha2(row_json, 256))


def to_sortable_column(field: StructField) -> Column:
    """Return the column, serialized to JSON if it contains maps or variants, which Spark cannot sort."""
    return (
        column(field.name)
        if _is_orderable(field.dataType)
        else to_json(column(field.name), _LOSSLESS_JSON_OPTIONS)
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _to_hashable_column(field: StructField) -> Column:
    """Serialize nested types to JSON so that nulls inside them affect the hash."""
    is_nested = isinstance(
        field.dataType, (StructType, ArrayType, MapType, VariantType)
    )
    return (
        to_json(column(field.name), _LOSSLESS_JSON_OPTIONS)
        if is_nested
        else column(field.name)
    )
