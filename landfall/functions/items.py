"""Item name and path helpers. Names follow ``<lowercase table>_<ISO timestamp>Z``, so they sort in delivery order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    lit,
    lower,
    overlay,
    regexp_extract,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

# Appended to the lowercase table name to form the checkpoint of a feed that has never been loaded.
INITIAL_CHECKPOINT_SUFFIX = "_2023-01-01T01:01:01.1644818Z"

_AFTER_YEAR_REGEX = "-[0-9]{2}-[0-9]{2}T(?:[0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{6})"
# Timestamps in year 0000 are matched but not captured, because a cast would accept them.
_ITEM_TIMESTAMP_REGEX = f"_(?:0000{_AFTER_YEAR_REGEX}|([0-9]{{4}}{_AFTER_YEAR_REGEX}))"


def initial_checkpoint_name(src_table: Column) -> Column:
    """Return the initial checkpoint for a feed that has never been loaded."""
    return concat(lower(src_table), lit(INITIAL_CHECKPOINT_SUFFIX))


def parse_item_timestamp(item_name: Column) -> Column:
    """Parse the first timestamp in an item name, with or without colons. Return null if missing or invalid."""
    timestamp_str = replace(
        regexp_extract(item_name, _ITEM_TIMESTAMP_REGEX, 1), lit(":"), lit("")
    )
    for offset in (len("yyyy-MM-ddTHHmm"), len("yyyy-MM-ddTHH")):
        timestamp_str = overlay(timestamp_str, lit(":"), offset + 1, 0)
    return timestamp_str.try_cast("timestamp_ntz")


def relative_landing_path(file_uri: Column, folder_uri: str) -> Column:
    """Return a file's path relative to its landing folder, still percent-encoded."""
    start = lit(len(folder_uri) + 2)
    if "://" not in folder_uri:
        # Spark formats a URI with no authority as file:/a or file:///a, depending on how it was listed.
        start = when(
            file_uri.startswith(folder_uri.partition(":")[0] + ":///"), start + 2
        ).otherwise(start)
    return substr(file_uri, start)


def item_name_from_path(path: Column) -> Column:
    """Extract the item name from a file's ``relative_landing_path`` by decoding its first segment."""
    return percent_decode(substring_index(path, "/", 1))


def item_and_file_columns(path: Column) -> dict[str, Column]:
    """Split a path into ``item_name`` and ``file_name`` (the path within the item, or its name if it is a file)."""
    return {
        "item_name": item_name_from_path(path),
        "file_name": percent_decode(substr(path, instr(path, "/") + 1)),
    }


def percent_decode(encoded: Column) -> Column:
    """Decode ``%`` escapes. Return the input unchanged if it contains invalid escapes."""
    # url_decode treats '+' as a space, but in a path it is a literal character.
    decoded = try_url_decode(replace(encoded, lit("+"), lit("%2B")))
    return coalesce(when(encoded.contains("%"), decoded), encoded)
