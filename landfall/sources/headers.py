"""Reads only the first line of each text file, in parallel on the executors."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from landfall.shipping import register_pickle_by_value
from landfall.sources.footers import ArrowFileOpener

register_pickle_by_value(__name__)

# Arrow codec for each compressed file extension Spark reads. Empty if Arrow does not support the framing.
_CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}
_CODECS |= dict.fromkeys(("deflate", "lz4", "snappy"), "")
_FIRST_READ_BYTES = 1 << 14


def first_line(file_uri: Column, line_separator: str | None) -> Column:
    """Return the file's first line in an array: empty for an empty file, null if Arrow cannot read the file."""
    line_end = re.compile(
        re.escape(line_separator.encode()) if line_separator else b"[\r\n]"
    )

    def read_first_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        opener = ArrowFileOpener()
        for uris in batches:
            yield pa.array(
                [_read_first_line(opener, uri, line_end) for uri in uris.to_pylist()],
                pa.list_(pa.binary()),
            )

    return arrow_udf(read_first_lines, "array<binary>")(file_uri).cast("array<string>")


def _read_first_line(
    opener: ArrowFileOpener, uri: str, line_end: re.Pattern
) -> list[bytes] | None:
    codec = _CODECS.get(uri.rpartition(".")[2].lower())
    buffer = b""
    if codec == "":
        return None
    try:
        with opener.open(uri) as file, pa.input_stream(file, codec) as stream:
            while not line_end.search(buffer) and (
                chunk := stream.read(max(len(buffer), _FIRST_READ_BYTES))
            ):
                buffer += chunk
    except (OSError, pa.ArrowException):
        return None
    buffer = buffer.removeprefix(codecs.BOM_UTF8)
    return line_end.split(buffer, maxsplit=1)[:1] if buffer else []
