"""Detects schema differences between Parquet or ORC source files without reading their rows.

Spark applies one file's schema to an entire read and fills columns missing from other files with nulls,
so schema drift within a batch goes unnoticed. Here executors read every file's footer in one job and
group the files by schema. Only one file per group then needs Spark's schema inference.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs, orc, parquet
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

FORMATS_WITH_FOOTERS = ("parquet", "orc")

# Inferring one file's schema is a single-task Spark job, so several run concurrently.
INFERENCE_THREADS = 8

_ARROW_SCHEMES = {"s3a": "s3"}


class ArrowFileOpener:
    """Opens files by URI. Arrow does not use the session's Hadoop configuration, so this may raise ``OSError``."""

    def __init__(self):
        self._file_systems: dict[str, fs.FileSystem | None] = {}

    def open(self, uri: str) -> pa.NativeFile:
        parts = urlsplit(uri)
        root = f"{_ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}/"
        if root not in self._file_systems:
            self._file_systems[root] = None
            self._file_systems[root], _ = fs.FileSystem.from_uri(root)
        if self._file_systems[root] is None:
            raise OSError(f"Arrow cannot reach {root}")
        return self._file_systems[root].open_input_file(unquote(parts.path))


def schema_digest(file_uri: Column, file_format: Column) -> Column:
    """Return a hash of the file's schema, or null if it has no footer that Arrow can read."""

    def compute_digests(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        opener = ArrowFileOpener()
        for uris, formats in batches:
            yield pa.array(
                [
                    _read_schema_digest(opener, *file)
                    for file in zip(uris.to_pylist(), formats.to_pylist())
                ],
                pa.string(),
            )

    return arrow_udf(compute_digests, StringType())(file_uri, file_format)


def _read_schema_digest(
    opener: ArrowFileOpener, uri: str, file_format: str
) -> str | None:
    if file_format not in FORMATS_WITH_FOOTERS:
        return None
    try:
        with opener.open(uri) as file:
            schema = (
                parquet.read_schema(file)
                if file_format == "parquet"
                else orc.ORCFile(file).schema
            )
    except (OSError, pa.ArrowException):
        return None
    return hashlib.sha256(schema.remove_metadata().serialize()).hexdigest()
