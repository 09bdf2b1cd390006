"""A landing folder and its items. An item is one delivery: a top-level file or subfolder."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, lit, rtrim
from pyspark.sql.streaming import DataStreamReader

from landfall import storage
from landfall.errors import EmptySourceError
from landfall.functions.items import relative_landing_path
from landfall.scratch import get_scan_bytes

# Spark and Hadoop reserve these prefixes for markers, checksums and uncommitted output.
_HIDDEN_PREFIXES = ("_", ".")
_KNOWN_MARKERS = re.compile(
    r"_(SUCCESS|STARTED|FAILED|temporary|metadata|common_metadata|delta_log)|\..*\.crc"
)

# Hadoop writers keep this staging folder in their output until they commit, then write the success marker.
_UNCOMMITTED = "_temporary"
_COMMITTED = "_SUCCESS"

# Never skip corrupt, missing or old files, regardless of the session configuration.
_STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    "maxFileAge": "36500d",
}

# Hadoop's checksummed local file system cannot open a file whose name contains a colon, as in an ISO timestamp.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark sizes partitions for full file scans. Listing files or reading their footers needs far fewer tasks.
_SCAN_TASKS_PER_LISTING_TASK = 10


class LandingFolder:
    """Selects items by name from a single directory listing; Spark then lists and reads their files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ready_marker: str | None = None,
        file_glob: str | None = None,
    ):
        if not storage.exists(spark, path):
            raise EmptySourceError(f"The source path {path} does not exist")
        self.spark = spark
        self.path = path
        self.ready_marker = ready_marker
        self._file_filter = {"pathGlobFilter": file_glob} if file_glob else {}
        self.uri = storage.uri_of(spark, path)
        self._access_options = _STRICT_READ_OPTIONS | (
            _NO_CHECKSUM_OPTIONS if self.uri.startswith("file:") else {}
        )

    def items(self) -> list[str]:
        """Return all item names in code point order, using one listing call and without opening any item."""
        names = storage.list_child_names(self.spark, self.path)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def hidden_names(self) -> list[str]:
        """Return the names that Spark ignores because of their prefix, excluding known markers."""
        names = set(storage.list_child_names(self.spark, self.path)) - {
            self.ready_marker
        }
        hidden = (name for name in names if name.startswith(_HIDDEN_PREFIXES))
        return sorted(name for name in hidden if not _KNOWN_MARKERS.fullmatch(name))

    def items_after(self, checkpoint: str) -> list[str]:
        return [name for name in self.items() if name > checkpoint]

    def require_items(self) -> list[str]:
        items = self.items()
        if not items:
            raise EmptySourceError(f"The source path {self.path} is empty")
        return items

    def is_ready(self, item: str) -> bool:
        """Return whether the item has its ready marker or, if none is configured, no sign of a write in progress."""
        contains = partial(storage.holds, self.spark, f"{self.path}/{item}")
        return (
            contains(self.ready_marker)
            if self.ready_marker
            else not contains(_UNCOMMITTED) or contains(_COMMITTED)
        )

    def has_data(self, item: str) -> bool:
        return get_scan_bytes(self._list(self.paths([item]))) > 0

    def up_to_last_data(self, items: Sequence[str]) -> list[str]:
        """Drop trailing empty items, since their producers may have only just started writing."""
        return list(dropwhile(lambda item: not self.has_data(item), reversed(items)))[
            ::-1
        ]

    def leading_items(self, items: Iterable[str], max_bytes: int) -> list[str]:
        """Return the leading items that fit in ``max_bytes``, always including the first non-empty one."""
        selected_items, total_bytes = [], 0
        for item in items:
            total_bytes += storage.size_in_bytes(self.spark, f"{self.path}/{item}")
            if (
                total_bytes > max_bytes
                and selected_items
                and any(map(self.has_data, reversed(selected_items)))
            ):
                break
            selected_items.append(item)
        return selected_items

    def paths(self, items: Sequence[str]) -> list[str]:
        return [f"{self.path}/{item}" for item in items]

    def path_of(self, relative_path: str) -> str:
        """Return a file's full path. ``relative_path`` is empty if the source path is the file itself."""
        return f"{self.path}/{unquote(relative_path)}".rstrip("/")

    def uri_of(self, relative_path: Column) -> Column:
        return rtrim(concat(lit(f"{self.uri}/"), relative_path), lit("/"))

    def reader(self) -> DataFrameReader:
        """Return a reader with globbing disabled, so characters such as ``*`` or ``[`` in paths are literal."""
        return self.spark.read.options(**self._access_options).option(
            "__globPaths__", "false"
        )

    def stream_reader(self) -> DataStreamReader:
        """Return a stream reader that picks up all files under the folder as they arrive."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return self.spark.readStream.options(
            **self._access_options, recursiveFileLookup=True, path=escaped_path
        )

    def files(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Return one row per file under ``paths`` (default: all). Files are opened only if ``content`` is selected."""
        files_df = self._list(paths or [self.path])
        return files_df.coalesce(
            files_df.rdd.getNumPartitions() // _SCAN_TASKS_PER_LISTING_TASK + 1
        )

    def relative_path(self) -> Column:
        """Return each row's file path relative to this folder. Filtering on it prunes files before they are opened."""
        return relative_landing_path(col("_metadata.file_path"), self.uri)

    def _list(self, paths: Sequence[str]) -> DataFrame:
        return self.reader().load(
            list(paths), "binaryFile", recursiveFileLookup=True, **self._file_filter
        )
