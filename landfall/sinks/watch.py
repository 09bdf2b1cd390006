"""Detects rows newly appended to a table by tracking write IDs, without relying on timestamps."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from landfall import storage

# Spark embeds the write ID in each output file name. For any other file, the full name serves as the ID.
_WRITE_ID_PATTERN = (
    "(?:^part-[0-9]+-|^)([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|.*)"
)


class FileChangeDetector:
    """Tracks the write IDs of the files that ``read`` scans. ``rows`` holds the result of the initial read."""

    def __init__(self, read: Callable[[], DataFrame]):
        self._read = read
        self.rows = read()
        self._writes = _get_write_ids(self.rows)

    @property
    def sees_files(self) -> bool:
        """Whether file metadata is available. False for plug-in formats, which do not expose a row's source file."""
        try:
            self.rows.metadataColumn("_metadata")
        except AnalysisException:
            return False
        return True

    def has_news(self) -> bool:
        return not _get_write_ids(self._read()) <= self._writes

    def added(self) -> DataFrame:
        """Return the rows written since the previous call or the initial read. Only the new files are opened."""
        df = self._read()
        known_write_ids, self._writes = self._writes, _get_write_ids(df)
        write_id = regexp_extract(
            df.metadataColumn("_metadata")["file_name"], _WRITE_ID_PATTERN, 1
        )
        return df.filter(write_id.isin(self._writes - known_write_ids))


def _get_write_ids(df: DataFrame) -> set[str]:
    return {
        re.match(_WRITE_ID_PATTERN, uri.rpartition("/")[2])[1]
        for uri in storage.input_files(df)
    }
