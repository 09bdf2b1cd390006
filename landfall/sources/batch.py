"""Format-independent batch and reader abstractions used by the loader."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructType

from landfall.config import SourceConfig
from landfall.errors import ConfigError, EmptySourceError
from landfall.functions.items import item_name_from_path
from landfall.functions.sql_text import column
from landfall.scratch import ScratchCache
from landfall.sources.landing import LandingFolder

# Source file path relative to the landing folder. Scanned rows keep this column until they are decoded.
PATH = "__path"

# Columns added by readers that validate lines: the rejection reason (null if valid) and the raw text.
PROBLEM = "__problem"
RAW_LINE = "__raw_line"

# Rejection reason for blank lines, which are counted but neither loaded nor quarantined.
BLANK = "blank"

_STREAM_BYTES_PER_CORE = 256 * 1024 * 1024
_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"

Columns = tuple[tuple[str, str], ...]
KnownTypesLookup = Callable[[Sequence[str]], Mapping[str, DataType]]


@dataclass(frozen=True)
class Layout:
    """A schema as ordered column names and types, and the first item that uses it."""

    columns: Columns
    item: str | None = None

    @classmethod
    def of(cls, schema: StructType, item: str | None = None) -> Layout:
        return cls(
            tuple((field.name, field.dataType.simpleString()) for field in schema), item
        )

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]


@dataclass(frozen=True)
class Batch:
    """Rows to be loaded together. The schema can be validated before any row is parsed.

    ``deviation`` is the first layout in the batch that differs from ``layout``. The first ``lineage``
    column holds the item name; a batch without lineage is not split into items. When schemas can vary
    by file, ``file_layouts`` returns ``item_name, file_name, columns`` for every file. If the rows are
    already deduplicated, ``rows_landed`` holds each item's row count before deduplication.
    """

    scanned: DataFrame
    layout: Layout
    to_rows: Callable[[DataFrame], DataFrame] | None = None
    lineage: tuple[str, ...] = ()
    deviation: Layout | None = None
    file_layouts: Callable[[], DataFrame] | None = None
    rows_landed: Counter | None = None

    @classmethod
    def whole(cls, df: DataFrame) -> Batch:
        return cls(df, Layout.of(df.schema))

    @classmethod
    def nothing(cls, spark: SparkSession) -> Batch:
        """Return the batch for empty items, with no rows and no columns to validate."""
        return cls.whole(spark.range(0).select())

    @cached_property
    def rows(self) -> DataFrame:
        """The lineage columns, followed by the data columns of the layout."""
        return self.scanned if self.to_rows is None else self.to_rows(self.scanned)

    @property
    def item(self) -> Column:
        return column(self.lineage[0]) if self.lineage else lit(None).cast("string")

    def before_deviation(self) -> Batch:
        pre_drift_df = self.scanned.filter(
            item_name_from_path(col(PATH)) < self.deviation.item
        )
        return replace(self, scanned=pre_drift_df, deviation=None)


class Reader(ABC):
    """Base class for format-specific readers.

    ``settled_types`` is used by readers that infer types: given the lineage columns the reader adds, it
    returns the source column types fixed by an existing target. ``may_reject_fit_rows`` indicates that
    a successfully read row may still be quarantined downstream.
    """

    def __init__(
        self,
        source: SourceConfig,
        folder: LandingFolder,
        known_types: KnownTypesLookup,
        may_reject_valid_rows: bool,
    ):
        self.source = source
        self.folder = folder
        self.settled_types = known_types
        self.may_reject_fit_rows = may_reject_valid_rows
        self.spark = folder.spark

    @abstractmethod
    def read_paths(self, paths: Sequence[str], scratch: ScratchCache) -> Batch:
        """Read only the files at or under the given landing folder paths, as one batch."""

    def read(self, items: Sequence[str], scratch: ScratchCache) -> Batch:
        return self.read_paths(self.folder.paths(items), scratch)

    def read_whole(self, scratch: ScratchCache) -> Batch:
        """Read the entire source path as one batch."""
        batch = self.read(self.folder.require_items(), scratch)
        if not batch.layout.columns:
            raise EmptySourceError(
                f"The source path {self.folder.path} is empty of data files"
            )
        return batch

    def stream(self) -> DataFrame:
        """Stream the ``PATH`` of each new file. Each micro-batch then reads its files like a regular batch."""
        return self._with_path(
            self._stream_reader().load(format="binaryFile", schema=_BINARY_FILE)
        ).select(PATH)

    def _listing(self, paths: Sequence[str]) -> DataFrame:
        return self._with_path(self.folder.files(paths)).select(PATH)

    def _with_path(self, scanned_df: DataFrame) -> DataFrame:
        return scanned_df.withColumn(PATH, self.folder.relative_path())

    @staticmethod
    def _refuse_clashes(names: Sequence[str], lineage: Sequence[str]) -> None:
        collisions = {name.lower() for name in names} & {
            name.lower() for name in lineage
        }
        if collisions:
            raise ConfigError(
                f"The source has columns {sorted(collisions)} of its own; set extracts.lineage_prefix"
            )

    def _stream_reader(self) -> DataStreamReader:
        """Return a stream reader that limits micro-batch size, so a large backlog is processed incrementally."""
        reader = self.folder.stream_reader()
        if self.source.option("maxFilesPerTrigger") is None:
            max_bytes = (
                self.source.max_batch_bytes
                or _STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.options(**self.source.options)
