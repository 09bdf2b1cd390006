"""Read text files as numbered lines, without a shuffle and without reading a whole file in a single task."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import DataType

from landfall.errors import ConfigError
from landfall.functions.items import item_and_file_columns
from landfall.operators.joins import broadcast_if_small
from landfall.scratch import ScratchCache, pin_physical_plan, get_scan_bytes
from landfall.sources.batch import PATH, PROBLEM, RAW_LINE, Batch, Layout, Reader
from landfall.sources.headers import first_line
from landfall.tuning import MAX_CACHED_BYTES


class TextFiles:
    """The lines of a set of text files. ``lines`` holds ``line_text`` plus internal file and position columns."""

    def __init__(
        self,
        scanned: DataFrame,
        size: int,
        read_first_lines: Callable[[], DataFrame],
        scratch: ScratchCache,
    ):
        self.scratch = scratch
        self._first_lines = read_first_lines
        self._is_small = size <= MAX_CACHED_BYTES.of(scanned.sparkSession)
        lines = scanned.withColumn("position", monotonically_increasing_id())
        self.lines = lines if self._is_small else pin_physical_plan(lines)

    @cached_property
    def headers(self) -> DataFrame:
        """Each file's first line as ``item_name, file_name, header``. Falls back to a file scan if Arrow fails."""
        first_lines = self.scratch.cache(self._first_lines())
        if first_lines.filter(isnull("first_line")).isEmpty():
            return _with_item_and_file_names(
                first_lines.select(PATH, explode("first_line").alias("header"))
            )
        first_blocks = self.lines.filter("block_start = 0").groupBy(PATH)
        return self.scratch.cache(
            _with_item_and_file_names(
                first_blocks.agg(min_by("line_text", "position").alias("header"))
            )
        )

    def named_lines(self) -> DataFrame:
        """Return the lines with ``item_name`` and ``file_name`` columns added."""
        return _with_item_and_file_names(self.lines)

    def headed_lines(self, **header_columns: Column) -> DataFrame:
        """Return the lines with extra columns computed once per file from its ``header``."""
        per_file_df = self.headers.withColumns(header_columns).select(
            PATH, *header_columns
        )
        return self.lines.join(broadcast_if_small(per_file_df), PATH)

    def numbered(self, lines: DataFrame, parsed: Column) -> DataFrame:
        """Return ``item_name, file_name, line_no, parsed`` for every line.

        Spark splits a large file into blocks, and positions are consecutive within each. A per-block index
        supplies the line count of the file's preceding blocks. A small batch is parsed once and cached;
        a large one has its physical plan pinned and is not persisted. Both keep the file splits stable,
        so the index stays consistent with the lines even if the cluster is resized between passes.
        """
        block_keys = [PATH, "block_start"]
        # Wrap in a generator so each line is parsed once per pass, however many filters reference the result.
        lines = lines.select(
            *block_keys, "position", explode(array(parsed)).alias("parsed")
        )
        lines = self.scratch.cache(lines) if self._is_small else lines
        blocks = (lines if self._is_small else self.lines).groupBy(*block_keys)
        blocks = blocks.agg(
            count("*").alias("line_count"), F.max("position").alias("last_position")
        )
        last_line_no = F.sum("line_count").over(
            Window.partitionBy(PATH).orderBy("block_start")
        )
        block_index = _with_item_and_file_names(
            blocks.select(
                *block_keys, (last_line_no - col("last_position")).alias("shift")
            )
        )
        lines = lines.join(
            broadcast_if_small(self.scratch.cache(block_index)), block_keys
        )
        return lines.selectExpr(
            "item_name", "file_name", "position + shift AS line_no", "parsed"
        )


class LineReader(Reader):
    """Base class for formats validated line by line, with item, file and line number as lineage."""

    def read_paths(self, paths: Sequence[str], scratch: ScratchCache) -> Batch:
        raw_df = (
            self.folder.reader()
            .options(**self.source.options)
            .text(list(paths), recursiveFileLookup=True)
        )
        if raw_df.isEmpty():
            return Batch.nothing(self.spark)

        def read_first_lines() -> DataFrame:
            first_line_col = first_line(
                self.folder.uri_of(col(PATH)), self.source.option("lineSep")
            )
            return self._listing(paths).withColumn("first_line", first_line_col)

        return self._parse(
            TextFiles(
                self._with_origin(raw_df),
                get_scan_bytes(raw_df),
                read_first_lines,
                scratch,
            )
        )

    def stream(self) -> DataFrame:
        if self.source.drop_repeats:
            raise ConfigError(
                "drop_repeats would upset line numbers; use load_params.skip_seen_rows for this format"
            )
        return super().stream()

    @cached_property
    def _settled_types(self) -> Mapping[str, DataType]:
        return self.settled_types(self.source.lineage[:3])

    @abstractmethod
    def _parse(self, text: TextFiles) -> Batch:
        """Split the lines into fields, then cast and validate them."""

    @property
    def _header_lines(self) -> int:
        return 0

    def _with_origin(self, scanned: DataFrame) -> DataFrame:
        return scanned.select(
            self.folder.relative_path().alias(PATH),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line_text"),
        )

    def _batch(
        self,
        text: TextFiles,
        lines: DataFrame,
        layout: Layout,
        values: Sequence[Column],
        reject_reason: Column,
    ) -> Batch:
        """Build a batch from all lines, with ``values`` as the data columns and names taken from ``layout``."""
        lineage = self.source.lineage[:3]
        self._refuse_clashes(layout.names, lineage)
        aliased_values = (
            value.alias(name) for value, name in zip(values, layout.names, strict=True)
        )
        raw_line = when(
            lit(self.may_reject_fit_rows) | isnotnull(PROBLEM), col("line_text")
        )
        parsed = struct(*aliased_values, PROBLEM, raw_line.alias(RAW_LINE))

        def to_rows(selected_lines: DataFrame) -> DataFrame:
            numbered_lines = text.numbered(
                selected_lines.withColumn(PROBLEM, reject_reason), parsed
            )
            data_lines = numbered_lines.filter(col("line_no") > self._header_lines)
            parsed_df = data_lines.select(
                "item_name", "file_name", "line_no", "parsed.*"
            )
            return parsed_df.toDF(*lineage, *layout.names, PROBLEM, RAW_LINE)

        return Batch(lines, layout, to_rows, lineage)


def find_first_layouts(layouts_df: DataFrame) -> list[Layout]:
    """Return up to the first two distinct layouts in ``item_name, file_name, columns`` rows, by item and file name."""
    first_occurrences = layouts_df.groupBy("columns").agg(
        F.min(struct("item_name", "file_name")).alias("first")
    )
    return [
        Layout(tuple(map(tuple, row.columns)), row.first.item_name)
        for row in first_occurrences.orderBy("first").take(2)
    ]


def _with_item_and_file_names(df: DataFrame) -> DataFrame:
    return df.withColumns(item_and_file_columns(col(PATH)))
