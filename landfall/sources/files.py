"""Reader for any format Spark supports: Parquet, ORC, CSV, JSON, XML, text and third-party data sources."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, DataFrameReader, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.types import StructField, StructType

from landfall.config import TABLE_FORMATS
from landfall.errors import ConfigError, EmptySourceError
from landfall.functions.items import item_and_file_columns, item_name_from_path
from landfall.functions.layouts import COLUMN_LIST_TYPE
from landfall.operators.changes import deduplicate_by_content
from landfall.scratch import ScratchCache, get_scan_bytes
from landfall.sources.batch import PATH, Batch, Layout, Reader
from landfall.sources.folder_columns import FolderColumns
from landfall.sources.footers import (
    FORMATS_WITH_FOOTERS,
    INFERENCE_THREADS,
    schema_digest,
)
from landfall.sources.tables import local_table

# For these formats, column pruning can change which rows Spark treats as malformed.
_PARSED_FORMATS = ("csv", "json", "xml")

# Flags the marker rows that a deduplicating stream emits only to count its input rows.
_IS_TICK = "__is_tick"


class FileReader(Reader):
    """Reads all selected files in one scan and derives each row's item from its file path."""

    def read_paths(self, paths: Sequence[str], scratch: ScratchCache) -> Batch:
        return self._read(paths, scratch, whole=False)

    def read_whole(self, scratch: ScratchCache) -> Batch:
        if self.source.format in TABLE_FORMATS:
            self.folder.require_items()
            return Batch.whole(
                self.reader(self.declared_schema()).load(self.folder.path)
            )
        batch = self._read([self.folder.path], scratch, whole=True)
        if not batch.layout.columns:
            raise EmptySourceError(
                f"The source path {self.folder.path} is empty of data files"
            )
        return batch

    def stream(self) -> DataFrame:
        """Stream file paths or, with ``drop_repeats``, deduplicated rows plus one marker row per input row."""
        schema = self.declared_schema()
        if schema is None:
            raise ConfigError(
                "A stream needs its columns declared in extracts.src_schema"
            )
        if not self.source.drop_repeats:
            return super().stream()
        scanned_df = self._with_path(
            self._stream_reader().load(format=self.source.format, schema=schema)
        )
        markers_df = scanned_df.select(PATH, lit(True).alias(_IS_TICK))
        return deduplicate_by_content(scanned_df, schema.names).unionByName(
            markers_df, allowMissingColumns=True
        )

    def new_rows(self, micro_batch_df: DataFrame, scratch: ScratchCache) -> Batch:
        """Build a batch from one micro-batch of a deduplicating stream."""
        # Materialize first: a task retry may keep a different duplicate and attribute it to a different item.
        df = scratch.write(micro_batch_df)
        input_counts_df = scratch.cache(df.filter(_IS_TICK).groupBy(PATH).count())
        file_groups = _FileGroups(self, input_counts_df.select(PATH), whole=False)
        if file_groups.schema is None:
            return Batch.nothing(self.spark)
        if file_groups.folder_types:
            raise ConfigError(
                "drop_repeats cannot read columns from folder names; use load_params.skip_seen_rows"
            )
        counts_by_item = (
            input_counts_df.groupBy(item_name_from_path(col(PATH)))
            .sum("count")
            .collect()
        )
        batch = file_groups.batch(
            df.filter(isnull(_IS_TICK)).drop(_IS_TICK), self._with_item
        )
        return replace(batch, rows_landed=Counter(dict(counts_by_item)))

    def reader(self, schema: StructType | None = None) -> DataFrameReader:
        reader = self.folder.reader().format(self.source.format)
        if self.source.format == "csv":
            # Otherwise Spark maps columns by position and ignores each file's header.
            reader = reader.option("enforceSchema", "false")
        reader = reader.options(**self.source.options)
        return reader if schema is None else reader.schema(schema)

    def declared_schema(self) -> StructType | None:
        ddl = self.source.schema or (
            "value string" if self.source.format == "text" else None
        )
        return None if ddl is None else StructType.fromDDL(ddl)

    def _read(self, paths: Sequence[str], scratch: ScratchCache, whole: bool) -> Batch:
        file_groups = _FileGroups(self, self._listing(paths), whole)
        if file_groups.schema is None:
            return Batch.nothing(self.spark)
        source_df = self.reader(file_groups.scan_schema).load(
            list(paths), recursiveFileLookup=True
        )

        def to_rows(scanned_df: DataFrame) -> DataFrame:
            df = scanned_df.drop(PATH) if whole else self._with_item(scanned_df)
            return (
                scratch.hold(df, get_scan_bytes(source_df))
                if self.source.format in _PARSED_FORMATS
                else df
            )

        return file_groups.batch(
            file_groups.with_folder_columns(self._with_path(source_df)), to_rows
        )

    def _with_item(self, scanned_df: DataFrame) -> DataFrame:
        item_column = self.source.lineage.item
        self._refuse_clashes(scanned_df.columns, [item_column])
        return scanned_df.select(
            item_name_from_path(col(PATH)).alias(item_column), "*"
        ).drop(PATH)


class _FileGroups:
    """The files of a batch, grouped by file schema and partition columns.

    Files are grouped by footer schema, and Spark infers each group's schema once. A file whose footer Arrow cannot
    read forms its own group, which is slower but equally strict. Formats without footers use the declared schema
    if there is one. Otherwise it is inferred per item, or across all files when ``whole`` is set.
    """

    def __init__(self, reader: FileReader, paths_df: DataFrame, whole: bool):
        self._reader = reader
        self._declared = reader.declared_schema()
        self._has_footers = reader.source.format in FORMATS_WITH_FOOTERS
        self._lineage = () if whole else (reader.source.lineage.item,)
        self._folders = FolderColumns(col(PATH), from_root=whole)
        if self._has_footers:
            schema_key = coalesce(
                schema_digest(
                    reader.folder.uri_of(col(PATH)), lit(reader.source.format)
                ),
                PATH,
            )
        else:
            schema_key = (
                col("item_name") if self._declared is None and not whole else lit("")
            )
        files_df = paths_df.withColumns(item_and_file_columns(col(PATH)))
        self._files = files_df.withColumns(
            {"content": schema_key, "folders": self._folders.names}
        )
        first_file = F.min(struct("item_name", "file_name", PATH))
        first_files_df = self._files.groupBy("content", "folders").agg(
            first_file.alias("at")
        )
        self._groups = sorted(
            first_files_df.select("at.*", "content", "folders").collect()
        )

        partition_columns = sorted(
            {name for group in self._groups for name in group.folders}
        )
        declared_types = {field.name: field.dataType for field in self._declared or ()}
        self.folder_types = {}
        if partition_columns:
            self.folder_types = self._folders.types(
                paths_df,
                partition_columns,
                declared_types or reader.settled_types(self._lineage),
            )
        with ThreadPoolExecutor(INFERENCE_THREADS) as pool:
            self._own = list(pool.map(self._own_columns, self._groups))
        self._schemas = list(map(self._all_columns, self._own, self._groups))

    @property
    def schema(self) -> StructType | None:
        """The schema all files must match: the declared one, or else the first file's. None if there are no files."""
        if not self._groups:
            return None
        return self._declared if self._reader.source.schema else self._schemas[0]

    @property
    def scan_schema(self) -> StructType:
        return self.schema if self._has_footers else self._own[0]

    def with_folder_columns(self, scanned_df: DataFrame) -> DataFrame:
        ordered_types = {
            name: self.folder_types[name]
            for name in self.schema.names
            if name in self.folder_types
        }
        return self._folders.add_to(scanned_df, ordered_types)

    def batch(
        self, scanned_df: DataFrame, to_rows: Callable[[DataFrame], DataFrame]
    ) -> Batch:
        expected_layout = Layout.of(self.schema, self._groups[0].item_name or None)
        layouts = (
            Layout.of(schema, group.item_name or None)
            for schema, group in zip(self._schemas, self._groups)
        )
        drifted_layout = next(
            (layout for layout in layouts if layout.columns != expected_layout.columns),
            None,
        )
        return Batch(
            scanned_df,
            expected_layout,
            to_rows,
            self._lineage,
            drifted_layout,
            self._file_layouts,
        )

    def _file_layouts(self) -> DataFrame:
        group_schemas = zip(self._groups, self._schemas)
        layout_rows = [
            (group.content, group.folders, Layout.of(schema).columns)
            for group, schema in group_schemas
        ]
        schema = f"content string, folders array<string>, columns {COLUMN_LIST_TYPE}"
        layouts_df = local_table(self._reader.spark, layout_rows, schema)
        return self._files.join(layouts_df, ["content", "folders"]).select(
            "item_name", "file_name", "columns"
        )

    def _own_columns(self, group: Row) -> StructType:
        folder = self._reader.folder
        if self._has_footers:
            return self._reader.reader().load(folder.path_of(group[PATH])).schema
        if self._declared is not None:
            return StructType(
                [
                    field
                    for field in self._declared
                    if field.name not in self.folder_types
                ]
            )
        paths = folder.paths([group.item_name]) if self._lineage else folder.path
        return self._reader.reader().load(paths, recursiveFileLookup=True).schema

    def _all_columns(self, file_schema: StructType, group: Row) -> StructType:
        partition_fields = [
            StructField(name, self.folder_types[name]) for name in group.folders
        ]
        return StructType(
            [field for field in file_schema if field.name not in group.folders]
            + partition_fields
        )
