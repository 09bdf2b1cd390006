"""Selects the reader for a source's format."""

from __future__ import annotations

from pyspark.sql import SparkSession

from landfall.config import ReadMode, SourceConfig
from landfall.sources.batch import Reader, KnownTypesLookup
from landfall.sources.delimited import DelimitedReader
from landfall.sources.files import FileReader
from landfall.sources.json_lines import JsonLinesReader
from landfall.sources.landing import LandingFolder

# Formats that this library validates line by line. All other formats are delegated to Spark.
LINE_READERS = {"delimited": DelimitedReader, "json_lines": JsonLinesReader}


def get_lineage_columns(source: SourceConfig) -> tuple[str, ...]:
    """Return the names of the lineage columns that the source's reader adds."""
    if source.format in LINE_READERS:
        return source.lineage.item, source.lineage.file, source.lineage.line
    return () if source.selection is ReadMode.SNAPSHOT else (source.lineage.item,)


def open_reader(
    spark: SparkSession,
    source: SourceConfig,
    known_types: KnownTypesLookup,
    may_reject_valid_rows: bool,
) -> Reader:
    folder = LandingFolder(
        spark, source.path, source.ready_marker, source.option("pathGlobFilter")
    )
    return LINE_READERS.get(source.format, FileReader)(
        source, folder, known_types, may_reject_valid_rows
    )
