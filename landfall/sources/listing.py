"""List the files in multiple landing folders as one DataFrame, including each file's schema."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from landfall import storage
from landfall.functions.items import item_name_from_path
from landfall.functions.layouts import COLUMN_LIST_TYPE
from landfall.scratch import materialize
from landfall.sources.batch import Columns, Layout
from landfall.sources.footers import INFERENCE_THREADS, schema_digest
from landfall.sources.landing import LandingFolder
from landfall.sources.tables import local_table

_LISTING_SCHEMA = "uri string, src_path string, item_name string, size_bytes bigint, modified_at timestamp_ntz, format string"


def list_landed_files(
    spark: SparkSession, format_by_path: Mapping[str, str]
) -> DataFrame:
    """Return ``file_path, src_path, item_name, size_bytes, modified_at, file_columns`` for each file in the folders.

    Missing folders are skipped. Timestamps are UTC. ``file_columns`` comes from the footer, and is null
    for text files and unreadable files. Executors read each footer once; no row data is read.
    """
    folders = {
        path: LandingFolder(spark, path)
        for path in format_by_path
        if storage.exists(spark, path)
    }
    listings = [_list(folder, format_by_path[path]) for path, folder in folders.items()]
    files_df = reduce(
        DataFrame.union, listings, local_table(spark, [], _LISTING_SCHEMA)
    )
    files_df = materialize(
        files_df.withColumn("digest", schema_digest(col("uri"), col("format"))),
        "listing",
    )

    def infer_columns(sample: Row) -> Columns:
        return Layout.of(
            folders[sample.src_path]
            .reader()
            .load(unquote(sample.uri), sample.format)
            .schema
        ).columns

    schema_groups = files_df.dropna(subset="digest").groupBy(
        "src_path", "digest", "format"
    )
    samples = schema_groups.agg(F.min("uri").alias("uri")).collect()
    with ThreadPoolExecutor(INFERENCE_THREADS) as pool:
        layouts = [
            (*sample[:2], columns)
            for sample, columns in zip(samples, pool.map(infer_columns, samples))
        ]
    layouts = local_table(
        spark,
        layouts,
        f"src_path string, digest string, file_columns {COLUMN_LIST_TYPE}",
    )
    return files_df.join(layouts, ["src_path", "digest"], "left").select(
        col("uri").alias("file_path"),
        "src_path",
        "item_name",
        "size_bytes",
        "modified_at",
        "file_columns",
    )


def _list(folder: LandingFolder, file_format: str) -> DataFrame:
    return folder.files().select(
        "_metadata.file_path",
        lit(folder.path),
        item_name_from_path(folder.relative_path()),
        "length",
        expr("convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz))"),
        lit(file_format.lower()),
    )
