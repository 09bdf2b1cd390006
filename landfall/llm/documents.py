"""Shared helpers for identifying, sampling, transforming and filtering documents.

A document table has an integer ``doc_id`` and a string ``text``; operators read no other columns unless documented.
Null text is treated as empty. Unique IDs are recommended but not required: documents are keyed by both ID and text,
so rows that share only an ID remain distinct, and duplicate rows get the same result. Null IDs sort last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.arrays import split_batch_by_bytes
from landfall.operators.joins import broadcast_if_few
from landfall.scratch import materialize
from landfall.session import temporary_setting

DOC_KEY = ["id", "text_hash"]
MAX_DOC_ID = 2**63 - 1

SLICE_BYTES = 1 << 20

# Clean up shuffle files after each step to free disk space, and limit the size of Arrow batches sent to Python.
_STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def key_columns() -> list[Column]:
    """Return the two non-null columns that identify a document, named as in ``DOC_KEY``."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return [doc_id.alias("id"), xxhash64(text_or_empty()).alias("text_hash")]


def select_keyed_docs(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the document key, ``doc_id``, a non-null ``text`` and any extra columns."""
    return docs.select(
        *key_columns(),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the document key, preserving all columns."""
    keys, count = materialize_and_count(rejected.select(*DOC_KEY), "rejected")
    keyed_docs = docs.select(*key_columns(), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_few(keys, count * len(DOC_KEY)), DOC_KEY, "left_anti"
    ).select("row.*")


def sample_distinct_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by hash. Only a small multiple of ``size`` rows is shuffled."""
    hash_bucket = pmod(xxhash64(*df.columns), lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < 2 * size)
        .distinct()
        .orderBy(hash_bucket, *df.columns)
        .limit(size)
    )


def sample_docs(docs: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of up to ``size`` keyed documents."""
    return docs.join(
        broadcast_if_few(sample_distinct_rows(docs.select(*DOC_KEY), size), size),
        DOC_KEY,
        "left_semi",
    ).dropDuplicates(DOC_KEY)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``batch_fn`` to slices of about 1 MB of text. Schema columns that it does not return are passed through."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_bytes(batch, SLICE_BYTES, column):
                result = batch_fn(chunk)
                yield pa.record_batch(
                    [
                        result[name] if name in result else chunk[name]
                        for name in arrow_schema.names
                    ],
                    arrow_schema,
                )

    return df.mapInArrow(process_batches, schema)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a separate step by writing it to the shared scratch directory and reading it back."""
    with ExitStack() as stack:
        for key, value in _STAGING_SPARK_CONF.items():
            stack.enter_context(temporary_setting(df.sparkSession, key, value))
        return materialize(df, label)


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    staged_df = stage(df, label)
    return staged_df, staged_df.count()
