"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a table bucketed and sorted by the SHA-256 of the text. New documents are aggregated to one row per digest
and sort-merge anti-joined against the index, and the remaining rows are appended. Neither the index nor the document
text is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    min_by,
    percentile_approx,
    sha2,
    struct,
    to_json,
    unhex,
)

from landfall import storage
from landfall.errors import TableLayoutError
from landfall.llm.documents import (
    DOC_KEY,
    MAX_DOC_ID,
    key_columns,
    stage,
    materialize_and_count,
    text_or_empty,
)
from landfall.operators.joins import broadcast_if_few
from landfall.scratch import new_scratch_path
from landfall.sources.tables import local_table

_DIGESTS_PER_BUCKET = 2_000_000

# Data files do not record the bucket count, so it is stored in the name of an empty marker file next to them.
_BUCKETS_MARKER = "_buckets_"


@dataclass(frozen=True)
class DigestIndex:
    """A catalog table with one row per distinct indexed text: its ``digest`` and the retained document's ``keep_id``.

    Supports one writer at a time. Inserting a batch is idempotent, so a failed job is safe to retry.
    """

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, table: str, location: str, buckets: int
    ) -> DigestIndex:
        """Create the index, or open the existing one at ``location``.

        Raises ``TableLayoutError`` if ``table`` refers to another index, or if ``buckets`` differs from the original
        bucket count, since lookups would read the wrong files. Use ``copy_to`` to change the bucket count.
        """
        marker = f"{_BUCKETS_MARKER}{int(buckets)}"
        for name in (
            storage.list_child_names(spark, location)
            if storage.exists(spark, location)
            else ()
        ):
            if name.startswith(_BUCKETS_MARKER) and name != marker:
                raise TableLayoutError(
                    f"{location} has {name.removeprefix(_BUCKETS_MARKER)} buckets, not {buckets}"
                )
        spark.sql(
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION :location",
            {"table": table, "location": location},
        )
        index = cls(spark, table, buckets)
        index._require_location(location)
        index._append(local_table(spark, [], "digest binary, keep_id long"))
        file_system, marker_path = storage.resolve_path(spark, f"{location}/{marker}")
        file_system.createNewFile(marker_path)
        return index

    @classmethod
    @contextmanager
    def for_one_run(
        cls, spark: SparkSession, expected_texts: int
    ) -> Iterator[DigestIndex]:
        """Yield a temporary index in the shared scratch directory and drop it from the catalog on exit."""
        buckets = max(
            expected_texts // _DIGESTS_PER_BUCKET + 1,
            spark.sparkContext.defaultParallelism,
        )
        index = cls.open(
            spark,
            f"digests_{uuid.uuid4().hex}",
            new_scratch_path(spark, "digests"),
            buckets,
        )
        try:
            yield index
        finally:
            spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": index.table})

    def entries(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return an entry for each digest missing from the index, with its largest ``doc_id`` as ``keep_id``."""
        candidates = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        return candidates.repartition(self.buckets, "digest").join(
            self.entries(), "digest", "left_anti"
        )

    def admit(self, digests: DataFrame) -> None:
        self._append(self.unseen(digests))

    def copy_to(self, table: str, location: str, buckets: int) -> DigestIndex:
        """Copy the entries to a new index with one sorted file per bucket, leaving this index unchanged.

        Every batch adds a file to each bucket, so use this to compact small files or to rebucket a large index.
        """
        target_index = DigestIndex.open(self.spark, table, location, buckets)
        target_index.admit(
            self.spark.table(self.table).withColumnRenamed("keep_id", "doc_id")
        )
        return target_index

    def _require_location(self, location: str) -> None:
        description = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": self.table}
        )
        details = {name: value for name, value, _ in description.collect()}
        location_matches = storage.uri_of(
            self.spark, details["Location"]
        ) == storage.uri_of(self.spark, location)
        if not location_matches or details.get("Num Buckets") != str(self.buckets):
            raise TableLayoutError(
                f"{self.table} exists, but is not an index of {self.buckets} buckets at {location}"
            )

    def _append(self, entries: DataFrame) -> None:
        entries.write.insertInto(self.table)


def find_exact_copies(
    docs: DataFrame, index: DigestIndex | None = None, steps: int = 1
) -> DataFrame:
    """Flag the document to keep in each group of exact duplicates, and add new digests to the index.

    A text that is already indexed retains its ``keep_id``. Otherwise the largest ``doc_id`` is kept; a null id is kept
    only if all ids in the group are null. If ``index`` is omitted, a temporary one is used. A large backlog can be
    indexed in several separately committed ``steps``, in descending id order, without changing the result.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` (the number of input rows with this text),
    ``kept`` and ``text_sha256``. Null text is treated as empty. Duplicate rows collapse into one document and are
    counted in ``n_rows``. Other columns are ignored; empty input returns an empty result.
    """
    return _find_exact_duplicates(docs, index, steps).drop(*DOC_KEY)


def drop_exact_copies(
    docs: DataFrame, index: DigestIndex | None = None, steps: int = 1
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``find_exact_copies`` keeps."""
    duplicates = _find_exact_duplicates(docs, index, steps).filter(
        ~col("kept") | (col("n_rows") > 1)
    )
    dup_keys, count = materialize_and_count(
        duplicates.select(*DOC_KEY, "kept"), "copies"
    )
    rows = docs.select(*key_columns(), struct("*").alias("row"))
    unique = rows.join(
        broadcast_if_few(dup_keys, count * len(DOC_KEY)), DOC_KEY, "left_anti"
    )
    repeated = rows.join(
        broadcast_if_few(dup_keys.filter("kept"), count * len(DOC_KEY)),
        DOC_KEY,
        "left_semi",
    )
    deduplicated = repeated.groupBy(*DOC_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique.unionByName(deduplicated).select("row.*")


def _find_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None, steps: int
) -> DataFrame:
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    digests, count = materialize_and_count(
        docs.select(*key_columns(), col("doc_id").cast("long"), digest), "digests"
    )
    if index is not None:
        return _index_and_flag_duplicates(digests, index, steps)
    with DigestIndex.for_one_run(docs.sparkSession, count) as temp_index:
        return _index_and_flag_duplicates(digests, temp_index, steps)


def _index_and_flag_duplicates(
    digests: DataFrame, index: DigestIndex, steps: int
) -> DataFrame:
    for range_filter in _descending_id_range_filters(digests, steps):
        index.admit(digests.filter(range_filter))
    sizes = (
        digests.groupBy("digest")
        .agg(F.count("*").alias("group_size"))
        .repartition(index.buckets, "digest")
    )
    # Materialize so that both sides of the next join are shuffled and a skewed digest's partition can be split.
    groups = stage(sizes.join(index.entries(), "digest"), "groups")
    documents = stage(
        digests.groupBy(*digests.columns).agg(F.count("*").alias("n_rows")), "documents"
    )
    return documents.join(groups, "digest").select(
        *DOC_KEY,
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "n_rows",
    )


def _descending_id_range_filters(digests: DataFrame, steps: int) -> list[Column]:
    """Return filters that split the rows into descending id ranges of similar size. Null ids go in the last range."""
    sort_key = coalesce("doc_id", lit(-MAX_DOC_ID - 1))
    quantiles = [step / steps for step in range(1, steps)]
    bounds = (
        digests.agg(percentile_approx(sort_key, quantiles)).first()[0]
        if quantiles
        else None
    )
    above = [
        lit(False),
        *(sort_key > bound for bound in sorted(set(bounds or []), reverse=True)),
        lit(True),
    ]
    return [above_lower & ~above_upper for above_upper, above_lower in pairwise(above)]
