"""Hashed word shingle sets per document, and corpus-wide shingle frequencies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.llm.arrays import ragged_indices, run_start_mask, split_batch_by_bytes
from landfall.llm.documents import SLICE_BYTES, stage
from landfall.llm.exchange import (
    BUCKET_BYTES,
    Block,
    RoutedBlocks,
    bucket_slices,
    run_exchange,
    count_text_bytes,
)
from landfall.llm.words import Words, hash_ngrams
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Width of a shingle hash in bits. This leaves the high bits free for a frequency rank.
SHINGLE_BITS = 57


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    Only ASCII letters are lowercased. A text shorter than ``shingle_size`` yields one shingle if it has any words.
    """
    words = Words.of(pc.ascii_lower(texts))
    starts = words.borders + np.arange(len(words.borders)) * (shingle_size - 1)
    row, position = ragged_indices(words.counts)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[starts[row] + position] = words.hashes()
    shingles = (
        hash_ngrams(padded_hashes, range(shingle_size)) >> 64 - SHINGLE_BITS
    ).view(np.int64)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts[:-1], counts, strict=True)
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def count_shingle_frequencies(
    docs: DataFrame, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Compute the document frequency of every shingle in the keyed documents.

    Returns two DataFrames: each ``shingle`` found in multiple documents with its ``frequency``, and each ``id`` with
    ``n_unique``, the number of shingles found only in that document. Ids that appear on multiple rows are excluded
    from the second, because the count cannot be attributed to a single row.
    """
    run_bytes = BUCKET_BYTES.of(docs.sparkSession)
    counts_df = run_exchange(
        docs,
        _ShingleCounter(
            shingle_size, run_bytes, count_text_bytes(docs) // run_bytes + 1
        ),
        ["key", "frequency"],
    )
    counts_df = counts_df.withColumn("is_shared", col("frequency") > 1)
    doc_rows_df = docs.select(
        col("id").alias("key"), lit(False).alias("is_shared"), lit(1).alias("rows")
    )
    grouped = counts_df.unionByName(doc_rows_df, allowMissingColumns=True).groupBy(
        "is_shared", "key"
    )
    totals_df = stage(
        grouped.agg(F.sum("frequency").alias("frequency"), F.sum("rows").alias("rows")),
        "frequencies",
    )
    shared_df = totals_df.filter("is_shared").select(
        col("key").alias("shingle"), "frequency"
    )
    unique_df = totals_df.filter(col("rows") == 1).select(
        col("key").alias("id"), col("frequency").alias("n_unique")
    )
    return shared_df, unique_df


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles by exchanging records of (shingle, partial count, id of one document containing it)."""

    size: int
    run_bytes: int
    buckets: int

    def scatter(self, batch: pa.RecordBatch, buckets_per_group: int) -> RoutedBlocks:
        for run in split_batch_by_bytes(batch, self.run_bytes):
            shingle_sets = [
                shingles
                for chunk in split_batch_by_bytes(run, SLICE_BYTES)
                for shingles in compute_shingle_sets(chunk["text"], self.size)
            ]
            doc_ids = np.repeat(run["id"].to_numpy(), list(map(len, shingle_sets)))
            yield from self.split(
                Block(
                    _sum_shingle_counts(
                        np.concatenate(shingle_sets), np.ones_like(doc_ids), doc_ids
                    )
                ),
                buckets_per_group,
            )

    def split(self, block: Block, buckets_per_group: int) -> RoutedBlocks:
        shingles_per_bucket = (1 << SHINGLE_BITS) // self.buckets + 1
        for bucket, bucket_slice in bucket_slices(
            block.fields[:, 0] // (shingles_per_bucket * buckets_per_group)
        ):
            yield bucket, Block(block.fields[bucket_slice])

    def combine(self, blocks: list[Block]) -> tuple[np.ndarray, Block]:
        return np.empty((0, 2), np.int64), Block(
            _sum_shingle_counts(*np.concatenate([block.fields for block in blocks]).T)
        )

    def gather(self, blocks: list[Block]) -> np.ndarray:
        """Return (key, frequency) rows. The key is the shingle, or its document id if the shingle occurs only once."""
        shingles, frequencies, doc_ids = self.combine(blocks)[1].fields.T
        return np.column_stack(
            [np.where(frequencies > 1, shingles, doc_ids), frequencies]
        )


def _sum_shingle_counts(
    shingles: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    order = np.argsort(shingles)
    group_starts = np.flatnonzero(run_start_mask(shingles[order]))
    return np.column_stack(
        [
            shingles[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            doc_ids[order[group_starts]],
        ]
    )
