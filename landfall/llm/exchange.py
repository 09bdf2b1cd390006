"""Shuffles large numbers of small records as compressed blocks, one per input batch and bucket.

Suffixes, word windows and shingles outnumber documents by hundreds to one. Shuffled as individual rows, they would take
several times the size of the corpus. Instead, each task packs a bounded batch's records into one row per bucket, Spark
shuffles those rows, and each bucket is unpacked and processed independently.

The bucket count grows with the corpus, so partitioning a batch across all buckets would produce single-record blocks.
Fan-out is therefore capped, and each block targets a range of buckets. One bucket in that range merges the blocks it
receives and repartitions them into narrower ranges. The number of hops is logarithmic in the corpus size.

A heavily duplicated text causes skew by emitting the same records from every batch. A bucket that exceeds its size
limit is combined incrementally as it is read, so that a task holds only distinct records.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count, groupby
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.arrays import run_start_mask
from landfall.llm.documents import DOC_KEY
from landfall.shipping import register_pickle_by_value
from landfall.tuning import Limit

register_pickle_by_value(__name__)

# Bytes of text per input batch. Each bucket receives records for about the same amount, which bounds task memory.
BUCKET_BYTES = Limit("spark.landfall.llm.bucketBytes", 4 << 20)

# Maximum blocks per input batch. With the defaults, one hop covers 128 GB of text and two hops cover 4 PB.
FAN_OUT = Limit("spark.landfall.llm.fanOut", 32_768)

# Spark tracks every map/reduce task pair, so cap the task count. At the cap, each task processes more buckets.
MAX_TASKS = Limit("spark.landfall.llm.maxTasks", 65_536)

_SERIALIZED_BLOCK_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("settled", pa.bool_()),
        ("height", pa.int64()),
        ("width", pa.int64()),
        ("fields", pa.binary()),
        ("length", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_BUCKETS_PER_TASK = 4
_BATCH_BYTES = 4 << 20

# Once deserialized, a typical bucket takes up to five times the size of its source text.
_COMBINE_FROM_BUCKETS = 8
_BLOCK_OVERHEAD_BYTES = 400


class Block(NamedTuple):
    """An integer matrix with one row per record, plus the associated binary payload."""

    fields: np.ndarray
    payload: bytes = b""


# Pairs of (target bucket range index, block). An index of None marks a block of final results.
RoutedBlocks = Iterable[tuple[int | None, Block]]


class ExchangeJob(Protocol):
    """Defines how records are partitioned into buckets and reduced. Results are rows of integers."""

    @property
    def buckets(self) -> int: ...

    def scatter(self, batch: pa.RecordBatch, range_size: int) -> RoutedBlocks:
        """Map a batch of documents to blocks, each targeting a range of ``range_size`` buckets."""

    def split(self, block: Block, range_size: int) -> RoutedBlocks:
        """Repartition a block's records into ranges of ``range_size`` buckets."""

    def combine(self, blocks: list[Block]) -> tuple[np.ndarray, Block]:
        """Partially reduce blocks, returning any final results and one merged block that replaces the inputs."""

    def gather(self, blocks: list[Block]) -> np.ndarray:
        """Reduce a bucket's blocks to its final results."""


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def bucket_slices(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct bucket id in a sorted array with the slice it occupies."""
    starts = np.flatnonzero(run_start_mask(buckets)).tolist()
    for start, end in zip(starts, [*starts[1:], len(buckets)], strict=False):
        yield int(buckets[start]), slice(start, end)


def plan_buckets_per_hop(buckets: int, fan_out: int) -> list[int]:
    """Return the bucket range size for each hop, using the fewest hops possible with roughly equal fan-out."""
    if fan_out < 2:
        raise ValueError(f"{FAN_OUT.key} must be at least 2, not {fan_out}")
    n_hops = next(n for n in count(1) if fan_out**n >= buckets)
    hop_fan_out = next(n for n in count(1) if n**n_hops >= buckets)
    return [hop_fan_out**hop for hop in reversed(range(n_hops))]


def run_exchange(
    docs: DataFrame, job: ExchangeJob, columns: Sequence[str]
) -> DataFrame:
    """Run an exchange job over keyed documents and return its results.

    The job receives batches that are sorted and deduplicated by key. Every task that emits blocks reads its input
    in a deterministic order, so a retried task emits identical blocks.
    """
    spark = docs.sparkSession
    names = list(columns)
    buckets = job.buckets
    max_bytes = _COMBINE_FROM_BUCKETS * BUCKET_BYTES.of(spark)
    n_tasks = max(
        buckets // _BUCKETS_PER_TASK,
        min(buckets, 2 * spark.sparkContext.defaultParallelism),
    )
    n_tasks = min(n_tasks, MAX_TASKS.of(spark))
    first_range_size, *later_range_sizes = plan_buckets_per_hop(
        buckets, FAN_OUT.of(spark)
    )

    def map_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_first = run_start_mask(
                np.column_stack([batch[name] for name in DOC_KEY])
            )
            blocks = job.scatter(
                batch if is_first.all() else batch.filter(is_first), first_range_size
            )
            yield from _assign_buckets(blocks, first_range_size, buckets)

    def reroute_blocks(
        range_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _assign_buckets(
            _process_buckets(
                job, batches, max_bytes, partial(_repartition_blocks, job, range_size)
            ),
            range_size,
            buckets,
        )

    def reduce_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, results in _process_buckets(
            job, batches, max_bytes, lambda blocks: [(None, Block(job.gather(blocks)))]
        ):
            yield pa.record_batch(list(np.ascontiguousarray(results.fields.T)), names)

    def shuffle_blocks(blocks: DataFrame, *tiebreakers: str) -> DataFrame:
        partitioned = blocks.repartitionById(
            n_tasks, (col("bucket") % n_tasks).cast("int")
        )
        return partitioned.sortWithinPartitions("bucket", "settled", *tiebreakers)

    packed = (
        docs.select(*DOC_KEY, "text")
        .sortWithinPartitions(*DOC_KEY)
        .mapInArrow(map_documents, from_arrow_schema(_SERIALIZED_BLOCK_SCHEMA))
    )
    for range_size in later_range_sizes:
        packed = shuffle_blocks(packed, "fields", "payload").mapInArrow(
            partial(reroute_blocks, range_size), packed.schema
        )
    return shuffle_blocks(packed).mapInArrow(
        reduce_buckets, ", ".join(f"{name} long" for name in names)
    )


def _process_buckets(
    job: ExchangeJob,
    batches: Iterator[pa.RecordBatch],
    max_bytes: int,
    finalize: Callable[[list[Block]], RoutedBlocks],
) -> RoutedBlocks:
    """Pass final results through and call ``finalize`` on each bucket's remaining blocks."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, is_final), group in groupby(
        rows, lambda row: (row["bucket"], row["settled"])
    ):
        if is_final:
            yield from ((None, _deserialize_block(row)) for row in group)
            continue
        buffer, buffer_bytes, limit = [], 0, max_bytes
        for block in map(_deserialize_block, group):
            if buffer_bytes > limit:
                final_results, combined = job.combine(buffer)
                yield None, Block(final_results)
                buffer = [combined]
                buffer_bytes = _estimate_block_bytes(combined)
                limit = max(limit, 2 * buffer_bytes)
            buffer.append(block)
            buffer_bytes += _estimate_block_bytes(block)
        yield from finalize(buffer)


def _repartition_blocks(
    job: ExchangeJob, range_size: int, blocks: list[Block]
) -> RoutedBlocks:
    final_results, combined = job.combine(blocks)
    yield None, Block(final_results)
    yield from job.split(combined, range_size)


def _assign_buckets(
    blocks: RoutedBlocks, range_size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Assign each block to a bucket in its range by content hash. Final results can go to any bucket."""

    def build_row(range_id: int | None, block: Block) -> dict:
        choices = (
            range(buckets)
            if range_id is None
            else range(range_id * range_size, min((range_id + 1) * range_size, buckets))
        )
        row = _serialize_block(block)
        return {
            "bucket": choices[zlib.crc32(row["fields"]) % len(choices)],
            "settled": range_id is None,
            **row,
        }

    return _to_record_batches(
        build_row(range_id, block) for range_id, block in blocks if len(block.fields)
    )


def _estimate_block_bytes(block: Block) -> int:
    return block.fields.nbytes + len(block.payload) + _BLOCK_OVERHEAD_BYTES


def _serialize_block(block: Block) -> dict:
    codec = pa.Codec("zstd", compression_level=1)
    # Transpose into byte planes so that the high bytes of small or sorted integers compress to almost nothing.
    planes = np.ascontiguousarray(block.fields, "<i8").view(np.uint8).T
    return {
        "height": block.fields.shape[0],
        "width": block.fields.shape[1],
        "fields": codec.compress(planes.tobytes(), asbytes=True),
        "length": len(block.payload),
        "payload": codec.compress(block.payload, asbytes=True),
    }


def _deserialize_block(row: dict) -> Block:
    codec = pa.Codec("zstd")
    planes = np.frombuffer(
        codec.decompress(row["fields"], 8 * row["width"] * row["height"]), np.uint8
    )
    fields = planes.reshape(-1, row["height"]).T.copy().view("<i8")
    return Block(fields, codec.decompress(row["payload"], row["length"], asbytes=True))


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row["fields"]) + len(row["payload"])
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _SERIALIZED_BLOCK_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _SERIALIZED_BLOCK_SCHEMA)
