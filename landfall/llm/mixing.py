"""Mix data sources by target weight into shards of fixed-length blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each shard samples its slot count
per source, maps those slots to block indices through the source's permutation, and joins to the blocks on that index.
Tokens are words. Planning uses only word counts; text is not shuffled until the blocks are materialised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from landfall.llm.arrays import to_byte_buffer
from landfall.llm.documents import DOC_KEY, select_keyed_docs, map_texts, stage
from landfall.llm.mixing_schedule import Schedule, allocate_capped_budget
from landfall.llm.words import Words
from landfall.operators.joins import broadcast_if_few
from landfall.operators.ordering import Ordering, with_preceding_aggregates
from landfall.shipping import register_pickle_by_value
from landfall.sources.tables import local_table
from landfall.tuning import ROWS_PER_BLOCK

register_pickle_by_value(__name__)

# Every shard samples a count per source, so the source list must fit in memory. Exceeding this limit raises an error
# instead of truncating the list.
MAX_SOURCES = 1_000_000

_SLOTS_PER_TASK = 1_000_000
_MIN_RANGE_BITS = 8

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mixture:
    """The plan for a data mixture.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target`` in words. ``spans`` has one row per
    document span in the mixture: its destination (``shard``, ``slot``), the block assigned to that slot (``source``,
    ``block``, ``epoch``), its word range (``doc_id``, ``first_word``, ``n_words``) and its ``offset`` in the block.
    """

    sources: DataFrame
    spans: DataFrame
    _placed: DataFrame
    _docs: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words used (``taken``) for each input row."""
        usage_df = self.spans.groupBy("source_no", "start").agg(
            F.sum("n_words").alias("taken")
        )
        has_words = col("size") > 0
        non_empty_df = self._placed.filter(has_words).join(
            usage_df, ["source_no", "start"], "left"
        )
        all_docs_df = non_empty_df.unionByName(
            self._placed.filter(~has_words), allowMissingColumns=True
        )
        return all_docs_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Build one block per ``shard`` and ``slot``, with its ``source``, ``n_words``, ``doc_ids`` and ``texts``."""
        span = struct(
            "shard", "slot", "source", "offset", "doc_id", "first_word", "n_words"
        )
        doc_spans_df = self.spans.groupBy(*DOC_KEY, "source_no", "start").agg(
            collect_list(span).alias("spans")
        )
        texts_df = self._docs.select(*DOC_KEY, "text").dropDuplicates(DOC_KEY)
        schema = f"spans {doc_spans_df.schema['spans'].dataType.simpleString()}, pieces array<string>"
        extracted_df = map_texts(
            doc_spans_df.join(texts_df, DOC_KEY).select("spans", "text"),
            _pieces,
            schema,
        )
        span_texts_df = extracted_df.select(
            inline(arrays_zip("spans", "pieces"))
        ).select("spans.*", col("pieces").alias("text"))
        blocks_df = span_texts_df.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            sort_array(collect_list(struct("offset", "doc_id", "text"))).alias(
                "pieces"
            ),
        )
        return blocks_df.withColumns(
            {"doc_ids": col("pieces.doc_id"), "texts": col("pieces.text")}
        ).drop("pieces")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture weighted by ``source``, with a budget of ``share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that computes weights
    from the list of all sources, sorted by code point with null last. No source or document is used more than
    ``max_repeats`` times; any shortfall is redistributed to the other sources by weight. Each source contributes its
    target rounded to a whole word, so its last block and last slot may be partial. The result is deterministic for the
    same rows and seed, regardless of partitioning.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never sampled. Every row
    counts as a document, including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces an empty mixture.
    """
    spark = docs.sparkSession
    docs = select_keyed_docs(docs, col("source").cast("string"))
    schema = "id long, text_hash long, doc_id long, source string, size long"
    doc_sizes_df = stage(
        map_texts(docs, lambda batch: {"size": Words.of(batch["text"]).counts}, schema),
        "sizes",
    )
    totals = (
        doc_sizes_df.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"Cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    names = [name for name, _ in totals]
    sizes = np.array([size for _, size in totals], np.int64)
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    targets = allocate_capped_budget(
        sizes, source_weights, share * sizes.sum(), max_repeats
    )
    rows = zip(range(len(names)), names, sizes.tolist(), targets.tolist(), strict=True)
    sources_df = local_table(
        spark, rows, "source_no long, name string, source_size long, target double"
    )

    enriched_df = doc_sizes_df.join(
        broadcast_if_few(sources_df, len(names)), col("source").eqNullSafe(col("name"))
    ).drop("name")
    doc_offsets_df = stage(_with_word_offsets(enriched_df, seed), "placed")
    slots_df = _build_schedule_slots(
        spark,
        Schedule(
            sizes, targets.round().astype(np.int64), block_words, shard_blocks, seed
        ),
    )
    spans_df = slots_df.join(
        _split_into_blocks(doc_offsets_df, block_words), ["source_no", "block"]
    ).filter("offset < n_words")
    spans_df = spans_df.withColumn(
        "n_words", least("length", col("n_words") - col("offset"))
    ).drop("length")
    return Mixture(
        sources_df.select(col("name").alias("source"), "source_size", "target"),
        spans_df,
        doc_offsets_df,
        docs,
    )


def _with_word_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset within its source.

    The cumulative sum is computed by hash range, so every source is split across partitions.
    """
    df = doc_sizes_df.withColumn("turn", xxhash64(lit(seed), *DOC_KEY))
    n_rows = df.count()
    range_bits = max(
        (n_rows // ROWS_PER_BLOCK.of(df.sparkSession)).bit_length(), _MIN_RANGE_BITS
    )
    ordering = Ordering(
        ("turn", *DOC_KEY), n_rows, block=shiftright("turn", 64 - range_bits)
    )
    df = with_preceding_aggregates(
        df, ["source_no"], ordering, start=(F.sum, col("size"))
    )
    return df.withColumn("start", zeroifnull("start")).drop("turn")


def _split_into_blocks(doc_offsets_df: DataFrame, block_words: int) -> DataFrame:
    start = col("start")
    end = col("start") + col("size")
    block_indices = sequence(floor(start / block_words), floor((end - 1) / block_words))
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        doc_offsets_df.filter(col("size") > 0)
        .withColumn("block", explode(block_indices))
        .select(
            *DOC_KEY,
            "doc_id",
            "source",
            "source_no",
            "start",
            "block",
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (least(end, block_start + block_words) - span_start).alias("length"),
        )
    )


def _build_schedule_slots(spark: SparkSession, schedule: Schedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(schedule.slots(shard))
                for shard in batch["id"].to_pylist()
            )

    shards_df = spark.range(
        0,
        schedule.shards,
        numPartitions=int(schedule.quotas.sum()) // _SLOTS_PER_TASK + 1,
    )
    slots_df = shards_df.mapInArrow(
        generate_slots,
        "shard long, slot long, source_no long, block long, epoch long, n_words long",
    )
    # Materialise the slots; otherwise Spark would estimate their size from the small shard range and broadcast them.
    return stage(slots_df, "slots")


def _pieces(batch: pa.RecordBatch) -> dict:
    """Extract each span's text from its first word to its last, preserving the original whitespace."""
    words, (data, _), span_texts = (
        Words.of(batch["text"]),
        to_byte_buffer(batch["text"]),
        [],
    )
    for offset, spans in zip(words.borders, batch["spans"].to_pylist(), strict=False):
        bounds = (
            (
                offset + span["first_word"],
                offset + span["first_word"] + span["n_words"] - 1,
            )
            for span in spans
        )
        span_texts.append(
            [
                data[words.starts[first] : words.ends[last]].tobytes()
                for first, last in bounds
            ]
        )
    return {
        "pieces": pa.array(span_texts, pa.list_(pa.binary())).view(
            pa.list_(pa.string())
        )
    }
