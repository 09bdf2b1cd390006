"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words selected by the ones in a mask (Ma, Tromp and Li, 2002). Benchmark items and documents
are joined on their seeds. Each hit aligns an item with a document, and the surrounding words are then compared.
A size-limited Bloom filter drops seeds absent from the benchmark before the join, so clean text is not shuffled.

Many items and documents may share a common phrase, such as "which of the following is the". Each seed therefore has a
sketch with a few bits of every nearby word, and the join condition drops hits where too few of those words match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from landfall.llm.arrays import to_list_array, find_segment_indices
from landfall.llm.documents import (
    DOC_KEY,
    select_keyed_docs,
    map_texts,
    stage,
    exclude_docs,
)
from landfall.llm.words import Words, hash_ngrams
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_ITEM_KEY = ["item", "item_hash"]
_SEED_TYPE = "struct<seed: long, place: int, sketch: array<long>>"
_SEEDED_DOCS_SCHEMA = f"id long, text_hash long, doc_id long, words array<long>, seeds array<{_SEED_TYPE}>"

# Hash bits stored for each word around a seed. A sketch has one integer per hash bit, with one bit position per word.
_SKETCH_BITS = 4
_MAX_WINDOW = 32

# Each Bloom filter probe reads the seed starting at one of these bit offsets.
_BLOOM_PROBE_SHIFTS = (0, 12, 24, 36)
_BLOOM_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. An overlap is a ``window`` of aligned words with at least ``min_matches`` matches.

    The default masks are lossless: for any 4 mismatches in 17 words, at least one mask still produces a hit.
    Items with fewer than ``min_matches`` words must match in full. Items with fewer than ``min_item_words`` never
    match, because they cannot be distinguished from chance matches.
    """

    masks: tuple[str, ...] = ("1111011", "110010111", "11010001101", "11010000010011")
    window: int = 17
    min_matches: int = 13
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("Masks consist of 0 and 1, and begin and end with 1")
        if not max(map(len, self.masks)) <= self.window <= _MAX_WINDOW:
            raise ValueError(
                f"The window must hold every mask, and has at most {_MAX_WINDOW} words"
            )

    @property
    def reach(self) -> range:
        """The offsets, relative to a seed's first word, that a window containing the seed can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)

    def matched(self, is_match: np.ndarray, n_item_words: int) -> np.ndarray:
        """Return the positions of matching words within an overlap. Windows may extend past either end."""
        ones = np.ones(self.window, np.int64)
        is_overlap = np.convolve(is_match, ones) >= max(
            min(self.min_matches, n_item_words), self.min_item_words
        )
        return np.flatnonzero(is_match & (np.convolve(is_overlap, ones, "valid") > 0))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Report which ``benchmark`` items (``item_id``, ``text``) each document overlaps, and where.

    Words are lowercased, stripped of punctuation and compared by 64-bit hash. Returns one row per input row, including
    duplicates: ``doc_id``, ``contaminated``, ``n_items``, ``n_matched`` (matching words in the longest overlap) and
    ``overlaps``. Each overlap has an ``item_id``, the document's word range ``start`` to ``end`` (exclusive), and the
    ``matched`` word count. Null and empty texts on either side never match. Null IDs are preserved, and duplicate
    items count once. Other columns are ignored. If the benchmark is empty, every document is clean.
    """
    seeded_docs, overlaps = _find_overlaps(docs, benchmark, scheme)
    overlaps_by_doc = overlaps.groupBy(*DOC_KEY).agg(
        size(collect_set(struct(*_ITEM_KEY))).cast("long").alias("n_items"),
        F.max("matched").alias("n_matched"),
        sort_array(collect_list(struct("item_id", "start", "end", "matched"))).alias(
            "overlaps"
        ),
    )
    return (
        seeded_docs.select(*DOC_KEY, "doc_id")
        .join(overlaps_by_doc, DOC_KEY, "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            zeroifnull("n_matched").alias("n_matched"),
            coalesce("overlaps", array()).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving all columns."""
    return exclude_docs(docs, _find_overlaps(docs, benchmark, scheme)[1])


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the seeded documents (one narrow row per input row) and the overlapping document-item alignments."""
    items = _with_seeds(
        benchmark.select(col("item_id").alias("doc_id"), "text"), scheme, None
    )
    items = items.toDF(*_ITEM_KEY, "item_id", "item_words", "seeds").dropDuplicates(
        _ITEM_KEY
    )
    items = stage(items, "items")
    item_seeds = items.select(
        *_ITEM_KEY, size("item_words").alias("item_size"), inline("seeds")
    )
    item_seeds = item_seeds.withColumnsRenamed(
        {"place": "item_place", "sketch": "item_sketch"}
    )
    seeded_docs = stage(
        _with_seeds(docs, scheme, _build_bloom_filter(item_seeds)), "seeded"
    )
    candidates = seeded_docs.filter(size("seeds") > 0).dropDuplicates(DOC_KEY)

    hits = (
        candidates.select(*DOC_KEY, inline("seeds"))
        .join(item_seeds, "seed")
        .filter(_may_overlap(scheme))
    )
    alignments = hits.groupBy(
        *DOC_KEY, *_ITEM_KEY, (col("place") - col("item_place")).alias("shift")
    ).agg(
        (F.min("place") - scheme.window).alias("from"),
        (F.max("place") + scheme.window).alias("to"),
    )
    alignments = alignments.withColumn("from", greatest("from", "shift", lit(0)))

    def slice_around_hits(words_col: str, start: Column) -> Column:
        return F.slice(words_col, start + 1, col("to") - col("from")).alias(words_col)

    aligned = alignments.join(candidates.select(*DOC_KEY, "words"), DOC_KEY)
    aligned = aligned.withColumn("words", slice_around_hits("words", col("from"))).join(
        items.drop("seeds"), _ITEM_KEY
    )
    word_matches = zip_with(
        "words",
        slice_around_hits("item_words", col("from") - col("shift")),
        lambda a, b: a.eqNullSafe(b),
    )
    comparisons = aligned.select(
        *DOC_KEY,
        *_ITEM_KEY,
        "item_id",
        "from",
        word_matches.alias("equal"),
        size("item_words").alias("item_size"),
    )
    columns = [*DOC_KEY, *_ITEM_KEY, "item_id", "start", "end", "matched"]
    verified = comparisons.mapInArrow(
        partial(_verify, scheme), ", ".join(f"{name} long" for name in columns)
    )
    return seeded_docs, verified.filter(col("matched") > 0)


def _may_overlap(scheme: SpacedSeeds) -> Column:
    """Prefilter hits by sketch similarity. Equal words have equal sketch bits, so there are no false negatives."""
    mismatch_masks = (
        col("sketch")[bit].bitwiseXOR(col("item_sketch")[bit])
        for bit in range(_SKETCH_BITS)
    )
    max_matches = len(scheme.reach) - bit_count(
        reduce(lambda acc, mask: acc.bitwiseOR(mask), mismatch_masks)
    )
    return max_matches >= least(lit(scheme.min_matches), "item_size")


def _with_seeds(
    docs: DataFrame, scheme: SpacedSeeds, bloom: Broadcast | None
) -> DataFrame:
    """Compute each text's seeds that pass the optional Bloom filter, keeping its word hashes only if any do."""
    mask_offsets = [
        [offset for offset, bit in enumerate(mask) if bit == "1"]
        for mask in scheme.masks
    ]

    def compute_seeds(batch: pa.RecordBatch) -> dict:
        words = Words.folded(batch["text"])
        hashes, seeds_by_mask = words.hashes(), []
        for offsets in mask_offsets:
            seeds = hash_ngrams(hashes, offsets).view(np.int64)
            start = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(seeds, bloom.value)
            )
            row = find_segment_indices(words.borders, start)
            in_bounds = start + offsets[-1] < words.borders[row + 1]
            seeds_by_mask.append(
                np.column_stack([row, seeds[start], start - words.borders[row]])[
                    in_bounds
                ]
            )
        row, seed, position = np.concatenate(seeds_by_mask).T
        order = np.argsort(row, kind="stable")
        counts = np.bincount(row, minlength=len(batch))
        row = row[order]
        seed = seed[order]
        position = position[order]
        sketches = _compute_sketches(
            hashes,
            words.borders,
            row,
            position,
            scheme.reach,
            padding=-1 if bloom is None else 0,
        )
        seeds = pa.StructArray.from_arrays(
            [seed, position.astype(np.int32), sketches], ["seed", "place", "sketch"]
        )
        candidate_hashes = hashes.view(np.int64)[np.repeat(counts > 0, words.counts)]
        return {
            "words": to_list_array(candidate_hashes, words.counts * (counts > 0)),
            "seeds": to_list_array(seeds, counts),
        }

    return map_texts(
        select_keyed_docs(docs).withColumn("text", make_valid_utf8("text")),
        compute_seeds,
        _SEEDED_DOCS_SCHEMA,
    )


def _compute_sketches(
    hashes: np.ndarray,
    doc_offsets: np.ndarray,
    row: np.ndarray,
    place: np.ndarray,
    context_offsets: range,
    padding: int,
) -> pa.Array:
    """Compute the sketch around each seed position. Items and documents use different out-of-bounds ``padding``."""
    start = doc_offsets[row]
    end = doc_offsets[row + 1]
    sketches = np.zeros((len(row), _SKETCH_BITS), np.int64)
    bits = np.arange(_SKETCH_BITS)
    for offset in context_offsets:
        word_idx = start + place + offset
        word_hash = np.where(
            (start <= word_idx) & (word_idx < end),
            hashes.view(np.int64).take(word_idx, mode="clip"),
            padding,
        )
        sketches = sketches << 1 | word_hash[:, None] >> bits & 1
    return to_list_array(sketches.ravel(), np.full(len(row), _SKETCH_BITS))


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MB. Excess seeds add false positives, never false negatives."""
    n_bits = min(
        1 << (max(seeds.count(), 1) * _BLOOM_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = array(
        *(
            shiftright("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _BLOOM_PROBE_SHIFTS
        )
    )
    bits = seeds.select(explode(probes).alias("bit"))
    cells = bits.groupBy(shiftright("bit", 6).alias("cell")).agg(
        bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    )
    nonzero_cells = cells.toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(seeds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""

    def is_set(values: np.ndarray, shift: int) -> np.ndarray:
        bit = values >> shift & 64 * len(table) - 1
        return table[bit >> 6] >> (bit & 63) & 1 == 1

    candidates = np.flatnonzero(is_set(seeds, _BLOOM_PROBE_SHIFTS[0]))
    return reduce(
        lambda indices, shift: indices[is_set(seeds[indices], shift)],
        _BLOOM_PROBE_SHIFTS[1:],
        candidates,
    )


def _verify(
    scheme: SpacedSeeds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overlaps = np.zeros((3, len(batch)), np.int64)
        for row, (start, item_size) in enumerate(
            zip(batch["from"].to_numpy(), batch["item_size"].to_numpy(), strict=True)
        ):
            positions = start + scheme.matched(
                batch["equal"][row].values.to_numpy(zero_copy_only=False), item_size
            )
            if len(positions):
                overlaps[:, row] = positions[0], positions[-1] + 1, len(positions)
        passthrough = batch.drop_columns(["from", "equal", "item_size"])
        yield pa.record_batch(
            [*passthrough.columns, *overlaps],
            [*passthrough.column_names, "start", "end", "matched"],
        )
