"""Removes all but the first occurrence of long byte strings using a distributed merge sort of suffixes.

The suffix array is sparse and depth-limited. Each window of ``min_length`` bytes selects the suffix starting at its
minimizer, and identical windows select suffixes at the same relative offset. Sorting only those suffixes, each with its
left context (the preceding bytes covered by its windows), is therefore enough to find every repeat.

1. Each task sorts its suffixes in runs of bounded size. Duplicates within a run are resolved locally, so heavily
   duplicated text is shuffled only once per run.
2. Runs are range-partitioned on shared splitters and exchanged front-coded, with their LCP arrays (Bingmann, Sanders
   and Schimek, 2020). With very many ranges, runs are partitioned coarsely first, then merged and partitioned again.
3. A loser tree merges the runs of each range, producing that range of the suffix array and its LCP array.
4. Two windows are equal if both their suffixes and their left contexts match for enough bytes. Hashes select the
   suffixes, but equality is checked on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from landfall.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    dense_ranks,
    to_byte_buffer,
    splitmix64,
    ragged_indices,
    run_start_mask,
)
from landfall.llm.documents import (
    DOC_KEY,
    sample_distinct_rows,
    select_keyed_docs,
    map_texts,
    stage,
)
from landfall.llm.exchange import (
    BUCKET_BYTES,
    Block,
    RoutedBlocks,
    bucket_slices,
    run_exchange,
    count_text_bytes,
)
from landfall.llm.loser_tree import front_decode, merge_runs
from landfall.llm.minimizers import (
    Minimizers,
    MinimizerRuns,
    find_common_seeds,
    sample_for_planning,
)
from landfall.llm.spans import SPAN_COLUMNS, SPANS_TYPE, Spans, with_spans
from landfall.shipping import register_pickle_by_value
from landfall.tuning import Limit

register_pickle_by_value(__name__)

# Maximum number of range partitions. Beyond this, each range is sub-partitioned into ``lanes`` by seed hash.
MAX_RANGES = Limit("spark.landfall.llm.maxSuffixRanges", 32_768)

_SEED_BYTES = 24
_SAMPLES_PER_RANGE = 32
_STEP_BYTES = 1 << 16
_SEED_HASH_BASE = 0x9E3779B1

# Suffix record layout: document key, byte offset within the document, LCP, suffix length, left context length.
_POSITION = slice(0, 3)
_PLACE = 2
_LCP = 3
_LENGTH = 4
_BEFORE = 5


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the same document.
    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, may overlap, and are found against the
    original input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans and the
    ``kept`` bytes, which are binary because a span can split a multi-byte character. Nothing is removed from null or
    short texts. Duplicate rows are treated as one document and do not match each other. Null ids sort last, and ties
    on id are broken by a hash of the text. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_length < 1 << 16:
        raise ValueError(f"min_length must be between 1 and 65535, not {min_length}")
    docs = select_keyed_docs(docs)
    spans_df = run_exchange(docs, _plan_suffix_sorter(docs, min_length), SPAN_COLUMNS)
    schema = (
        f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    return map_texts(with_spans(docs, spans_df), _remove_byte_spans, schema)


def _plan_suffix_sorter(docs: DataFrame, window: int) -> _SuffixSorter:
    """Build a sorter sized for the corpus, sampling range splitters if needed.

    Splitters have the same length as a seed, so suffixes that could have identical windows land in the same range.
    """
    seed_length = min(_SEED_BYTES, (window + 1) // 2)
    bucket_bytes = BUCKET_BYTES.of(docs.sparkSession)
    run_size = 3 * bucket_bytes // max(window, 100) + 1
    anchor_spacing = (window - seed_length + 2) // 2
    num_buckets = count_text_bytes(docs) // (run_size * anchor_spacing) + 1
    if num_buckets == 1:
        return _SuffixSorter(
            Minimizers(window, seed_length, np.empty(0, np.int64)),
            np.empty(0, f"S{seed_length}"),
            1,
            run_size,
        )
    sample_df = sample_for_planning(docs, num_buckets)
    minimizers = Minimizers(
        window,
        seed_length,
        find_common_seeds(sample_df, partial(_hash_text_seeds, length=seed_length)),
    )
    num_ranges = min(num_buckets, MAX_RANGES.of(docs.sparkSession))
    seeds_df = map_texts(
        sample_df, partial(_extract_anchor_seeds, minimizers), "seed binary"
    )
    sampled_seeds = sample_distinct_rows(
        stage(seeds_df.distinct(), "seeds"), num_ranges * _SAMPLES_PER_RANGE
    ).toArrow()["seed"]
    splitters = np.sort(np.array(sampled_seeds.to_pylist(), f"S{seed_length}"))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]
    return _SuffixSorter(
        minimizers, splitters, -(-num_buckets // (len(splitters) + 1)), run_size
    )


@dataclass(frozen=True)
class _SuffixSorter:
    minimizers: Minimizers
    splitters: np.ndarray
    lanes: int
    run_size: int

    @property
    def buckets(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def scatter(self, batch: pa.RecordBatch, buckets_per_group: int) -> RoutedBlocks:
        """Yield sorted, front-coded runs. Each payload holds the suffixes followed by their reversed left contexts."""
        window = self.minimizers.window
        seed_length = self.minimizers.seed
        doc_keys = np.column_stack([batch[name] for name in DOC_KEY])
        data, text_offsets = to_byte_buffer(batch["text"])
        for super_kmers in _iter_suffix_runs(
            self.minimizers, data, text_offsets, self.run_size
        ):
            suffix_lengths = super_kmers.last + window - super_kmers.anchor
            context_lengths = super_kmers.anchor - super_kmers.first
            text = np.pad(
                data[super_kmers.first[0] : super_kmers.last[-1] + window], window
            )
            anchor_offsets = super_kmers.anchor - super_kmers.first[0] + window
            suffixes = _to_padded_matrix(text, anchor_offsets, suffix_lengths, window)
            contexts = _to_padded_matrix(
                text[::-1],
                len(text) - anchor_offsets,
                context_lengths,
                window - seed_length + 1,
            )
            sort_keys = _as_strings(
                np.hstack(
                    [
                        suffixes,
                        _to_big_endian(suffix_lengths),
                        contexts,
                        _to_big_endian(context_lengths),
                    ]
                )
            )
            order = np.argsort(sort_keys, kind="stable")
            is_first = run_start_mask(sort_keys[order])
            duplicates = super_kmers.take(order[~is_first])
            yield None, Block(
                Spans.merging(
                    text_offsets,
                    duplicates.row,
                    duplicates.first,
                    duplicates.last + window,
                ).to_rows(doc_keys)
            )

            order = order[is_first]
            bucket_ids = (
                self._buckets_of(suffixes[order, :seed_length]) // buckets_per_group
            )
            order = order[np.argsort(bucket_ids, kind="stable")]
            bucket_ids = np.sort(bucket_ids)
            super_kmers = super_kmers.take(order)
            suffixes = suffixes[order]
            suffix_lengths = suffix_lengths[order]
            context_lengths = context_lengths[order]
            lcp = np.where(
                run_start_mask(bucket_ids), 0, _adjacent_lcps(suffixes, suffix_lengths)
            )
            fields = np.column_stack(
                [
                    doc_keys[super_kmers.row],
                    super_kmers.anchor - text_offsets[super_kmers.row],
                    lcp,
                    suffix_lengths,
                    context_lengths,
                ]
            )
            tail_mask = _length_mask(suffix_lengths, window) & ~_length_mask(
                lcp, window
            )
            contexts, context_mask = contexts[order], _length_mask(
                context_lengths, contexts.shape[1]
            )
            for bucket, bucket_slice in bucket_slices(bucket_ids):
                payload = (
                    suffixes[bucket_slice][tail_mask[bucket_slice]].tobytes()
                    + contexts[bucket_slice][context_mask[bucket_slice]].tobytes()
                )
                yield bucket, Block(fields[bucket_slice], payload)

    def split(self, block: Block, buckets_per_group: int) -> RoutedBlocks:
        suffix_array = _SuffixArray.merging([block])
        seed_length = self.minimizers.seed
        seeds = (
            np.array(suffix_array.suffixes, f"S{seed_length}")
            .view(np.uint8)
            .reshape(-1, seed_length)
        )
        bucket_ids = self._buckets_of(seeds) // buckets_per_group
        order = np.argsort(bucket_ids, kind="stable")
        for bucket, bucket_slice in bucket_slices(bucket_ids[order]):
            yield bucket, suffix_array.as_run(order[bucket_slice])

    def gather(self, blocks: list[Block]) -> np.ndarray:
        return self._repeats(_SuffixArray.merging(blocks))[0]

    def combine(self, blocks: list[Block]) -> tuple[np.ndarray, Block]:
        suffix_array = _SuffixArray.merging(blocks)
        spans, keep_mask = self._repeats(suffix_array)
        return spans, suffix_array.as_run(np.flatnonzero(keep_mask))

    def _repeats(self, suffix_array: _SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of windows that also occur earlier, and a mask of suffixes with a first occurrence."""
        window = self.minimizers.window
        seed_length = self.minimizers.seed
        matches_previous_seed = suffix_array.fields[:, _LCP] >= seed_length
        keep_mask = ~(matches_previous_seed | np.roll(matches_previous_seed, -1))
        candidates = np.flatnonzero(~keep_mask)
        fields = suffix_array.fields[candidates]
        context_data = np.pad(suffix_array.contexts, (0, window))
        contexts = _to_padded_matrix(
            context_data,
            suffix_array.context_starts[candidates],
            fields[:, _BEFORE],
            window - seed_length + 1,
        )
        spans, keep_mask[candidates] = _find_repeated_spans(fields, contexts, window)
        return spans, keep_mask

    def _buckets_of(self, seeds: np.ndarray) -> np.ndarray:
        subpartition = (
            splitmix64(seeds @ splitmix64(np.arange(seeds.shape[1]))) % self.lanes
        )
        return np.searchsorted(
            self.splitters, _as_strings(seeds)
        ) * self.lanes + subpartition.astype(np.int64)


@dataclass(frozen=True)
class _SuffixArray:
    """One range of the suffix array, with its LCP array and the offset of each suffix's reversed left context."""

    suffixes: list[bytes]
    fields: np.ndarray
    contexts: np.ndarray
    context_starts: np.ndarray

    @classmethod
    def merging(cls, runs: list[Block]) -> _SuffixArray:
        fields, suffixes, contexts = (
            np.concatenate([run.fields for run in runs]),
            [],
            bytearray(),
        )
        for run in runs:
            lcp = run.fields[:, _LCP]
            suffix_lengths = run.fields[:, _LENGTH]
            suffixes += front_decode(run.payload, lcp.tolist(), suffix_lengths.tolist())
            contexts += run.payload[(suffix_lengths - lcp).sum() :]
        run_offsets = sizes_to_offsets([len(run.fields) for run in runs]).tolist()
        order, lcp = merge_runs(suffixes, fields[:, _LCP].tolist(), run_offsets)
        fields, context_starts = (
            fields[order],
            sizes_to_offsets(fields[:, _BEFORE])[order],
        )
        fields[:, _LCP] = lcp
        return cls(
            [suffixes[index] for index in order],
            fields,
            np.frombuffer(contexts, np.uint8),
            context_starts,
        )

    def as_run(self, indices: np.ndarray) -> Block:
        """Encode the suffixes at ``indices`` as a front-coded run.

        The LCP of two selected suffixes is the minimum of the adjacent LCPs between them.
        """
        fields = self.fields[indices]
        range_lcps = self.fields[indices[0] + 1 : indices[-1] + 1, _LCP]
        fields[:, _LCP] = np.append(
            0, np.minimum.reduceat(range_lcps, indices[:-1] - indices[0])
        )
        tails = b"".join(
            self.suffixes[index][lcp:]
            for index, lcp in zip(indices, fields[:, _LCP], strict=True)
        )
        row, offset = ragged_indices(fields[:, _BEFORE])
        return Block(
            fields,
            tails + self.contexts[self.context_starts[indices][row] + offset].tobytes(),
        )


def _find_repeated_spans(
    fields: np.ndarray, contexts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of windows that also occur earlier, and a mask of suffixes with a first occurrence.

    The suffixes must be sorted. Windows starting ``offset`` bytes before their suffixes are grouped into equivalence
    classes, each defined by one interval in suffix order and one in reversed-context order. All windows of a suffix
    overlap, so they form a single span.
    """
    count = len(fields)
    lcp = fields[:, _LCP]
    suffix_lengths = fields[:, _LENGTH]
    context_lengths = fields[:, _BEFORE]
    position_ranks = dense_ranks(fields[:, _POSITION])
    context_order = np.lexsort((context_lengths, _as_strings(contexts)))
    context_lcp = _adjacent_lcps(
        contexts[context_order], context_lengths[context_order]
    )
    context_class = np.empty(count, np.int64)
    has_first_occurrence = np.zeros(count, bool)
    min_offset = np.full(count, window)
    max_offset = np.full(count, -1)
    for offset in range(contexts.shape[1]):
        context_class[context_order] = np.cumsum(context_lcp < offset)
        candidates = np.flatnonzero(
            (context_lengths >= offset) & (suffix_lengths >= window - offset)
        )
        class_keys = (
            np.cumsum(lcp < window - offset)[candidates] * (count + 1)
            + context_class[candidates]
        )
        classes, class_ids = np.unique(class_keys, return_inverse=True)
        class_minima = np.full(len(classes), count * count)
        np.minimum.at(
            class_minima, class_ids, position_ranks[candidates] * count + candidates
        )
        first_ranks, first_indices = np.divmod(class_minima, count)
        has_first_occurrence[first_indices] = True
        duplicates = candidates[position_ranks[candidates] > first_ranks[class_ids]]
        min_offset[duplicates], max_offset[duplicates] = (
            np.minimum(min_offset[duplicates], offset),
            offset,
        )
    anchor_offsets = fields[:, _PLACE]
    return (
        np.column_stack(
            [
                fields[:, :_PLACE],
                anchor_offsets - max_offset,
                anchor_offsets - min_offset + window,
            ]
        )[max_offset >= 0],
        has_first_occurrence,
    )


def _iter_suffix_runs(
    minimizers: Minimizers, data: np.ndarray, text_offsets: np.ndarray, run_size: int
) -> Iterator[MinimizerRuns]:
    """Yield a batch's suffixes in text order, about ``run_size`` at a time regardless of text length."""
    pending, count = [], 0
    for start in range(0, len(data), _STEP_BYTES):
        seed_hashes = _hash_seeds(
            data[start : start + _STEP_BYTES + minimizers.window - 1], minimizers.seed
        )
        pending.append(minimizers.stretches(seed_hashes, text_offsets, start))
        count += len(pending[-1].row)
        if count >= run_size or (count and start + _STEP_BYTES >= len(data)):
            yield MinimizerRuns(*map(np.concatenate, zip(*pending, strict=True)))
            pending, count = [], 0


def _hash_seeds(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each offset by combining the hashes of two shorter substrings that cover them."""
    hashes, prefix_length = data.astype(np.uint32), 1
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        hashes = (
            hashes[:-step] * np.uint32(pow(_SEED_HASH_BASE, prefix_length, 1 << 32))
            + hashes[step:]
        )
        prefix_length = prefix_length + step
    hashes ^= hashes >> 15
    return hashes * np.uint32(_SEED_HASH_BASE)


def _hash_text_seeds(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = to_byte_buffer(texts)
    return _hash_seeds(data, length), text_offsets


def _extract_anchor_seeds(minimizers: Minimizers, batch: pa.RecordBatch) -> dict:
    data, text_offsets = to_byte_buffer(batch["text"])
    anchors = minimizers.stretches(
        _hash_seeds(data, minimizers.seed), text_offsets
    ).anchor
    seeds = data[anchors[:, None] + np.arange(minimizers.seed)]
    return {
        "seed": to_binary_array(
            seeds.ravel(), np.arange(len(anchors) + 1) * minimizers.seed
        ).unique()
    }


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]


def _to_padded_matrix(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return substrings of ``text`` as the rows of a zero-padded matrix."""
    return sliding_window_view(text, width)[starts] * _length_mask(lengths, width)


def _to_big_endian(lengths: np.ndarray) -> np.ndarray:
    """Encode each length as two big-endian bytes for use as a sort tie-breaker.

    With its length appended, a padded string sorts before longer strings that differ only by trailing zero bytes.
    """
    return lengths.astype(">u2")[:, None].view(np.uint8)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _adjacent_lcps(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the LCP array of sorted, padded strings."""
    mismatch_mask = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatch_mask[1:, :-1] = rows[1:] != rows[:-1]
    return np.minimum(
        mismatch_mask.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def _remove_byte_spans(batch: pa.RecordBatch) -> dict:
    data, text_offsets = to_byte_buffer(batch["text"])
    spans = Spans.from_lists(batch["spans"], text_offsets)
    return {
        "n_bytes": np.diff(text_offsets),
        "n_removed": spans.sizes(),
        "removed": spans.to_lists(),
        "kept": spans.cut_from(data),
    }
