"""Removes all occurrences of repeated word sequences using super-k-mer partitioning.

Consecutive windows that share a minimizer form a super-k-mer, which is shuffled to that minimizer's bucket as one
packed string. Each word is therefore sent about three times instead of once per window, and identical windows land in
the same bucket (Li et al., 2013). Within a bucket, windows are sorted by their words and counted. Hashes are used only
for partitioning; equality is checked on the words themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landfall.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    dense_ranks,
    to_byte_buffer,
    ragged_indices,
    run_start_mask,
    split_batch_by_bytes,
)
from landfall.llm.documents import DOC_KEY, select_keyed_docs, map_texts
from landfall.llm.exchange import (
    BUCKET_BYTES,
    Block,
    RoutedBlocks,
    bucket_slices,
    run_exchange,
    count_text_bytes,
)
from landfall.llm.minimizers import Minimizers, find_common_seeds, sample_for_planning
from landfall.llm.spans import SPAN_COLUMNS, SPANS_TYPE, Spans, with_spans
from landfall.llm.words import Words, hash_ngrams
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SEED_WORDS = 5

# Super-k-mer record layout: document key, word offset within the document, minimizer, length in bytes.
_POSITION = slice(0, 3)
_PLACE = 2
_MINIMIZER = 3
_LENGTH = 4


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first and any repeats within a single document. Words are split on ASCII
    whitespace and compared without normalization. Windows never cross document boundaries and are matched against the
    original input.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` word spans, and the
    ``kept`` text, which preserves the whitespace after each remaining word. Nothing is removed from null or short
    texts. Duplicate rows are treated as one document and do not match each other. Null and non-unique ids are
    supported. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    docs = select_keyed_docs(docs)
    spans_df = run_exchange(docs, _plan_window_counter(docs, window), SPAN_COLUMNS)
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, kept string"
    )
    return map_texts(with_spans(docs, spans_df), _remove_word_spans, schema)


def _plan_window_counter(docs: DataFrame, window: int) -> _WindowCounter:
    seed_length = min(_SEED_WORDS, window)
    bucket_bytes = BUCKET_BYTES.of(docs.sparkSession)
    num_buckets = count_text_bytes(docs) // bucket_bytes + 1

    def hash_text_seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        return (
            _truncate_hashes(hash_ngrams(words.hashes(), range(seed_length))),
            words.borders,
        )

    common_seeds = (
        find_common_seeds(sample_for_planning(docs, num_buckets), hash_text_seeds)
        if num_buckets > 1
        else np.empty(0, np.int64)
    )
    return _WindowCounter(
        Minimizers(window, seed_length, common_seeds), num_buckets, bucket_bytes
    )


@dataclass(frozen=True)
class _WindowCounter:
    minimizers: Minimizers
    buckets: int
    run_bytes: int

    def scatter(self, batch: pa.RecordBatch, buckets_per_group: int) -> RoutedBlocks:
        """Partition each run's distinct super-k-mers by minimizer.

        For duplicates within a run, spans are emitted immediately and only one copy is shuffled.
        """
        window = self.minimizers.window
        for run in split_batch_by_bytes(batch, self.run_bytes):
            doc_keys = np.column_stack([run[name] for name in DOC_KEY])
            words = Words.of(run["text"])
            seed_hashes = hash_ngrams(words.hashes(), range(self.minimizers.seed))
            super_kmers = self.minimizers.stretches(
                _truncate_hashes(seed_hashes), words.borders
            )
            packed, byte_offsets = words.packed()
            starts, ends = (
                byte_offsets[super_kmers.first],
                byte_offsets[super_kmers.last + window] - 1,
            )
            id_by_string: dict[bytes, int] = {}
            substrings = (
                packed[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            )
            string_ids = np.fromiter(
                (
                    id_by_string.setdefault(substring, len(id_by_string))
                    for substring in substrings
                ),
                np.int64,
                len(starts),
            )
            _, first_indices, counts = np.unique(
                string_ids, return_index=True, return_counts=True
            )
            duplicates = super_kmers.take(counts[string_ids] > 1)
            duplicate_spans = Spans.merging(
                words.borders,
                duplicates.row,
                duplicates.first,
                duplicates.last + window,
            )
            yield None, Block(duplicate_spans.to_rows(doc_keys))

            super_kmers = super_kmers.take(first_indices)
            strings = list(id_by_string)
            minimizer_hashes = seed_hashes[super_kmers.anchor].view(np.int64)
            word_offsets = super_kmers.first - words.borders[super_kmers.row]
            fields = np.column_stack(
                [
                    doc_keys[super_kmers.row],
                    word_offsets,
                    minimizer_hashes,
                    (ends - starts)[first_indices],
                ]
            )
            yield from self._by_minimizer(fields, strings, buckets_per_group)

    def split(self, block: Block, buckets_per_group: int) -> RoutedBlocks:
        fields, strings = _concat_blocks([block])
        return self._by_minimizer(fields, strings.to_pylist(), buckets_per_group)

    def gather(self, blocks: list[Block]) -> np.ndarray:
        return _repeats(*_concat_blocks(blocks), self.minimizers.window)[0]

    def combine(self, blocks: list[Block]) -> tuple[np.ndarray, Block]:
        fields, strings = _concat_blocks(blocks)
        spans, keep_mask = _repeats(fields, strings, self.minimizers.window)
        return spans, Block(
            fields[keep_mask], to_byte_buffer(strings.filter(keep_mask))[0].tobytes()
        )

    def _by_minimizer(
        self, fields: np.ndarray, strings: list[bytes], buckets_per_group: int
    ) -> RoutedBlocks:
        bucket_ids = fields[:, _MINIMIZER] % self.buckets // buckets_per_group
        order = np.argsort(bucket_ids, kind="stable")
        for bucket, bucket_slice in bucket_slices(bucket_ids[order]):
            yield bucket, Block(
                fields[order[bucket_slice]],
                b"".join(strings[index] for index in order[bucket_slice].tolist()),
            )


def _concat_blocks(blocks: list[Block]) -> tuple[np.ndarray, pa.Array]:
    fields = np.concatenate([block.fields for block in blocks])
    payload = np.frombuffer(b"".join(block.payload for block in blocks), np.uint8)
    return fields, to_binary_array(payload, sizes_to_offsets(fields[:, _LENGTH]))


def _repeats(
    fields: np.ndarray, strings: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each super-k-mer's span of repeated windows, and a mask of super-k-mers covering all distinct windows.

    Every window of a super-k-mer contains its minimizer at a different offset, so they overlap and no two are equal.
    """
    _, group_ids, group_sizes = np.unique(
        fields[:, _MINIMIZER], return_inverse=True, return_counts=True
    )
    keep_mask = group_sizes[group_ids] == 1
    candidates = np.flatnonzero(~keep_mask)
    candidates = candidates[
        np.unique(dense_ranks(fields[candidates, _POSITION]), return_index=True)[1]
    ]
    words = pc.split_pattern(strings.take(candidates), b" ")
    word_counts = words.value_lengths().to_numpy()
    ranks = _rank_windows(
        words.flatten().dictionary_encode().indices.to_numpy(), window
    )
    row, offset = ragged_indices(word_counts - window + 1)
    ranks = ranks[sizes_to_offsets(word_counts)[row] + offset]
    keep_mask[candidates[row[np.unique(ranks, return_index=True)[1]]]] = True

    is_repeated = np.bincount(ranks)[ranks] > 1
    row = row[is_repeated]
    offset = offset[is_repeated]
    is_span_start = run_start_mask(row)
    fields = fields[candidates[row[is_span_start]]]
    first_start = fields[:, _PLACE] + offset[is_span_start]
    last_start = fields[:, _PLACE] + offset[np.roll(is_span_start, -1)]
    return (
        np.column_stack([fields[:, :_PLACE], first_start, last_start + window]),
        keep_mask,
    )


def _rank_windows(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Rank windows by prefix doubling: each is sorted by the ranks of the two shorter windows that cover it."""
    ranks = word_ids.astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_length = prefix_length + step
    return ranks


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)


def _remove_word_spans(batch: pa.RecordBatch) -> dict:
    words, (data, text_offsets) = Words.of(batch["text"]), to_byte_buffer(batch["text"])
    spans = Spans.from_lists(batch["spans"], words.borders)
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[spans.end], text_offsets[spans.row + 1]
    )
    return {
        "n_words": words.counts,
        "n_removed": spans.sizes(),
        "removed": spans.to_lists(),
        "kept": Spans(text_offsets, spans.row, words.starts[spans.start], byte_ends)
        .cut_from(data)
        .view(pa.large_string()),
    }
