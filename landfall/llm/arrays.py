"""Vectorised helpers for the Arrow batches that a task works on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of some consecutive stretches: the number of its stretch, and its place in it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - sizes_to_offsets(sizes)[owner]


def find_segment_indices(borders: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The stretch that each place lies in."""
    return np.searchsorted(borders, places, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value, or each row of a matrix, differs from the one before it."""
    heads = np.ones(len(values), bool)
    differs = values[1:] != values[:-1]
    heads[1:] = differs if values.ndim == 1 else differs.any(axis=1)
    return heads


def dense_ranks(rows: np.ndarray) -> np.ndarray:
    """Each row's rank among the distinct rows of a matrix."""
    order = np.lexsort(rows.T[::-1])
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = np.cumsum(run_start_mask(rows[order])) - 1
    return ranks


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as one array, without copying them, and the borders between the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def to_binary_array(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(borders) - 1,
        [None, pa.py_buffer(borders), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Consecutive values as lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def split_batch_by_bytes(
    batch: pa.RecordBatch, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices that hold a bounded amount of text, or else a single row."""
    _, borders = to_byte_buffer(batch[column])
    start = 0
    while start < len(batch):
        end = max(
            int(find_segment_indices(borders, borders[start] + max_bytes)), start + 1
        )
        yield batch.slice(start, end - start)
        start = end
