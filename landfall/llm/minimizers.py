"""Minimizer selection: each window selects its lowest-ranked seed (k-mer), so identical windows share a minimizer.

Adjacent windows usually share a minimizer too (Roberts et al., 2004). Seeds with high document frequency are ranked
last (Jain et al., 2020) to avoid skew: otherwise all windows overlapping a common phrase would go to the same bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from landfall.llm.arrays import find_segment_indices, ragged_indices, run_start_mask
from landfall.llm.documents import DOC_KEY, map_texts, stage
from landfall.llm.exchange import count_text_bytes
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SLOT_BITS = 20
_MAX_COMMON_SEEDS = 1 << 18
_MAX_RANKED_SEEDS = 1 << 26
_MIN_COMMON_SEED_COUNT = 4

# Sample one in this many documents for bucket planning, but at least one bucket's worth of text.
_SAMPLE_ONE_IN = 2048
_SAMPLE_PIECE_CHARS = 1 << 18


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows sharing a minimizer: row index, first and last window, and minimizer position."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> MinimizerRuns:
        return MinimizerRuns(*(values[selection] for values in self))


@dataclass(frozen=True)
class Minimizers:
    """Minimizer scheme for windows of ``window`` symbols and seeds of ``seed`` symbols, using 32-bit seed hashes."""

    window: int
    seed: int
    common: np.ndarray

    def stretches(
        self, seeds: np.ndarray, offsets: np.ndarray, start: int = 0
    ) -> MinimizerRuns:
        """Return the minimizer runs for seeds beginning at ``start``, excluding windows that cross a text boundary."""
        min_keys = (
            seeds >> 1
            | self._penalties[seeds & (1 << _SLOT_BITS) - 1].astype(np.uint32) << 31
        ).astype(np.uint64)
        min_keys <<= 32
        min_keys |= np.arange(len(seeds), dtype=np.uint64)
        width = 1
        seeds_per_window = self.window - self.seed + 1
        while width < seeds_per_window:
            step = min(width, seeds_per_window - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        first = np.flatnonzero(run_start_mask(min_keys))
        last = np.append(first, len(min_keys))[1:] - 1
        anchor = (min_keys[first] & 0xFFFFFFFF).astype(np.int64) + start
        row_idx = find_segment_indices(offsets, anchor)
        first = np.maximum(first + start, offsets[row_idx])
        last = np.minimum(last + start, offsets[row_idx + 1] - self.window)
        return MinimizerRuns(row_idx, first, last, anchor).take(first <= last)

    @cached_property
    def _penalties(self) -> np.ndarray:
        penalties = np.zeros(1 << _SLOT_BITS, bool)
        penalties[self.common & (1 << _SLOT_BITS) - 1] = True
        return penalties


def sample_for_planning(docs: DataFrame, buckets: int) -> DataFrame:
    """Sample texts and split them into bounded-length chunks. The sample only affects partitioning, never results."""
    sample_df = docs.filter(
        pmod(xxhash64(*DOC_KEY), lit(min(buckets, _SAMPLE_ONE_IN))) == 0
    )
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_SAMPLE_PIECE_CHARS}}}"), 0)
    return stage(sample_df.select(explode(chunks).alias("text")), "sample")


def find_common_seeds(
    sample_df: DataFrame,
    hash_seeds: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return the seed hashes with the highest document frequency in the sample.

    ``hash_seeds`` must return the seed hashes and the text boundary offsets.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        seeds, offsets = hash_seeds(batch["text"])
        packed_pairs = np.sort(
            seeds.astype(np.int64) << 24
            | ragged_indices(np.diff(offsets))[0][: len(seeds)]
        )
        unique_seeds, doc_counts = np.unique(
            packed_pairs[run_start_mask(packed_pairs)] >> 24, return_counts=True
        )
        return {"seed": unique_seeds, "texts": doc_counts}

    counts_df = (
        map_texts(sample_df, count_doc_frequencies, "seed long, texts long")
        .groupBy("seed")
        .agg(F.sum("texts").alias("texts"))
    )
    min_count = max(
        _MIN_COMMON_SEED_COUNT, count_text_bytes(sample_df) // _MAX_RANKED_SEEDS
    )
    common_df = (
        counts_df.filter(col("texts") >= min_count)
        .orderBy(desc("texts"), "seed")
        .limit(_MAX_COMMON_SEEDS)
    )
    return common_df.toArrow()["seed"].to_numpy()
