"""Assign a source block to each slot of a mixture. Each shard computes its assignments independently from a seed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from landfall.llm.arrays import splitmix64, ragged_indices
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_FEISTEL_PASSES = 4


def allocate_capped_budget(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_repeats: float
) -> np.ndarray:
    """Allocate a budget by weight, capping each source at ``max_repeats`` times its size and redistributing excess."""
    caps = sizes * float(max_repeats)
    is_active = weights > 0
    targets = np.zeros(len(sizes))
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exceeds_cap := targets > caps).any():
            break
        targets[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range (Black and
    Rogaway, 2002). The permutation is never materialised.
    """
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = permuted[pending] >> half_width
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_PASSES):
            left, right, key = (
                right,
                left ^ (splitmix64(right ^ key) & mask),
                splitmix64(key),
            )
        permuted[pending] = left << half_width | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """Block sampling schedule, based on each source's available (``sizes``) and target (``wanted``) word counts."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @cached_property
    def quotas(self) -> np.ndarray:
        """Number of slots per source: one per block for each full epoch, plus enough to cover the remainder."""
        full_epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return full_epochs * -(-self.sizes // self.block_words) - (
            -remainder // self.block_words
        )

    @property
    def shards(self) -> int:
        return int(-(-self.quotas.sum() // self.shard_blocks))

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in this shard and its cumulative count over all preceding shards.

        Counts are multinomial, conditioned on the totals across shards matching the quotas. The shard range is
        repeatedly bisected, and each split is seeded by its range so that all shards in it draw the same sample.
        """
        low = 0
        high = self.shards
        counts = self.quotas
        preceding_counts = np.zeros_like(self.quotas)
        while high - low > 1:
            mid = (low + high) // 2
            left_counts = _sample_multinomial_split(
                np.random.default_rng([self.seed, low, high]),
                (mid - low) * self.shard_blocks,
                counts,
            )
            if shard < mid:
                high, counts = mid, left_counts
            else:
                low = mid
                counts = counts - left_counts
                preceding_counts = preceding_counts + left_counts
        return counts, preceding_counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return a shard's slot assignments.

        Each epoch reshuffles a source's full blocks; its partial block always comes last.
        """
        counts, preceding_counts = self.counts(shard)
        source_idx, draw_idx = ragged_indices(counts)
        size = self.sizes[source_idx]
        n_full_blocks = size // self.block_words
        epoch, position = np.divmod(
            preceding_counts[source_idx] + draw_idx, -(-size // self.block_words)
        )
        keys = splitmix64(
            splitmix64(splitmix64(source_idx) ^ np.uint64(self.seed))
            ^ epoch.astype(np.uint64)
        )
        block_idx = position.copy()
        is_full = position < n_full_blocks
        block_idx[is_full] = permute(
            position[is_full], n_full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(self.wanted[source_idx] - epoch * size, size)
            - position * self.block_words
        )
        return {
            "shard": np.full(len(source_idx), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(
                len(source_idx)
            ),
            "source_no": source_idx,
            "block": block_idx,
            "epoch": epoch,
            "n_words": np.minimum(remaining_words, self.block_words),
        }


def _sample_multinomial_split(
    rng: np.random.Generator, n_slots: int, totals: np.ndarray
) -> np.ndarray:
    """Sample the first of two multinomial vectors, conditioned on its slot count and their combined totals.

    Each slot is proposed for the first vector with equal probability. An oversized proposal is subsampled the same
    way; an undersized one is accepted and the rest is sampled from the remaining slots. By symmetry, the
    distribution is exact for arbitrarily large counts.
    """
    accepted = np.zeros_like(totals)
    while n_slots:
        probability = n_slots / totals.sum()
        proposed, remaining = rng.multinomial(totals, [probability, 1 - probability]).T
        if proposed.sum() > n_slots:
            totals = proposed
        else:
            accepted = accepted + proposed
            totals = remaining
            n_slots = n_slots - proposed.sum()
    return accepted
