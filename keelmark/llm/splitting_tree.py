"""Allocates each source's sample quota across shards as a global shuffle would, without performing the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_FEISTEL_ROUNDS = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_quotas(
    quotas: np.ndarray, num_shards: int, shard_range: range, seed: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the shard index, per-source sample offsets and per-source sample counts for each shard in ``shard_range``.

    Each tree node covers a range of shards and assigns its left half a multivariate hypergeometric sample of its
    quotas. Each source's counts therefore sum to exactly its quota, and shard sizes differ by at most one.
    Nodes are seeded independently, so tasks that visit different leaves agree on their common ancestors.
    """
    total = int(quotas.sum())

    def split_node(
        start: int, end: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        if end <= shard_range.start or start >= shard_range.stop:
            return
        if end - start == 1:
            yield start, offsets, counts
            return
        middle = (start + end) // 2
        left_size = total * middle // num_shards - total * start // num_shards
        left_counts = np.random.default_rng(
            [*seed, start, end]
        ).multivariate_hypergeometric(counts, left_size)
        yield from split_node(start, middle, offsets, left_counts)
        yield from split_node(middle, end, offsets + left_counts, counts - left_counts)

    return split_node(0, num_shards, np.zeros_like(quotas), quotas)


def permute_indices(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Evaluate a random permutation of ``range(size)`` at ``indices`` without materializing the full permutation.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    round_keys = np.random.SeedSequence(seed).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        high, low = np.divmod(values[pending], np.uint64(1) << half_bits)
        for key in round_keys:
            mixed = (low + key) * _HASH_MULTIPLIER
            high, low = low, high ^ (
                (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER
                >> (np.uint64(64) - half_bits)
            )
        values[pending] = high << half_bits | low
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
