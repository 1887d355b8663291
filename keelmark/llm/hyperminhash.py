"""HyperMinHash sketches of sets (Yu and Weber, 2020).

A set's 64-bit hashes are bucketed by their leading bits. Each bucket keeps only its minimum hash, compressed to
the number of leading zeros and the next few bits: a 16-bit floating-point register.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS

# Probability that a pair exactly at the threshold shares no LSH band. More similar pairs are missed far less often.
FALSE_NEGATIVE_RATE = 1e-5

# How many standard errors below the threshold an estimate must be before a pair is pruned without verification.
MARGIN = 5.0

# Empty buckets are densified from filled ones, so that bands remain informative for small sets.
SKETCH = np.dtype(
    [("registers", "<u2", BUCKETS), ("filled", "u1", BUCKETS // 8), ("size", "<i8")]
)

# Number of hash bits used after the bucket index, limited so that a double represents them exactly.
_VALUE_BITS = 52


def _donor_order() -> np.ndarray:
    """Build the densification table, in which each bucket ranks itself first.

    Entry [donor, bucket] packs the donor's rank for that bucket in the high bits and the donor index in the low bits.
    """
    draws = np.random.RandomState(0).random_sample((BUCKETS, BUCKETS)) - np.eye(BUCKETS)
    ranks = draws.argsort(axis=0).argsort(axis=0)
    return (ranks << BUCKET_BITS | np.arange(BUCKETS)[:, None]).astype(np.uint16)


_DONOR_ORDER = _donor_order()


def sketch(hashes: np.ndarray) -> bytes:
    """Build the sketch of a non-empty set from its sorted unsigned 64-bit hashes.

    Empty buckets are filled by optimal densification (Shrivastava, 2017) and tagged with their donor bucket.
    """
    buckets, first_indices = np.unique(
        (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint8), return_index=True
    )
    values = hashes[first_indices] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _VALUE_BITS
    ) | np.uint64(1)
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(BUCKETS, np.uint16)
    filled = np.zeros(BUCKETS, bool)
    registers[buckets] = (_VALUE_BITS - bit_lengths) << MANTISSA_BITS | mantissas
    filled[buckets] = True
    donors = _DONOR_ORDER[buckets].min(axis=0)
    return np.array(
        (registers[donors % BUCKETS] ^ donors, np.packbits(filled), len(hashes)), SKETCH
    ).tobytes()


def band_width(threshold: float) -> int:
    """Return the largest number of registers per band that meets ``FALSE_NEGATIVE_RATE``, or 1 if none does."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (BUCKETS // width) <= FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def band_keys(sketches: Column | str, threshold: float) -> Column:
    """Return one LSH key per band. Sets that meet the similarity ``threshold`` share a key with high probability."""
    width = band_width(threshold)
    bands = (
        substring(sketches, 2 * width * band + 1, 2 * width)
        for band in range(BUCKETS // width)
    )
    return array(*(xxhash64(lit(index), band) for index, band in enumerate(bands)))


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets.

    The paper's sum over mantissas is replaced by its integral, which leaves one term per leading-zero count.
    """
    upper = 0.5 ** np.arange(BUCKET_BITS, BUCKET_BITS + _VALUE_BITS)
    step = upper / (2 << MANTISSA_BITS)
    exponent = (size + other_sizes - 1.0)[:, None]
    interval_mass = np.exp(exponent * np.log1p(-upper / 2)) - np.exp(
        exponent * np.log1p(-upper)
    )
    return (
        BUCKETS
        * float(size)
        * other_sizes
        * (step * interval_mass / exponent).sum(axis=1)
    )


class Sketches:
    """A batch of sketches for vectorised one-to-many comparison."""

    def __init__(self, sketches: list[bytes], threshold: float) -> None:
        table = np.frombuffer(b"".join(sketches), SKETCH)
        self._registers = table["registers"]
        self._sizes = table["size"]
        self._filled = np.unpackbits(table["filled"], axis=1).view(bool)
        self._threshold = threshold

    def jaccard(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity: matching registers minus expected collisions, over buckets either set fills."""
        filled = self._filled[row]
        candidates_filled = self._filled[candidates]
        match_counts = (
            (self._registers[candidates] == self._registers[row])
            & filled
            & candidates_filled
        ).sum(axis=1)
        return (
            match_counts
            - expected_collisions(self._sizes[row], self._sizes[candidates])
        ) / (filled | candidates_filled).sum(axis=1)

    def matches(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose similarity to ``row`` may meet the threshold."""
        size = self._sizes[row]
        sizes = self._sizes[candidates]
        candidates = candidates[
            np.minimum(size, sizes) + 1 > self._threshold * np.maximum(size, sizes)
        ]
        std_error = sqrt(self._threshold * (1 - self._threshold) / BUCKETS)
        resolution = 1 / np.count_nonzero(self._filled[row])
        return candidates[
            self.jaccard(row, candidates)
            >= self._threshold - MARGIN * std_error - resolution
        ]
