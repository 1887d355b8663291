"""Bloom filter applied before a join to avoid shuffling wide rows that cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

# Filter size in 64-bit words, which is also the maximum number of rows broadcast.
FILTER_WORDS = 1 << 20


def _word_and_bits(key: str) -> tuple[Column, Column]:
    bit_exprs = (
        f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return pmod(xxhash64(key), FILTER_WORDS), expr(" | ".join(bit_exprs))


def bloom_prefilter(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Return all ``rows`` whose ``key`` is in ``build_side``, plus a few false positives, without shuffling ``rows``.

    The Bloom filter has a fixed size, so its false positive rate climbs beyond roughly ten million keys.
    """
    word_index, mask = _word_and_bits(key)
    bloom = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return rows.join(
        broadcast(bloom),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )
