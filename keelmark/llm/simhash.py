"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

from itertools import combinations, pairwise
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from keelmark.frames import with_columns, aliased_expressions
from keelmark.llm.staging import stage
from keelmark.operators.skew import find_hot_keys, sharded_join

BITS = 64

# Extra join key bits beyond log2 of the fingerprint count, to keep random collisions rare.
_SPARE_KEY_BITS = 3

# Sample one in this many fingerprints to detect hot keys. This affects the query plan, never the result.
_SAMPLE_STRIDE = 32

# Maximum vote count that fits in one byte of a signed long.
_MAX_VOTES_PER_CHUNK = 127


def _replicate_across_lanes(value: int, lane_bits: int) -> str:
    return f"{sum(value << offset for offset in range(0, BITS, lane_bits))}L"


def _majority_bits_sql(lane_bits: int) -> str:
    """Build SQL for the bits set in more than half of the ``votes``. Each lane of ``tally_n`` counts its own bit n.

    Adding a bias sets a lane's second-highest bit exactly when its count is a majority, so a single mask
    extracts the majority flags for all lanes of a tally.
    """
    lane_mask = _replicate_across_lanes(1, lane_bits)
    flag_bit = lane_bits - 2
    bias = f"({(1 << flag_bit) - 1} - shiftright(votes, 1)) * {lane_mask}"
    bit_exprs = (
        f"shiftleft(shiftright(tally_{bit} + {bias}, {flag_bit}) & {lane_mask}, {bit})"
        for bit in range(lane_bits)
    )
    return " | ".join(bit_exprs)


def simhashes(df: DataFrame, features_col: str) -> DataFrame:
    """Replace the array column ``features_col`` with a ``fingerprint``. The other columns must form a unique key.

    A bit is set if it is set in more than half of the feature hashes. Rows without features are dropped.
    Each sum packs eight per-bit counters, over chunks small enough not to overflow a byte. Arrays that span
    several chunks are then aggregated in wider lanes.
    """
    key_cols = [name for name in df.columns if name != features_col]
    with_length = with_columns(df, length=f"size({features_col})")
    votes = with_length.selectExpr(
        *key_cols, "length", f"posexplode_outer({features_col}) AS (position, feature)"
    )
    votes = with_columns(
        votes.filter("position >= 0"),
        ballot=f"position DIV {_MAX_VOTES_PER_CHUNK}",
        vote="xxhash64(feature)",
    )
    narrow_aggs = {
        f"tally_{bit}": f"sum(shiftright(vote, {bit}) & {_replicate_across_lanes(1, 8)})"
        for bit in range(8)
    }
    chunks = votes.groupBy(*key_cols, "ballot").agg(
        *aliased_expressions(length="max(length)", votes="count(*)", **narrow_aggs)
    )

    byte_mask = _replicate_across_lanes(0xFF, 32)
    wide_aggs = {
        f"tally_{bit}": f"sum(shiftright(tally_{bit % 8}, {bit - bit % 8}) & {byte_mask})"
        for bit in range(32)
    }
    multi_chunk = (
        chunks.filter("votes < length")
        .groupBy(*key_cols)
        .agg(*aliased_expressions(votes="sum(votes)", **wide_aggs))
    )
    single_chunk = chunks.filter("votes = length").selectExpr(
        *key_cols, f"{_majority_bits_sql(8)} AS fingerprint"
    )
    return single_chunk.union(multi_chunk.selectExpr(*key_cols, _majority_bits_sql(32)))


def key_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` bits match under at least one.

    The bits are split into blocks. At most ``max_distance`` blocks can differ, so each mask excludes one
    combination of that many blocks. Larger inputs use more blocks, which gives wider join keys.
    """
    key_bits = min(log2(max(num_fingerprints, 1)) + _SPARE_KEY_BITS, 0.75 * BITS)
    num_blocks = next(
        n
        for n in range(max_distance + 1, BITS + 1)
        if BITS * (1 - max_distance / n) >= key_bits
    )
    bounds = pairwise(BITS * block // num_blocks for block in range(num_blocks + 1))
    masks = map(
        sum,
        combinations(
            [(1 << end) - (1 << start) for start, end in bounds],
            num_blocks - max_distance,
        ),
    )
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find all pairs ``low`` < ``high`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Triggers Spark jobs. A pair is emitted only for the first mask that matches it. Hot keys use a sharded join. The
    rest use a self-join on a single long key, which Spark shuffles once for both sides and radix sorts.
    """
    masks = key_masks(max_distance, fingerprints.count())

    def join_key_sql(column: str, mask: int) -> str:
        return f"({column} & {mask}L) ^ xxhash64({mask}L)"

    def explode_keys(df: DataFrame) -> DataFrame:
        key_exprs = ", ".join(join_key_sql("fingerprint", mask) for mask in masks)
        return df.selectExpr(f"explode(array({key_exprs})) AS key", "fingerprint")

    sample = fingerprints.filter(f"pmod(xxhash64(fingerprint), {_SAMPLE_STRIDE}) = 0")
    hot_keys = stage(
        find_hot_keys(explode_keys(sample).groupBy("key").count()).toDF("key", "count")
    )
    unskewed = explode_keys(fingerprints).join(broadcast(hot_keys), "key", "anti")
    candidates = unskewed.toDF("key", "low").join(
        unskewed.toDF("key", "high").hint("merge"), "key"
    )
    if not hot_keys.isEmpty():
        skewed = explode_keys(fingerprints).join(broadcast(hot_keys), "key", "semi")
        candidates = candidates.unionByName(
            sharded_join(
                skewed.toDF("key", "low"),
                skewed.toDF("key", "high"),
                ["key"],
                sizes=hot_keys,
            )
        )
    first_match_cases = " ".join(
        f"WHEN (low ^ high) & {mask}L = 0 THEN {join_key_sql('low', mask)}"
        for mask in masks
    )
    match_condition = f"low < high AND bit_count(low ^ high) <= {max_distance} AND key = CASE {first_match_cases} END"
    return candidates.filter(match_condition).select("low", "high")
