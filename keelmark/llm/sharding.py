"""Assign documents to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Slots are allocated almost exactly by shard weight, and adding or removing a shard reassigns few other documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heapreplace
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

DEFAULT_SLOTS = 65_537

# Caps the broadcast table size. Supports 160,000 shards at 100 slots each, which balances shares to within 1%.
MAX_SLOTS = 1 << 24


def build_lookup_table(
    shards: int | Mapping[int, float], slots: int = DEFAULT_SLOTS
) -> np.ndarray:
    """Build the slot-to-shard table from a count of equally weighted shards or a mapping of shard ID to weight.

    Each shard has its own slot preference order, defined by an offset and a stride; ``slots`` must be prime so
    that any stride visits every slot. In weighted round-robin order, each shard claims its first preferred slot
    that is still free. Keep ``slots`` constant when the shards change.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(weights) <= slots or not all(
        0 < weight < inf for weight in weights.values()
    ):
        raise ValueError(
            "there must be at least one shard, at most one to a slot, each with a positive weight"
        )

    next_slot = {
        shard: xxh64_intdigest(b"offset %d" % shard) % slots for shard in weights
    }
    stride = {
        shard: xxh64_intdigest(b"stride %d" % shard) % (slots - 1) + 1
        for shard in weights
    }
    heap = [(0.0, shard) for shard in weights]
    heapify(heap)
    slot_to_shard: list[int | None] = [None] * slots
    for _ in range(slots):
        virtual_time, shard = heap[0]
        while slot_to_shard[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % slots
        slot_to_shard[next_slot[shard]] = shard
        heapreplace(heap, (virtual_time + 1 / weights[shard], shard))
    return np.array(slot_to_shard, np.int32)


def assign_shards(docs: DataFrame, table: np.ndarray, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column by hashing ``key`` to a slot in the lookup table, without a shuffle.

    Rows with equal keys, including nulls, go to the same shard regardless of their text. An existing ``shard``
    column is overwritten.
    """
    lookup_df = docs.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(len(table)), "shard": table})
    )
    with_slot = docs.select(
        struct("*").alias("row"), pmod(xxhash64(key), len(table)).alias("slot")
    )
    sharded = with_slot.join(broadcast(lookup_df), "slot")
    return sharded.select(
        col("row").withField("shard", col("shard")).alias("row")
    ).select("row.*")


def write_shards(
    docs: DataFrame, table: np.ndarray, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write ``docs`` to the new directory ``path`` as Parquet partitioned by shard, and read the result back.

    Oversized shards are split across multiple write tasks. Empty shards have no partition directory.
    """
    sharded = assign_shards(docs, table, key)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
