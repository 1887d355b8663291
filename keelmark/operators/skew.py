"""Salted equi-joins for skewed data, where a few hot keys account for most rows on one side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, least, try_divide

from keelmark.frames import with_columns, fits_broadcast, shuffle_partitions

# Shards are hash-partitioned and can collide. Averaging this many per partition keeps the largest under twice the mean.
SHARDS_PER_PARTITION = 16


def find_hot_keys(sizes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return the keys whose ``count`` in ``sizes`` is too large for one shard, with their shard count in ``_shards``.

    Key shares sum to one, so there are fewer hot keys than ``SHARDS_PER_PARTITION`` times the partition count.
    """
    total_shards = SHARDS_PER_PARTITION * (
        num_partitions or shuffle_partitions(sizes.sparkSession)
    )
    row_fraction = try_divide("count", sizes.agg(F.sum("count")).scalar())
    shard_count = least(ceil(row_fraction * total_shards), col("count")).cast("int")
    return sizes.withColumn("_shards", shard_count).drop("count").filter("_shards > 1")


def sharded_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``skewed``.

    A hot key's rows are assigned to shards by a content hash, which is deterministic across task retries, and
    its rows in ``other`` are replicated to every shard. All other rows are shuffled once, as usual.

    ``sizes`` has one row per key with its ``count``, and avoids an extra counting pass. It only affects the
    salting, so it may come from a deterministic sample, omit small keys or be grouped by a subset of ``keys``.
    ``num_partitions`` overrides the configured number of shuffle partitions.
    """
    sizes = skewed.groupBy(*keys).count() if sizes is None else sizes
    size_keys = [key for key in keys if key in sizes.columns]
    hot_keys = broadcast(
        find_hot_keys(sizes.select(*size_keys, "count"), num_partitions)
    )
    hashable_columns = ", ".join(
        f"`{name}`" for name, dtype in skewed.dtypes if "map<" not in dtype
    )
    salted = with_columns(
        skewed.join(hot_keys, size_keys, "left"),
        _shard=f"nvl2(_shards, pmod(hash({hashable_columns}), _shards), 0)",
    )
    replicated = with_columns(
        other.join(hot_keys, size_keys, "left"),
        _shard="explode(sequence(0, coalesce(_shards, 1) - 1))",
    )
    if num_partitions:
        salted, replicated = (
            df.repartition(num_partitions, *keys, "_shard")
            for df in (salted, replicated)
        )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*keys, "_shard"], how)
        .drop("_shard")
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``other`` is within the session's broadcast threshold, otherwise ``sharded_join``.

    The optimizer estimates each array as one element, so call ``sharded_join`` directly if ``other`` has long arrays.
    """
    if fits_broadcast(other):
        return skewed.join(broadcast(other), list(keys), how)
    return sharded_join(skewed, other, keys, how, sizes)
