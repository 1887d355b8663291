"""General-purpose DataFrame helpers with no domain logic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from functools import reduce
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, named_struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Writes a DataFrame to shared storage and reads it back, truncating its lineage.
Materialize = Callable[[DataFrame], DataFrame]

# Must be enabled when a DataFrame is persisted, or its small shuffle partitions are not coalesced in the cache.
_COALESCE_CACHES_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = Lock()

# Approximate ratio of the in-memory size of price rows (in a sort or hash table) to their Parquet size.
ROW_EXPANSION = 32

# Target bytes for a task that holds several copies of its rows in stacked sorts or hash tables.
SMALL_TASK = 32 << 20

# Spark numbers output files with five digits, so beyond this their names would no longer sort in order.
MAX_PARTITIONS = 100_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def aliased_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def with_columns(frame: DataFrame, **expressions: str | Column) -> DataFrame:
    """Add or replace columns, each given as a SQL expression or a ``Column``."""
    return frame.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in expressions.items()
        }
    )


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator column that explodes each input row into one row per mapping of columns or literals."""
    structs = (
        named_struct(*(lit(part) for field in row.items() for part in field))
        for row in rows
    )
    return inline(array(*structs))


def with_columns_no_pushdown(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that downstream filters do not recompute them.

    Spark pushes a filter through a projection by inlining the projected expression at every reference, which
    repeats the work and can make the generated code too large to compile. A generator prevents this.
    """
    return frame.select("*", explode_rows([columns]))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to one per core.

    Pass it explicitly when repartitioning before a fan-out, or Spark will coalesce the partitions while still small.
    """
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, also used to plan broadcasts. Triggers no Spark job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def estimate_partitions(
    *frames: DataFrame, expansion: int = ROW_EXPANSION, task_bytes: int | None = None
) -> int:
    """Enough partitions that each holds about ``spark.sql.files.maxPartitionBytes`` of rows in memory. Runs no job.

    The rows are taken to be ``expansion`` times the size of the tables that ``frames`` read, because the optimizer's
    own figure ignores fan-outs and multiplies the sides of a join. There are at least ``shuffle_partitions``.
    ``task_bytes`` takes the place of the setting where it is smaller.
    """
    spark = frames[0].sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    scans = (frame._jdf.queryExecution().analyzed().collectLeaves() for frame in frames)
    sizes = {
        int(str(leaves.apply(i).stats().sizeInBytes()))
        for leaves in scans
        for i in range(leaves.size())
    }
    known_bytes = sum(size for size in sizes if size < conf.defaultSizeInBytes())
    partition_bytes = min(
        conf.filesMaxPartitionBytes(), task_bytes or conf.filesMaxPartitionBytes()
    )
    return max(
        min(known_bytes * expansion // partition_bytes, MAX_PARTITIONS),
        shuffle_partitions(spark),
    )


def spread(frame: DataFrame, *keys: str, task_bytes: int | None = None) -> DataFrame:
    """Repartition ``frame`` by ``keys``, using the partition count from ``estimate_partitions``.

    Windows and aggregations within those keys need no further shuffle. By default, Spark never exceeds the
    configured partition count, and it coalesces partitions based on their compressed size.
    """
    return frame.repartition(estimate_partitions(frame, task_bytes=task_bytes), *keys)


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).drop("id")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a bounded list of rows. Uses Arrow, so reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def date_in(column: str, dates: Iterable[date]) -> Column:
    """Build a ``column IN dates`` predicate. Consecutive dates use a range, which is cheaper to plan and push down."""
    days = sorted(set(dates))
    if not days:
        return lit(False)
    if (days[-1] - days[0]).days < len(days):
        return F.expr(column).between(days[0], days[-1])
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"{column} IN ({literals})")


def distinct_dates(frame: DataFrame, column: Column | str) -> set[date]:
    """Collect the distinct dates in a column. The result is bounded by the date range, not the size of ``frame``."""
    return {row[0] for row in frame.select(column).distinct().collect()}


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    conf = frame.sparkSession.conf
    with _SETTINGS_LOCK:
        original_value = conf.get(_COALESCE_CACHES_CONF, None)
        conf.set(_COALESCE_CACHES_CONF, original_value or "true")
        try:
            frame.persist()
        finally:
            if original_value is None:
                conf.unset(_COALESCE_CACHES_CONF)
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def session_with(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides`` and its own views. ``spark`` is unchanged."""
    session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited, **overrides}.items():
        session.conf.set(key, value)
    return session
