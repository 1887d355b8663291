"""Plain Parquet exports for consumers that do not read the store format.

An export is written to a temporary folder next to its target and renamed on completion. An interrupted export
leaves no target and can be rerun, and a completed export is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from keelmark.frames import with_columns, estimate_partitions
from keelmark.operators.ordering import add_global_row_number
from keelmark.operators.panel import build_scenario_panels
from keelmark.prices import Prices
from keelmark.sources.filesystem import HadoopFolder
from keelmark.sources.scratch import materialize

# Spark numbers output files with five digits, so beyond this their names would no longer sort in order.
MAX_FILES = 100_000


def _write_atomically(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    if HadoopFolder(spark, path).exists():
        raise FileExistsError(f"{path} already exists")
    temp_path = f"{path.rstrip('/')}.pending-{uuid4().hex}"
    writer.parquet(temp_path)
    HadoopFolder(spark, temp_path).rename(path)


def export_sorted(
    frame: DataFrame, keys: Sequence[str], path: str, num_files: int | None = None
) -> DataFrame:
    """Write ``frame`` globally sorted by the unique ``keys``, with file name order matching the sort order.

    Adds each row's global position as ``row_no``. Returns the export read back from ``path``.
    """
    spark = frame.sparkSession
    num_partitions = estimate_partitions(frame)
    if num_files is None:
        num_files = min(num_partitions, MAX_FILES)
    elif not 1 <= num_files <= MAX_FILES:
        raise ValueError(f"files must be from 1 to {MAX_FILES}, not {num_files}")
    numbered, row_count = add_global_row_number(
        frame, keys, "row_no", materialize, num_partitions
    )
    repartitioned = numbered.repartitionById(
        num_files, expr(f"int((row_no - 1) DIV {row_count // num_files + 1})")
    )
    _write_atomically(
        spark,
        repartitioned.sortWithinPartitions("row_no").write.option(
            "maxRecordsPerFile", 0
        ),
        path,
    )
    return spark.read.schema(numbered.schema).parquet(path)


def export_scenarios(
    routes: DataFrame, prices: Prices, scenarios: DataFrame, path: str
) -> DataFrame:
    """Write the scenario panels partitioned by ``scenario=<name>``, so each can be read independently."""
    panels = build_scenario_panels(routes, prices, scenarios)
    _write_atomically(routes.sparkSession, panels.write.partitionBy("scenario"), path)
    exported = routes.sparkSession.read.schema(panels.schema).parquet(path)
    # Spark reads an empty partition value back as null.
    return with_columns(exported, scenario="coalesce(scenario, '')").select(
        panels.columns
    )
