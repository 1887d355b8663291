"""Working folders under the shared location that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch folder."""
    return f"{_get_scratch_root(spark).rstrip('/')}/keelmark/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back, to truncate lineage and survive executor loss."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
