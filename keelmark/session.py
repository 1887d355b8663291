"""Spark session defaults tuned for these jobs. The library itself runs in any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Monthly rows explode into daily rows after the last shuffle, so keep small partitions to preserve parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike Spark's default (INT96), this encoding has column statistics and other tools read it as an instant.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One contract's prints for a month are small, so a task can buffer many groups before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Jobs and micro-batches repeat the same stages. These two settings improve reuse of the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site for every column significantly slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("keelmark").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
