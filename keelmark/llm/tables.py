"""Readers for the corpus tables in a Parquet data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelmark.frames import estimated_bytes

# Spark's minimum input split size. A table with fewer bytes per core would leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, repartitioning small tables across all cores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if estimated_bytes(docs) < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``label_col`` (``quality`` or ``toxic``) as a ``label`` of 0, 1 or null for a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
