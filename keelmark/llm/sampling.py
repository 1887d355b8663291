"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from keelmark.llm.staging import stage
from keelmark.operators.skew import salted_join


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``doc_id``, ``label`` and ``text``. Runs Spark jobs.

    ``labels`` has ``doc_id`` and ``label``; null labels are ignored. Documents are selected by a hash of their
    ID, so the sample is independent of partitioning, and no text is shuffled. A ``balanced`` sample has
    roughly equal counts per label and includes every example of a rare label.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sort_key = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double")
    if balanced:
        counts = stage(labelled.groupBy("label").count())
        labelled = salted_join(labelled, counts, ["label"], sizes=counts)
        sort_key = sort_key * col("count")
    sampled = stage(
        labelled.orderBy(sort_key, "doc_id", "label")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("doc_id", "label", "text")
    )
