"""Hashed character n-gram features and their corpus-level totals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmark.llm.batches import text_slices

# Fibonacci hashing: an odd multiplier near 2 ** 32 / golden ratio gives well-distributed high bits.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgrams:
    """Hashes n-grams of ``shortest`` to ``longest`` characters into ``2 ** bits`` features.

    Text is lowercased and padded with a space on each side. Control characters are treated as spaces.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def size(self) -> int:
        return 1 << self.bits

    def occurrences(self, text: bytes) -> np.ndarray:
        """Return the feature index of every n-gram in a UTF-8 text, including duplicates."""
        padded = f" {text.decode(errors='replace').lower()} " if text else ""
        code_points = np.maximum(
            np.frombuffer(padded.encode("utf-32-le"), "<u4"), ord(" ")
        )
        hashes = np.ones(len(code_points) + 1, np.uint32)
        ngram_hashes = []
        for length in range(1, self.longest + 1):
            prefix_hashes = hashes[:-1]
            hashes = (
                (prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length - 1 :]
            ) * _MULTIPLIER
            if length >= self.shortest:
                ngram_hashes.append(hashes)
        return (np.concatenate(ngram_hashes) >> (32 - self.bits)).view(np.int32)

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct feature indices in ascending order, and their counts."""
        return np.unique(self.occurrences(text), return_counts=True)


def feature_totals(
    docs: DataFrame,
    num_features: int,
    featurize: Callable[[bytes], tuple[np.ndarray, np.ndarray | int]],
) -> np.ndarray:
    """Sum, per feature, the integer values that ``featurize`` returns for each ``text``.

    Runs a Spark job. Each task pre-aggregates its own documents, and the result has the fixed length
    ``num_features``. A feature listed multiple times for one text is added only once.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_features, np.int64)
        for texts in text_slices(batch["text"] for batch in batches):
            for features, values in map(featurize, texts):
                totals[features] += values
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch({"feature": nonzero, "total": totals[nonzero]})

    partial_totals = docs.selectExpr("binary(text) AS text").mapInArrow(
        aggregate_partition, "feature bigint, total bigint"
    )
    table = (
        partial_totals.groupBy("feature").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(num_features, np.int64)
    totals[table["feature"].to_numpy()] = table["total"].to_numpy()
    return totals


def document_frequencies(docs: DataFrame, ngrams: CharNgrams) -> np.ndarray:
    """Count the rows whose ``text`` contains each feature. Runs a Spark job."""
    return feature_totals(docs, ngrams.size, lambda text: (ngrams.occurrences(text), 1))
