"""Scores toxicity with a linear model on character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keelmark.llm.batches import map_texts
from keelmark.llm.ftrl import Ftrl, LinearModel, SparseVector, collect_examples, softmax
from keelmark.llm.ngrams import CharNgrams, feature_totals
from keelmark.llm.sampling import labelled_sample
from keelmark.llm.staging import stage

NGRAMS = CharNgrams(shortest=3, longest=6, bits=21)
OPTIMIZER = Ftrl(alpha=0.2, beta=1.0, l1=0.1, l2=0.1)

# Feature selection threshold for an n-gram's G statistic against the labels (1% significance level).
MIN_G_STATISTIC = 6.6
MAX_FEATURES = 4_096

# Presence saturates at one occurrence per this many n-grams (about 800 characters). Long texts contain
# almost any n-gram somewhere, and must not score as toxic for that alone. One extra span is added to
# every text's length so that a single occurrence never fully saturates.
SATURATION_SPAN = 3_000

# Fixed-point scale for presence, so that sums do not depend on row order.
_FULL_PRESENCE = 1 << 16


def _presence(counts: np.ndarray, num_ngrams: int) -> np.ndarray:
    """Convert n-gram ``counts`` to length-normalized, fixed-point presence for a text of ``num_ngrams`` n-grams."""
    padded_length = num_ngrams + SATURATION_SPAN
    return (
        np.minimum(counts * SATURATION_SPAN, padded_length)
        * _FULL_PRESENCE
        // padded_length
    )


def _ngram_presence(ngrams: CharNgrams, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    features, counts = ngrams.counts(text)
    return features, _presence(counts, counts.sum())


@dataclass(frozen=True)
class RatioFeatures:
    """Selected feature IDs (``used``, ascending) and their log-count ``ratios``. Vectors reindex them from 0."""

    ngrams: CharNgrams
    used: np.ndarray
    ratios: np.ndarray

    def vector(self, text: bytes) -> SparseVector:
        """Vectorize the full text as each selected n-gram's presence (0 to 1) times its log-count ratio."""
        occurrences = np.sort(self.ngrams.occurrences(text))
        counts = occurrences.searchsorted(
            self.used, "right"
        ) - occurrences.searchsorted(self.used, "left")
        indices = np.flatnonzero(counts)
        presence = _presence(counts[indices], len(occurrences)) / _FULL_PRESENCE
        return indices.astype(np.int32), (presence * self.ratios[indices]).astype(
            np.float32
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: RatioFeatures
    regression: LinearModel

    def score(self, text: bytes) -> float:
        return float(softmax(self.regression.logits(self.features.vector(text)))[1])


def _g_statistic(frequencies: np.ndarray, doc_counts: np.ndarray) -> np.ndarray:
    """Compute the G statistic of each feature's 2x2 contingency table of label by presence."""
    g_stats = np.zeros(frequencies.shape[1])
    for observed in (frequencies, doc_counts - frequencies):
        expected = observed.sum(axis=0) * doc_counts / doc_counts.sum()
        ratio = np.divide(
            observed, expected, out=np.ones_like(expected), where=observed > 0
        )
        g_stats += 2 * (observed * np.log(ratio)).sum(axis=0)
    return g_stats


def select_ratio_features(
    frequencies: np.ndarray, doc_counts: np.ndarray, ngrams: CharNgrams
) -> RatioFeatures:
    """Select discriminative n-grams from each label's summed presence (``frequencies``) and document count.

    Each ratio is the log of the n-gram's rate in toxic documents over its rate in clean ones. Additive smoothing
    uses a pseudocount of two documents, split between the labels by their class priors.
    """
    if not doc_counts.all():
        return RatioFeatures(ngrams, np.zeros(0, np.int32), np.zeros(0))
    candidates = np.flatnonzero(frequencies.sum(axis=0) > 1)
    doc_counts = doc_counts[:, None]
    g_stats = _g_statistic(frequencies[:, candidates], doc_counts)
    top_indices = np.argsort(-g_stats, kind="stable")[:MAX_FEATURES]
    # Very small samples cannot reach significance, so relax the threshold to keep the best available features.
    selected = np.sort(
        candidates[
            top_indices[
                g_stats[top_indices] >= min(MIN_G_STATISTIC, g_stats.max(initial=0) / 2)
            ]
        ]
    )
    clean_rate, toxic_rate = (
        frequencies[:, selected] + 2 * doc_counts / doc_counts.sum()
    ) / doc_counts
    return RatioFeatures(
        ngrams, selected.astype(np.int32), np.log(toxic_rate / clean_rate)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    ngrams: CharNgrams = NGRAMS,
    optimizer: Ftrl = OPTIMIZER,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents whose ``label`` is 1 (toxic) or 0 (clean). Triggers Spark jobs.

    Feature selection uses the same presence measure as scoring, so incidental occurrences in long clean texts
    do not eliminate a predictive n-gram. With single-class training data, every text scores near that label;
    with no training data, every text scores 0.5.
    """
    sample = stage(
        labelled_sample(docs, labels.filter("label IN (0, 1)"), max_examples)
    )
    by_label = [sample.filter(col("label") == label) for label in (0, 1)]
    presence_fn = partial(_ngram_presence, ngrams)
    frequencies = (
        np.stack(
            [
                feature_totals(examples, ngrams.size, presence_fn)
                for examples in by_label
            ]
        )
        / _FULL_PRESENCE
    )
    features = select_ratio_features(
        frequencies, np.array([examples.count() for examples in by_label]), ngrams
    )
    vectors, targets = collect_examples(sample, features.vector)
    return ToxicityModel(
        features, optimizer.fit(vectors, targets, 2, len(features.used))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label: 1 if ``score >= threshold``, otherwise 0.

    The score depends only on the full text. Null or empty text gets the intercept-only score. Rows are scored
    independently, including duplicates, and existing columns with these two names are overwritten.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(list(map(model.score, texts)), pa.float64())

    scored = docs.withColumn("score", map_texts("text", lambda: score_batch, "double"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
