"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (McMahan et al., 2013)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelmark.llm.batches import map_texts

# Unique feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]

_VECTOR_TYPE = pa.struct(
    [("features", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def collect_examples(
    sample: DataFrame, vectorize: Callable[[bytes], SparseVector]
) -> tuple[list[SparseVector], list]:
    """Collect the vectors and labels of a bounded ``sample``, sorted by ``doc_id``.

    The full texts are vectorised on the executors.
    """

    def vectorize_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(list(map(vectorize, texts)), _VECTOR_TYPE)

    vector_col = map_texts(
        "text", lambda: vectorize_batch, "features array<int>, values array<float>"
    )
    table = (
        sample.dropDuplicates(["doc_id", "label"])
        .select("doc_id", "label", vector_col.alias("vector"))
        .toArrow()
    )
    ids = table["doc_id"].to_pylist()
    labels = table["label"].to_pylist()
    arrow_vectors = list(table["vector"])
    order = sorted(range(len(ids)), key=lambda row: (ids[row], labels[row]))
    vectors = [
        tuple(
            arrow_vectors[row][field].values.to_numpy()
            for field in ("features", "values")
        )
        for row in order
    ]
    return vectors, [labels[row] for row in order]


@dataclass(frozen=True)
class LinearModel:
    """Sparse linear model in which ``rows`` maps each feature to its row of ``weights``.

    Row 0 is all zeros and is shared by every feature that has no non-zero weight.
    """

    rows: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, vector: SparseVector) -> np.ndarray:
        features, values = vector
        return (
            values @ self.weights.take(self.rows.take(features), axis=0)
            + self.intercepts
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-coordinate learning rates and elastic-net penalties. Intercepts are not penalised."""

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int = 2
    min_steps: int = 5_000

    def _weights(
        self, z: np.ndarray, grad_norms: np.ndarray, l1: float, l2: float
    ) -> np.ndarray:
        """Return the weights minimising the cumulative linearised loss plus penalties: zero where ``|z| <= l1``."""
        return (np.clip(z, -l1, l1) - z) / ((self.beta + grad_norms) / self.alpha + l2)

    def _advance(
        self, state: np.ndarray, weights: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        z, grad_norms = state
        new_norms = np.sqrt(grad_norms**2 + gradient**2)
        return np.stack(
            [z + gradient - (new_norms - grad_norms) / self.alpha * weights, new_norms]
        )

    def fit(
        self,
        vectors: Sequence[SparseVector],
        targets: Sequence[int],
        num_classes: int,
        num_features: int,
    ) -> LinearModel:
        """Train with deterministic shuffling for ``epochs`` epochs, or more if needed to reach ``min_steps``."""
        present = np.zeros(num_features, bool)
        for features, _ in vectors:
            present[features] = True
        slots = present.cumsum() - 1
        state = np.zeros((2, present.sum(), num_classes), np.float32)
        intercept_state = np.zeros((2, num_classes))
        rng = np.random.RandomState(0)
        for _ in range(
            max(self.epochs, ceil(self.min_steps / len(vectors))) if vectors else 0
        ):
            for example in rng.permutation(len(vectors)):
                features, values = vectors[example]
                feature_slots = slots[features]
                feature_state = state.take(feature_slots, axis=1)
                weights = self._weights(*feature_state, self.l1, self.l2)
                intercepts = self._weights(*intercept_state, 0, 0)
                error = softmax(values @ weights + intercepts).astype(np.float32)
                error[targets[example]] -= 1
                state[:, feature_slots] = self._advance(
                    feature_state, weights, values[:, None] * error
                )
                intercept_state = self._advance(intercept_state, intercepts, error)

        weights = self._weights(*state, self.l1, self.l2)
        active = weights.any(axis=1)
        rows = np.zeros(num_features, np.int32)
        rows[np.flatnonzero(present)[active]] = np.arange(1, active.sum() + 1)
        weight_table = np.vstack([np.zeros((1, num_classes)), weights[active]])
        return LinearModel(rows, weight_table, self._weights(*intercept_state, 0, 0))
