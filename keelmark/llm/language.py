"""Identifies the language of a text by logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keelmark.llm.batches import map_texts
from keelmark.llm.ftrl import Ftrl, LinearModel, SparseVector, collect_examples, softmax
from keelmark.llm.ngrams import CharNgrams, document_frequencies
from keelmark.llm.sampling import labelled_sample

UNDETERMINED = "und"

NGRAMS = CharNgrams(shortest=1, longest=3, bits=18)
OPTIMIZER = Ftrl(alpha=1.0, beta=0.1, l1=0.02, l2=0.01)

# Every fifth example of each language is held out of training for temperature calibration.
_CALIBRATION_STRIDE = 5

_LETTER = regex.compile(r"\p{L}")
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class TfIdf:
    ngrams: CharNgrams
    idf: np.ndarray

    def vector(self, text: bytes) -> SparseVector:
        """Return the L2-normalised TF-IDF vector of ``text``, using sublinear term frequencies."""
        features, counts = self.ngrams.counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, values / (np.sqrt(values @ values) or np.float32(1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    features: TfIdf
    regression: LinearModel
    temperature: float

    def predict(self, text: bytes) -> tuple[str, float]:
        if not self.languages or not _LETTER.search(text.decode(errors="replace")):
            return UNDETERMINED, 0.0
        probabilities = softmax(
            self.regression.logits(self.features.vector(text)) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature for ``logits`` that minimises cross-entropy on ``targets`` (Guo et al., 2017).

    Label smoothing adds a pseudocount of one error; otherwise perfect accuracy would drive the temperature to zero.
    The loss is convex in the inverse temperature, so the minimum is found by bisection on its derivative.
    """
    num_examples, num_classes = logits.shape
    if num_examples == 0 or num_classes < 2:
        return 1.0
    smoothing = 1 / (num_examples + 2)
    smoothed_targets = np.where(
        np.arange(num_classes) == targets[:, None],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        overconfident = ((softmax(logits / mid) - smoothed_targets) * logits).sum() > 0
        low, high = (mid, high) if overconfident else (low, mid)
    return mid


def train_language_model(
    docs: DataFrame,
    max_examples: int = 5_000,
    ngrams: CharNgrams = NGRAMS,
    optimizer: Ftrl = OPTIMIZER,
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang``. Runs Spark jobs.

    Document frequencies are computed over all labelled rows. The regression and its temperature are fitted on a
    roughly class-balanced sample of at most ``max_examples`` rows, excluding texts with no letters.
    If there are no examples, the model has no languages.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    frequencies = document_frequencies(labelled, ngrams)
    vectorizer = TfIdf(
        ngrams,
        (1 + np.log((1 + labelled.count()) / (1 + frequencies))).astype(np.float32),
    )

    sample = labelled_sample(
        labelled,
        labelled.selectExpr("doc_id", "lang AS label"),
        max_examples,
        balanced=True,
    )
    vectors, labels = collect_examples(
        sample.filter(r"text RLIKE '\\p{L}'"), vectorizer.vector
    )
    languages = sorted(set(labels))
    targets = np.array([languages.index(label) for label in labels], int)
    holdout_mask = np.zeros(len(targets), bool)
    for language in range(len(languages)):
        holdout_mask[
            np.flatnonzero(targets == language)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True

    train_vectors = [vectors[row] for row in np.flatnonzero(~holdout_mask)]
    regression = optimizer.fit(
        train_vectors, targets[~holdout_mask], len(languages), ngrams.size
    )
    logits = np.array(
        [regression.logits(vectors[row]) for row in np.flatnonzero(holdout_mask)]
    )
    temperature = fit_temperature(
        logits.reshape(holdout_mask.sum(), len(languages)), targets[holdout_mask]
    )
    return LanguageModel(languages, vectorizer, regression, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score`` to every row, based only on its full text.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties go to the first language in code point order. Rows are scored independently, including
    duplicates, and existing columns with these two names are overwritten.
    """

    def predict_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(list(map(model.predict, texts)), _PREDICTION_TYPE)

    prediction = map_texts(
        "text", lambda: predict_batch, "lang_pred string, score double"
    )
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})
