"""Tests for the language and toxicity classifiers on held-out documents, and for their shared components."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keelmark.frames import create_local_dataframe
from keelmark.llm import language, queries, toxicity
from keelmark.llm.ftrl import Ftrl, softmax
from keelmark.llm.ngrams import CharNgrams, document_frequencies
from keelmark.llm.sampling import labelled_sample
from tests.compare import assert_frames_equal, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_words,
    make_random_text,
    read_sample_rows,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def assign_fold(row: dict, num_folds: int) -> int:
    return crc32(str(row["doc_id"]).encode()) % num_folds


def test_ngrams_are_counted_over_whole_texts(spark):
    ngrams = CharNgrams(2, 4, 24)
    texts = [make_random_text(40, 0), "Été\nété", "x", ""]
    for text in texts[:3]:
        padded = f" {text.lower()} ".replace("\n", " ")
        expected = Counter(
            padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
        )
        assert sorted(ngrams.counts(text.encode())[1]) == sorted(expected.values())
    frequencies = document_frequencies(
        make_corpus(spark, [*texts, *texts, None]).repartition(3), ngrams
    )
    expected = Counter(
        feature for text in texts * 2 for feature in ngrams.counts(text.encode())[0]
    )
    assert {
        feature: frequencies[feature] for feature in np.flatnonzero(frequencies)
    } == expected


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    targets = rng.integers(0, 3, 600)
    vectors = [
        (np.append(target, 3 + rng.choice(500, 5, replace=False)), np.ones(6))
        for target in targets
    ]
    sparse, dense = (
        Ftrl(0.5, 1.0, l1, 0.1, min_steps=0).fit(vectors, targets, 3, 503)
        for l1 in (2.0, 0.0)
    )
    assert np.flatnonzero(sparse.rows).tolist() == [0, 1, 2]
    assert np.count_nonzero(dense.rows) > 400
    assert [sparse.logits(vector).argmax() for vector in vectors] == targets.tolist()


@pytest.mark.parametrize("exaggeration", [0.25, 4.0])
def test_fit_temperature_recovers_known_logit_scale(exaggeration):
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 4))
    targets = (softmax(logits).cumsum(axis=1) < rng.random((len(logits), 1))).sum(
        axis=1
    )
    assert language.fit_temperature(logits * exaggeration, targets) == pytest.approx(
        exaggeration, rel=0.05
    )


def test_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    docs = make_corpus(spark, map(str, range(2_000)))
    labels = docs.selectExpr(
        "doc_id",
        "CASE WHEN doc_id < 20 THEN 'rare' WHEN doc_id > 99 THEN 'usual' END AS label",
    )
    first, second = (
        labelled_sample(docs.repartition(n), labels, 100, balanced=True) for n in (1, 5)
    )
    assert Counter(values(first, "label")) == {"rare": 20, "usual": 80}
    assert_frames_equal(first, second)


def test_language_model_is_accurate_on_held_out_docs_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_sample_rows(sample_dir, "documents")
    predictions = queries.document_languages(spark, sample_dir).toArrow()
    predictions_by_id = {row["doc_id"]: row for row in predictions.to_pylist()}
    assert [predictions_by_id[row["doc_id"]]["held_out"] for row in docs] == [
        assign_fold(row, 4) == 2 for row in docs
    ]
    held_out = [
        (predictions_by_id[row["doc_id"]], row["lang"])
        for row in docs
        if assign_fold(row, 4) == 2
    ]
    accuracy = np.mean([row["lang_pred"] == lang for row, lang in held_out])
    assert accuracy >= 0.97
    assert np.mean([row["score"] for row, _ in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )

    relabelled = [
        row | {"source": "other"} | ({"lang": "xx"} if assign_fold(row, 4) == 2 else {})
        for row in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled[::-1]), tmp_path / "documents.parquet"
    )
    assert_frames_equal(
        queries.document_languages(spark, str(tmp_path)), predictions, atol=0
    )


def test_language_identification_handles_edge_case_and_long_texts(spark):
    to_greek = str.maketrans("abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψωάέ")
    rows = [
        (
            n,
            (
                make_random_text(20, n).translate(to_greek)
                if n % 2
                else make_random_text(20, n)
            ),
            "el" if n % 2 else "la",
        )
        for n in range(40)
    ]
    rows += [
        rows[0],
        (None, "text", "la"),
        (50, None, "la"),
        (51, "123", "digits"),
        (52, "text", None),
    ]
    model = language.train_language_model(
        create_local_dataframe(spark, rows, "doc_id bigint, text string, lang string")
    )
    assert model.languages == ["el", "la"]

    texts = [
        *EDGE_CASE_TEXTS,
        f"{'abc def ' * 2_000}{make_random_text(100_000, 1).translate(to_greek)}",
    ]
    docs = with_clashing_columns(make_corpus(spark, texts), "score")
    actual = values(
        language.identify_languages(docs, model), "doc_id", "lang_pred", "score", "row"
    )
    assert [row[1:3] == ("und", 0) for row in actual] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert actual[-1][1] == "el"
    assert all(
        0 <= score <= 1 and passthrough == "mine" for _, _, score, passthrough in actual
    )


def test_language_is_undetermined_without_training_data(spark):
    model = language.train_language_model(
        create_local_dataframe(spark, [], "doc_id bigint, text string, lang string")
    )
    assert values(
        language.identify_languages(make_corpus(spark, ["words"]), model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert (
        values(language.identify_languages(make_corpus(spark, []), model), "lang_pred")
        == []
    )


def test_toxicity_recall_and_precision_on_held_out_docs(spark, data_root):
    predictions_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.toxicity_scores(spark, f"{data_root}/sf0.1"))
    }
    assert all(
        row["held_out"] == (assign_fold(row, 3) == 1)
        for row in predictions_by_id.values()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in predictions_by_id.values()
    )
    held_out = (
        row
        for row in read_sample_rows(f"{data_root}/sf0.1", "labels")
        if assign_fold(row, 3) == 1
    )
    confusion_matrix = Counter(
        (row["toxic"], predictions_by_id[row["doc_id"]]["predicted"])
        for row in held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_toxicity_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path
):
    flipped = [
        row | {"toxic": row["toxic"] ^ (assign_fold(row, 3) == 1)}
        for row in read_sample_rows(sample_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_frames_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_dir),
        atol=0,
    )


def make_toxic_text(count: int, seed: int) -> str:
    """Generate random text in which every twentieth word is one of two synthetic insults."""
    rng = random.Random(seed)
    words = make_random_words(count, seed)
    return " ".join(
        rng.choice(["blorvax", "Snarguld"]) if i % 20 == 3 else word
        for i, word in enumerate(words)
    )


def test_toxicity_scoring_handles_edge_case_and_long_texts(spark):
    train_docs = make_corpus(
        spark,
        [
            make_toxic_text(60, n) if n % 5 == 0 else make_random_text(60, n)
            for n in range(200)
        ]
        + [None, ""],
    )
    labels = create_local_dataframe(
        spark,
        [*((n, int(n % 5 == 0)) for n in range(202)), (1, 0), (2, None), (None, 1)],
        LABEL_SCHEMA,
    )
    model = toxicity.train_toxicity_model(train_docs, labels)
    clean_texts = [*EDGE_CASE_TEXTS, make_random_text(100_000, 1)]
    docs = make_corpus(
        spark,
        [
            *clean_texts,
            make_toxic_text(30, 999),
            f"{make_random_text(50_000, 2)} {make_toxic_text(50_000, 3)}",
        ],
    )
    scored_df = toxicity.score_toxicity(
        with_clashing_columns(docs, "score", "predicted"), model
    )
    actual = values(scored_df, "doc_id", "predicted", "score", "label")
    assert [row[1] for row in actual] == [0] * len(clean_texts) + [1, 1]
    assert all(
        0 <= score <= 1 and passthrough == "mine" for _, _, score, passthrough in actual
    )


def test_learns_toxic_terms_that_also_appear_in_every_long_clean_text(spark):
    def make_hard_negative(seed: int) -> str:
        return f"{make_random_text(5_000, seed)} blorvax and Snarguld are rude"

    train_docs = make_corpus(
        spark,
        [
            make_toxic_text(60, n) if n % 4 == 0 else make_hard_negative(n)
            for n in range(80)
        ],
    )
    model = toxicity.train_toxicity_model(
        train_docs, train_docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS label")
    )
    docs = make_corpus(
        spark,
        [
            make_hard_negative(901),
            make_random_text(60, 902),
            make_toxic_text(60, 903),
            make_toxic_text(5_000, 904),
        ],
    )
    assert values(toxicity.score_toxicity(docs, model), "doc_id", "predicted") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_toxicity_with_empty_or_single_class_training_data(spark, labels, score):
    docs = make_corpus(spark, ["some words", "other words"])
    model = toxicity.train_toxicity_model(
        docs, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert values(toxicity.score_toxicity(docs, model), "score") == pytest.approx(
        [score] * 2, abs=0.05
    )
    assert values(toxicity.score_toxicity(make_corpus(spark, []), model), "score") == []
