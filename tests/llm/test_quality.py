"""Test text statistics against a pure Python reference, and learned rules against known rules and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import struct

from keelmark.frames import create_local_dataframe
from keelmark.llm import quality, queries, tables
from keelmark.llm.decision_list import Condition, Rule, first_match, learn_rules
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    make_random_text,
    read_sample_rows,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_statistics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_for_edge_case_long_and_borderline_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["a a a", "a a a a", "a b c A B C", "x\nx\n \n \nx\r\nx", "<a> & $5 | 1% #*"],
        *[
            make_random_text(49, 0),
            make_random_text(50, 0),
            make_random_text(100_000, 0) + " and so on" * 3,
        ],
        *(
            f"{make_random_text(25, 1)} {make_random_text(n_filler_words, 2)} {make_random_text(25, 1)}"
            for n_filler_words in (49, 50)
        ),
        *("".join(rng.choices("ab  \n#", k=rng.randint(0, 150))) for _ in range(200)),
    ]
    evaluated_df = quality.evaluate_quality(make_corpus(spark, texts), [])
    actual = values(
        evaluated_df,
        "doc_id",
        *(f"quality.{name}" for name in BASE_COLUMNS),
        "NOT quality.kept",
    )
    assert actual == [
        (doc_id, *(stats := compute_base_statistics(text)), stats[-1])
        for doc_id, text in enumerate(texts)
    ]
    assert not re.search(
        "Python|Pandas|MapInArrow|Exchange", get_physical_plan(evaluated_df)
    )


def test_quality_query_computes_statistics_for_all_sample_documents(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    expected = sorted(
        (row["doc_id"], *compute_base_statistics(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    )
    assert values(verdicts, "doc_id", *BASE_COLUMNS) == expected
    assert set(values(verdicts, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs = tables.read_documents(spark, sample_dir)
    labels = tables.read_labels(spark, sample_dir, "quality")
    rules = quality.learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    holdout_df = quality.evaluate_quality(docs, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        values(holdout_df.where("NOT quality.base_failed"), "label", "quality.kept")
    )
    assert confusion_matrix[0, False] >= max(5, 9 * confusion_matrix[0, True])
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]


def test_recovers_known_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(4_000) for name in "abcd"} for _ in range(2))

    def compute_true_labels(features):
        return (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)

    rules = learn_rules(train, compute_true_labels(train) ^ (rng.random(4_000) < 0.05))
    assert 2 <= len(rules) <= 3
    assert (
        np.any([rule.covers(holdout) for rule in rules], axis=0)
        == compute_true_labels(holdout)
    ).mean() > 0.98


@pytest.mark.parametrize(
    ("size", "share"), [(0, 0.5), (1, 1.0), (500, 0.0), (500, 1.0), (3_000, 0.2)]
)
def test_learns_no_rules_from_uninformative_data(size, share):
    rng = np.random.default_rng(0)
    assert (
        learn_rules(
            {"a": rng.random(size), "tied": np.ones(size)}, rng.random(size) < share
        )
        == []
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Condition("a", True, 1.0), Condition("b", False, 0.0))),
        Rule((Condition("a", True, 0.5),)),
    ]
    df = create_local_dataframe(
        spark, [(0.5, 0.0), (1.0, 0.0), (2.0, 0.0), (2.0, 1.0)], "a double, b double"
    )
    result = df.withColumn("rule", first_match(rules, struct("a", "b")))
    assert [row[2] for row in values(result, "a", "b", "rule")] == [
        None,
        "a > 0.5",
        "a > 1 AND b <= 0",
        "a > 0.5",
    ]


def test_drop_low_quality_preserves_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(
        make_corpus(
            spark, [make_random_text(60, 0), make_random_text(60, 1).upper(), None]
        ),
        "quality",
        "kept",
    )
    filtered_df = quality.drop_low_quality(
        docs, [Rule((Condition("upper_case_share", True, 0.5),))]
    )
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id", "quality") == [(0, "mine")]
    invalid_labels = create_local_dataframe(
        spark, [(0, None), (None, 0), (99, 1)], "doc_id bigint, label int"
    )
    assert (
        quality.learn_quality_rules(docs, invalid_labels)
        == quality.learn_quality_rules(make_corpus(spark, []), invalid_labels)
        == []
    )
    assert quality.drop_low_quality(make_corpus(spark, []), []).count() == 0
