"""Test sketch estimates against exact Jaccard similarity and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from keelmark.frames import create_local_dataframe
from keelmark.llm import groups, hyperminhash, queries
from keelmark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from keelmark.llm.statements import NEAR_DUPLICATES_SQL
from tests.compare import assert_frames_equal, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    make_random_words,
    make_random_text,
    run_sql,
    reference_connected_components,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(texts: list[str | None], width: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    pairs = combinations(
        [doc_id for doc_id, doc_shingles in enumerate(shingles) if doc_shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def make_overlapping_sketches(
    n_shared: int, n_unique: int, seed: int
) -> hyperminhash.Sketches:
    """Sketch two random sets with ``n_shared`` elements in common and ``n_unique`` elements unique to each."""
    hashes = np.random.default_rng(seed).integers(
        0, 1 << 64, n_shared + 2 * n_unique, np.uint64
    )
    return hyperminhash.Sketches(
        [
            hyperminhash.sketch(np.sort(subset))
            for subset in (hashes[n_unique:], hashes[:-n_unique])
        ],
        0.8,
    )


@pytest.mark.parametrize(
    ("shared", "own"), [(8, 1), (80, 10), (8_000, 1_000), (1_000, 4_500)]
)
def test_jaccard_estimates_are_unbiased(shared, own):
    estimates = [
        make_overlapping_sketches(shared, own, seed).jaccard(0, np.array([1]))[0]
        for seed in range(300)
    ]
    assert np.mean(estimates) == pytest.approx(shared / (shared + 2 * own), abs=0.006)


def test_expected_collisions_match_observed_collisions_for_disjoint_sets():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, (400, 3_000), np.uint64)
    registers = np.frombuffer(
        b"".join(map(hyperminhash.sketch, np.sort(hashes))), hyperminhash.SKETCH
    )["registers"]
    collisions = [
        (registers[row + 1 :] == registers[row]).sum(axis=1)
        for row in range(len(registers))
    ]
    assert np.concatenate(collisions).mean() == pytest.approx(
        hyperminhash.expected_collisions(3_000, np.array([3_000]))[0], 0.1
    )


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10), (4_000, 500)])
def test_sketches_have_no_false_negatives_at_threshold(shared, own):
    assert all(
        len(make_overlapping_sketches(shared, own, seed).matches(0, np.array([1])))
        for seed in range(1_000)
    )


def test_near_duplicates_query_matches_reference_sql(spark, sample_dir):
    actual = queries.near_duplicates(spark, sample_dir).toArrow()
    assert_frames_equal(actual, run_sql(NEAR_DUPLICATES_SQL, sample_dir))
    assert 50 < actual["kept"].to_pylist().count(False) < 500


@pytest.mark.parametrize("width", [2, 5])
def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark, width):
    boundary_words = make_random_words(99 + width, 1)
    chain_words = make_random_words(400, 2)
    long_doc_words = make_random_words(60_000, 3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Same WORDS", "same\twords\n", "ÉTÉ", "été"],
        *(
            " ".join(words)
            for words in (
                boundary_words,
                boundary_words[:-20],
                boundary_words[21:],
                long_doc_words,
                replace_random_words(long_doc_words, 500, 4),
            )
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(280, -1, -8)),
    ]
    expected = brute_force_near_duplicates(texts, width)
    assert (
        values(near_duplicate_groups(make_corpus(spark, texts), width), *COLUMNS)
        == expected
    )
    base_id = texts.index(" ".join(boundary_words))
    assert [row[2] for row in expected[base_id : base_id + 3]] == [
        base_id,
        base_id,
        base_id + 2,
    ]


def test_group_exceeding_block_size_stays_connected(no_broadcast, monkeypatch):
    """Most documents are similar to one base text. Some are connected by a single edge, and some just miss the threshold."""
    monkeypatch.setattr(groups, "BLOCK_MEMBERS", 12)
    monkeypatch.setattr(groups, "PROBES", 3)
    base = make_random_words(150, 0)
    variants = [
        replace_random_words(base, 1 + seed % 11, seed) for seed in range(1, 130)
    ]
    outliers = [
        replace_random_words(words, 7, 1_000 + seed)
        for seed, words in enumerate(variants[::3])
    ]
    texts = [
        *map(" ".join, outliers + variants),
        *[make_random_text(30, 7)] * 100,
        *(make_random_text(60, seed) for seed in range(2_000, 2_030)),
    ]
    expected = brute_force_near_duplicates(texts, 2)
    assert (
        values(near_duplicate_groups(make_corpus(no_broadcast, texts), 2), *COLUMNS)
        == expected
    )
    assert 10 < sum(row[3] for row in expected[: len(outliers + variants)]) < 80


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text(80, 0)
    rows = [
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (None, text),
        (None, text),
        (3, None),
        (4, None),
        (5, ""),
    ]
    docs = with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"), *COLUMNS[1:]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, None, 3, 4, 5, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(near_duplicate_groups(make_corpus(spark, [])), *COLUMNS) == []
