"""Test top-k search against a brute-force reference that scores every pair."""

from __future__ import annotations

import random
from math import floor, inf, isfinite, nan

import pytest

from keelmark.frames import create_local_dataframe
from keelmark.llm import queries, search
from keelmark.llm.statements import NEAREST_EMBEDDINGS_SQL
from tests.compare import assert_frames_equal, values
from tests.llm.corpus import get_physical_plan, run_sql, with_clashing_columns

COLUMNS = ("query_id", "rank", "id", "score")
DENSE_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(
    query_vectors: dict[int, dict], corpus_vectors: dict[int, dict], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            vec_id: sum(query.get(term, 0) * weight for term, weight in vector.items())
            for vec_id, vector in corpus_vectors.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    actual = queries.nearest_embeddings(spark, sample_dir)
    assert_frames_equal(actual, run_sql(NEAREST_EMBEDDINGS_SQL, sample_dir))
    assert not any(
        operator in get_physical_plan(actual) for operator in ("Broadcast", "Cartesian")
    )


@pytest.mark.parametrize("block_entries", [60, 10**6])
def test_handles_edge_case_vectors_and_ties_across_block_sizes(
    spark, monkeypatch, block_entries
):
    monkeypatch.setattr(search, "QUERY_BLOCK_ENTRIES", block_entries)
    monkeypatch.setattr(search, "CORPUS_BLOCK_ENTRIES", block_entries)
    rng = random.Random(0)
    dense = [
        None,
        [],
        [0.0] * 4,
        [nan, 1.0],
        [-inf],
        [None, 1.0],
        [-0.001],
        [1.0] * 9,
        *[[0.5, -0.25, 0.0, 1.0]] * 30,
    ]
    dense += [[rng.randint(-2, 2) / 2 for _ in range(4)] for _ in range(60)]
    rows = list(enumerate(dense, -10))
    vectors_df = search.quantized_vectors(
        with_clashing_columns(create_local_dataframe(spark, rows, DENSE_SCHEMA)),
        "vec_id",
        "embedding",
    )
    quantized = {
        vec_id: {term: floor(256 * x) for term, x in enumerate(vector)}
        for vec_id, vector in rows
        if vector is not None and all(x is not None and isfinite(x) for x in vector)
    }
    assert values(
        search.top_k(vectors_df.union(vectors_df), vectors_df, 5), *COLUMNS
    ) == brute_force_top_k(quantized, quantized, 5)


def test_handles_sparse_float_weights_and_k_larger_than_corpus(spark):
    vectors = {
        1: {10**12: 0.5, 3: 2.0},
        2: {3: -1.5},
        3: {7: 1.0},
        4: {10**12: 4.0, 7: 0.25},
    }
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    rows += [
        (None, [3], [1.0]),
        (5, None, None),
        (6, [3], [nan]),
        (7, [None], [1.0]),
        (8, [3, 7], [1.0]),
    ]
    vectors_df = create_local_dataframe(
        spark, rows, "id bigint, terms array<bigint>, weights array<double>"
    )
    assert values(
        search.top_k(vectors_df, vectors_df, 9), *COLUMNS
    ) == brute_force_top_k(vectors, vectors, 9)
    assert values(
        search.top_k(vectors_df.filter("id = 4"), vectors_df, 1, exclude_self=False),
        "id",
    ) == [4]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = search.quantized_vectors(
        create_local_dataframe(spark, [(0, [1.0])], DENSE_SCHEMA), "vec_id", "embedding"
    )
    for query_df, corpus_df in (
        (single_df, single_df),
        (single_df, single_df.limit(0)),
        (single_df.limit(0), single_df),
    ):
        assert values(search.top_k(query_df, corpus_df, 5), *COLUMNS) == []
