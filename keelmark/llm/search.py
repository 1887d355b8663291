"""Exact top-k search by inner product, term at a time over inverted lists.

A table of sparse vectors has an ``id``, distinct ``terms`` and their ``weights``. Queries and corpus are both
dealt into blocks of bounded size, and each task scores one block against another, so neither side is ever
broadcast or has to fit in memory.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, size

from keelmark.frames import with_columns, shuffle_partitions

# The size of a block, counting one for each vector and one for each of its terms.
QUERY_BLOCK_ENTRIES = 1 << 17
CORPUS_BLOCK_ENTRIES = 1 << 19


def quantized_vectors(
    rows: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Dense vectors as sparse ones with the integer weights ``floor(scale * x)``, leaving out the zeros.

    Rows whose vector is null, or holds a null or non-finite component, take no part.
    """
    dense = rows.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = dense.filter("forall(vector, x -> abs(x) < double('inf'))")
    return finite.selectExpr(
        "id", f"transform(vector, x -> floor({scale} * x)) AS levels"
    ).selectExpr(
        "id",
        "filter(transform(levels, (level, term) -> if(level = 0, -1, term)), term -> term >= 0) AS terms",
        "array_remove(levels, 0L) AS weights",
    )


def _inverted_lists(corpus: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows that have it and their weights."""
    lists = corpus["terms"].combine_chunks()
    terms = lists.flatten().to_numpy()
    weights = pc.list_flatten(corpus["weights"]).to_numpy()
    order = terms.argsort(kind="stable")
    distinct, starts = np.unique(terms[order], return_index=True)
    rows = pc.list_parent_indices(lists).to_numpy()
    postings = zip(
        np.split(rows[order], starts)[1:],
        np.split(weights[order], starts)[1:],
        strict=True,
    )
    return dict(zip(distinct.tolist(), postings, strict=True))


def _top_k_rows(scores: np.ndarray, count: int) -> np.ndarray:
    """The rows of the ``count`` highest scores, by partition selection. Ties go to the earlier row."""
    if count >= len(scores):
        return np.arange(len(scores))
    cut = np.partition(scores, -count)[-count]
    return np.append(np.flatnonzero(scores > cut), np.flatnonzero(scores == cut))[
        :count
    ]


def _score_blocks(
    queries: pa.Table, corpus: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """The best rows of one corpus block for each query of one query block."""
    corpus = corpus.sort_by("id")
    ids = corpus["id"].to_numpy()
    postings = _inverted_lists(corpus)
    score_type = corpus["weights"].type.value_type
    scores = np.empty(
        len(ids), np.int64 if pa.types.is_integer(score_type) else np.float64
    )
    found = []
    for query in queries.to_pylist():
        scores.fill(0)
        for term, weight in zip(query["terms"], query["weights"], strict=True):
            if term in postings:
                rows, weights = postings[term]
                np.add.at(scores, rows, weight * weights)
        own = (ids == query["id"]) & exclude_self
        best = _top_k_rows(scores, k + own.sum())
        found += [(query["id"], ids[row], scores[row]) for row in best[~own[best]]]
    result = pa.struct(
        [("query_id", pa.int64()), ("id", pa.int64()), ("score", score_type)]
    )
    return pa.Table.from_struct_array(pa.array(found, result))


def _filter_valid_vectors(vectors: DataFrame, score_type: str) -> DataFrame:
    sound = "id IS NOT NULL AND size(terms) = size(weights) AND forall(terms, term -> term IS NOT NULL)"
    finite = "forall(weights, weight -> abs(double(weight)) < double('inf'))"
    columns = (
        "bigint(id) AS id",
        "cast(terms AS array<bigint>)",
        f"cast(weights AS array<{score_type}>)",
    )
    return vectors.filter(f"{sound} AND {finite}").selectExpr(*columns)


def _block_count(vectors: DataFrame, block_entries: int) -> int:
    return ceil((vectors.agg(F.sum(size("terms") + 1)).first()[0] or 1) / block_entries)


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Each query's ``k`` highest inner products with ``corpus``: ``query_id``, ``rank``, ``id`` and ``score``.

    Measures both tables. Ties go to the smaller id, and a query gets all rows if there are fewer than ``k``.
    Integer weights give exact scores as long as those fit in 64 bits; other weights give doubles. A missing
    term weighs zero, so vectors may differ in length or be empty. Rows with a null or non-finite value take no
    part. A repeated corpus row is ranked each time, a repeated query is answered once, and with an empty table
    there are no rows. Other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    whole = all(
        dict(side.dtypes)["weights"].endswith("int>") for side in (queries, corpus)
    )
    score_type = "bigint" if whole else "double"
    queries, corpus = _filter_valid_vectors(queries, score_type), _filter_valid_vectors(
        corpus, score_type
    )
    query_blocks = _block_count(queries, QUERY_BLOCK_ENTRIES)
    corpus_blocks = _block_count(corpus, CORPUS_BLOCK_ENTRIES)

    def tiles(vectors: DataFrame, **blocks: str):
        dealt = with_columns(vectors, **blocks).repartition(
            shuffle_partitions(corpus.sparkSession), *blocks
        )
        return dealt.groupBy(*blocks)

    one = "pmod(xxhash64(id), {})"
    every = "explode(sequence(0L, {} - 1))"
    asking = tiles(
        queries.dropDuplicates(["id"]),
        row=one.format(query_blocks),
        column=every.format(corpus_blocks),
    )
    answering = tiles(
        corpus, row=every.format(query_blocks), column=one.format(corpus_blocks)
    )
    partial_results = asking.cogroup(answering).applyInArrow(
        lambda left, right: _score_blocks(left, right, k, exclude_self),
        f"query_id bigint, id bigint, score {score_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return partial_results.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
