"""Approximate nearest-neighbour search for gas products, by cosine similarity of their return profiles.

Uses an inverted file (IVF) index, with cell centroids fitted by a few k-means iterations. Each product is indexed
in its nearest cell, probes several of the nearest, and is compared exactly with the products indexed there. Large
cells are split into blocks, so no task holds more than two blocks of profiles and a query still covers the whole cell.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from keelmark.frames import with_columns, aliased_expressions, shuffle_partitions
from keelmark.models.profiles import BLOCK_ROWS, ReturnProfiles
from keelmark.sources.scratch import materialize

# The cell count is the square root of the product count, capped here to bound the centroids sent to each task.
MAX_CELLS = 4_096

# Each product probes 2 * sqrt(cell count) cells, and at least this many.
MIN_PROBES = 12

# Target number of tiles (pairs of blocks) per task, regardless of the product count.
TILES_PER_TASK = 4

_KMEANS_ITERATIONS = 2
_CANDIDATE_SCHEMA = "product string, proxy string, similarity double"


def _assign_nearest_cells(
    profiles: ReturnProfiles, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add a ``cells`` column with each profile's ``num_probes`` nearest cells, nearest first."""
    iter_blocks = profiles.blocks()
    half_sq_norms = (centroids**2).sum(axis=1) / 2

    def assign_cells(batches):
        for block, matrix in iter_blocks(batches):
            nearest = np.argsort(
                half_sq_norms - matrix @ centroids.T, axis=1, kind="stable"
            )[:, :num_probes]
            yield block.append_column("cells", pa.array(list(nearest)))

    return profiles.rows.mapInArrow(
        assign_cells, f"{profiles.rows.schema.toDDL()}, cells array<bigint>"
    )


def _compute_cell_means(assignments: DataFrame, days: np.ndarray) -> np.ndarray:
    """Return the mean profile of each non-empty ``cell``. Sums are rounded to mask summation-order differences."""
    entries = assignments.selectExpr(
        "cell", "posexplode(arrays_zip(days, returns)) AS (place, entry)"
    )
    aggregates = aliased_expressions(
        total="round(sum(entry.returns), 9)", members="count_if(place = 0)"
    )
    sums = entries.groupBy("cell", "entry.days").agg(*aggregates).toArrow()
    cells, row_indices = np.unique(sums["cell"].to_numpy(), return_inverse=True)
    totals = np.zeros((len(cells), len(days)))
    totals[row_indices, np.searchsorted(days, sums["days"].to_numpy())] = sums[
        "total"
    ].to_numpy()
    return totals / np.bincount(row_indices, sums["members"].to_numpy())[:, None]


def _fit_centroids(profiles: ReturnProfiles, num_cells: int) -> np.ndarray:
    centroids = _compute_cell_means(
        with_columns(profiles.rows, cell=f"pmod(xxhash64(product), {num_cells})"),
        profiles.days,
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _compute_cell_means(
            with_columns(
                _assign_nearest_cells(profiles, centroids, 1), cell="cells[0]"
            ),
            profiles.days,
        )
    return centroids


def _make_top_k_search(
    profiles: ReturnProfiles, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile search. It returns up to ``k + 1`` neighbours per query, to allow for a self-match."""
    iter_blocks = profiles.blocks()
    schema = pa.schema(
        {"product": pa.string(), "proxy": pa.string(), "similarity": pa.float64()}
    )

    def search_top_k(queries, indexed):
        batches = []
        for index_block, index_matrix in iter_blocks(
            indexed.sort_by("product").to_batches()
        ):
            for query_block, query_matrix in iter_blocks(queries.to_batches()):
                similarities = (query_matrix @ index_matrix.T).round(12)
                row_indices = np.arange(len(query_matrix))
                for _ in range(min(k + 1, len(index_matrix))):
                    best = similarities.argmax(axis=1)
                    columns = [
                        query_block["product"],
                        index_block["product"].take(best),
                        similarities[row_indices, best],
                    ]
                    batches.append(pa.record_batch(columns, schema=schema))
                    similarities[row_indices, best] = -np.inf
        return pa.Table.from_batches(batches, schema)

    return search_top_k


def _generate_candidates(
    profiles: ReturnProfiles, assignments: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Generate proxy candidates by comparing every query block with every index block of the same cell."""
    queries = with_columns(assignments, cell="explode(cells)").drop("cells")
    # Among products with identical profiles, only the first k + 1 by name can be selected as proxies.
    ranked = with_columns(
        assignments,
        twin="row_number() OVER (PARTITION BY days, returns ORDER BY product)",
        cell="cells[0]",
    )
    indexed = materialize(ranked.filter(f"twin <= {k + 1}").drop("twin", "cells"))

    def count_blocks_per_cell(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(count("*") / block_rows).alias(alias))

    grid = materialize(
        count_blocks_per_cell(queries, "rows").join(
            count_blocks_per_cell(indexed, "columns"), "cell"
        )
    )
    (num_tiles,) = grid.selectExpr("coalesce(sum(`rows` * `columns`), 0)").first()
    num_partitions = max(
        ceil(num_tiles / TILES_PER_TASK), shuffle_partitions(assignments.sparkSession)
    )

    def group_by_tile(df: DataFrame, **block_exprs: str):
        tiled = with_columns(df.join(broadcast(grid), "cell"), **block_exprs).drop(
            "rows", "columns"
        )
        return tiled.repartition(num_partitions, "cell", *block_exprs).groupBy(
            "cell", *block_exprs
        )

    hashed_block = "pmod(xxhash64(product), {})"
    all_blocks = "explode(sequence(0, {} - 1))"
    query_tiles = group_by_tile(
        queries, row=hashed_block.format("rows"), column=all_blocks.format("columns")
    )
    index_tiles = group_by_tile(
        indexed, row=all_blocks.format("rows"), column=hashed_block.format("columns")
    )
    return (
        query_tiles.cogroup(index_tiles)
        .applyInArrow(_make_top_k_search(profiles, k), _CANDIDATE_SCHEMA)
        .filter("product <> proxy")
    )


def find_proxy_products(
    returns: DataFrame, k: int = 3, min_moves: int = 30, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the top ``k`` proxies for each product with at least ``min_moves`` non-zero returns. Runs Spark jobs.

    Neighbour selection is approximate, but the reported similarities are exact.
    """
    all_profiles = ReturnProfiles.of(returns)
    eligible = all_profiles.rows.filter(
        f"size(array_remove(returns, 0D)) >= {max(min_moves, 1)}"
    )
    with_norms = with_columns(
        eligible,
        length="explode(array(sqrt(aggregate(returns, 0D, (sum, x) -> sum + x * x))))",
    )
    unit_vectors = with_norms.selectExpr(
        "product", "days", "transform(returns, x -> x / length) AS returns"
    )
    profiles = ReturnProfiles(unit_vectors, all_profiles.days)

    num_cells = min(ceil(sqrt(eligible.count())), MAX_CELLS)
    centroids = (
        _fit_centroids(profiles, num_cells)
        if num_cells
        else np.zeros((1, len(profiles.days)))
    )
    assignments = materialize(
        _assign_nearest_cells(
            profiles, centroids, max(ceil(2 * sqrt(num_cells)), MIN_PROBES, k + 1)
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY product ORDER BY similarity DESC, proxy)"
    )
    ranked = with_columns(
        _generate_candidates(profiles, assignments, k, block_rows), proxy_rank=rank_expr
    )
    return ranked.filter(f"proxy_rank <= {k}").select(
        "product", "proxy_rank", "proxy", "similarity"
    )
