"""Clusters routes by cost structure using k-means."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelmark.frames import with_columns, aliased_expressions
from keelmark.sources.scratch import materialize

COSTS = ("freight", "boiloff", "canal", "regas")

# Stop once at most this fraction of routes would change cluster.
_CONVERGENCE_TOLERANCE = 0.01

# Round means so that floating-point differences from summation order do not create distinct points.
_POINT_DECIMALS = 9

Centroids = Sequence[Sequence[float]]

_CENTROID_SQL = (
    "array(" + ", ".join(f"avg(point[{axis}])" for axis in range(len(COSTS))) + ")"
)


def _assign_clusters(
    points: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the index of the nearest centroid as ``output_col``, and the squared ``distance`` to it."""
    distance_exprs = (
        " + ".join(f"pow(point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centroid))
        for centroid in centroids
    )
    with_distances = with_columns(
        points, distances=f"array({', '.join(distance_exprs)})"
    )
    nearest_exprs = {
        output_col: "int(array_position(distances, array_min(distances))) - 1",
        "distance": "array_min(distances)",
    }
    return with_columns(with_distances, **nearest_exprs)


def _init_centroids(
    points: DataFrame, num_clusters: int
) -> tuple[list[list[float]], int]:
    """Return the centroids of total-cost quantile buckets, and ``num_clusters`` capped at the distinct point count."""
    totals = with_columns(
        points, total="aggregate(point, 0D, (total, cost) -> total + cost)"
    )
    quantiles = ", ".join(
        f"{bucket / num_clusters}D" for bucket in range(1, num_clusters + 1)
    )
    boundaries = totals.selectExpr(
        f"percentile_approx(total, array({quantiles}))"
    ).scalar()
    bucketed = with_columns(
        totals.withColumn("cuts", boundaries),
        band="size(filter(cuts, cut -> cut < total))",
    )
    buckets = sorted(
        bucketed.groupBy("band")
        .agg(*aliased_expressions(centre=_CENTROID_SQL, points="count(DISTINCT point)"))
        .collect()
    )
    return [bucket.centre for bucket in buckets], min(
        num_clusters, sum(bucket.points for bucket in buckets)
    )


def _run_kmeans(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Run Lloyd's algorithm with one aggregation per iteration. Total distance decreases each time, so it terminates."""
    prev_centroids = None
    while True:
        assigned = _assign_clusters(
            _assign_clusters(points, prev_centroids or centroids, "before"),
            centroids,
            "cluster_no",
        )
        agg_exprs = aliased_expressions(
            centre=_CENTROID_SQL,
            routes="count(*)",
            moved="count_if(before <> cluster_no)",
            worst="max(struct(distance, point))",
        )
        cluster_stats = sorted(assigned.groupBy("cluster_no").agg(*agg_exprs).collect())
        if prev_centroids and sum(
            row.moved for row in cluster_stats
        ) <= _CONVERGENCE_TOLERANCE * sum(row.routes for row in cluster_stats):
            return prev_centroids
        if len(cluster_stats) == num_clusters:
            prev_centroids, centroids = centroids, [row.centre for row in cluster_stats]
        else:
            farthest_point = max(row.worst for row in cluster_stats).point
            prev_centroids, centroids = None, [
                *(centroids[row.cluster_no] for row in cluster_stats),
                farthest_point,
            ]


def cluster_routes_by_cost(panel: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each route's four mean costs and its ``cluster_no``. No cluster is empty.

    Centroids are initialized from total-cost quantile buckets rather than random routes, so the result is
    deterministic and improves on bucketing alone.
    """
    mean_exprs = {f"mean_{cost}": f"avg({cost}_cost_usd_mmbtu)" for cost in COSTS}
    point_sql = f"array({', '.join(f'round({mean_col}, {_POINT_DECIMALS})' for mean_col in mean_exprs)})"
    points = materialize(
        with_columns(
            panel.groupBy("route").agg(*aliased_expressions(**mean_exprs)),
            point=point_sql,
        ).hint("rebalance")
    )
    centroids, num_clusters = _init_centroids(points, num_clusters)
    if not all(math.isfinite(cost) for centroid in centroids for cost in centroid):
        raise ValueError("routes cannot be clustered while a cost is not finite")
    centroids = (
        _run_kmeans(points, centroids, num_clusters)
        if centroids
        else [[0.0] * len(COSTS)]
    )
    return _assign_clusters(points, centroids, "cluster_no").select(
        "route", *mean_exprs, "cluster_no"
    )
