"""Estimates each product's seasonal premium by delivery month, controlling for the daily price level.

The model is least squares with fixed effects for trade date and calendar month. Eliminating the date effects from
the normal equations leaves twelve equations per product, built from simple sums over its dates.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr

from keelmark.frames import with_columns, aliased_expressions

MONTHS = range(1, 13)

# Pseudoinverse cutoff: well above rounding error, well below the weight of two months that share a single date.
_RANK_TOLERANCE = 1e-11


def _build_normal_equations(futures: DataFrame) -> DataFrame:
    """Sum each product's monthly ``prints``, deviations from daily means (``excess``) and month-pair weights (``ties``)."""
    month_aggs = {
        f"prints_{month}": f"count_if(month_no = {month})" for month in MONTHS
    }
    month_aggs |= {
        f"total_{month}": f"sum(IF(month_no = {month}, settle, 0))" for month in MONTHS
    }
    daily = with_columns(futures, month_no="month(delivery_month)").groupBy(
        "market", "product", "trade_date"
    )
    daily = daily.agg(
        *aliased_expressions(prints="count(*)", mean="avg(settle)", **month_aggs)
    )
    sums = {
        "prints": (f"sum(prints_{a})" for a in MONTHS),
        "excess": (
            f"sum(IF(prints_{a} IN (0, prints), 0, total_{a} - prints_{a} * mean))"
            for a in MONTHS
        ),
        "ties": (
            f"sum(prints_{a} * prints_{b} / prints)" for a, b in combinations(MONTHS, 2)
        ),
    }
    return daily.groupBy("market", "product").agg(
        *(array(*map(expr, exprs)).alias(name) for name, exprs in sums.items())
    )


def fit_seasonal_premiums(futures: DataFrame) -> DataFrame:
    """Fit each product's ``premium``, in its own price unit, for every ``month_no`` in which it has ``prints``.

    Uses the minimum-norm least-squares solution, so the premiums sum to zero. The premium is
    null for a month that never shares a trade date with another.
    """
    num_months = len(MONTHS)
    tolerance = _RANK_TOLERANCE

    @arrow_udf("array<double>")
    def solve(pair_weights: pa.Array, excess: pa.Array) -> pa.Array:
        weights = np.zeros((len(pair_weights), num_months, num_months))
        weights[:, *np.triu_indices(num_months, 1)] = (
            pair_weights.flatten().to_numpy().reshape(len(pair_weights), -1)
        )
        weights = weights + weights.mT
        row_sums = weights.sum(axis=2, keepdims=True)
        laplacian_pinv = np.linalg.pinv(
            row_sums * np.eye(num_months) - weights, rcond=tolerance, hermitian=True
        )
        premiums = laplacian_pinv @ excess.flatten().to_numpy().reshape(row_sums.shape)
        flat_premiums = pa.array(premiums.ravel(), mask=row_sums.ravel() == 0)
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat_premiums) + 1, num_months), flat_premiums
        )

    solved = _build_normal_equations(futures).withColumn(
        "premiums", solve("ties", "excess")
    )
    exploded = solved.selectExpr(
        "market", "product", "prints", "posexplode_outer(premiums) AS (place, premium)"
    )
    monthly = exploded.selectExpr(
        "market",
        "product",
        "place + 1 AS month_no",
        "prints[place] AS prints",
        "premium",
    )
    return monthly.filter("prints > 0")
