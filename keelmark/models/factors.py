"""Common daily price factors across gas products, computed as the principal components of their return profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelmark.frames import create_local_dataframe
from keelmark.models.profiles import ReturnProfiles


def _compute_gram_matrix(profiles: ReturnProfiles) -> np.ndarray:
    """Compute ``X.T @ X`` for the profile matrix X, using per-partition sums and a tree reduce.

    The result has one row and one column per date, regardless of the number of products.
    """
    read_blocks = profiles.blocks()
    shape = (len(profiles.days),) * 2

    def sum_partition(batches):
        total = np.zeros(shape)
        for _, matrix in read_blocks(batches):
            total += matrix.T @ matrix
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = profiles.rows.mapInArrow(sum_partition, "total binary").rdd
    return (
        partial_sums.map(lambda row: np.frombuffer(row.total))
        .treeReduce(np.add)
        .reshape(shape)
    )


def compute_price_factors(returns: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each factor's ``weight`` per date and the share of total squared returns that it explains.

    Profiles are neither centred nor scaled. Each factor has unit norm, and its largest-magnitude weight is
    positive. The decomposition is exact and takes one pass over the profiles.
    """
    profiles, rows = ReturnProfiles.of(returns), []
    if len(profiles.days):
        gram = _compute_gram_matrix(profiles)
        (eigenvalues, eigenvectors), trace = np.linalg.eigh(gram), gram.trace()
        for factor_no in range(1, min(num_factors, len(eigenvalues)) + 1):
            weights = eigenvectors[:, -factor_no]
            weights = weights * np.sign(weights[np.abs(weights).argmax()])
            explained_share = (
                max(eigenvalues[-factor_no], 0.0) / trace if trace else 0.0
            )
            rows += [
                (factor_no, day, weight, explained_share)
                for day, weight in zip(profiles.days, weights, strict=True)
            ]
    factors = create_local_dataframe(
        returns.sparkSession,
        rows,
        "factor_no int, day int, weight double, explained_share double",
    )
    return factors.selectExpr(
        "factor_no",
        "date_from_unix_date(day) AS trade_date",
        "weight",
        "explained_share",
    )
