"""Return profiles: each gas product's daily returns as one vector over all trade dates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelmark.sources.scratch import materialize

# Clip returns to this magnitude so that a single price entry error cannot dominate a profile.
MAX_RETURN = 0.1

# Maximum number of profiles a task converts to a dense matrix at a time.
BLOCK_ROWS = 2_048

BlockReader = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray]]
]


@dataclass(frozen=True)
class ReturnProfiles:
    """Sparse return vectors. ``rows`` has columns ``product``, ``days`` and ``returns``; ``self.days`` lists all dates.

    Dates are stored as days since the Unix epoch. The calendar bounds their number, and hence the profile size.
    """

    rows: DataFrame
    days: np.ndarray

    @classmethod
    def of(cls, returns: DataFrame) -> ReturnProfiles:
        """Build and materialize profiles from the output of ``series.front_month_returns``."""
        clipped_sql = f"least(greatest(log_return, -{MAX_RETURN}D), {MAX_RETURN}D)"
        entries = expr(
            f"sort_array(collect_list(struct(unix_date(trade_date) AS day, {clipped_sql} AS value)))"
        )
        by_product = returns.groupBy("product").agg(entries.alias("entries"))
        profiles = materialize(
            by_product.selectExpr(
                "product", "entries.day AS days", "entries.value AS returns"
            )
        )
        days = profiles.selectExpr("explode(days)").distinct().collect()
        return cls(profiles, np.array(sorted(day for (day,) in days), dtype=np.int64))

    def blocks(self, block_rows: int = BLOCK_ROWS) -> BlockReader:
        """Return an executor-side function that splits Arrow batches of ``rows`` into (block, dense matrix) pairs."""
        days = self.days

        def read_blocks(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, block_rows):
                    block = batch.slice(start, block_rows)
                    row_indices = np.repeat(
                        np.arange(block.num_rows),
                        block["days"].value_lengths().to_numpy(),
                    )
                    matrix = np.zeros((block.num_rows, len(days)))
                    matrix[
                        row_indices, np.searchsorted(days, block["days"].flatten())
                    ] = block["returns"].flatten()
                    yield block, matrix

        return read_blocks
