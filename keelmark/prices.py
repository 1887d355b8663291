"""A container for the three price tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from keelmark.conventions import FREIGHT, FX, FX_SYMBOL, LNG, MARKETS

# Maps FX bar columns to the futures schema so that the tables can be unioned.
_FX_TO_PRINT_COLUMNS = {
    "available_timestamp_utc": "settle_timestamp_utc",
    "eurusd": "settle",
}


class Prices(NamedTuple):
    """Gas futures, freight futures and FX bars, in the order of ``MARKETS``."""

    lng: DataFrame
    freight: DataFrame
    fx: DataFrame

    @classmethod
    def unstack(cls, prints: DataFrame) -> Prices:
        """Split ``prints`` by market into the three price tables. The inverse of ``stacked``."""
        lng, freight, fx = (
            prints.filter(col("market") == market).drop("market") for market in MARKETS
        )
        to_fx_columns = {
            print_column: fx_column
            for fx_column, print_column in _FX_TO_PRINT_COLUMNS.items()
        }
        return cls(
            lng,
            freight,
            fx.drop("product", "contract", "delivery_month").withColumnsRenamed(
                to_fx_columns
            ),
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Prices:
        return Prices(*(transform(df) for df in self))

    def futures(self) -> DataFrame:
        return union_futures(self.lng, self.freight)

    def stacked(self) -> DataFrame:
        """Union ``futures`` with the FX bars, using ``EURUSD`` as their product and contract."""
        symbol = lit(FX_SYMBOL)
        fx_prints = self.fx.withColumnsRenamed(_FX_TO_PRINT_COLUMNS).withColumns(
            {
                "product": symbol,
                "contract": symbol,
                "delivery_month": lit(None).cast("date"),
            }
        )
        return self.futures().unionByName(_with_market(fx_prints, FX))


def union_futures(lng: DataFrame, freight: DataFrame) -> DataFrame:
    """Union gas and freight prints, adding a ``market`` column to distinguish them."""
    return _with_market(lng, LNG).unionByName(_with_market(freight, FREIGHT))


def _with_market(df: DataFrame, market: str) -> DataFrame:
    return df.select(lit(market).alias("market"), "*")
