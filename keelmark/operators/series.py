"""Views of the futures price history. Contracts are never spliced into a continuous series.

``futures`` is ``Prices.futures()``. A contract prints at most once a day, which bounds its window sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelmark.conventions import FREIGHT, LNG, DEFAULT_ASSUMPTIONS
from keelmark.frames import (
    SMALL_TASK,
    date_in,
    with_columns,
    aliased_expressions,
    spread,
)
from keelmark.functions.symbols import month_number
from keelmark.operators.skew import salted_join

CONTRACT_WINDOW = "PARTITION BY contract, market ORDER BY trade_date"
TRADING_DAYS_PER_YEAR = 252

# exp(500) is about 1e217: well short of overflow, while its inverse is far below the precision of any sum.
_MAX_SAFE_EXPONENT = 500


def contracts_per_product(futures: DataFrame) -> DataFrame:
    """Return each product's exact contract and print counts, and its first and last trade date."""
    return futures.groupBy("market", "product").agg(
        *aliased_expressions(
            contracts="count(DISTINCT contract)",
            prints="count(*)",
            first_date="min(trade_date)",
            last_date="max(trade_date)",
        )
    )


def contract_strips(futures: DataFrame, products: DataFrame) -> DataFrame:
    """Return every print with its unit, its row number within the contract and the contract's print count."""
    numbered = with_columns(
        salted_join(futures, products.select("product", "unit"), ["product"], "left"),
        bar_no=f"row_number() OVER ({CONTRACT_WINDOW})",
        bars=f"int(count(*) OVER ({CONTRACT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))",
    )
    return numbered.select(
        "market",
        "product",
        "unit",
        "contract",
        "bar_no",
        "bars",
        "trade_date",
        "settle",
    )


def get_curve_snapshots(
    futures: DataFrame, routes: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Return the forward curve on ``dates`` for every product used by a route, numbered from the nearest contract."""
    route_products = routes.selectExpr(
        f"stack(2, '{LNG}', dest_product, '{FREIGHT}', freight_product) AS (market, product)"
    )
    prints = futures.filter(date_in("trade_date", dates)).join(
        route_products.distinct(), ["market", "product"], "left_semi"
    )
    tenor = "row_number() OVER (PARTITION BY market, product, trade_date ORDER BY delivery_month, contract)"
    return prints.selectExpr(
        "market",
        "product",
        "trade_date",
        f"{tenor} AS tenor_no",
        "contract",
        "delivery_month",
        "settle",
    )


def compute_calendar_spreads(futures: DataFrame) -> DataFrame:
    """Compute far minus near settle for consecutive delivery months, per product and date."""
    next_month_window = "PARTITION BY product, trade_date, market ORDER BY month_no RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    far_leg_sql = f"collect_list(struct(contract AS far_contract, settle AS far_settle)) OVER ({next_month_window})"
    curves = with_columns(
        with_columns(futures, month_no=month_number("delivery_month")), far=far_leg_sql
    )
    return curves.selectExpr("*", "inline(far)").selectExpr(
        "market",
        "product",
        "trade_date",
        "contract AS near_contract",
        "far_contract",
        "settle AS near_settle",
        "far_settle",
        "far_settle - settle AS spread",
    )


def front_month_returns(
    lng: DataFrame, tolerance_days: int = DEFAULT_ASSUMPTIONS.tolerance_days
) -> DataFrame:
    """Compute each product's daily log return within the nearest contract that has one, so rolls cause no jumps.

    The result is partitioned by product, so windows and aggregates over a product's returns need no shuffle.
    """
    contract_window = "OVER (PARTITION BY contract ORDER BY trade_date)"
    partitioned = spread(lng, "contract", task_bytes=SMALL_TASK)
    with_previous = with_columns(
        partitioned,
        previous_date=f"lag(trade_date) {contract_window}",
        previous_settle=f"lag(settle) {contract_window}",
    )
    returns = with_previous.filter(
        f"datediff(trade_date, previous_date) <= {tolerance_days} AND settle > 0 AND previous_settle > 0"
    )
    front_month_sql = "min(struct(delivery_month, contract, previous_date, settle, previous_settle)) AS front"
    return (
        spread(returns, "product", task_bytes=SMALL_TASK)
        .groupBy("product", "trade_date")
        .agg(expr(front_month_sql))
        .selectExpr(
            "product",
            "trade_date",
            "front.contract",
            "front.previous_date",
            "ln(front.settle / front.previous_settle) AS log_return",
        )
    )


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the annualised, exponentially weighted volatility of ``front_month_returns`` per product and date.

    The recurrence unrolls to a running sum of terms scaled by ``decay ** -n``. To avoid overflow on long
    histories, the sum restarts in blocks, each carrying over the final value of the previous block.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    block_size = max(int(_MAX_SAFE_EXPONENT / -math.log(decay)), 1)
    product_window = "PARTITION BY product ORDER BY trade_date"
    numbered = with_columns(
        returns, returns_seen=f"row_number() OVER ({product_window})"
    )
    with_blocks = with_columns(
        numbered,
        block=f"(returns_seen - 1) DIV {block_size}",
        place=f"(returns_seen - 1) % {block_size}",
        shock=f"IF(returns_seen = 1, 1D, 1 - {decay}D) * log_return * log_return",
    )
    block_window = "OVER (PARTITION BY product, block ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
    block_sums = with_columns(
        with_blocks,
        own=f"sum(shock * pow({decay}D, -place)) {block_window} * pow({decay}D, place)",
    )
    # Blocks increase with date, so ordering by block first gives the same row order and avoids another sort.
    preceding_window = "OVER (PARTITION BY product ORDER BY block, trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carryover = f"coalesce(last(IF(place = {block_size - 1}, own, NULL), true) {preceding_window}, 0) * pow({decay}D, place + 1)"
    volatility = (
        f"sqrt({TRADING_DAYS_PER_YEAR} * (own + {carryover})) AS annual_volatility"
    )
    return block_sums.selectExpr("product", "trade_date", "returns_seen", volatility)
