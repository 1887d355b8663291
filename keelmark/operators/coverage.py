"""Route pricing coverage: missing contracts and the effect of the staleness tolerance."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, try_divide

from keelmark.conventions import FREIGHT, LNG, DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.frames import aliased_expressions
from keelmark.operators import alignment
from keelmark.operators.alignment import MarketData
from keelmark.operators.voyages import (
    TradingCalendar,
    plan_voyages,
    expand_voyage_months,
)
from keelmark.prices import Prices


def find_missing_contracts(
    routes: DataFrame, prices: Prices, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return contracts that are required by at least one route but have no prints on any date."""
    calendar = TradingCalendar(prices.lng)
    days_by_month = calendar.days().groupBy("trade_month")
    month_ranges = days_by_month.agg(
        *aliased_expressions(
            days="count(*)", first_date="min(trade_date)", last_date="max(trade_date)"
        )
    )
    route_contracts = (
        expand_voyage_months(plan_voyages(routes, assumptions), calendar)
        .join(broadcast(month_ranges), "trade_month")
        .selectExpr(
            "*",
            f"stack(2, '{LNG}', dest_contract, '{FREIGHT}', freight_contract) AS (market, contract)",
        )
    )
    required_contracts = route_contracts.groupBy("market", "contract").agg(
        *aliased_expressions(
            route_count="count(DISTINCT route)",
            route_days="sum(days)",
            first_needed="min(first_date)",
            last_needed="max(last_date)",
        )
    )
    available_contracts = prices.futures().select("market", "contract").distinct()
    return required_contracts.join(
        available_contracts, ["market", "contract"], "left_anti"
    )


def tolerance_coverage(
    routes: DataFrame,
    prices: Prices,
    max_days: int = 10,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Count the trade dates each route can be priced on, for every staleness tolerance from 0 to ``max_days``.

    Increasing the tolerance never changes which price is the latest, so prices are aligned only once, at ``max_days``.
    """
    market = MarketData.of(prices)
    aligned = alignment.align_prices(
        alignment.match_routes(
            routes, market, replace(assumptions, tolerance_days=max_days)
        )
    )
    count_exprs = ", ".join(
        f"count_if(max_staleness_days <= {days})" for days in range(max_days + 1)
    )
    counts = aligned.groupBy("route").agg(expr(f"array({count_exprs}) AS counts"))
    route_counts = routes.select("route").join(counts, "route", "left")
    explode_expr = f"posexplode(coalesce(counts, array_repeat(0L, {max_days + 1}))) AS (tolerance_days, priced_days)"
    coverage = try_divide("priced_days", market.calendar.size())
    return route_counts.selectExpr("route", explode_expr).withColumn(
        "coverage", coverage
    )
