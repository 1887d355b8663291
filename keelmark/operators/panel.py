"""The netback panel and its variants by scenario, loading month, market close and file landing time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from keelmark.conventions import (
    FX,
    LNG,
    MARKET_CLOSES,
    MARKETS,
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    MarketClose,
)
from keelmark.frames import with_columns
from keelmark.functions import clock, economics
from keelmark.operators import alignment, downloads
from keelmark.operators.alignment import MarketData
from keelmark.operators.voyages import (
    TradingCalendar,
    plan_timetables,
    plan_voyages,
    join_scenarios,
)
from keelmark.prices import Prices
from keelmark.schemas import PANEL

_RESULT_COLUMNS = ("max_staleness_days", "netback_usd_mmbtu")


def price(matched: DataFrame) -> DataFrame:
    """Align the prices of matched rows and append the panel's price, cost and netback columns."""
    with_prices = with_columns(
        alignment.align_prices(matched),
        dest_price_usd_mmbtu=economics.usd_per_mmbtu("dest_settle", "eurusd"),
        freight_rate_usd_day="freight_settle",
    )
    return with_prices.withColumns(economics.voyage_costs()).withColumn(
        "netback_usd_mmbtu", economics.netback()
    )


def price_routes(
    routes: DataFrame,
    prices: Prices,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    cluster_by: str | None = None,
) -> DataFrame:
    """Return the panel with route columns, assumptions and raw prices. Cluster by 'route' for window functions."""
    return price(
        alignment.match_routes(routes, MarketData.of(prices), assumptions, cluster_by)
    )


def netback_panel(
    routes: DataFrame, prices: Prices, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return one row per route and gas trade date on which all of its prices were fresh and already published."""
    return price_routes(routes, prices, assumptions).select(PANEL.columns)


def price_scenarios(
    routes: DataFrame, prices: Prices, scenarios: DataFrame, cluster_by: str = "route"
) -> DataFrame:
    """Compute ``price_routes`` for every scenario in one pass over the prices. Evaluates ``scenarios`` eagerly.

    Scenarios with the same timetable need the same contracts, so books are joined once per timetable.
    """
    max_tolerance_days, min_cargo, scenario_count = scenarios.agg(
        F.max("tolerance_days"), F.min("cargo_mmbtu"), count("*")
    ).first()
    if min_cargo is not None and not min_cargo > 0:
        raise ValueError(f"cargo_mmbtu must be above zero, not {min_cargo}")
    voyages = plan_timetables(routes, scenarios)
    voyage_books = alignment.join_voyage_books(
        voyages,
        MarketData.of(prices),
        max_tolerance_days or 0,
        cluster_by,
        variants=scenario_count,
    )
    return price(
        alignment.match_days(
            voyage_books._replace(months=join_scenarios(voyage_books.months, scenarios))
        )
    )


def build_scenario_panels(
    routes: DataFrame, prices: Prices, scenarios: DataFrame
) -> DataFrame:
    """Return each route's netback by scenario and date. A longer voyage may sell against a later contract."""
    priced_routes = price_scenarios(routes, prices, scenarios)
    return priced_routes.select(
        "scenario", "route", "trade_date", "dest_contract", *_RESULT_COLUMNS
    )


def build_forward_curve(
    routes: DataFrame,
    prices: Prices,
    horizon_months: int = 6,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each route's netback for each loading month in the horizon, omitting months without prices."""
    voyages = plan_voyages(routes, assumptions, horizon_months)
    voyage_books = alignment.join_voyage_books(
        voyages, MarketData.of(prices), assumptions.tolerance_days
    )
    return price(alignment.match_days(voyage_books)).select(
        "route",
        "trade_date",
        "months_ahead",
        "loading_month",
        "dest_contract",
        "freight_contract",
        *_RESULT_COLUMNS,
    )


def price_at_market_closes(
    routes: DataFrame,
    prices: Prices,
    closes: Mapping[str, MarketClose] = MARKET_CLOSES,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each route's netback at each market close, falling back to an older price if one is not yet published."""
    matched = alignment.match_closes(
        alignment.join_route_books(routes, MarketData.of(prices), assumptions), closes
    )
    return price(matched).selectExpr(
        "route",
        "trade_date",
        "market_close",
        "asof_timestamp_utc close_utc",
        *_RESULT_COLUMNS,
    )


def _build_point_in_time_market(
    validated_files: DataFrame, tolerance_days: int
) -> MarketData:
    """Build quotes from the latest version of each series' latest print, as known when each file became usable."""
    lines = downloads.accepted_lines(
        validated_files.withColumn("landed_for", clock.first_as_of_date("landed_at"))
    )
    with_usable_from = with_columns(
        lines,
        usable_from=f"greatest(date_add(trade_date, int(market = '{FX}')), landed_for)",
    )
    fresh_lines = with_usable_from.filter(
        f"datediff(usable_from, trade_date) <= {tolerance_days}"
    )
    daily_latest = downloads.get_latest_per_day(fresh_lines, "usable_from")
    running_window = Window.partitionBy("market", "contract").orderBy("usable_from")
    latest_known = daily_latest.withColumn(
        "newest", F.max("newest").over(running_window)
    ).select("*", "newest.*")
    quotes = downloads.with_print_metadata(latest_known).selectExpr(
        "market",
        "contract",
        "usable_from",
        "trade_date AS price_date",
        "settle AS price",
        "settle_timestamp_utc AS knowable_at",
    )
    calendar = TradingCalendar(lines.filter(f"market = '{LNG}'"))
    return MarketData(
        calendar, *(quotes.filter(f"market = '{market}'") for market in MARKETS)
    )


def build_point_in_time_panel(
    routes: DataFrame,
    validated_files: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute netbacks from only the files landed by each as-of time, alongside netbacks from the final prices.

    ``validated_files`` comes from ``downloads.judge_files`` and is read several times, so it should be materialised.
    """
    join_keys = ["route", "trade_date"]
    as_of_market = _build_point_in_time_market(
        validated_files, assumptions.tolerance_days
    )
    as_of_panel = price(alignment.match_routes(routes, as_of_market, assumptions))
    final_market = MarketData.of(
        Prices.unstack(downloads.get_latest_prints(validated_files))
    )._replace(calendar=as_of_market.calendar)
    final_panel = price(alignment.match_routes(routes, final_market, assumptions))
    netback = col("netback_usd_mmbtu")
    return as_of_panel.select(
        *join_keys, "max_staleness_days", netback.alias("netback_as_known")
    ).join(
        final_panel.select(*join_keys, netback.alias("netback_final")),
        join_keys,
        "left",
    )
