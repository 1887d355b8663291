"""Comparisons between the Asian and the European route of each pair.

Most functions take *sides*: panel rows that also have ``pair_id`` and ``side`` columns. These are either computed
from prices by ``price_pair_sides`` or read from an existing panel by ``join_sides_to_panel``. A pair has at most
one row per side and day, so the size of a window over a pair is bounded by the date range.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame

from keelmark.conventions import DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.frames import with_columns, aliased_expressions, create_local_dataframe
from keelmark.functions.economics import COST_COLUMNS, preferred_basin
from keelmark.operators import alignment, panel
from keelmark.operators.alignment import MarketData
from keelmark.operators.skew import salted_join
from keelmark.prices import Prices
from keelmark.schemas import SCENARIOS

SIDES = ("asia", "europe")
COMPONENTS = ("dest_price_usd_mmbtu", *COST_COLUMNS, "netback_usd_mmbtu")
PAIR_WINDOW = "PARTITION BY pair_id ORDER BY trade_date"


def _unpivot_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "pair_id",
        "stack(2, 'asia', asia_route, 'europe', europe_route) AS (side, route)",
    )


def _join_pair_routes(pairs: DataFrame, routes: DataFrame) -> DataFrame:
    return salted_join(_unpivot_pairs(pairs), routes, ["route"])


def filter_pairs_by_routes(pairs: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the pairs that have one of ``routes`` on either side."""
    return pairs.join(
        _join_pair_routes(pairs, routes.select("route")), "pair_id", "left_semi"
    )


def price_pair_sides(
    pairs: DataFrame,
    routes: DataFrame,
    market: MarketData,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Price each side of each pair as a separate voyage, partitioned by pair.

    A route in many pairs is priced once per pair, which is cheaper than shuffling its daily rows to each pair.
    """
    return panel.price(
        alignment.match_routes(
            _join_pair_routes(pairs, routes), market, assumptions, "pair_id"
        )
    )


def join_sides_to_panel(pairs: DataFrame, netback_panel: DataFrame) -> DataFrame:
    """Join each side of each pair to its route's panel rows, salting routes that appear in many pairs."""
    return salted_join(_unpivot_pairs(pairs), netback_panel, ["route"])


def _side_value_sql(side: str, column: str) -> str:
    return f"max(IF(side = '{side}', {column}, NULL))"


def arb_spread(sides: DataFrame, *asia_columns: str) -> DataFrame:
    """Return both netbacks and ``arb_usd_mmbtu`` (Asia minus Europe) for each date on which either side is priced.

    The arb is null where a side is missing, so the two are never compared across different dates.
    """
    netbacks = {
        f"netback_{side}": _side_value_sql(side, "netback_usd_mmbtu") for side in SIDES
    }
    asia_exprs = {column: _side_value_sql("asia", column) for column in asia_columns}
    pivoted = sides.groupBy("pair_id", "trade_date").agg(
        *aliased_expressions(**netbacks, **asia_exprs)
    )
    return with_columns(pivoted, arb_usd_mmbtu="netback_asia - netback_europe")


def filter_shared_arbs(arbs: DataFrame) -> DataFrame:
    """Return the ``arb_spread`` rows where both sides are priced."""
    return arbs.filter("arb_usd_mmbtu IS NOT NULL")


def filter_shared_sides(sides: DataFrame) -> DataFrame:
    """Return the rows for dates on which both sides of the pair are present."""
    with_side_count = with_columns(
        sides, present="count(*) OVER (PARTITION BY pair_id, trade_date)"
    )
    return with_side_count.filter("present = 2").drop("present")


def cost_stack(sides: DataFrame) -> DataFrame:
    """Average each side's price, costs and netback over the shared dates, rounded half-even to three decimals."""
    # Round off floating-point summation error first so that exact halves round the same way on every run.
    means = {
        component: f"bround(round(avg({component}), 10), 3)" for component in COMPONENTS
    }
    return (
        filter_shared_sides(sides)
        .groupBy("pair_id", "side", "route")
        .agg(*aliased_expressions(shared_dates="count(*)", **means))
    )


def transpose_cost_stack(cost_stack: DataFrame) -> DataFrame:
    """Transpose the output of ``cost_stack`` so that components are rows and sides are columns."""
    unpivoted = cost_stack.unpivot(
        ["pair_id", "side"], list(COMPONENTS), "component", "mean"
    )
    return unpivoted.groupBy("pair_id", "component").agg(
        *aliased_expressions(**{side: _side_value_sql(side, "mean") for side in SIDES})
    )


def with_previous_arb(arbs: DataFrame) -> DataFrame:
    """Filter to rows where both sides are priced and add each pair's ``previous_date`` and ``previous_arb``."""
    return with_columns(
        filter_shared_arbs(arbs),
        previous_date=f"lag(trade_date) OVER ({PAIR_WINDOW})",
        previous_arb=f"lag(arb_usd_mmbtu) OVER ({PAIR_WINDOW})",
    )


def find_flips(arbs: DataFrame) -> DataFrame:
    """Find the shared dates on which the arb's sign (-1, 0 or 1) changed. Output arbs are rounded to three decimals."""
    sign_changes = with_previous_arb(arbs).filter(
        "sign(previous_arb) <> sign(arb_usd_mmbtu)"
    )
    return with_columns(
        sign_changes, now_pays_more=preferred_basin("arb_usd_mmbtu")
    ).selectExpr(
        "pair_id",
        "trade_date",
        "previous_date",
        "round(previous_arb, 3) AS previous_arb",
        "round(arb_usd_mmbtu, 3) AS arb_usd_mmbtu",
        "now_pays_more",
    )


def recent_flips(arbs: DataFrame, max_flips: int = 10) -> DataFrame:
    """Return each pair's latest ``max_flips`` flips, numbered in chronological order."""
    recency = "row_number() OVER (PARTITION BY pair_id ORDER BY trade_date DESC)"
    recent_flips = with_columns(find_flips(arbs), recency=recency).filter(
        f"recency <= {max_flips}"
    )
    return with_columns(
        recent_flips, flip_no=f"row_number() OVER ({PAIR_WINDOW})"
    ).drop("recency", "previous_date")


def routing_summary(pairs: DataFrame, arbs: DataFrame) -> DataFrame:
    """Return one row per pair with each side's date coverage, means over the shared dates and the flip count."""
    previous_arb_sql = f"last(arb_usd_mmbtu, true) OVER ({PAIR_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    shared_filter = "FILTER (WHERE arb_usd_mmbtu IS NOT NULL)"
    agg_exprs = aliased_expressions(
        asia_dates="count(netback_asia)",
        europe_dates="count(netback_europe)",
        shared_dates="count(arb_usd_mmbtu)",
        first_shared=f"min(trade_date) {shared_filter}",
        last_shared=f"max(trade_date) {shared_filter}",
        mean_netback_asia=f"avg(netback_asia) {shared_filter}",
        mean_netback_europe=f"avg(netback_europe) {shared_filter}",
        mean_arb="avg(arb_usd_mmbtu)",
        flips="count_if(sign(previous_arb) <> sign(arb_usd_mmbtu))",
    )
    summary = (
        with_columns(arbs, previous_arb=previous_arb_sql)
        .groupBy("pair_id")
        .agg(*agg_exprs)
    )
    all_pairs = pairs.select("pair_id").join(summary, "pair_id", "left")
    return all_pairs.fillna(0, ["asia_dates", "europe_dates", "shared_dates", "flips"])


def compare_scenario_decisions(
    pairs: DataFrame, routes: DataFrame, prices: Prices, scenarios: DataFrame
) -> DataFrame:
    """Count how often each scenario routes a pair's cargo to a different basin than the default assumptions do.

    The defaults are priced in the same pass, as an extra scenario with a null name.
    """
    baseline = create_local_dataframe(
        pairs.sparkSession, [(None, *astuple(DEFAULT_ASSUMPTIONS))], SCENARIOS.ddl
    )
    sides = panel.price_scenarios(
        _join_pair_routes(pairs, routes),
        prices,
        scenarios.unionByName(baseline),
        "pair_id",
    )
    arb_sql = " - ".join(_side_value_sql(side, "netback_usd_mmbtu") for side in SIDES)
    arbs = sides.groupBy("pair_id", "trade_date", "scenario").agg(
        *aliased_expressions(arb=arb_sql)
    )
    with_baseline = with_columns(
        arbs,
        standard="max(IF(scenario IS NULL, arb, NULL)) OVER (PARTITION BY pair_id, trade_date)",
    )
    comparable = with_baseline.filter(
        "scenario IS NOT NULL AND arb IS NOT NULL AND standard IS NOT NULL"
    )
    return comparable.groupBy("scenario", "pair_id").agg(
        *aliased_expressions(
            compared_dates="count(*)",
            to_asia="count_if(standard <= 0 AND arb > 0)",
            to_europe="count_if(standard > 0 AND arb <= 0)",
            mean_standard_arb="avg(standard)",
            mean_scenario_arb="avg(arb)",
        )
    )
