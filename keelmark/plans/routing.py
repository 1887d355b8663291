"""Plans that compare the Asian and the European route of each pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelmark.conventions import ROTTERDAM_ROUTE, TOKYO_ROUTE
from keelmark.jobs import reviews
from keelmark.operators import decisions, pairs
from keelmark.operators.panel import netback_panel
from keelmark.plans.common import (
    load_arbs,
    load_priced_routes,
    load_pair_sides,
    open_store,
)
from keelmark.schemas import PANEL
from keelmark.sources import views
from keelmark.sources.scratch import materialize
from keelmark.sources.tables import Inputs


def arb_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's netbacks and their spread by date, validated against the SQL view of the same name."""
    netbacks = materialize(
        load_priced_routes(spark, data_dir).select(*PANEL.key, "netback_usd_mmbtu")
    )
    return reviews.verified_arb_spread(netbacks, Inputs(spark, data_dir).pairs)


def benchmark_arb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return ``v_netback_arb``, a panel view comparing Tokyo and Rotterdam for a US Gulf cargo by date."""
    inputs = Inputs(spark, data_dir)
    panel = netback_panel(
        inputs.routes.filter(col("route").isin(TOKYO_ROUTE, ROTTERDAM_ROUTE)),
        inputs.prices,
    )
    return views.create_view(
        "v_netback_arb", views.BENCHMARK_ARB_VIEW, panel, inputs.pairs
    )


def routing_report(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the routing reports and return the summary of which destination was best and how often it flipped."""
    panel = materialize(load_priced_routes(spark, data_dir).select(PANEL.columns))
    return reviews.review_routing(
        open_store(spark, target), panel, Inputs(spark, data_dir).pairs
    )["routing_summary"]


def shared_dates_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's panel rows, filtered to the dates on which both routes are priced."""
    return pairs.filter_shared_sides(load_pair_sides(spark, data_dir)).select(
        "pair_id",
        "side",
        "trade_date",
        "route",
        "dest_contract",
        "freight_contract",
        "dest_price_usd_mmbtu",
        "max_staleness_days",
        "netback_usd_mmbtu",
    )


def cost_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each side's price, five cost components and netback over its pair's shared dates."""
    return pairs.cost_stack(load_pair_sides(spark, data_dir))


def cost_stack_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each pair's mean cost stack so that components are rows and the two destinations are columns."""
    return pairs.transpose_cost_stack(cost_stack(spark, data_dir))


def arb_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a pair's best destination changed."""
    return pairs.find_flips(load_arbs(spark, data_dir)).drop("previous_date")


def recent_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's ten most recent changes of best destination, oldest first."""
    return pairs.recent_flips(load_arbs(spark, data_dir))


def scenario_decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each scenario would change a pair's routing decision."""
    inputs = Inputs(spark, data_dir)
    return pairs.compare_scenario_decisions(
        inputs.pairs, inputs.routes, inputs.prices, inputs.scenarios
    )


def breakeven_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the Asian price, hire rate and canal toll at which a pair's two netbacks would be equal."""
    return decisions.breakeven_terms(load_pair_sides(spark, data_dir))


def breakeven_laden_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the voyage length at which Asia breaks even with Europe, giving the maximum tolerable canal delay."""
    return decisions.breakeven_laden_days(load_pair_sides(spark, data_dir))


def routing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest committing a cargo on each month's first shared date and valuing it on the last."""
    return decisions.run_monthly_backtest(load_arbs(spark, data_dir))


def arb_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's runs of dates with the same best destination, with their duration and spread size."""
    return decisions.find_regimes(load_arbs(spark, data_dir))


def rolling_arb_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's arb spread against its pair's trailing 30-day window."""
    return decisions.compute_rolling_bands(load_arbs(spark, data_dir))


def switching_plan(
    spark: SparkSession, data_dir: str, *, fee: float = 0.25
) -> DataFrame:
    """Find the hindsight-optimal destination sequence when each switch costs ``fee``, compared with never switching."""
    return decisions.switching_plan(load_arbs(spark, data_dir), fee)
