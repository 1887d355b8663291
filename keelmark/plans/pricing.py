"""Plans that price routes and build per-route and per-origin reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelmark.conventions import DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.jobs import building, exports
from keelmark.operators import (
    alignment,
    coverage,
    exposure,
    panel,
    route_reports,
    screens,
    voyages,
)
from keelmark.plans.common import (
    load_validated_files,
    load_matched_routes,
    load_priced_routes,
    load_priced_by_route,
    open_store,
)
from keelmark.schemas import PANEL
from keelmark.sources.scratch import materialize, new_scratch_path
from keelmark.sources.tables import Inputs


def netback_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Price every route on every trade date from the data available that day; store and return the panel."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    return building.build_panel(
        store, inputs.routes, inputs.prices, assumptions, strict=strict
    ).read(PANEL)


def cargo_contract_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of timestamp, loading and delivery months and both contracts for every route and trade date."""
    inputs = Inputs(spark, data_dir)
    return voyages.build_contract_schedule(inputs.routes, inputs.lng)


def asof_settles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest destination and freight prints, at most five days old, for every route and date."""
    return alignment.get_matched_settles(load_matched_routes(spark, data_dir))


def asof_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade date with its as-of timestamp and the latest FX bar from an earlier day."""
    inputs = Inputs(spark, data_dir)
    return alignment.match_fx_rates(inputs.lng, inputs.fx)


def aligned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices available for each route on each date, and the age of the oldest one."""
    return alignment.align_prices(load_matched_routes(spark, data_dir)).select(
        *alignment.ALIGNED_COLUMNS
    )


def gate_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that a route would use before they were published (look-ahead bias)."""
    inputs = Inputs(spark, data_dir)
    return alignment.lookahead_prices(
        alignment.join_route_books(
            inputs.routes, alignment.MarketData.of(inputs.prices)
        )
    )


def dropped_route_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route and date dropped from the panel, showing which price was missing or late."""
    return alignment.get_dropped_days(load_matched_routes(spark, data_dir))


def missing_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contracts to download because routes need them and they are missing from the store."""
    inputs = Inputs(spark, data_dir)
    return coverage.find_missing_contracts(inputs.routes, inputs.prices)


def tolerance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each route could be priced with forward-fill limits of 0 to 10 days."""
    inputs = Inputs(spark, data_dir)
    return coverage.tolerance_coverage(inputs.routes, inputs.prices)


def ordered_panel_export(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the panel sorted by route and date, with row numbers, and return the export."""
    panel_df = load_priced_routes(spark, data_dir).select(PANEL.columns)
    return exports.export_sorted(
        panel_df, PANEL.key, target or new_scratch_path(spark, "export")
    )


def scenario_netbacks(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Reprice every route and date under each scenario, and write each scenario to its own directory."""
    inputs = Inputs(spark, data_dir)
    target = target or new_scratch_path(spark, "scenarios")
    return exports.export_scenarios(
        inputs.routes, inputs.prices, inputs.scenarios, target
    )


def forward_netback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's netback for each of the next six loading months, on every trade date."""
    inputs = Inputs(spark, data_dir)
    return panel.build_forward_curve(inputs.routes, inputs.prices)


def netbacks_at_market_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's netback at the Singapore, Amsterdam and New York closes, from prices published by then."""
    inputs = Inputs(spark, data_dir)
    return panel.price_at_market_closes(inputs.routes, inputs.prices)


def panel_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time netbacks, from files received by each day's as-of timestamp, with hindsight netbacks."""
    return panel.build_point_in_time_panel(
        Inputs(spark, data_dir).routes,
        materialize(load_validated_files(spark, data_dir).drop("body")),
    )


def staleness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count panel rows by route and by the age of their oldest price."""
    return route_reports.build_staleness_histogram(load_priced_routes(spark, data_dir))


def staleness_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot price staleness to one row per route and one column per age."""
    return route_reports.build_staleness_crosstab(load_priced_routes(spark, data_dir))


def latest_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's latest priced date with its contracts, netback and staleness."""
    return route_reports.format_latest_per_route(load_priced_routes(spark, data_dir))


def best_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route with the highest netback for each origin and date, and its margin over the second best."""
    inputs = Inputs(spark, data_dir)
    candidates = panel.price_routes(
        route_reports.with_origin_shards(inputs.routes),
        inputs.prices,
        cluster_by="heat",
    )
    return route_reports.best_destination(candidates)


def netback_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily netback change into price, FX and freight effects, and flag contract rolls."""
    return route_reports.attribute_netback_moves(load_priced_by_route(spark, data_dir))


def fx_lag_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact on each route's netback of using the previous FX bar instead of the same-day bar."""
    return route_reports.compute_fx_lag_cost(
        load_priced_routes(spark, data_dir), Inputs(spark, data_dir).fx
    )


def monthly_netback_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate netbacks by month, basin and origin, with subtotals and a grand total."""
    return route_reports.compute_monthly_rollup(load_priced_routes(spark, data_dir))


def approx_netback_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper netback quantiles for each basin and month."""
    return route_reports.compute_monthly_quantiles(load_priced_routes(spark, data_dir))


def netback_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's historical value at risk, expected shortfall and maximum drawdown for one cargo."""
    return route_reports.compute_risk_metrics(load_priced_by_route(spark, data_dir))


def spike_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows that use a suspected mistyped price, and its impact on each netback."""
    inputs = Inputs(spark, data_dir)
    spikes = materialize(screens.find_price_spikes(inputs.futures))
    return route_reports.compute_spike_exposure(
        load_priced_routes(spark, data_dir), inputs.routes, spikes
    )


def route_exposure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split routes into groups with disjoint futures products, so that each group can be rebuilt independently."""
    return exposure.find_exposure_groups(Inputs(spark, data_dir).routes, materialize)
