"""Plans that fit models."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelmark.jobs.reviews import publish_reports
from keelmark.models import (
    arb_outlook,
    cost_clusters,
    diversion,
    factors,
    proxies,
    regressions,
    seasonality,
    suspect_series,
)
from keelmark.operators import route_reports, series
from keelmark.plans.common import (
    load_arbs,
    load_validated_files,
    load_priced_routes,
    load_priced_by_route,
    open_store,
)
from keelmark.sources.tables import Inputs

log = logging.getLogger(__name__)

HELD_OUT_FROM = date(2023, 4, 1)


def _report_evaluation(evaluation: DataFrame, target: str | None) -> None:
    """Write the model and baseline holdout errors to ``model_evaluation`` and log them."""
    reports = publish_reports(
        open_store(evaluation.sparkSession, target), model_evaluation=evaluation
    )
    log.info(
        "held-out %s on %d examples: model %s, baseline %s",
        *reports["model_evaluation"].first(),
    )


def benchmark_hedge_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each route's hedge ratios against JKM and TTF, and report the share of variance explained."""
    netback_moves = route_reports.attribute_netback_moves(
        load_priced_by_route(spark, data_dir)
    )
    return regressions.fit_hedge_ratios(netback_moves, Inputs(spark, data_dir).lng)


def arb_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-run mean and mean-reversion half-life of each pair's arb spread."""
    return regressions.fit_mean_reversion(load_arbs(spark, data_dir))


def flip_probability(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = HELD_OUT_FROM,
    target: str | None = None,
) -> DataFrame:
    """Predict the probability that a pair's best destination flips on its next date, training on earlier dates."""
    result = arb_outlook.predict_flip_probability(
        load_arbs(spark, data_dir), held_out_from
    )
    _report_evaluation(result.evaluation, target)
    return result.predictions


def arb_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = HELD_OUT_FROM,
    target: str | None = None,
) -> DataFrame:
    """Forecast each pair's arb spread five shared trade dates ahead, training on earlier dates."""
    result = arb_outlook.forecast_arbs(load_arbs(spark, data_dir), held_out_from)
    _report_evaluation(result.evaluation, target)
    return result.predictions


def route_cost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into six groups by cost structure, such as canal-heavy, hire-heavy or terminal-heavy."""
    return cost_clusters.cluster_routes_by_cost(load_priced_routes(spark, data_dir))


def gas_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain the most variance in daily returns across gas products."""
    return factors.compute_price_factors(
        series.front_month_returns(Inputs(spark, data_dir).lng)
    )


def proxy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each gas product's three most similar products by returns, as cross-check or hedge candidates."""
    return proxies.find_proxy_products(
        series.front_month_returns(Inputs(spark, data_dir).lng)
    )


def suspect_series_score(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rank accepted contract files by the probability that they contain another contract's or product's prices."""
    inputs = Inputs(spark, data_dir)
    result = suspect_series.score_files(
        load_validated_files(spark, data_dir), inputs.products, inputs.futures
    )
    _report_evaluation(result.evaluation, target)
    return result.scores


def diversion_option_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the option to leave a cargo's destination open until departure, for each pair and date."""
    return diversion.compute_option_values(load_arbs(spark, data_dir))


def seasonal_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's premium by calendar month of delivery, controlling for the daily market level."""
    return seasonality.fit_seasonal_premiums(Inputs(spark, data_dir).futures)
