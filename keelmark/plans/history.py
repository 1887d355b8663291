"""Plans that query the stored futures history."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelmark.operators import screens, series
from keelmark.plans.common import SAMPLE_DATES
from keelmark.sources.scratch import materialize
from keelmark.sources.tables import Inputs


def all_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of gas and freight prints, labelled by market."""
    return Inputs(spark, data_dir).futures


def contracts_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's contract count, print count and date range."""
    return series.contracts_per_product(Inputs(spark, data_dir).futures)


def contract_strips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's settlement price history with row numbers and units."""
    inputs = Inputs(spark, data_dir)
    return series.contract_strips(inputs.futures, inputs.products)


def curve_snapshots(
    spark: SparkSession, data_dir: str, *, dates: Iterable[date] = SAMPLE_DATES
) -> DataFrame:
    """Return the forward curves on the given dates for all products used by a route."""
    inputs = Inputs(spark, data_dir)
    return series.get_curve_snapshots(inputs.futures, inputs.routes, dates)


def calendar_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between consecutive delivery months, i.e. the gain from delivering a month later."""
    return series.compute_calendar_spreads(Inputs(spark, data_dir).futures)


def front_month_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gas product's daily front-month return, always within a single contract."""
    return series.front_month_returns(Inputs(spark, data_dir).lng)


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gas product's exponentially weighted volatility by date."""
    return series.ewma_volatility(front_month_returns(spark, data_dir))


def print_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each contract's history that exceed the five-day forward-fill limit."""
    return screens.find_print_gaps(Inputs(spark, data_dir).futures)


def flat_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical settlement prices in a contract, which make stale data look fresh."""
    return screens.find_flat_runs(Inputs(spark, data_dir).futures)


def price_spike_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers, such as mistyped prices, relative to neighbouring prints of the same contract."""
    return screens.find_price_spikes(Inputs(spark, data_dir).futures)


def copied_series_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts with duplicate price series, e.g. because a download contained the front month's prices."""
    return screens.find_copied_pairs(
        materialize(screens.find_copy_candidates(Inputs(spark, data_dir).futures))
    )
