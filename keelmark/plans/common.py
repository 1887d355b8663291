"""Setup and loading helpers shared by the plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelmark.operators import alignment, downloads, pairs, panel
from keelmark.operators.alignment import MarketData
from keelmark.sources.scratch import new_scratch_path
from keelmark.sources.store import Store
from keelmark.sources.tables import Inputs

# One date in daylight saving time and one in standard time.
SAMPLE_DATES = (date(2022, 6, 14), date(2023, 1, 12))


def open_store(spark: SparkSession, target: str | None, grain: str = "month") -> Store:
    """Open the store at ``target``, or a new one in a scratch directory if no target is given."""
    return Store(spark, target or new_scratch_path(spark, "store"), grain)


def load_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every downloaded file with its validation result and parsed lines."""
    inputs = Inputs(spark, data_dir)
    return downloads.judge_files(inputs.files, inputs.products)


def load_matched_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route and trade date with its matched prices, including unusable ones."""
    inputs = Inputs(spark, data_dir)
    return alignment.match_routes(inputs.routes, MarketData.of(inputs.prices))


def load_priced_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with its route columns and raw prices."""
    return panel.price(load_matched_routes(spark, data_dir))


def load_priced_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``load_priced_routes``, partitioned by route for window functions."""
    inputs = Inputs(spark, data_dir)
    return panel.price_routes(inputs.routes, inputs.prices, cluster_by="route")


def load_pair_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``load_priced_routes`` for both routes of every pair, partitioned by pair."""
    inputs = Inputs(spark, data_dir)
    return pairs.price_pair_sides(
        inputs.pairs, inputs.routes, MarketData.of(inputs.prices)
    )


def load_arbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both netbacks and the arb spread for every pair and date, partitioned by pair."""
    return pairs.arb_spread(load_pair_sides(spark, data_dir))
