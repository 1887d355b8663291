"""Scores accepted downloads by the probability that they contain another contract's or product's prices.

No labelled data exists, so training uses negative sampling. Features are computed for each file under its declared
contract and under a deliberately wrong one, and a logistic regression learns to distinguish the two.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from keelmark.conventions import FX
from keelmark.frames import (
    with_columns,
    aliased_expressions,
    estimate_partitions,
    spread,
)
from keelmark.functions.symbols import month_of
from keelmark.models.linear import LinearModel, fit_logistic
from keelmark.operators import downloads
from keelmark.operators.ordering import add_global_row_number
from keelmark.operators.skew import salted_join, sharded_join
from keelmark.operators.voyages import TradingCalendar
from keelmark.sources.scratch import materialize

# Features compare a file's prices with all other observations for its assigned contract. ``own_gap`` is the relative
# difference from that contract's other observations, and ``curve_gap`` from the product's other contracts. Agreement
# is not rewarded, because a feed that serves the wrong series serves it to every download.
FEATURES = {
    "disagreement": "log1p(100 * coalesce(sum(abs(own_gap)), 0) / count(*))",
    "nearer_twin_share": "count_if(has_nearer_twin) / count(*)",
    "curve_distance": "log1p(100 * coalesce(abs(avg(curve_gap)), 0))",
    "curve_wander": "log1p(100 * coalesce(stddev_pop(curve_gap), 0))",
}

_PRODUCT_MONTH_KEY = ("product", "trade_month", "market")
_PRODUCT_DAY_KEY = (*_PRODUCT_MONTH_KEY, "trade_date")
_PRODUCTS_PER_RING = 1_000
_NUM_FOLDS = 5


class FileScoringResult(NamedTuple):
    """The fitted model, each file's score and rank, and a one-row evaluation on held-out contracts."""

    model: LinearModel
    scores: DataFrame
    evaluation: DataFrame


def _pick_negative_products(products: DataFrame) -> DataFrame:
    """Pick a negative sample for each product: the next product with the same unit in a hash ring of bounded size."""
    num_rings = products.count() // _PRODUCTS_PER_RING + 1
    window = f"OVER (PARTITION BY folder, unit, pmod(hash(product), {num_rings}) ORDER BY xxhash64(product), product)"
    return products.selectExpr(
        "product",
        f"coalesce(lead(product) {window}, first(product) {window}) AS stand_in",
    )


def _build_labelled_examples(files: DataFrame, products: DataFrame) -> DataFrame:
    """Emit each file with its declared contract and a wrong one: another product or the next month, chosen by hash."""
    swap_product = "pmod(hash(file_id), 2) = 0 AND stand_in <> product"
    stack_expr = f"""stack(2, false, product, delivery_month,
        true, IF({swap_product}, stand_in, product), IF({swap_product}, delivery_month, add_months(delivery_month, 1)))
        AS (is_false, product, delivery_month)"""
    return salted_join(
        files, _pick_negative_products(products), ["product"]
    ).selectExpr("file_id", "market", "file_name", "dates", "settles", stack_expr)


def _build_forward_curves(observations: DataFrame) -> DataFrame:
    """Build forward ``curves`` by date for each product and trade month, as parallel arrays sorted by delivery month."""
    monthly = spread(
        with_columns(observations, trade_month=month_of("trade_date")),
        *_PRODUCT_MONTH_KEY,
    )
    points = monthly.groupBy(*_PRODUCT_DAY_KEY, "delivery_month").agg(
        *aliased_expressions(
            sightings="count(*)", total="sum(settle)", price="max(settle)"
        )
    )
    curves = points.groupBy(*_PRODUCT_DAY_KEY).agg(
        *aliased_expressions(
            curve="sort_array(collect_list(struct(delivery_month, sightings, total, price)))",
            level="sum(price)",
        )
    )
    array_fields = """curve.delivery_month AS months, curve.price AS prices,
        curve.sightings AS sightings, curve.total AS totals"""
    curves_by_date = f"map_from_entries(collect_list(struct(trade_date, struct(level, {array_fields}))))"
    return curves.groupBy(*_PRODUCT_MONTH_KEY).agg(
        *aliased_expressions(curves=curves_by_date)
    )


def _join_curves(examples: DataFrame, curves: DataFrame) -> DataFrame:
    """Attach the day's forward curve to each example's price rows. Joins at monthly grain before exploding to days."""
    monthly = with_columns(
        examples,
        trade_month="explode(array_distinct(transform(dates, day -> trunc(day, 'month'))))",
    )
    monthly = with_columns(
        monthly,
        dates="filter(dates, day -> trunc(day, 'month') = trade_month)",
        settles="filter(settles, (settle, place) -> trunc(dates[place], 'month') = trade_month)",
    )
    product_counts = examples.groupBy("product").count()
    num_partitions = estimate_partitions(examples, curves)
    joined = sharded_join(
        monthly,
        curves.hint("merge"),
        _PRODUCT_MONTH_KEY,
        "left",
        product_counts,
        num_partitions,
    )
    lines = with_columns(
        downloads.explode_lines(joined), curve="try_element_at(curves, trade_date)"
    )
    return lines.select("*", "curve.*").drop("curve", "curves")


def _relative_gap_sql(expected: str) -> str:
    return f"try_divide(2 * (settle - {expected}), abs(settle) + abs({expected}))"


def _extract_features(examples: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per example. Under its declared contract, a file is left out of its own reference prices."""
    indexed = with_columns(
        _join_curves(examples, curves),
        own="int(array_position(months, delivery_month)) - 1",
        twin="int(array_position(prices, settle)) - 1",
        itself="int(NOT is_false)",
    )
    with_gaps = with_columns(
        indexed,
        own_gap=_relative_gap_sql(
            "try_divide(get(totals, own) - itself * settle, get(sightings, own) - itself)"
        ),
        curve_gap=_relative_gap_sql(
            "try_divide(level - coalesce(get(prices, own), 0), size(prices) - int(own >= 0))"
        ),
        has_nearer_twin="get(months, twin) < delivery_month",
    )
    return with_gaps.groupBy("file_id", "market", "file_name", "is_false").agg(
        *aliased_expressions(**FEATURES)
    )


def score_files(
    validated_files: DataFrame, products: DataFrame, history: DataFrame
) -> FileScoringResult:
    """Rank the accepted contract files, most suspect first. ``history`` is the stored ``Prices.futures()``.

    The training classes are balanced, so each score is a probability under a 50/50 prior.
    """
    accepted = downloads.accepted_files(validated_files).filter(f"market <> '{FX}'")
    file_columns = (
        "file_id",
        "market",
        "file_name",
        "product",
        "delivery_month",
        "dates",
        "settles",
    )
    files = materialize(accepted.select(*file_columns).dropDuplicates(["file_id"]))
    price_columns = ("market", "product", "delivery_month", "trade_date", "settle")
    matching_history = history.join(
        broadcast(TradingCalendar(downloads.explode_lines(files)).days()),
        "trade_date",
        "left_semi",
    )
    observations = (
        downloads.explode_lines(files)
        .select(*price_columns)
        .unionByName(matching_history.select(*price_columns))
    )
    features = materialize(
        _extract_features(
            _build_labelled_examples(files, products),
            _build_forward_curves(observations),
        )
    )

    is_holdout = expr(f"pmod(hash(file_name), {_NUM_FOLDS}) = 0")
    model = fit_logistic(features.filter(~is_holdout), list(FEATURES), "is_false")
    scored = features.withColumn("suspect_score", F.round(model.probability(), 9))
    evaluation = scored.filter(is_holdout).selectExpr(
        "'brier_score' AS metric",
        "count(*) AS examples",
        "avg(pow(suspect_score - int(is_false), 2)) AS model_error",
        "var_pop(int(is_false)) AS baseline_error",
    )
    file_scores = scored.filter("NOT is_false").selectExpr(
        "file_id", "market AS folder", "file_name", "suspect_score", *FEATURES
    )
    ranked, _ = add_global_row_number(
        file_scores, [desc("suspect_score"), "file_id"], "suspect_rank", materialize
    )
    return FileScoringResult(model, ranked, evaluation)
