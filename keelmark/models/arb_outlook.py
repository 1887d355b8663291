"""Forecasts each pair's arb from historical data.

Features use only the pair's arbs up to the row's date and are normalized by its running mean (``level``) and
volatility (``pace``), so a single pooled model also generalizes to pairs not seen in training.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keelmark.frames import with_columns
from keelmark.models.linear import LinearModel, fit_logistic, fit_through_origin
from keelmark.operators.pairs import PAIR_WINDOW, filter_shared_arbs
from keelmark.sources.scratch import materialize

# In USD per MMBtu: the minimum effective daily move, and the volatility assumed before a pair's first move.
_MIN_ARB_MOVE = 0.01
_INITIAL_VOLATILITY = 0.1

# An arb more than this many typical moves from the median of the last three is treated as a price entry error.
_SPIKE_THRESHOLD_MULTIPLIER = 8

_FLIP_FEATURES = {
    "distance": "log1p(abs(arb) / pace)",
    "near_distance": "least(abs(arb) / pace, 6)",
    "at_zero": "double(arb = 0)",
    "previous_side": "tanh(sign(arb) * previous / (3 * pace))",
    "usual_side": "tanh(sign(arb) * level / (3 * pace))",
}

_FORECAST_FEATURES = {"spike": "spike", "pull": "level - arb - spike"}


class ArbModelResult(NamedTuple):
    """A fitted model, its holdout predictions and a single-row comparison of model and baseline error."""

    model: LinearModel
    predictions: DataFrame
    evaluation: DataFrame


def _build_examples(arbs: DataFrame, horizon: int) -> DataFrame:
    """Return shared arbs that have a target ``horizon`` shared dates ahead, with running mean and volatility."""
    pair_window = f"OVER ({PAIR_WINDOW})"
    expanding_window = f"OVER ({PAIR_WINDOW} ROWS UNBOUNDED PRECEDING)"
    lagged = with_columns(
        filter_shared_arbs(arbs).selectExpr(
            "pair_id", "trade_date", "arb_usd_mmbtu AS arb"
        ),
        previous=f"lag(arb) {pair_window}",
        before_that=f"lag(arb, 2) {pair_window}",
        target_date=f"lead(trade_date, {horizon}) {pair_window}",
        target=f"lead(arb, {horizon}) {pair_window}",
    )
    median_sql = (
        "greatest(least(arb, previous), least(greatest(arb, previous), before_that))"
    )
    with_stats = with_columns(
        lagged, smooth=f"IF(before_that IS NULL, arb, {median_sql})"
    ).selectExpr(
        "*",
        f"avg(smooth) {expanding_window} AS level",
        f"coalesce(exp(avg(ln(abs(arb - previous) + {_MIN_ARB_MOVE})) {expanding_window}), {_INITIAL_VOLATILITY}) AS pace",
    )
    examples = with_columns(
        with_stats.filter("target IS NOT NULL"),
        previous="coalesce(previous, arb)",
        spike=f"IF(abs(smooth - arb) > {_SPIKE_THRESHOLD_MULTIPLIER} * pace, smooth - arb, 0)",
    )
    return materialize(examples.drop("before_that", "smooth"))


def _train_test_split(
    examples: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split examples by date. Training targets must also precede the holdout period to avoid leakage."""
    return examples.filter(col("target_date") < holdout_start), examples.filter(
        col("trade_date") >= holdout_start
    )


def _evaluate_predictions(
    predictions: DataFrame, metric: str, model_error: str, baseline_error: str
) -> DataFrame:
    return predictions.selectExpr(
        f"'{metric}' AS metric",
        "count(*) AS examples",
        f"avg({model_error}) AS model_error",
        f"avg({baseline_error}) AS baseline_error",
    )


def predict_flip_probability(arbs: DataFrame, holdout_start: date) -> ArbModelResult:
    """Predict the probability that the arb changes sign on the next shared date. The baseline is the training flip rate."""
    examples = with_columns(
        _build_examples(arbs, 1), flipped="sign(target) <> sign(arb)", **_FLIP_FEATURES
    )
    train_df, test_df = _train_test_split(examples, holdout_start)
    model = fit_logistic(train_df, list(_FLIP_FEATURES), "flipped")
    predictions = test_df.select(
        "pair_id", "trade_date", "flipped", model.probability().alias("probability")
    )
    with_baseline = predictions.withColumn(
        "share", train_df.selectExpr("avg(int(flipped))").scalar()
    )
    error_exprs = (
        f"pow({estimate} - int(flipped), 2)" for estimate in ("probability", "share")
    )
    return ArbModelResult(
        model,
        predictions,
        _evaluate_predictions(with_baseline, "brier_score", *error_exprs),
    )


def forecast_arbs(
    arbs: DataFrame, holdout_start: date, horizon: int = 5
) -> ArbModelResult:
    """Forecast the arb ``horizon`` shared dates ahead using spike reversal and mean reversion.

    The baseline is a naive forecast that carries the current arb forward.
    """
    train_df, test_df = _train_test_split(
        with_columns(_build_examples(arbs, horizon), **_FORECAST_FEATURES),
        holdout_start,
    )
    model = fit_through_origin(train_df, list(_FORECAST_FEATURES), "target - arb")
    scored = with_columns(
        test_df, actual_arb="target", forecast_arb=col("arb") + model.value()
    )
    evaluation = _evaluate_predictions(
        scored, "mean_absolute_error", "abs(forecast_arb - target)", "abs(arb - target)"
    )
    return ArbModelResult(
        model,
        scored.select(
            "pair_id", "trade_date", "target_date", "actual_arb", "forecast_arb"
        ),
        evaluation,
    )
