"""One least-squares fit per route or pair, in closed form from a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from keelmark.conventions import DEFAULT_ASSUMPTIONS
from keelmark.frames import with_columns, aliased_expressions
from keelmark.operators import pairs, series

BENCHMARKS = ("JKM", "TTF")

# Regressors whose squared correlation is this close to 1 are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def _compute_benchmark_returns(lng: DataFrame) -> DataFrame:
    """Pivot benchmark log returns into ``jkm`` and ``ttf`` columns, keeping only dates that have both."""
    returns = series.front_month_returns(lng.filter(col("product").isin(*BENCHMARKS)))
    columns = {
        name.lower(): f"max(log_return) FILTER (WHERE product = '{name}')"
        for name in BENCHMARKS
    }
    return returns.groupBy("trade_date").agg(*aliased_expressions(**columns)).dropna()


def fit_hedge_ratios(
    attribution: DataFrame, lng: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Regress each route's netback changes on JKM and TTF returns, excluding contract rolls.

    The coefficients are null where the regressors are constant or collinear.
    """
    observations = attribution.filter("NOT rolled").join(
        broadcast(_compute_benchmark_returns(lng)), "trade_date"
    )
    moments = observations.groupBy("route").agg(
        *aliased_expressions(
            observations="count(*)",
            mean_jkm="avg(jkm)",
            mean_ttf="avg(ttf)",
            mean_move="avg(netback_change)",
            var_jkm="var_pop(jkm)",
            var_ttf="var_pop(ttf)",
            var_move="IF(min(netback_change) < max(netback_change), var_pop(netback_change), NULL)",
            jkm_ttf="covar_pop(jkm, ttf)",
            jkm_move="covar_pop(jkm, netback_change)",
            ttf_move="covar_pop(ttf, netback_change)",
        )
    )
    determinant = "(var_jkm * var_ttf - jkm_ttf * jkm_ttf)"
    divisor = f"IF({determinant} > {_COLLINEARITY_TOLERANCE} * var_jkm * var_ttf, {determinant}, NULL)"
    fitted = with_columns(
        moments.filter(f"observations >= {min_observations}"),
        beta_jkm=f"(var_ttf * jkm_move - jkm_ttf * ttf_move) / {divisor}",
        beta_ttf=f"(var_jkm * ttf_move - jkm_ttf * jkm_move) / {divisor}",
    )
    return fitted.selectExpr(
        "route",
        "observations",
        "mean_move - beta_jkm * mean_jkm - beta_ttf * mean_ttf AS intercept",
        "beta_jkm",
        "beta_ttf",
        "try_divide(beta_jkm * jkm_move + beta_ttf * ttf_move, var_move) AS r_squared",
    )


def fit_mean_reversion(
    arbs: DataFrame,
    max_gap_days: int = DEFAULT_ASSUMPTIONS.tolerance_days,
    min_observations: int = 30,
) -> DataFrame:
    """Fit an AR(1) model to each pair's arb. The long-run mean and half-life are null unless 0 < slope < 1."""
    # Subtract the pair's first arb for numerical stability when the series is nearly constant.
    lagged = with_columns(
        pairs.with_previous_arb(arbs),
        origin=f"first(arb_usd_mmbtu) OVER ({pairs.PAIR_WINDOW})",
    )
    observations = lagged.filter(
        f"datediff(trade_date, previous_date) <= {max_gap_days}"
    )
    slope = "IF(min(previous_arb) < max(previous_arb), regr_slope(arb_usd_mmbtu - origin, previous_arb - origin), NULL)"
    intercept = f"avg(arb_usd_mmbtu) - {slope} * avg(previous_arb)"
    fitted = observations.groupBy("pair_id").agg(
        *aliased_expressions(observations="count(*)", intercept=intercept, slope=slope)
    )
    return with_columns(
        fitted.filter(f"observations >= {min_observations}"),
        long_run_arb="IF(slope > 0 AND slope < 1, intercept / (1 - slope), NULL)",
        half_life_dates="IF(slope > 0 AND slope < 1, ln(0.5) / ln(slope), NULL)",
    )
