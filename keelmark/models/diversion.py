"""Values the option to choose a cargo's destination at sailing, assuming the arb follows a random walk."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelmark.conventions import DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.frames import with_columns
from keelmark.operators.pairs import with_previous_arb

# The normal tail probability uses a power series below _SERIES_LIMIT standard deviations, else a continued fraction.
# With _TERMS terms, both are accurate to about 1e-13.
_SERIES_LIMIT, _TERMS = 3, 28


def _expected_excess_sql(z_score: str) -> str:
    """Build SQL for ``E[max(Z - z_score, 0)]``, where Z is standard normal and ``z_score`` is non-negative."""
    series, fraction = "1", z_score
    for term in range(_TERMS, 0, -1):
        series = f"1 + {z_score} * {z_score} / {2 * term + 1} * ({series})"
        fraction = f"{z_score} + {term} * pow({fraction}, -1)"
    density = f"exp(-{z_score} * {z_score} / 2) / sqrt(2 * pi())"
    tail = f"IF({z_score} < {_SERIES_LIMIT}, 0.5 - {density} * {z_score} * ({series}), {density} / ({fraction}))"
    return f"greatest({density} - {z_score} * {tail}, 0)"


def compute_option_values(
    arbs: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    lookback_days: int = 90,
    min_moves: int = 20,
) -> DataFrame:
    """Compute the USD value of deferring the destination choice until sailing, per pair and shared date.

    ``arb_sd``, the arb's standard deviation at sailing, is estimated from its moves over the last ``lookback_days``.
    Moves into a new month are contract rolls and are excluded. Dates with fewer than ``min_moves`` are dropped.
    """
    same_month = "trunc(previous_date, 'month') = trunc(trade_date, 'month')"
    moves = with_columns(
        with_previous_arb(arbs),
        move=f"IF({same_month}, arb_usd_mmbtu - previous_arb, NULL)",
        move_days=f"IF({same_month}, datediff(trade_date, previous_date), NULL)",
    )
    lookback_window = f"OVER (PARTITION BY pair_id ORDER BY trade_date RANGE {lookback_days - 1} PRECEDING)"
    with_variance = with_columns(
        moves,
        moves=f"count(move) {lookback_window}",
        daily_variance=f"sum(move * move) {lookback_window} / sum(move_days) {lookback_window}",
        days_to_sailing=f"datediff(last_day(trade_date), trade_date) + {assumptions.load_day}",
    )
    with_stddev = with_columns(
        with_variance.filter(f"moves >= {min_moves}"),
        arb_sd="sqrt(days_to_sailing * daily_variance)",
    )
    value_sql = f"IF(arb_sd = 0, 0, {assumptions.cargo_mmbtu}D * arb_sd * {_expected_excess_sql('distance')})"
    return with_columns(
        with_stddev, distance="try_divide(abs(arb_usd_mmbtu), arb_sd)"
    ).selectExpr(
        "pair_id",
        "trade_date",
        "arb_usd_mmbtu",
        "moves",
        "days_to_sailing",
        "arb_sd",
        f"{value_sql} AS option_value_usd",
    )
