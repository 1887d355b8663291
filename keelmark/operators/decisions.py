"""Routing analytics on the arb spread: regimes, rolling bands, breakevens and backtests.

Unless stated otherwise, functions take the output of ``pairs.arb_spread`` and use only each pair's shared dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelmark.conventions import DEFAULT_ASSUMPTIONS
from keelmark.frames import with_columns, aliased_expressions
from keelmark.functions import economics
from keelmark.functions.economics import preferred_basin
from keelmark.functions.symbols import month_of
from keelmark.operators.pairs import PAIR_WINDOW, arb_spread, filter_shared_arbs

# Absolute tolerance for comparing amounts in USD per MMBtu.
EPSILON = 1e-9

# Newton's method usually converges in a few iterations. The extra ones handle roots where the derivative is near zero.
_USUAL_STEPS, _FURTHER_STEPS = 5, 60


def find_regimes(arbs: DataFrame) -> DataFrame:
    """Group each pair's consecutive shared dates into regimes in which the same destination has the higher netback."""
    labelled = with_columns(
        filter_shared_arbs(arbs), pays_more=preferred_basin("arb_usd_mmbtu")
    )
    with_start_flags = with_columns(
        labelled,
        starts=f"pays_more IS DISTINCT FROM lag(pays_more) OVER ({PAIR_WINDOW})",
    )
    numbered = with_columns(
        with_start_flags,
        regime_no=f"int(count_if(starts) OVER ({PAIR_WINDOW} ROWS UNBOUNDED PRECEDING))",
    )
    return numbered.groupBy("pair_id", "regime_no", "pays_more").agg(
        *aliased_expressions(
            first_date="min(trade_date)",
            last_date="max(trade_date)",
            shared_dates="count(*)",
            mean_arb="avg(arb_usd_mmbtu)",
            peak_abs_arb="max(abs(arb_usd_mmbtu))",
        )
    )


def compute_rolling_bands(
    arbs: DataFrame, history_days: int = 30, min_history: int = 10
) -> DataFrame:
    """Compute each arb's z-score against a rolling window of the preceding ``history_days`` calendar days."""
    window = f"OVER (PARTITION BY pair_id ORDER BY day_no RANGE BETWEEN {history_days} PRECEDING AND 1 PRECEDING)"
    has_min_history = f"count(*) {window} >= {min_history}"
    bands = with_columns(
        filter_shared_arbs(arbs), day_no="unix_date(trade_date)"
    ).selectExpr(
        "pair_id",
        "trade_date",
        "arb_usd_mmbtu",
        f"count(*) {window} AS history_dates",
        f"IF({has_min_history}, avg(arb_usd_mmbtu) {window}, NULL) AS band_mean",
        f"IF({has_min_history}, stddev_samp(arb_usd_mmbtu) {window}, NULL) AS band_sd",
    )
    return with_columns(
        bands,
        z_score=f"IF(band_sd >= {EPSILON}, (arb_usd_mmbtu - band_mean) / band_sd, NULL)",
    )


def run_monthly_backtest(
    arbs: DataFrame, cargo_mmbtu: float = DEFAULT_ASSUMPTIONS.cargo_mmbtu
) -> DataFrame:
    """Choose the cargo's destination on each month's first shared date and value that choice on the last."""
    day_struct = "struct(trade_date, netback_asia AS asia, netback_europe AS europe, arb_usd_mmbtu AS arb)"
    months = (
        with_columns(filter_shared_arbs(arbs), trade_month=month_of("trade_date"))
        .groupBy("pair_id", "trade_month")
        .agg(
            *aliased_expressions(
                opening=f"min({day_struct})", closing=f"max({day_struct})"
            )
        )
        .filter("opening.trade_date < closing.trade_date")
    )
    return with_columns(months, choice=preferred_basin("opening.arb")).selectExpr(
        "pair_id",
        "trade_month",
        "opening.trade_date AS decided_on",
        "closing.trade_date AS valued_on",
        "choice",
        "IF(choice = 'Asia', opening.asia, opening.europe) AS netback_at_decision",
        "IF(choice = 'Asia', closing.asia, closing.europe) AS netback_at_end",
        f"greatest(0D, IF(choice = 'Asia', -closing.arb, closing.arb)) * {cargo_mmbtu}D AS regret_usd",
    )


def breakeven_terms(priced_sides: DataFrame) -> DataFrame:
    """Compute the Asian price, hire rate and canal toll that equalise both netbacks, varying one at a time."""
    input_columns = (
        "dest_price_usd_mmbtu",
        "freight_rate_usd_day",
        "delivered",
        "hire_days",
        "toll",
        "cargo_mmbtu",
    )
    arbs = arb_spread(
        with_columns(priced_sides, toll="canal_usd * canal_factor"), *input_columns
    )
    return filter_shared_arbs(arbs).selectExpr(
        "pair_id",
        "trade_date",
        "dest_price_usd_mmbtu - try_divide(arb_usd_mmbtu, delivered) AS breakeven_price_usd_mmbtu",
        "freight_rate_usd_day + try_divide(arb_usd_mmbtu * cargo_mmbtu, hire_days) AS breakeven_hire_usd_day",
        "toll + arb_usd_mmbtu * cargo_mmbtu AS breakeven_canal_usd",
    )


def _with_netback_for_laden_days(
    df: DataFrame, laden_days: float, output_column: str
) -> DataFrame:
    """Add the netback for a voyage of ``laden_days`` as ``output_column``. Also overwrites the cost columns."""
    voyages = with_columns(
        df,
        delivered=economics.delivered_share(f"{laden_days}D"),
        hire_days=economics.hire_days(f"{laden_days}D"),
    )
    return voyages.withColumns(economics.voyage_costs()).withColumn(
        output_column, economics.netback()
    )


def breakeven_laden_days(priced_sides: DataFrame, max_days: float = 120.0) -> DataFrame:
    """Solve for the voyage length to Asia, up to ``max_days``, at which the arb is zero at each day's prices.

    The arb after x days is ``worth * exp(decay * x) - daily_hire * x - hurdle``. It is either convex or concave,
    so Newton's method converges to the unique root when started at the endpoint where the arb and its second
    derivative have the same sign. The existence of a root is checked with the panel's own netback formula, so
    rounding differences cannot misclassify an arb of exactly zero.
    """
    terms = {
        "worth": "dest_price_usd_mmbtu - regas_usd_mmbtu * regas_factor",
        "decay": "log1p(-boil_off_per_day)",
        "daily_hire": "freight_rate_usd_day * round_trip / cargo_mmbtu",
        "fixed": "freight_rate_usd_day * port_days / cargo_mmbtu + canal_cost_usd_mmbtu + port_cost_usd_mmbtu",
    }
    sides = _with_netback_for_laden_days(
        _with_netback_for_laden_days(
            with_columns(priced_sides, **terms), 0.0, "at_once"
        ),
        max_days,
        "at_last",
    )
    arbs = filter_shared_arbs(
        arb_spread(sides, "laden_days", "at_once", "at_last", *terms)
    )

    def build_arb_expr(days: str) -> str:
        return f"(worth * exp(decay * {days}) - daily_hire * {days} - hurdle)"

    def build_newton_step(days: str) -> str:
        return f"{days} - {build_arb_expr(days)} / (worth * decay * exp(decay * {days}) - daily_hire)"

    status_expr = """CASE WHEN at_once <= netback_europe THEN 'never' WHEN at_last >= netback_europe THEN 'always'
        ELSE 'solved' END"""
    classified = with_columns(
        with_columns(arbs, hurdle="fixed + netback_europe"), status=status_expr
    )
    estimates = with_columns(
        classified,
        guess=f"CASE WHEN status = 'solved' THEN IF(worth > 0, 0D, {max_days}D) END",
    )
    for _ in range(_USUAL_STEPS):
        estimates = with_columns(
            estimates, before="guess", guess=build_newton_step("guess")
        )
    refinement_expr = f"aggregate(sequence(1, {_FURTHER_STEPS}), guess, (days, _) -> {build_newton_step('days')})"
    root_expr = (
        f"IF(abs(guess - before) > 1e-10, {refinement_expr}, guess) AS breakeven_days"
    )
    return estimates.selectExpr(
        "pair_id", "trade_date", "laden_days", "status", root_expr
    )


def switching_plan(arbs: DataFrame, fee: float = 0.25) -> DataFrame:
    """Evaluate each pair's optimal destination sequence in hindsight, charging ``fee`` per switch.

    Uses dynamic programming in a single pass over the pair's dates. For each side, the state holds the ``best``
    value of any plan ending there, and the ``value`` and ``switches`` of the plan with the fewest switches among
    those within ``EPSILON`` of the best.
    """

    def select_best_plan(
        stay_state: str,
        switch_state: str,
        switch_cost: float,
        added_switches: int,
        payoff: str,
    ) -> str:
        best = f"greatest({stay_state}.best, {switch_state}.best - {switch_cost}D)"
        stay_is_optimal = f"{stay_state}.value >= {best} - {EPSILON}"
        switch_is_optimal = (
            f"{switch_state}.value - {switch_cost}D >= {best} - {EPSILON}"
        )
        should_stay = f"{stay_is_optimal} AND ({stay_state}.switches <= {switch_state}.switches + {added_switches} OR NOT {switch_is_optimal})"
        return f"""IF({should_stay},
            struct({best} + {payoff} AS best, {stay_state}.value + {payoff} AS value, {stay_state}.switches AS switches),
            struct({best} + {payoff} AS best, {switch_state}.value - {switch_cost}D + {payoff} AS value,
                   {switch_state}.switches + {added_switches} AS switches))"""

    initial_state = "struct(0D AS best, 0D AS value, 0L AS switches)"
    plan_expr = f"""aggregate(days, struct({initial_state} AS asia, {initial_state} AS europe),
        (ends, day) -> struct({select_best_plan("ends.asia", "ends.europe", fee, 1, "day.netback_asia")} AS asia,
                              {select_best_plan("ends.europe", "ends.asia", fee, 1, "day.netback_europe")} AS europe),
        ends -> {select_best_plan("ends.asia", "ends.europe", 0, 0, "0D")})"""
    histories = (
        filter_shared_arbs(arbs)
        .groupBy("pair_id")
        .agg(
            *aliased_expressions(
                days="sort_array(collect_list(struct(trade_date, netback_asia, netback_europe)))",
                shared_dates="count(*)",
                stay_value="greatest(sum(netback_asia), sum(netback_europe))",
                free_value="sum(greatest(netback_asia, netback_europe))",
            )
        )
    )
    return histories.withColumn("plan", expr(plan_expr)).selectExpr(
        "pair_id",
        "shared_dates",
        "least(greatest(plan.best, stay_value), free_value) AS best_value",
        "plan.switches",
        "stay_value",
        "free_value",
    )
