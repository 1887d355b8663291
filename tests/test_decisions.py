from __future__ import annotations

import itertools
import math
import random
from datetime import date, timedelta

import pytest

from keelmark.frames import with_columns, create_local_dataframe
from keelmark.models import regressions
from keelmark.operators import decisions, pairs, series
from tests.compare import collect_records, values

START_DATE = date(2024, 1, 1)


def make_arbs_df(spark, histories: list[list[float | None]]):
    """Build a DataFrame with one route pair per arb history and the European netback fixed at 10."""
    rows = [
        (pair_id, START_DATE + timedelta(n), arb)
        for pair_id, history in enumerate(histories)
        for n, arb in enumerate(history)
    ]
    spreads_df = create_local_dataframe(
        spark, rows, "pair_id bigint, trade_date date, arb_usd_mmbtu double"
    )
    return with_columns(
        spreads_df, netback_asia="10 + arb_usd_mmbtu", netback_europe="10D"
    )


def test_flip_detection_skips_nulls_counts_zero_and_uses_unrounded_values(spark):
    flips_df = pairs.find_flips(
        make_arbs_df(spark, [[1.0, None, -1.0, 0.0, 0.0001, 0.0625, -0.0625]])
    )
    assert values(
        flips_df, "day(trade_date)", "previous_arb", "arb_usd_mmbtu", "now_pays_more"
    ) == [
        (3, 1.0, -1.0, "Europe"),
        (4, -1.0, 0.0, "Europe"),
        (5, 0.0, 0.0, "Asia"),
        (7, 0.063, -0.063, "Europe"),
    ]


@pytest.mark.parametrize("fee", [0.0, 0.25])
def test_switching_plan_matches_brute_force(spark, fee):
    rng = random.Random(5)
    magnitudes = [0.0, 0.05, 0.1, 0.15, 0.25, 0.4, 0.5]
    histories = [
        [rng.choice(magnitudes) * rng.choice([-1, 1]) for _ in range(rng.randint(1, 9))]
        for _ in range(300)
    ]
    for row in collect_records(
        decisions.switching_plan(make_arbs_df(spark, histories), fee)
    ):
        history, outcomes = histories[row["pair_id"]], []
        for plan in itertools.product([0, 1], repeat=len(history)):
            switches = sum(a != b for a, b in itertools.pairwise(plan))
            outcomes.append(
                (
                    10 * len(history) + math.sumprod(plan, history) - fee * switches,
                    switches,
                )
            )
        best_value = max(outcomes)[0]
        assert row["best_value"] == pytest.approx(best_value, abs=1e-9)
        assert row["switches"] == min(
            switches for value, switches in outcomes if value >= best_value - 1e-9
        )
        assert row["stay_value"] <= row["best_value"] <= row["free_value"]


@pytest.mark.parametrize(("decay", "length"), [(0.94, 17_000), (0.1, 700)])
def test_ewma_volatility_matches_recurrence_on_long_series(spark, decay, length):
    rng = random.Random(2)
    returns = [rng.gauss(0, 0.02) for _ in range(length)]
    rows = [
        ("gas", START_DATE + timedelta(n), value) for n, value in enumerate(returns)
    ]
    volatility_df = series.ewma_volatility(
        create_local_dataframe(
            spark, rows, "product string, trade_date date, log_return double"
        ),
        decay,
    )
    variances = itertools.accumulate(
        (r * r for r in returns), lambda acc, x: decay * acc + (1 - decay) * x
    )
    actual = [
        volatility
        for _, volatility in values(volatility_df, "returns_seen", "annual_volatility")
    ]
    assert actual == pytest.approx(
        [math.sqrt(252 * variance) for variance in variances], rel=1e-10
    )


def test_mean_reversion_recovers_known_parameters_and_is_null_for_constant_or_oscillating_arbs(
    spark,
):
    reverting = [2 + 5 * 0.8**n for n in range(40)]
    histories = [reverting, [0.1] * 40, [1.0, -1.0] * 20, reverting[:30]]
    assert values(
        regressions.fit_mean_reversion(make_arbs_df(spark, histories)),
        "pair_id",
        "slope",
        "long_run_arb",
        "half_life_dates",
    ) == [
        pytest.approx((0, 0.8, 2, math.log(0.5) / math.log(0.8))),
        (1, None, None, None),
        (2, pytest.approx(-1), None, None),
    ]


@pytest.mark.parametrize("collinear", [False, True])
def test_hedge_ratios_recover_known_betas_or_are_null_when_collinear(spark, collinear):
    rng = random.Random(4)
    jkm_returns = [rng.gauss(0, 0.02) for _ in range(40)]
    ttf_returns = [
        2 * log_return if collinear else rng.gauss(0, 0.02)
        for log_return in jkm_returns
    ]
    price_rows = [
        (product, product, START_DATE, START_DATE + timedelta(n), math.exp(log_price))
        for product, returns in (("JKM", jkm_returns), ("TTF", ttf_returns))
        for n, log_price in enumerate(itertools.accumulate(returns))
    ]
    change_rows = [
        (route, START_DATE + timedelta(n), False, change)
        for n in range(40)
        for route, change in (
            ("exposed", 0.5 + 3 * jkm_returns[n] - 2 * ttf_returns[n]),
            ("flat", 0.25),
        )
    ]
    ratios_df = regressions.fit_hedge_ratios(
        create_local_dataframe(
            spark,
            change_rows,
            "route string, trade_date date, rolled boolean, netback_change double",
        ),
        create_local_dataframe(
            spark,
            price_rows,
            "product string, contract string, delivery_month date, trade_date date, settle double",
        ),
    )
    exposed, flat = (
        row[1:]
        for row in values(
            ratios_df, "route", "intercept", "beta_jkm", "beta_ttf", "r_squared"
        )
    )
    if collinear:
        assert exposed == flat == (None,) * 4
    else:
        assert (exposed, flat) == (pytest.approx((0.5, 3, -2, 1)), (0.25, 0, 0, None))
