"""Test invariants between the netback panel and its variants, using edge-case market data."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from keelmark.conventions import DEFAULT_ASSUMPTIONS, TOKYO_ROUTE
from keelmark.frames import with_columns
from keelmark.operators import decisions, downloads, pairs, panel
from keelmark.operators.alignment import MarketData
from keelmark.plans import audits, pricing, routing
from keelmark.sources.scratch import materialize
from tests.compare import collect_records, values
from tests.odd_market import get_anchor_time


def collect_netbacks(
    df, column: str = "netback_usd_mmbtu"
) -> dict[tuple[str, date], float]:
    return {
        (route, day): netback
        for route, day, netback in values(df, "route", "trade_date", column)
    }


def compute_tokyo_netback(
    price: float, hire: float, toll: float = 1e6, days: float = 20
) -> float:
    return price * 0.9985**days - (hire * (2 * days + 2) + toll + 200_000) / 3.5e6


@pytest.fixture(scope="module")
def rows(odd):
    return {
        (row["route"], row["trade_date"]): row
        for row in collect_records(panel.netback_panel(odd.routes, odd.prices))
    }


@pytest.fixture(scope="module")
def standard(rows):
    return {key: row["netback_usd_mmbtu"] for key, row in rows.items()}


def test_forward_curve_front_month_matches_panel(odd, standard):
    assert (
        collect_netbacks(
            pricing.forward_netback_curve(odd.spark, odd.folder).filter(
                "months_ahead = 1"
            )
        )
        == standard
    )


def test_panel_is_subset_of_new_york_close_netbacks(odd, standard):
    closes_df = pricing.netbacks_at_market_closes(odd.spark, odd.folder)
    assert (
        standard.items()
        < collect_netbacks(closes_df.filter("market_close = 'new_york'")).items()
    )


def test_dropped_and_priced_rows_cover_each_route_day_exactly_once(odd, standard):
    trade_dates = sorted(set(values(odd.lng, "trade_date")))
    dropped_keys = values(
        pricing.dropped_route_days(odd.spark, odd.folder), "route", "trade_date"
    )
    assert sorted([*dropped_keys, *standard]) == [
        (route, day) for route in values(odd.routes, "route") for day in trade_dates
    ]


def test_missing_contracts_are_scheduled_contracts_without_prices(odd):
    schedule = values(
        pricing.cargo_contract_schedule(odd.spark, odd.folder),
        "dest_contract",
        "freight_contract",
    )
    required_counts = Counter(
        key for row in schedule for key in zip(("lng", "freight"), row, strict=True)
    )
    missing_keys = set(required_counts) - set(values(odd.futures, "market", "contract"))
    actual = values(
        pricing.missing_contracts(odd.spark, odd.folder),
        "market",
        "contract",
        "route_days",
    )
    assert missing_keys and actual == sorted(
        (*key, required_counts[key]) for key in missing_keys
    )


def test_coverage_matches_panel_row_counts_per_tolerance(odd, standard):
    coverage = values(
        pricing.tolerance_coverage(odd.spark, odd.folder),
        "tolerance_days",
        "route",
        "priced_days",
    )
    low_tolerance_netbacks = collect_netbacks(
        panel.netback_panel(
            odd.routes, odd.prices, replace(DEFAULT_ASSUMPTIONS, tolerance_days=1)
        )
    )
    for tolerance, netbacks in ((1, low_tolerance_netbacks), (5, standard)):
        actual = Counter(
            {
                route: days
                for tolerance_days, route, days in coverage
                if tolerance_days == tolerance
            }
        )
        assert actual == Counter(route for route, _ in netbacks)


def test_attribution_effects_sum_to_netback_change(odd, standard):
    key_pairs = (
        key_pair
        for _, keys in groupby(sorted(standard), lambda key: key[0])
        for key_pair in pairwise(keys)
    )
    effects = collect_netbacks(
        pricing.netback_attribution(odd.spark, odd.folder),
        "price_effect + fx_effect + freight_effect",
    )
    assert effects == pytest.approx(
        {key: standard[key] - standard[prev_key] for prev_key, key in key_pairs},
        abs=1e-9,
    )


def test_fx_lag_cost_matches_difference_from_same_day_fx_panel(odd, standard):
    unlagged_fx_df = with_columns(
        odd.fx,
        trade_date="trade_date - 1",
        available_timestamp_utc="timestamp_seconds(0)",
    )
    unlagged = collect_netbacks(
        panel.netback_panel(
            odd.routes.filter("route = 'backwards'"),
            odd.prices._replace(fx=unlagged_fx_df),
        )
    )
    fx_dates = set(values(odd.fx, "trade_date"))
    shifts = [
        unlagged[key] - standard[key]
        for key in unlagged.keys() & standard.keys()
        if key[1] in fx_dates
    ]
    cost_df = pricing.fx_lag_cost(odd.spark, odd.folder).filter("route = 'backwards'")
    expected = len(shifts), sum(shifts) / len(shifts), max(map(abs, shifts))
    assert values(cost_df, "compared_days", "mean_shift", "max_abs_shift") == [
        pytest.approx(expected)
    ]


def test_spike_error_equals_difference_from_netback_at_local_median(odd, rows):
    spikes = collect_records(
        pricing.spike_exposure(odd.spark, odd.folder).filter(
            col("route") == TOKYO_ROUTE
        )
    )
    assert spikes
    for spike in spikes:
        row = rows[TOKYO_ROUTE, spike["trade_date"]]
        leg_prices = {
            "dest": row["dest_price_usd_mmbtu"],
            "freight": row["freight_rate_usd_day"],
        }
        corrected_netback = compute_tokyo_netback(
            *(leg_prices | {spike["leg"]: spike["local_median"]}).values()
        )
        assert spike["netback_error"] == pytest.approx(
            row["netback_usd_mmbtu"] - corrected_netback
        )


def test_breakevens_equalize_asia_and_europe_netbacks(odd, rows, standard):
    terms_df = routing.breakeven_terms(odd.spark, odd.folder).filter("pair_id = 1")
    breakevens = collect_records(
        terms_df.join(
            routing.breakeven_laden_days(odd.spark, odd.folder),
            ["pair_id", "trade_date"],
        )
    )
    assert {"solved", "never"} <= {breakeven["status"] for breakeven in breakevens}
    for breakeven in breakevens:
        row = rows[TOKYO_ROUTE, breakeven["trade_date"]]
        europe_netback = standard["us_gulf_to_rotterdam", breakeven["trade_date"]]
        price = row["dest_price_usd_mmbtu"]
        hire = row["freight_rate_usd_day"]
        assert compute_tokyo_netback(
            breakeven["breakeven_price_usd_mmbtu"], hire
        ) == pytest.approx(europe_netback)
        assert compute_tokyo_netback(
            price, breakeven["breakeven_hire_usd_day"]
        ) == pytest.approx(europe_netback)
        assert compute_tokyo_netback(
            price, hire, toll=breakeven["breakeven_canal_usd"]
        ) == pytest.approx(europe_netback)
        assert (breakeven["status"] == "never") == (
            compute_tokyo_netback(price, hire, days=0) <= europe_netback
        )
        if breakeven["status"] == "solved":
            assert compute_tokyo_netback(
                price, hire, days=breakeven["breakeven_days"]
            ) == pytest.approx(europe_netback, abs=1e-10)


def test_zero_day_route_paired_with_itself_has_no_breakeven(odd):
    routes_df = with_columns(odd.routes, laden_days="0")
    self_pairs_df = routes_df.selectExpr(
        "xxhash64(route) AS pair_id", "route AS asia_route", "route AS europe_route"
    )
    sides_df = pairs.price_pair_sides(
        self_pairs_df, routes_df, MarketData.of(odd.prices)
    )
    statuses = values(decisions.breakeven_laden_days(sides_df), "status")
    assert len(statuses) > 500 and set(statuses) == {"never"}


def test_decision_changes_match_scenario_panels(odd):
    scenario_panels_df = pricing.scenario_netbacks(odd.spark, odd.folder)
    netbacks = values(
        scenario_panels_df, "scenario", "route", "trade_date", "netback_usd_mmbtu"
    )

    def favours_asia(scenario: str) -> dict[date, bool]:
        asia, europe = (
            {
                day: netback
                for *key, day, netback in netbacks
                if key == [scenario, route]
            }
            for route in (TOKYO_ROUTE, "us_gulf_to_rotterdam")
        )
        return {day: asia[day] > europe[day] for day in asia.keys() & europe.keys()}

    changes = collect_records(
        routing.scenario_decision_changes(odd.spark, odd.folder).filter("pair_id = 1")
    )
    assert any(row["to_asia"] or row["to_europe"] for row in changes)
    for row in changes:
        baseline, alternative = favours_asia("base"), favours_asia(row["scenario"])
        transitions = Counter(
            (baseline[day], alternative[day])
            for day in baseline.keys() & alternative.keys()
        )
        assert row["compared_dates"] == transitions.total()
        assert (row["to_asia"], row["to_europe"]) == (
            transitions[False, True],
            transitions[True, False],
        )


def test_replay_differs_from_current_panel_only_near_cutoff(odd, standard):
    cutoff_date = audits.REPLAY_CUTOFF.date()
    replay_df = materialize(
        audits.restatement_audit(
            odd.spark, odd.folder, cut=audits.REPLAY_CUTOFF.replace(hour=12)
        )
    )
    expected = {
        (route, day): netback
        for (route, day), netback in standard.items()
        if day <= cutoff_date
    }
    assert (
        collect_netbacks(replay_df.filter("status <> 'lost'"), "netback_after")
        == expected
    )
    changed_rows = values(
        replay_df.filter("status <> 'same'"),
        "trade_date",
        "netback_before <=> netback_after",
    )
    assert changed_rows and all(
        (cutoff_date - day).days <= 3 and not is_equal for day, is_equal in changed_rows
    )


def test_late_arriving_files_do_not_change_point_in_time_netbacks(odd):
    cutoff_date = date(2023, 5, 3)
    partial_df, full_df = (
        panel.build_point_in_time_panel(
            odd.routes, materialize(downloads.judge_files(files_df, odd.products))
        )
        for files_df in (
            odd.files.filter(col("landed_at") <= get_anchor_time(cutoff_date)),
            odd.files,
        )
    )
    as_known = collect_netbacks(
        partial_df.filter(col("trade_date") <= cutoff_date), "netback_as_known"
    )
    full_df = materialize(full_df)
    assert (
        len(as_known) > 50
        and as_known.items() <= collect_netbacks(full_df, "netback_as_known").items()
    )
    assert not as_known.items() <= collect_netbacks(full_df, "netback_final").items()
