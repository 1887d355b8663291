"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest

from keelmark.frames import with_columns, create_local_dataframe
from keelmark.operators import (
    audits,
    decisions,
    downloads,
    pairs,
    revisions,
    route_reports,
    screens,
    series,
)
from keelmark.prices import Prices
from keelmark.schemas import FX_RATES, LNG_FUTURES, PRICE_FILES
from keelmark.sources.tables import benchmark_products, benchmark_routes
from tests.compare import values
from tests.odd_market import format_contract_symbol
from tests.test_decisions import make_arbs_df


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2024, 1, 1) + timedelta(day_number - 1)


def make_timestamp(day_number: int, hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day_number - 1, hours=hours)


def futures(spark, histories: dict[tuple[str, int], dict[int, float]]):
    """Build a DataFrame of LNG settlement prices published at 16:00 UTC.

    ``histories`` maps (product, delivery month in 2024) to prices keyed by day number.
    """
    rows = [
        (
            "lng",
            product,
            format_contract_symbol(product, date(2024, month, 1)),
            date(2024, month, 1),
            day(n),
            make_timestamp(n, 16),
            settle,
        )
        for (product, month), history in histories.items()
        for n, settle in history.items()
    ]
    return create_local_dataframe(spark, rows, f"market string, {LNG_FUTURES.ddl}")


def index_by_day(*settles: float) -> dict[int, float]:
    return dict(enumerate(settles, 1))


@pytest.fixture(scope="module")
def curves(spark):
    return futures(
        spark,
        {
            ("TTF", 2): {2: 30, 4: 31},
            ("TTF", 3): {2: 33},
            ("TTF", 5): {2: 29},
            ("NBP", 2): {3: 70},
        },
    )


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        ("a", "gulf", "Asia", day(30), 0, 10.0),
        ("a", "gulf", "Asia", day(31), 3, 14.0),
        ("a", "gulf", "Asia", day(32), 3, 9.0005),
        ("b", "gulf", "Europe", day(30), 1, 12.5),
        ("B", "gulf", "Europe", day(31), 5, 14.0),
        ("c", "gulf", "Europe", day(31), 0, 2.0),
        ("d", None, None, day(31), 0, 99.0),
    ]
    schema = "route string, origin string, basin string, trade_date date, max_staleness_days int"
    netbacks_df = create_local_dataframe(
        spark, rows, f"{schema}, netback_usd_mmbtu double"
    )
    return with_columns(
        netbacks_df, dest_contract="string(trade_date)", freight_contract="'hire'"
    )


def test_cost_stack_averages_shared_dates_and_rounds_half_to_even(spark):
    rows = [
        ("asia", 1, 0.0),
        ("asia", 2, 0.125),
        ("asia", 3, 99.0),
        ("europe", 1, 0.125),
        ("europe", 2, 0.25),
    ]
    schema = "pair_id bigint, side string, route string, trade_date date, amount double"
    amounts_df = create_local_dataframe(
        spark, [(7, side, side, day(n), amount) for side, n, amount in rows], schema
    )
    sides_df = with_columns(
        amounts_df,
        **{name: f"amount + {index}" for index, name in enumerate(pairs.COMPONENTS)},
    )
    cost_stack_df = pairs.cost_stack(sides_df)
    assert values(
        cost_stack_df,
        "side",
        "shared_dates",
        "dest_price_usd_mmbtu",
        "netback_usd_mmbtu",
    ) == [
        ("asia", 2, 0.062, 6.062),
        ("europe", 2, 0.188, 6.188),
    ]
    transposed_rows = values(
        pairs.transpose_cost_stack(cost_stack_df), "component", "asia", "europe"
    )
    assert (
        len(transposed_rows) == 7
        and ("canal_cost_usd_mmbtu", 3.062, 3.188) in transposed_rows
    )
    assert values(pairs.filter_shared_sides(sides_df), "day(trade_date)") == [
        1,
        1,
        2,
        2,
    ]


def test_selects_latest_date_per_route(panel):
    latest_rows = values(
        route_reports.format_latest_per_route(panel),
        "route",
        "dest_contract",
        "netback_usd_mmbtu",
    )
    assert latest_rows[1:3] == [("a", "2024-02-01", 9.001), ("b", "2024-01-30", 12.5)]


def test_staleness_is_counted_by_age_and_crosstab_is_zero_filled(panel):
    filtered_df = panel.filter("route IN ('a', 'B')")
    histogram_df = route_reports.build_staleness_histogram(filtered_df)
    crosstab_df = route_reports.build_staleness_crosstab(filtered_df)
    assert values(histogram_df, *histogram_df.columns) == [
        ("B", 5, 1),
        ("a", 0, 1),
        ("a", 3, 2),
    ]
    assert values(crosstab_df, *crosstab_df.columns) == [
        ("B", 0, 0, 0, 0, 0, 1),
        ("a", 1, 0, 0, 2, 0, 0),
    ]


def test_best_destination_breaks_ties_by_code_point(panel):
    best_df = route_reports.best_destination(route_reports.with_origin_shards(panel))
    assert values(best_df, *best_df.columns[1:]) == [
        (day(30), 2, "b", 12.5, "a", 2.5),
        (day(31), 3, "B", 14.0, "a", 0.0),
        (day(32), 1, "a", 9.0005, None, None),
    ]


def test_rollup_counts_distinct_routes_at_every_level(panel):
    rollup_df = route_reports.compute_monthly_rollup(panel)
    assert values(
        rollup_df.filter("rollup_level >= 2"),
        "rollup_level",
        "route_days",
        "route_count",
        "mean_netback",
    ) == [
        (2, 1, 1, 9.0005),
        (2, 6, 5, 25.25),
        (3, 7, 5, pytest.approx(160.5005 / 7)),
    ]
    europe_df = rollup_df.filter("basin = 'Europe'")
    assert values(europe_df, "origin", "min_netback", "max_netback") == [
        (None, 2, 14),
        ("gulf", 2, 14),
    ]


def test_risk_metrics_exclude_contract_rolls_except_for_drawdown(spark):
    netbacks = [10.0] * 19 + [8.0, 12.0, 11.0, 5.0]
    rows = [
        ("a", day(n), "old" if n < 23 else "new", "hire", netback)
        for n, netback in enumerate(netbacks, 1)
    ]
    schema = "route string, trade_date date, dest_contract string, freight_contract string, netback_usd_mmbtu double"
    risk_df = route_reports.compute_risk_metrics(
        create_local_dataframe(spark, rows, schema), cargo_mmbtu=100
    )
    assert values(risk_df, *risk_df.columns) == [("a", 21, 100.0, 150.0, 700.0)]


def test_recent_flips_returns_last_ten_in_chronological_order(spark):
    flips_df = pairs.recent_flips(make_arbs_df(spark, [[1.0, -1.0] * 7, [1.0, 2.0]]))
    expected = [
        (0, flip_no, flip_no + 4, "Asia" if flip_no % 2 else "Europe")
        for flip_no in range(1, 11)
    ]
    assert (
        values(flips_df, "pair_id", "flip_no", "day(trade_date)", "now_pays_more")
        == expected
    )


def test_regimes_span_gaps_and_classify_zero_arb_as_europe(spark):
    regimes_df = decisions.find_regimes(
        make_arbs_df(spark, [[1.0, None, 3.0, 0.0, -4.0, 2.0]])
    )
    assert values(regimes_df, *regimes_df.columns[1:]) == [
        (1, "Asia", day(1), day(3), 2, 2.0, 3.0),
        (2, "Europe", day(4), day(5), 2, -2.0, 4.0),
        (3, "Asia", day(6), day(6), 1, 2.0, 2.0),
    ]


def test_rolling_bands_use_only_preceding_days(spark):
    bands_df = decisions.compute_rolling_bands(
        make_arbs_df(spark, [[50.0, 1.0, 2.0, 3.0, 7.0]]), history_days=3, min_history=3
    )
    rows = values(
        bands_df, "trade_date", "history_dates", "band_mean", "band_sd", "z_score"
    )
    assert (rows[2], rows[4]) == (
        (day(3), 2, None, None, None),
        (day(5), 3, 2.0, 1.0, 5.0),
    )


def test_backtest_measures_regret_against_other_side_at_month_end(spark):
    backtest_df = decisions.run_monthly_backtest(
        make_arbs_df(spark, [[None, 1.0, 9.0, -0.5], [-1.0, -2.0], [1.0]]),
        cargo_mmbtu=100,
    )
    assert values(backtest_df, "pair_id", *backtest_df.columns[2:]) == [
        (0, day(2), day(4), "Asia", 11.0, 9.5, 50.0),
        (1, day(1), day(2), "Europe", 10.0, 10.0, 0.0),
    ]


def test_counts_contracts_per_product_and_numbers_bars_per_contract(spark, curves):
    counts_df = series.contracts_per_product(curves)
    assert values(counts_df, *counts_df.columns[1:]) == [
        ("NBP", 1, 1, day(3), day(3)),
        ("TTF", 3, 4, day(2), day(4)),
    ]
    strips_df = series.contract_strips(curves, benchmark_products(spark))
    assert values(strips_df, "contract", "bar_no", "bars", "unit", "settle")[:4] == [
        ("NBPG2024", 1, 1, None, 70),
        ("TTFG2024", 1, 2, "EUR/MWh", 30),
        ("TTFG2024", 2, 2, "EUR/MWh", 31),
        ("TTFH2024", 1, 1, "EUR/MWh", 33),
    ]


def test_curves_cover_route_products_and_spreads_use_consecutive_months(spark, curves):
    snapshots_df = series.get_curve_snapshots(
        curves, benchmark_routes(spark), [day(2), day(3)]
    )
    assert values(snapshots_df, "tenor_no", "contract") == [
        (1, "TTFG2024"),
        (2, "TTFH2024"),
        (3, "TTFK2024"),
    ]
    spreads_df = series.compute_calendar_spreads(curves)
    assert values(spreads_df, *spreads_df.columns[2:]) == [
        (day(2), "TTFG2024", "TTFH2024", 30, 33, 3)
    ]


def test_timestamps_are_deduplicated_and_compared_to_settlement_convention(
    spark, curves
):
    delayed_df = with_columns(
        curves,
        settle_timestamp_utc="settle_timestamp_utc + make_dt_interval(0, IF(settle = 33, 7, 0))",
    )
    fx_df = create_local_dataframe(
        spark, [(day(2), make_timestamp(3, 22), 1.1)], FX_RATES.ddl
    )
    availability_df = audits.knowable_at(
        Prices(delayed_df.drop("market"), LNG_FUTURES.empty(spark), fx_df), [day(2)]
    )
    assert values(availability_df, "source", "knowable_at") == [
        ("EURUSD", make_timestamp(3, 22)),
        ("TTF", make_timestamp(2, 16)),
        ("TTF", make_timestamp(2, 23)),
    ]
    delays_df = audits.summarize_timestamp_delays(delayed_df, benchmark_products(spark))
    assert values(delays_df, *delays_df.columns[1:]) == [
        ("NBP", 1, 0, 0, None),
        ("TTF", 4, 1, 1, 7 * 3_600),
    ]


def test_detects_gaps_flat_runs_and_spikes_at_threshold_boundaries(spark):
    gaps_df = screens.find_print_gaps(futures(spark, {("TTF", 2): {1: 1, 7: 1, 14: 1}}))
    assert values(gaps_df, *gaps_df.columns[2:]) == [(day(7), day(14), 1)]
    runs_df = screens.find_flat_runs(
        futures(spark, {("TTF", 2): index_by_day(*[3] * 4, 4, *[3] * 5)})
    )
    assert values(runs_df, *runs_df.columns[2:]) == [(day(6), day(10), 3, 5)]
    baseline = [100, 101, 99, 100, 102]
    histories = {
        ("TTF", 2): index_by_day(*baseline, 111, *baseline),
        ("TTF", 3): index_by_day(*baseline, 109, *baseline),
    }
    spikes_df = screens.find_price_spikes(futures(spark, histories))
    assert values(spikes_df, *spikes_df.columns[1:]) == [
        ("TTFG2024", day(6), 111, 100, 1)
    ]


def test_copy_detection_requires_ten_equal_settles_within_product(spark):
    histories = {
        ("TTF", 2): index_by_day(*range(12)),
        ("TTF", 3): index_by_day(-1, *range(1, 11)),
        ("NBP", 2): index_by_day(*range(12)),
    }
    copies_df = screens.find_copied_pairs(
        screens.find_copy_candidates(
            futures(spark, histories | {("TTF", 4): index_by_day(*range(9))})
        )
    )
    assert values(copies_df, *copies_df.columns[2:]) == [
        ("TTFG2024", "TTFH2024", 11, 10, day(2), day(11))
    ]


def test_reports_revisions_lost_prices_and_latency_for_overlapping_downloads(spark):
    bodies = [
        "2024-01-02,30",
        "2024-01-02,30.0",
        "2024-01-02,31\n2024-01-03,32",
        "2024-01-02,30",
    ]
    # The last file is intentionally malformed.
    bodies.append("2024-01-03,32\n2024-01-04,33\n2024-01-05,oops")
    rows = [
        (n, "lng", "TTFG2024.csv", make_timestamp(2 + n, 18), body)
        for n, body in enumerate(bodies)
    ]
    files_df = create_local_dataframe(spark, [*rows, rows[0]], PRICE_FILES.ddl)
    products_df = benchmark_products(spark)

    versions_df = revisions.build_version_history(files_df, products_df)
    assert values(versions_df, *versions_df.columns[1:]) == [
        (day(2), 1, 30, 0, make_timestamp(2, 18), make_timestamp(4, 18), 2),
        (day(2), 2, 31, 2, make_timestamp(4, 18), make_timestamp(5, 18), 1),
        (day(2), 3, 30, 3, make_timestamp(5, 18), None, 1),
        (day(3), 1, 32, 2, make_timestamp(4, 18), None, 1),
    ]
    verdicts_df = downloads.judge_files(files_df, products_df)
    lost_df = revisions.lost_prints(verdicts_df)
    latency_df = revisions.compute_download_latency(verdicts_df)
    assert values(lost_df, *lost_df.columns[2:]) == [
        (1, day(4), day(4), make_timestamp(6, 18))
    ]
    assert values(latency_df, *latency_df.columns[1:]) == [("TTF", 2, 1, 14.0, 26.0)]
