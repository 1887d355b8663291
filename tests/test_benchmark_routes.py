"""End-to-end tests from CSV folders to a published store, checking both benchmark routes against hand calculations."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from keelmark.cli import main
from keelmark.conventions import ROTTERDAM_ROUTE, DEFAULT_ASSUMPTIONS, TOKYO_ROUTE
from keelmark.errors import LookAheadError, NoInput, RejectedFilesError
from keelmark.frames import with_columns, create_local_dataframe
from keelmark.jobs import building, loading
from keelmark.operators.panel import netback_panel
from keelmark.schemas import LOOKAHEAD_PRICES, MARKET_PRODUCTS, PANEL, REJECTED_FILES
from keelmark.sources.store import Store
from keelmark.sources.tables import (
    benchmark_pairs,
    benchmark_products,
    benchmark_routes,
)
from keelmark.sources.views import ReadOnlySqlSession
from tests.compare import (
    assert_frames_equal,
    run_reference_query,
    collect_records,
    values,
)

MONDAY = date(2024, 9, 9)
TUESDAY = date(2024, 9, 10)

# Synthetic prices. Tuesday's FX rate is a deliberate outlier, so any use of it is obvious.
DOWNLOADS = {
    "lng/JKMX2024.csv": "2024-09-09,13.40\n2024-09-10,13.15\n",
    "lng/TTFV2024.csv": "2024-09-09,37.25\n2024-09-10,39.80\n",
    "freight/BLNG3V2024.csv": "2024-09-09,71000\n2024-09-10,70250\n",
    "freight/BLNG2V2024.csv": "2024-09-09,58000\n2024-09-10,-900\n",
    "fx/eurusd_daily.csv": "2024-09-06,1.108\n2024-09-09,1.1035\n2024-09-10,9.9\n",
}


def write_downloads(root: Path, files: dict[str, str]) -> str:
    for name, body in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(body)
    return str(root)


def rebuild_benchmark_store(store: Store, root: str, **options):
    spark = store.spark
    return building.rebuild_store(
        store,
        root,
        benchmark_products(spark),
        benchmark_routes(spark),
        benchmark_pairs(spark),
        **options,
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("benchmarks")
    return rebuild_benchmark_store(
        Store(spark, str(folder / "store")),
        write_downloads(folder, DOWNLOADS),
        strict=True,
    )


@pytest.fixture(scope="module")
def rows(built):
    return {
        (row["route"], row["trade_date"]): row
        for row in collect_records(built.read(PANEL))
    }


def test_row_counts_are_reported(built):
    counts = built.row_counts()
    assert [
        counts[name]
        for name in (
            "lng_futures_daily",
            "freight_futures_daily",
            "fx_daily",
            "netback_panel",
        )
    ] == [4, 4, 3, 4]


def test_settle_timestamps_precede_as_of_timestamp(built, rows):
    settle_timestamps = dict(
        values(
            built.prices().futures().filter(f"trade_date = '{TUESDAY}'"),
            "product",
            "settle_timestamp_utc",
        )
    )
    assert {product: f"{ts:%H:%M}" for product, ts in settle_timestamps.items()} == {
        "JKM": "08:30",
        "TTF": "15:00",
        "BLNG2": "15:00",
        "BLNG3": "15:00",
    }
    assert rows[TOKYO_ROUTE, TUESDAY]["asof_timestamp_utc"] == datetime(
        2024, 9, 10, 21, tzinfo=UTC
    )


def test_tokyo_netback_includes_canal_toll_and_uses_following_month_contract(rows):
    row = rows[TOKYO_ROUTE, TUESDAY]
    assert (row["dest_contract"], row["freight_contract"]) == ("JKMX2024", "BLNG3V2024")
    assert (row["eurusd"], row["max_staleness_days"], row["regas_cost_usd_mmbtu"]) == (
        None,
        0,
        0,
    )
    assert row["netback_usd_mmbtu"] == pytest.approx(
        13.15 * 0.9985**20 - (70_250 * 42 + 1_200_000) / 3.5e6, abs=1e-12
    )


def test_rotterdam_netback_uses_previous_fx_rate_and_allows_negative_hire(rows):
    row = rows[ROTTERDAM_ROUTE, TUESDAY]
    assert (row["dest_contract"], row["freight_contract"]) == ("TTFV2024", "BLNG2V2024")
    assert (row["eurusd"], row["max_staleness_days"], row["canal_cost_usd_mmbtu"]) == (
        1.1035,
        1,
        0,
    )
    landed_value = (39.80 * 1.1035 / 3.412142 - 0.50) * 0.9985**10
    assert row["netback_usd_mmbtu"] == pytest.approx(
        landed_value - (-900 * 22 + 200_000) / 3.5e6, abs=1e-12
    )
    assert rows[ROTTERDAM_ROUTE, MONDAY]["max_staleness_days"] == 3


def test_netback_exactly_equals_price_minus_costs(rows):
    for row in rows.values():
        freight, boiloff, canal, port, regas = (
            value for name, value in row.items() if "_cost_" in name
        )
        assert row["netback_usd_mmbtu"] == row["dest_price_usd_mmbtu"] - (
            freight + boiloff + canal + port + regas
        )


def test_storage_round_trip_preserves_values_and_timestamps(spark, built, rows):
    recomputed_rows = collect_records(
        netback_panel(benchmark_routes(spark), built.prices())
    )
    assert {(row["route"], row["trade_date"]): row for row in recomputed_rows} == rows


def test_future_prices_do_not_affect_earlier_rows(spark, built):
    prices = built.prices()
    future_df = with_columns(
        prices.lng.filter(f"trade_date = '{TUESDAY}'"),
        trade_date="trade_date + 1",
        settle="99D",
    )
    extended_df = netback_panel(
        benchmark_routes(spark), prices._replace(lng=prices.lng.unionByName(future_df))
    )
    assert_frames_equal(
        extended_df.filter(f"trade_date <= '{TUESDAY}'"), built.read(PANEL), atol=0
    )


def test_stale_rate_is_forward_filled_for_five_days_then_drops_only_its_route(
    spark, built
):
    prices = built.prices()
    sparse_df = prices.freight.filter(f"product = 'BLNG2' OR trade_date = '{MONDAY}'")
    stale_prices = prices._replace(
        freight=with_columns(
            sparse_df, trade_date="trade_date - IF(product = 'BLNG3', 5, 0)"
        )
    )
    staleness = values(
        netback_panel(benchmark_routes(spark), stale_prices),
        "route",
        "trade_date",
        "max_staleness_days",
    )
    assert staleness == [
        (ROTTERDAM_ROUTE, MONDAY, 3),
        (ROTTERDAM_ROUTE, TUESDAY, 1),
        (TOKYO_ROUTE, MONDAY, 5),
    ]
    assert (
        netback_panel(
            benchmark_routes(spark),
            stale_prices,
            replace(DEFAULT_ASSUMPTIONS, tolerance_days=6),
        ).count()
        == 4
    )


def test_lookahead_is_detected_even_when_freight_is_missing(spark, built, store):
    prices = built.prices()
    late_prices = prices._replace(
        lng=with_columns(
            prices.lng,
            settle_timestamp_utc="settle_timestamp_utc + make_dt_interval(int(product = 'JKM'))",
        ),
        freight=prices.freight.filter("product = 'BLNG2'"),
    )
    with pytest.raises(LookAheadError, match="look-ahead"):
        building.build_panel(store, benchmark_routes(spark), late_prices, strict=True)
    assert store.current().row_counts() == {}

    lenient_snapshot = building.build_panel(store, benchmark_routes(spark), late_prices)
    assert values(lenient_snapshot.read(PANEL), "route") == [ROTTERDAM_ROUTE] * 2
    assert (
        values(lenient_snapshot.read(LOOKAHEAD_PRICES), "route", "leg")
        == [(TOKYO_ROUTE, "dest")] * 2
    )


def test_arb_views_match_panel_and_sql_runs_in_utc(built, rows):
    sql_session = ReadOnlySqlSession(built.store)
    expected_arbs = [
        (
            day,
            rows[TOKYO_ROUTE, day]["netback_usd_mmbtu"]
            - rows[ROTTERDAM_ROUTE, day]["netback_usd_mmbtu"],
        )
        for day in (MONDAY, TUESDAY)
    ]
    for view in ("v_netback_arb", "arb_spread"):
        assert (
            values(
                sql_session.sql(f"SELECT * FROM {view};"), "trade_date", "arb_usd_mmbtu"
            )
            == expected_arbs
        )
    timestamp_df = sql_session.sql(
        "SELECT string(max(settle_timestamp_utc)) FROM lng_futures_daily WHERE product = :name",
        name="JKM",
    )
    assert timestamp_df.first()[0] == "2024-09-10 08:30:00"


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW fx_daily",
        "INSERT INTO fx_daily TABLE fx_daily",
        "WITH t AS (TABLE fx_daily) INSERT INTO fx_daily TABLE t",
    ],
)
def test_sql_session_rejects_write_statements(built, statement):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        ReadOnlySqlSession(built.store).sql(statement)


# Deliberately invalid input files.
@pytest.mark.parametrize(
    ("name", "body", "complaint"),
    [
        ("lng/JKMU2024.csv", "2024-08-22,13\n2024-08-23,13\n", "not this contract"),
        ("lng/JKMZ2024.csv", "2024-09-09,13\n2024-09-09,13\n", "duplicate"),
        ("fx/eurusd_daily.csv", "2024-09-09,1.1\n2024-9-9,1.1\n", "duplicate"),
        ("lng/JKMZ2024.csv", "2024-09-09,halted\n", "not a date and a number"),
        ("lng/JKMZ2024.csv", "2024-09-09,nan\n", "blank"),
        ("lng/JKMZ2024.csv", "", "empty"),
        ("lng/JKMZ2024.csv", "2024-09-09,0\n", "at or below zero"),
        ("lng/BLNG2V2024.csv", "2024-09-09,1\n", "not a contract symbol"),
        ("lng/_notes.csv", "2024-09-09,1\n", "not a contract symbol"),
    ],
)
def test_strict_rebuild_rejects_invalid_file_and_leaves_store_unchanged(
    built, tmp_path, name, body, complaint
):
    with pytest.raises(RejectedFilesError, match=f"{name}: .*{complaint}"):
        rebuild_benchmark_store(
            built.store,
            write_downloads(tmp_path, {**DOWNLOADS, name: body}),
            strict=True,
        )
    assert built.store.current().manifest == built.manifest


@pytest.mark.parametrize(
    "stray",
    [{}, {"freight/readme.txt": "", "freight/old/BLNG2V2024.csv": "2024-09-09,1\n"}],
)
def test_load_fails_on_missing_or_empty_folder(spark, store, tmp_path, stray):
    non_freight_files = {
        name: body for name, body in DOWNLOADS.items() if not name.startswith("freight")
    }
    with pytest.raises(NoInput, match="freight"):
        loading.load_folders(
            store,
            write_downloads(tmp_path, {**non_freight_files, **stray}),
            benchmark_products(spark),
        )


def test_subfolders_are_ignored_and_rejected_files_are_quarantined_unchanged(
    spark, store, tmp_path
):
    extra_files = {
        "lng/year=2023/JKMF2024.csv": "2023-09-11,1\n",
        "lng/kept.csv/JKMG2024.csv": "2023-09-11,1\n",
        "lng/copy (1)+ä%20.csv": "\ufeffas it was\r\n",
    }
    snapshot = loading.load_folders(
        store,
        write_downloads(tmp_path, {**DOWNLOADS, **extra_files}),
        benchmark_products(spark),
    )
    assert set(values(snapshot.prices().lng, "contract")) == {"JKMX2024", "TTFV2024"}
    assert values(snapshot.read(REJECTED_FILES), "file_name", "body", "verdict") == [
        ("copy (1)+ä%20.csv", "\ufeffas it was\r\n", "bad_name")
    ]


def test_files_with_special_names_are_read_validated_and_reported(
    spark, store, tmp_path
):
    product_attrs = ("lng", "USD/MMBtu", "UTC", 600, 0, 0)
    products_df = create_local_dataframe(
        spark,
        [(name, *product_attrs) for name in ("_X", ".Y", "ICE:TTF")],
        MARKET_PRODUCTS.ddl,
    )
    valid_body = "2024-09-10,2\n2024-09-09,1\n"
    special_files = dict.fromkeys(
        [".YV2024.csv", "ICE:TTFV2024.csv", "_XV2024.csv"], valid_body
    )
    special_files |= {"_XX2024.csv": "", "_notes.csv": "hi"}
    root = write_downloads(
        tmp_path,
        DOWNLOADS | {f"lng/{name}": body for name, body in special_files.items()},
    )
    snapshot = loading.load_folders(
        store, root, products_df.union(benchmark_products(spark))
    )

    report_df = loading.file_report(snapshot)
    accepted_fields = (
        "accepted",
        2,
        MONDAY,
        TUESDAY,
        2.0,
        datetime(2024, 9, 10, 10, tzinfo=UTC),
    )
    assert [
        row
        for row in values(report_df, *report_df.columns[1:])
        if row[0] in special_files
    ] == [
        (".YV2024.csv", *accepted_fields),
        ("ICE:TTFV2024.csv", *accepted_fields),
        ("_XV2024.csv", *accepted_fields),
        ("_XX2024.csv", "blank", 0, *[None] * 4),
        ("_notes.csv", "bad_name", 0, *[None] * 4),
    ]
    assert values(snapshot.read(REJECTED_FILES), "file_name", "body") == [
        ("_XX2024.csv", ""),
        ("_notes.csv", "hi"),
    ]


def test_cli_rebuilds_refreshes_and_queries(spark, store, tmp_path, capsys):
    options = ["--store", store.root]
    initial_dir = write_downloads(tmp_path / "first", DOWNLOADS)
    assert main(["refresh", "--downloads", initial_dir, *options]) == 1
    assert (
        main(["rebuild", "--downloads", initial_dir, "--round-trip", "1", *options])
        == 0
    )
    updated_files = {**DOWNLOADS, "lng/JKMX2024.csv": "2024-09-11,14\n"}
    assert (
        main(
            [
                "refresh",
                "--downloads",
                write_downloads(tmp_path / "second", updated_files),
                *options,
            ]
        )
        == 0
    )
    hire_query = "SELECT count(*) || ' rows, hire ' || int(max(freight_cost_usd_mmbtu) * 3.5e6 + 0.5) FROM netback_panel"
    assert main(["sql", hire_query, "--store", store.root]) == 0
    assert f"6 rows, hire {71_000 * 22}" in capsys.readouterr().out
    assert main(["rebuild", "--downloads", str(tmp_path / "nowhere"), *options]) == 1


def test_cli_review_does_not_modify_store(built, store, capsys):
    assert (
        main(
            [
                "review",
                "--store",
                built.store.root,
                "--reports",
                store.root,
                "--dates",
                str(TUESDAY),
            ]
        )
        == 0
    )
    assert built.store.current().manifest == built.manifest
    summary_query = (
        "SELECT shared_dates || ' dates, flips ' || flips FROM routing_summary"
    )
    assert main(["sql", summary_query, "--store", store.root]) == 0
    assert "2 dates, flips 1" in capsys.readouterr().out


def test_cli_runs_plan(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "contracts_per_product",
                "--tables",
                odd_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "result")),
        run_reference_query("contracts_per_product", odd_dir),
    )
