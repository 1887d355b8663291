"""Tests for the batch jobs' operational guarantees: quarantining, safe reruns and not rewriting unaffected files."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keelmark.conventions import ROTTERDAM_ROUTE
from keelmark.errors import ReconciliationError, NoInput, RejectedFilesError
from keelmark.frames import with_columns, create_local_dataframe
from keelmark.jobs import (
    building,
    exports,
    loading,
    refreshing,
    repricing,
    reviews,
    tracing,
)
from keelmark.operators import downloads
from keelmark.operators.panel import netback_panel
from keelmark.plans.loading import incremental_panel_refresh
from keelmark.schemas import (
    FX_RATES,
    LOOKAHEAD_PRICES,
    PANEL,
    PRICE_FILES,
    REJECTED_FILES,
    STORE_TABLES,
)
from keelmark.sources.store import Draft, Manifest, Store
from tests.compare import (
    assert_frames_equal,
    run_reference_query,
    collect_records,
    values,
)
from tests.odd_market import DOWNLOAD_DATE_RANGE, get_anchor_time, days


@pytest.fixture(scope="module")
def history(spark, odd, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("history")))
    return building.import_history(store, odd.prices, odd.routes, odd.pairs)


@pytest.fixture
def priced_routes(monkeypatch):
    """Record the route names passed to each repricing call."""
    calls = []

    def spy_panel_tables(routes, *args, **kwargs):
        calls.append(values(routes, "route"))
        return building.panel_tables(routes, *args, **kwargs)

    monkeypatch.setattr(repricing, "panel_tables", spy_panel_tables)
    return calls


def stop_before_publishing(_: Draft) -> None:
    raise InterruptedError


def test_every_lookahead_price_is_quarantined(history, odd):
    assert_frames_equal(
        history.read(LOOKAHEAD_PRICES).drop("reason"),
        run_reference_query("gate_lookahead", odd.folder),
    )


def test_loading_one_market_preserves_other_markets_and_their_quarantine(odd, store):
    loading.load_prices(store, odd.files, odd.products, ["fx"])
    snapshot = loading.load_prices(store, odd.files, odd.products, ["lng"])
    assert set(values(snapshot.read(REJECTED_FILES), "folder")) == {"fx", "lng"}
    assert_frames_equal(
        snapshot.read(FX_RATES), run_reference_query("load_fx_rates", odd.folder)
    )
    with pytest.raises(RejectedFilesError):
        loading.load_prices(store, odd.files, odd.products, ["fx"], strict=True)
    with pytest.raises(NoInput, match="fx"):
        loading.load_prices(
            store, odd.files.filter("file_name <> 'eurusd_daily.csv'"), odd.products
        )


def test_verbatim_load_writes_only_valid_tables(spark, odd, store):
    landed_at = get_anchor_time(date(2023, 5, 5))
    files = [
        (1, "lng", "TTFM2023.csv", landed_at, "2023-05-02,35\n"),
        (2, "lng", "TTFM2023.csv", landed_at, "2023-05-02,35\n"),
        *[(3, "freight", "BLNG2M2023.csv", landed_at, "2023-05-02,-5\n")] * 2,
        (4, "fx", "eurusd_daily.csv", landed_at, "2023-05-02,1.1\n2023-05-03,\n"),
    ]
    snapshot = loading.load_verbatim(
        store, create_local_dataframe(spark, files, PRICE_FILES.ddl), odd.products
    )
    assert snapshot.row_counts() == {"freight_futures_daily": 1, "table_checks": 3}


def test_verbatim_load_rejects_ambiguous_timestamp(spark, odd, store):
    files = [
        (
            1,
            "lng",
            "TTFXZ2023.csv",
            get_anchor_time(date(2023, 11, 1)),
            "2023-10-29,41\n",
        )
    ]
    snapshot = loading.load_verbatim(
        store, create_local_dataframe(spark, files, PRICE_FILES.ddl), odd.products
    )
    assert snapshot.row_counts() == {"table_checks": 3}


@pytest.mark.parametrize(
    ("folder", "name", "uses"),
    [
        ("lng", "JKMM2023.csv", "dest_product = 'JKM' AND laden_days = 20"),
        ("fx", "eurusd_daily.csv", "needs_fx"),
    ],
)
def test_restated_price_reprices_only_affected_routes_and_dates(
    odd, store, priced_routes, folder, name, uses
):
    prices_from_april = odd.prices.map(
        lambda df: df.filter("trade_date >= '2023-04-01'")
    )
    before = building.import_history(store, prices_from_april, odd.routes)
    files = [(1, folder, name, get_anchor_time(date(2023, 4, 21)), "2023-04-10,99\n")]
    after = refreshing.refresh_panel(
        store, create_local_dataframe(odd.spark, files, PRICE_FILES.ddl), odd.products
    )
    assert priced_routes == [values(odd.routes.filter(uses), "route")]
    rewritten_dates = {
        table: {part.day for part in set(before.parts(table)) ^ set(after.parts(table))}
        for table in STORE_TABLES
    }
    assert rewritten_dates.pop(PANEL) == {f"2023-04-{day}" for day in range(10, 15)}
    assert sorted(rewritten_dates.values(), key=len) == [set(), set(), {"2023-04-10"}]
    assert_frames_equal(
        after.read(PANEL), netback_panel(odd.routes, after.prices()), atol=0
    )


def test_incremental_refresh_does_not_rewrite_unaffected_partitions(
    spark, odd_dir, store
):
    incremental_panel_refresh(spark, odd_dir, target=store.root)
    initial_manifest = Manifest.parse(
        store.versions.read_text(store.versions.file_names("*.json")[0])
    )
    # In addition to the regular downloads, one file contains prices for 25 and 26 March.
    affected_dates = {
        str(day)
        for day in (
            *days(date(2023, 3, 25), date(2023, 3, 31)),
            *days(*DOWNLOAD_DATE_RANGE),
        )
    }
    for table in STORE_TABLES:
        unaffected_parts = {
            part
            for part in initial_manifest.tables[table.name]
            if part.day not in affected_dates
        }
        assert any(part.day.startswith("2023-04") for part in unaffected_parts)
        assert unaffected_parts <= set(store.current().parts(table))


def test_refresh_is_atomic_idempotent_and_matches_full_rebuild(odd, store, monkeypatch):
    before = building.import_history(store, odd.prices, odd.routes)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", stop_before_publishing)
        refreshing.refresh_panel(store, odd.files, odd.products)
    assert store.current().manifest == before.manifest

    after = refreshing.refresh_panel(store, odd.files, odd.products)
    assert_frames_equal(
        after.read(refreshing.PANEL_CHANGES),
        run_reference_query("incremental_panel_refresh", odd.folder),
    )
    assert_frames_equal(
        after.read(PANEL), netback_panel(odd.routes, after.prices()), atol=0
    )

    rerun = refreshing.refresh_panel(store, odd.files, odd.products)
    assert all(
        set(rerun.parts(table)) == set(after.parts(table))
        for table in (*STORE_TABLES, REJECTED_FILES)
    )
    assert set(values(rerun.read(refreshing.PRICE_CHANGES), "outcome")) == {"unchanged"}
    assert rerun.read(refreshing.PANEL_CHANGES).isEmpty()


def test_reviews_publish_report_tables(history, odd, store):
    panel_df = history.read(PANEL)
    reports = reviews.review_routing(store, panel_df, odd.pairs)
    reports |= reviews.review_data(
        store, history.prices(), panel_df, odd.products, [date(2023, 1, 12)]
    )
    assert set(store.current().row_counts()) == set(reports)
    query_names = {
        "routing_summary": "routing_report",
        "table_summary": "data_controls_report",
    }
    for name, report_df in reports.items():
        assert_frames_equal(
            report_df, run_reference_query(query_names.get(name, name), odd.folder)
        )


def test_reconciliation_detects_modified_and_missing_rows(history, odd):
    numbered_df = with_columns(
        history.read(PANEL),
        nth="row_number() OVER (PARTITION BY route ORDER BY trade_date)",
    )
    tampered_df = with_columns(
        numbered_df.filter("NOT (route = 'long_haul' AND nth = 1)"),
        netback_usd_mmbtu="netback_usd_mmbtu + IF(route = 'long_haul' AND nth = 2, 1e-6, 0)",
    )
    transaction = history.store.draft()
    transaction.replace(PANEL, tampered_df)
    assert values(
        reviews.reconcile_store(transaction, odd.prices),
        "check_name",
        "unmatched",
        "passed",
    ) == [
        ("netback_vs_parts", 0, False),
        ("stored_vs_built", 1, False),
        ("view_vs_library", 0, True),
    ]


def test_view_and_library_mismatch_raises_reconciliation_error(
    history, odd, monkeypatch
):
    drifted_sql = reviews.ARB_SPREAD_VIEW.replace(
        "- netback_europe AS", "- netback_europe + 1e-10 AS"
    )
    monkeypatch.setattr(reviews, "ARB_SPREAD_VIEW", drifted_sql)
    with pytest.raises(ReconciliationError):
        reviews.verified_arb_spread(history.read(PANEL), odd.pairs)


@pytest.mark.parametrize("files", [1, 7])
def test_export_is_sorted_by_key_when_read_in_file_name_order(history, tmp_path, files):
    exports.export_sorted(
        history.read(PANEL), PANEL.key, str(tmp_path / "export"), files
    )
    paths = sorted(Path(tmp_path, "export").glob("*.parquet"))
    rows = [row for path in paths for row in pq.read_table(path).to_pylist()]
    assert len(paths) == files
    assert [row["row_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert [(row["route"], row["trade_date"]) for row in rows] == values(
        history.read(PANEL), *PANEL.key
    )


def test_base_scenario_partition_matches_panel(spark, history, odd, tmp_path):
    exports.export_scenarios(
        odd.routes, odd.prices, odd.scenarios, str(tmp_path / "scenarios")
    )
    base_df = spark.read.parquet(str(tmp_path / "scenarios" / "scenario=base"))
    assert_frames_equal(base_df, history.read(PANEL).select(base_df.columns), atol=0)


def test_interrupted_export_can_be_rerun_and_completed_export_is_not_overwritten(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "export")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            exports.HadoopFolder,
            "rename",
            lambda folder, _: stop_before_publishing(folder),
        )
        exports.export_sorted(spark.range(3), ["id"], path)
    assert values(exports.export_sorted(spark.range(2), ["id"], path), "row_no") == [
        1,
        2,
    ]
    with pytest.raises(FileExistsError):
        exports.export_sorted(spark.range(3), ["id"], path)
    with pytest.raises(ValueError, match="files must be"):
        exports.export_sorted(spark.range(3), ["id"], path, exports.MAX_FILES + 1)


def test_lineage_reproduces_netback_and_traces_in_both_directions(odd, store):
    lineage = tracing.build_netback_lineage(store, odd.files, odd.products, odd.routes)
    day, prices = date(2023, 4, 25), {}
    bodies = dict(values(odd.files, "file_id", "body"))
    for row in collect_records(tracing.get_source_lines(lineage, ROTTERDAM_ROUTE, day)):
        date_text, price_text = (
            bodies[row["file_id"]].split("\n")[row["line_no"] - 1].split(",")
        )
        assert date_text == str(row["price_date"])
        prices[row["leg"]] = float(price_text)
    landed_value = (prices["dest"] * prices["fx"] / 3.412142 - 0.5) * 0.9985**10
    assert row["netback_usd_mmbtu"] == pytest.approx(
        landed_value - (prices["freight"] * 22 + 200_000) / 3.5e6, abs=1e-12
    )
    assert (ROTTERDAM_ROUTE, day) in values(
        tracing.get_dependent_netbacks(lineage, row["file_id"]), "route", "trade_date"
    )
