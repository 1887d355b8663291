"""Test that streaming results match the batch queries despite out-of-order input and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from keelmark import schemas
from keelmark.cli import plans
from keelmark.operators import downloads
from keelmark.plans import streams
from keelmark.sources.store import Draft, Store
from keelmark.streaming.prices import PUBLICATION_SESSIONS as SPELLS
from tests.compare import assert_frames_equal, run_reference_query, values
from tests.odd_market import (
    PRODUCTS,
    get_anchor_time,
    odd_market,
    write_rows,
    write_tables,
)

STREAMING_PLANS = [
    name for name, plan in plans().items() if plan.__module__ == streams.__name__
]
STREAMED_TABLES = (schemas.PRICE_FILES, *schemas.PRICE_TABLES.values())
NUM_DELIVERIES = 3


def write_delivery(folder: Path, tables: dict, batch_index: int) -> None:
    for table in STREAMED_TABLES:
        shuffled_rows = random.Random(3).sample(tables[table], len(tables[table]))
        write_rows(
            folder / f"{table.name}.parquet" / f"{batch_index}.parquet",
            table,
            shuffled_rows[batch_index::NUM_DELIVERIES],
        )


def run_with_stops(spark, name: str, folder: Path):
    """Run a plan after each input batch. Every run except the first fails once and is restarted."""
    tables = odd_market()
    target = str(folder / "store")
    write_tables(
        folder,
        {table: rows for table, rows in tables.items() if table not in STREAMED_TABLES},
    )
    for batch_index in range(NUM_DELIVERIES):
        write_delivery(folder, tables, batch_index)
        if batch_index:
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                plans()[name](spark, str(folder), target=target)
        result_df = plans()[name](spark, str(folder), target=target)
    return result_df, Store(spark, target).current()


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return a future holding each stream's result and final store snapshot.

    Failures are injected just before batch 1 is published and just after batch 2 is published.
    """
    original_publish = Draft.publish
    failed_batches = set()

    def publish_with_injected_failure(txn: Draft):
        batch_id = txn.manifest.batch_id
        if batch_id == 0 or (txn.store.root, batch_id) in failed_batches:
            return original_publish(txn)
        failed_batches.add((txn.store.root, batch_id))
        if batch_id == 2:
            original_publish(txn)
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Draft, "publish", publish_with_injected_failure)
        return {
            name: pool.submit(
                run_with_stops, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMING_PLANS
        }


@pytest.mark.parametrize("name", ["stream_load_files", "stream_route_board"])
def test_rejected_files_are_quarantined_exactly_once(spark, outcomes, odd_dir, name):
    _, snapshot = outcomes[name].result()
    rejected_df = spark.createDataFrame(
        run_reference_query("file_verdicts", odd_dir)
    ).filter(downloads.IS_REJECTED)
    assert values(
        snapshot.read(schemas.REJECTED_FILES), "file_id", "verdict"
    ) == values(rejected_df, "file_id", "verdict")


def test_lookahead_quarantine_excludes_superseded_rows(outcomes, odd_dir):
    _, snapshot = outcomes["stream_netback_panel"].result()
    assert_frames_equal(
        snapshot.read(schemas.LOOKAHEAD_PRICES).drop("reason"),
        run_reference_query("gate_lookahead", odd_dir),
    )


def test_processes_backlog_in_bounded_batches(spark, odd_dir, store, tmp_path):
    for batch_index in range(NUM_DELIVERIES):
        write_delivery(tmp_path, odd_market(), batch_index)
    sessions_df = streams.stream_publication_spells(
        spark, str(tmp_path), target=store.root, files_per_batch=1
    )
    assert store.current().manifest.version == NUM_DELIVERIES
    assert_frames_equal(
        sessions_df, run_reference_query("stream_publication_spells", odd_dir)
    )


@pytest.mark.parametrize(
    ("name", "table", "days"),
    [
        ("stream_netback_panel", schemas.PANEL, range(10, 16)),
        ("stream_publication_spells", SPELLS, range(4, 30)),
    ],
)
def test_late_arriving_price_rewrites_only_affected_dates(
    spark, odd_dir, store, tmp_path, name, table, days
):
    tables = odd_market()
    freight_table = schemas.FREIGHT_FUTURES
    freight_rows = tables.pop(freight_table)
    (late_row,) = (
        row
        for row in freight_rows
        if (row[1], row[3]) == ("BLNG3K2023", date(2023, 4, 10))
    )
    folder, parts = write_tables(tmp_path, tables), []
    for batch_index, rows in enumerate(
        ([row for row in freight_rows if row != late_row], [late_row])
    ):
        write_rows(
            tmp_path / f"{freight_table.name}.parquet" / f"{batch_index}.parquet",
            freight_table,
            rows,
        )
        result_df = plans()[name](spark, folder, target=store.root)
        parts.append(set(store.current().parts(table)))
    assert parts[0] & parts[1]
    assert (
        set()
        < {part.day for part in parts[0] ^ parts[1]}
        <= {f"2023-04-{day:02}" for day in days}
    )
    assert_frames_equal(result_df, run_reference_query(name, odd_dir))


def test_route_board_falls_back_when_late_file_invalidates_latest_row(spark, tmp_path):
    """LATE9 settles after the anchor time on 13 March, so that day's price invalidates the row once it arrives."""
    route = ("late_hire", "JKM", "LATE9", 20, 0.0, 0.0, False, None, None)
    folder = write_tables(
        tmp_path, {schemas.MARKET_PRODUCTS: PRODUCTS, schemas.ROUTES: [route]}
    )
    landed_at = get_anchor_time(date(2023, 3, 14))
    batches = [
        [
            (1, "lng", "JKMK2023.csv", landed_at, "2023-03-10,12\n2023-03-13,13\n"),
            (2, "freight", "LATE9J2023.csv", landed_at, "2023-03-10,50000\n"),
        ],
        [(3, "freight", "LATE9J2023.csv", landed_at, "2023-03-13,51000\n")],
        [(4, "lng", "readme.txt", landed_at, None)],
    ]
    board_dates = []
    for batch_index, files in enumerate(batches):
        write_rows(
            tmp_path / "price_files.parquet" / f"{batch_index}.parquet",
            schemas.PRICE_FILES,
            files,
        )
        board_dates += values(
            streams.stream_route_board(spark, folder, target=f"{folder}/store"),
            "trade_date",
        )
    assert board_dates == [date(2023, 3, 13), date(2023, 3, 10), date(2023, 3, 10)]


def test_flip_alert_finds_previous_arb_across_multi_month_gap(spark, tmp_path):
    """January prices arrive first, followed by April prices in which Asian gas is much more expensive."""
    tables = odd_market()
    tables[schemas.LNG_FUTURES] = [
        (*row[:5], row[3].month ** 4) if row[0] == "JKM" else row
        for row in tables[schemas.LNG_FUTURES]
    ]
    streamed_tables = schemas.PRICE_TABLES.values()
    folder = write_tables(
        tmp_path,
        {table: rows for table, rows in tables.items() if table not in streamed_tables},
    )
    for month in (1, 4):
        for table in streamed_tables:
            rows = [
                row
                for row in tables[table]
                if row[table.columns.index("trade_date")].month == month
            ]
            write_rows(
                tmp_path / f"{table.name}.parquet" / f"{month}.parquet", table, rows
            )
        alerts_df = streams.stream_arb_flip_alerts(
            spark, folder, target=f"{folder}/store"
        )
    assert not alerts_df.filter(
        "month(previous_date) = 1 AND month(trade_date) = 4"
    ).isEmpty()
    assert_frames_equal(
        alerts_df, run_reference_query("stream_arb_flip_alerts", folder)
    )
