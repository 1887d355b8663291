"""Streaming jobs that process downloaded files as they arrive."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from keelmark.conventions import DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.frames import (
    cached,
    run_concurrently,
    date_in,
    with_columns,
    distinct_dates,
    spread,
)
from keelmark.functions import clock
from keelmark.jobs.loading import gated
from keelmark.jobs.refreshing import dates_by_market
from keelmark.jobs.repricing import reprice
from keelmark.operators import downloads
from keelmark.operators.route_reports import get_latest_rows
from keelmark.prices import Prices
from keelmark.schemas import PANEL, PRICE_TABLES, REJECTED_FILES, Table
from keelmark.sources.store import Draft, Snapshot, Store
from keelmark.sources.tables import ensure_min_parallelism
from keelmark.streaming.runner import build_store_writer

# The price tables track each row's source file, so that an older file never overwrites data from a newer one.
SOURCED_TABLES = {
    market: table.extended("landed_at timestamp, file_id bigint")
    for market, table in PRICE_TABLES.items()
}

ROUTE_BOARD = Table(
    "route_board",
    "route string, trade_date date, dest_contract string, freight_contract string, max_staleness_days int, "
    "netback_usd_mmbtu double",
    key=("route",),
)

FEED_HEALTH = Table(
    "feed_health",
    "folder string, period_start timestamp, file_count bigint, accepted_files bigint, refused_files bigint, "
    "accepted_lines bigint, start_date date",
    key=("folder", "period_start"),
    dated_by="start_date",
)


def _merge_latest_versions(
    table: Table, arrived: DataFrame, stored: DataFrame
) -> DataFrame:
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY landed_at DESC, file_id DESC)"
    versions = spread(stored.unionByName(table.conform(arrived)), table.key[0])
    return with_columns(versions, recency=row_number_sql).filter("recency = 1")


def _load_batch(txn: Draft, validated_files: DataFrame) -> None:
    """Upsert the prices from a batch's accepted files and quarantine its rejected files."""
    dates = dates_by_market(downloads.accepted_lines(validated_files))
    updates = Prices.unstack(downloads.get_latest_prints(validated_files))._asdict()
    merge_tasks = (
        partial(
            txn.rewrite,
            table,
            dates[market],
            partial(_merge_latest_versions, table, updates[market]),
        )
        for market, table in SOURCED_TABLES.items()
    )
    run_concurrently(
        txn.spark,
        *merge_tasks,
        partial(txn.append, REJECTED_FILES, downloads.refused_files(validated_files)),
    )


def load_files(files: DataFrame, products: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update the three price tables and the quarantine table from a stream of downloads."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        with gated(
            ensure_min_parallelism(batch, "file_id"), products
        ) as validated_files:
            _load_batch(txn, validated_files)

    return build_store_writer(files, store, process_batch)


def read_loaded_prices(snapshot: Snapshot) -> DataFrame:
    """Return all prices stored by ``load_files``, each with its source file ID."""
    return (
        Prices(*map(snapshot.read, SOURCED_TABLES.values()))
        .stacked()
        .selectExpr(
            "market",
            "contract",
            "trade_date",
            "settle AS price",
            "settle_timestamp_utc AS knowable_at",
            "file_id",
        )
    )


def _update_board(txn: Draft, dates: Collection[date]) -> None:
    """Update the board after repricing ``dates``, reading older dates only for routes whose latest row was removed."""
    is_repriced = date_in("trade_date", dates)
    board = txn.read(ROUTE_BOARD)
    with cached(get_latest_rows(txn.read(PANEL, dates).filter(is_repriced))) as updates:
        candidates = updates.unionByName(board.filter(~is_repriced))
        affected = board.filter(is_repriced).join(
            updates.selectExpr("route", "trade_date AS renewed_on"), "route", "left"
        )
        invalidated = affected.filter("renewed_on IS NULL OR renewed_on < trade_date")
        if not invalidated.isEmpty():
            candidates = candidates.unionByName(
                get_latest_rows(txn.read(PANEL).join(invalidated, "route", "left_semi"))
            )
        txn.replace(ROUTE_BOARD, get_latest_rows(candidates))


def route_board(
    files: DataFrame,
    products: DataFrame,
    routes: DataFrame,
    store: Store,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataStreamWriter:
    """Incrementally update prices, the panel and the board of latest netbacks per route from a stream of downloads."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        with gated(
            ensure_min_parallelism(batch, "file_id"), products
        ) as validated_files:
            _load_batch(txn, validated_files)
            reprice_scope = reprice(
                txn, downloads.accepted_lines(validated_files), routes, assumptions
            )
        if reprice_scope.dates:
            _update_board(txn, reprice_scope.dates)

    return build_store_writer(files, store, process_batch)


def _explode_sliding_windows(files: DataFrame) -> DataFrame:
    """Return one row per file for each sliding window that contains its ``landed_at``."""
    windows = files.select("*", window("landed_at", "24 hours", "6 hours"))
    return with_columns(
        windows, period_start="window.start", start_date=clock.utc_date("window.start")
    )


def _merge_counts(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    grouped = stored.unionByName(FEED_HEALTH.conform(arrived)).groupBy(
        *FEED_HEALTH.key, "start_date"
    )
    count_columns = ("file_count", "accepted_files", "refused_files", "accepted_lines")
    return grouped.agg(*(F.sum(name).alias(name) for name in count_columns))


def feed_health(
    files: DataFrame, products: DataFrame, store: Store
) -> DataStreamWriter:
    """Count received, accepted and rejected files per folder over 24-hour windows that slide every six hours.

    Files are deduplicated however late they are redelivered, so the state store retains every ``file_id``. Run this
    with ``runner.ROCKSDB_STATE_SETTINGS``. New files are validated per micro-batch, so skewed products can be split.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        with cached(batch):
            batch_counts = with_columns(
                _explode_sliding_windows(downloads.judge_files(batch, products)),
                file_count="1",
                accepted_files="int(verdict = 'accepted')",
                refused_files="int(verdict <> 'accepted')",
                accepted_lines="IF(verdict = 'accepted', line_count, 0)",
            )
            txn.rewrite(
                FEED_HEALTH,
                distinct_dates(_explode_sliding_windows(batch), "start_date"),
                partial(_merge_counts, batch_counts),
            )

    return build_store_writer(
        files.filter(downloads.IS_LOADABLE).dropDuplicates(["file_id"]),
        store,
        process_batch,
    )
