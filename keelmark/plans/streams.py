"""Plans that read the input tables as streams, process all available data and return the result.

Calling a plan again with the same ``target`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelmark.frames import session_with
from keelmark.plans.common import open_store
from keelmark.schemas import PANEL, PRICE_FILES
from keelmark.sources.tables import Inputs
from keelmark.streaming import files, prices
from keelmark.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    run_available_now,
    read_price_streams,
    read_stream,
)

# Maximum number of Parquet files per table in each micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000


def stream_load_files(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest files as they arrive: reject invalid ones, timestamp the rest and upsert them into the price tables."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    file_stream = read_stream(inputs, PRICE_FILES, files_per_batch)
    writer = files.load_files(file_stream, inputs.products, store)
    return files.read_loaded_prices(run_available_now(writer, store))


def stream_route_board(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each route's latest netback, computed directly from incoming files."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    file_stream = read_stream(inputs, PRICE_FILES, files_per_batch)
    writer = files.route_board(file_stream, inputs.products, inputs.routes, store)
    return run_available_now(writer, store).read(files.ROUTE_BOARD)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count files received, accepted and rejected per folder over sliding 24-hour windows."""
    inputs = Inputs(session_with(spark, ROCKSDB_STATE_SETTINGS), data_dir)
    store = open_store(spark, target)
    file_stream = read_stream(inputs, PRICE_FILES, files_per_batch)
    writer = files.feed_health(file_stream, inputs.products, store)
    return run_available_now(writer, store).read(files.FEED_HEALTH).drop("start_date")


def stream_netback_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the netback panel as gas prints, freight prints and FX bars arrive on separate streams."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    writer = prices.netback_panel(
        read_price_streams(inputs, files_per_batch), inputs.routes, store
    )
    return run_available_now(writer, store).read(PANEL)


def stream_arb_flip_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert when a pair's best destination changes, and retract it if late-arriving prices invalidate it."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    writer = prices.flip_alerts(
        read_price_streams(inputs, files_per_batch), inputs.routes, inputs.pairs, store
    )
    return run_available_now(writer, store).read(prices.FLIP_ALERTS)


def stream_latest_settles(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each contract's latest and previous settlement prices, even when prints arrive out of order."""
    store = open_store(spark, target)
    writer = prices.latest_settles(
        read_price_streams(Inputs(spark, data_dir), files_per_batch).futures(), store
    )
    return (
        run_available_now(writer, store)
        .read(prices.LATEST_SETTLES)
        .drop("contract_month")
    )


def stream_publication_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each product's publications to expose gaps longer than the five-day forward-fill limit."""
    store = open_store(spark, target)
    writer = prices.sessionize_publications(
        read_price_streams(Inputs(spark, data_dir), files_per_batch).futures(), store
    )
    return run_available_now(writer, store).read(prices.PUBLICATION_SESSIONS)
