"""Plans that audit a store's timestamps and contents, and reconcile it with other versions of the data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from keelmark.conventions import FX
from keelmark.jobs import building, reviews, tracing
from keelmark.operators import audits, downloads
from keelmark.plans.common import (
    SAMPLE_DATES,
    load_validated_files,
    load_priced_routes,
    open_store,
)
from keelmark.sources.tables import Inputs
from keelmark.sources.views import ReadOnlySqlSession

REPLAY_CUTOFF = datetime(2023, 3, 22, 21, tzinfo=UTC)

MONTHLY_OVERVIEW_SQL = """
SELECT source, trunc(trade_date, 'month') AS trade_month, count(*) AS row_count,
    date_format(max(instant), 'yyyy-MM-dd HH:mm:ss') AS last_instant_utc
FROM (
    SELECT 'lng_futures_daily' AS source, trade_date, settle_timestamp_utc AS instant FROM lng_futures_daily
    UNION ALL SELECT 'freight_futures_daily', trade_date, settle_timestamp_utc FROM freight_futures_daily
    UNION ALL SELECT 'fx_daily', trade_date, available_timestamp_utc FROM fx_daily
    UNION ALL SELECT 'netback_panel', trade_date, asof_timestamp_utc FROM netback_panel
    UNION ALL SELECT 'arb_spread', trade_date, NULL FROM arb_spread WHERE arb_usd_mmbtu IS NOT NULL
)
GROUP BY ALL
ORDER BY source, trade_month
"""


def store_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = MONTHLY_OVERVIEW_SQL,
    target: str | None = None,
) -> DataFrame:
    """Store the price history and its panel, then run a read-only SQL query (by default, a monthly overview)."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    building.import_history(store, inputs.prices, inputs.routes, inputs.pairs)
    return ReadOnlySqlSession(store).sql(query)


def data_controls_report(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the data quality reports and return the summary of the four store tables."""
    inputs = Inputs(spark, data_dir)
    report_store = open_store(spark, target)
    reports = reviews.review_data(
        report_store,
        inputs.prices,
        load_priced_routes(spark, data_dir),
        inputs.products,
        SAMPLE_DATES,
    )
    return reports["table_summary"]


def settle_clock_calendar(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Return a year of daily UTC settlement times per product, with DST changes and lead time to the as-of timestamp."""
    return audits.build_settle_calendar(Inputs(spark, data_dir).products, year)


def knowable_at_audit(
    spark: SparkSession, data_dir: str, *, dates: Iterable[date] = SAMPLE_DATES
) -> DataFrame:
    """Return when each source's prices became available on ``dates`` (by default, one summer and one winter date)."""
    return audits.knowable_at(Inputs(spark, data_dir).prices, dates)


def stamp_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's prints that were timestamped later than usual, and those that missed the as-of cutoff."""
    inputs = Inputs(spark, data_dir)
    return audits.summarize_timestamp_delays(inputs.futures, inputs.products)


def restatement_audit(
    spark: SparkSession, data_dir: str, *, cut: datetime = REPLAY_CUTOFF
) -> DataFrame:
    """Rebuild the panel as of ``cut`` and report whether data published later has restated it."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_restatements(inputs.routes, inputs.prices, cut)


def reconcile_panel(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Store the panel, then reconcile it against a fresh build, the arb view and its own components."""
    inputs = Inputs(spark, data_dir)
    snapshot = building.build_panel(
        open_store(spark, target), inputs.routes, inputs.prices, pairs=inputs.pairs
    )
    return reviews.reconcile_store(snapshot, inputs.prices)


def reconcile_store_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored prints with downloaded ones, counting rows on each side and mismatches per product."""
    downloaded_prints = downloads.get_latest_prints(
        load_validated_files(spark, data_dir)
    ).filter(f"market <> '{FX}'")
    return audits.reconcile_prints(Inputs(spark, data_dir).futures, downloaded_prints)


def netback_lineage(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the lineage from every rebuilt netback to the source file and line of each of its prices."""
    inputs = Inputs(spark, data_dir)
    snapshot = tracing.build_netback_lineage(
        open_store(spark, target), inputs.files, inputs.products, inputs.routes
    )
    return snapshot.read(tracing.NETBACK_LINEAGE)
