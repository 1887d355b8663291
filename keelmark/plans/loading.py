"""Plans that validate and load downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelmark.conventions import FREIGHT, FX, LNG
from keelmark.jobs import building, loading, refreshing, reviews
from keelmark.operators import downloads, gates, revisions
from keelmark.plans.common import load_validated_files, open_store
from keelmark.schemas import MARKET_PRODUCTS, PANEL, PRICE_FILES, PRICE_TABLES
from keelmark.sources.scratch import materialize
from keelmark.sources.tables import Inputs


def rebuild_store(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild prices, panel and arb views from the downloads alone, and return the stored panel."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.files, inputs.products, inputs.routes, inputs.pairs
    return building.rebuild_store(
        open_store(spark, target), *tables, strict=strict
    ).read(PANEL)


def _load_market(
    inputs: Inputs, market: str, target: str | None, strict: bool
) -> DataFrame:
    products = MARKET_PRODUCTS.empty(inputs.spark) if market == FX else inputs.products
    snapshot = loading.load_prices(
        open_store(inputs.spark, target),
        inputs.files,
        products,
        [market],
        strict=strict,
    )
    return snapshot.read(PRICE_TABLES[market])


def load_lng_futures(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the gas contract files into the typed table, adding each print's availability timestamp."""
    return _load_market(Inputs(spark, data_dir), LNG, target, strict)


def load_freight_futures(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the freight contract files into the typed table. Negative rates are valid and are kept."""
    return _load_market(Inputs(spark, data_dir), FREIGHT, target, strict)


def load_fx_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the FX files into daily bars, each with its worst-case availability timestamp."""
    return _load_market(Inputs(spark, data_dir), FX, target, strict)


def parse_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the CSV downloads with strict typing, flagging blank and unparseable lines."""
    inputs = Inputs(spark, data_dir)
    return downloads.parse_deduplicated_files(
        inputs.files,
        materialize(downloads.find_duplicate_file_ids(inputs.file_listing)),
    )


def contract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract file name with its product, delivery month and last plausible print date."""
    inputs = Inputs(spark, data_dir)
    return downloads.contract_catalog(inputs.file_listing, inputs.products)


def file_verdicts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Report whether each download is accepted, ignored or rejected, and why. Rejected files are quarantined."""
    inputs = Inputs(spark, data_dir)
    return loading.audit_files(
        open_store(spark, target), inputs.files, inputs.products
    ).read(loading.FILE_VERDICTS)


def gate_expired_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with prints dated after contract expiry, which means they contain a different series."""
    inputs = Inputs(spark, data_dir)
    return gates.find_expired_prints(inputs.files, inputs.products)


def gate_duplicate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trade dates within a file and report whether their prices conflict."""
    return gates.find_duplicate_dates(Inputs(spark, data_dir).files)


def gate_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded gas prices at or below zero."""
    return gates.find_non_positive_prices(Inputs(spark, data_dir).files)


def gate_no_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each day and folder, whether a daily build would have had no input files."""
    return gates.summarize_daily_input(Inputs(spark, data_dir).file_listing)


def gate_table_contract(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Validate the raw lines against each price table's required columns and key; write only tables that pass."""
    inputs = Inputs(spark, data_dir)
    return loading.load_verbatim(
        open_store(spark, target), inputs.files, inputs.products
    ).read(loading.TABLE_CHECKS)


def upsert_price_store(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Import the price history into a store, upsert the downloads and return each price's merge outcome."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    building.import_history(store, inputs.prices)
    previous_snapshot = store.current()
    return refreshing.merged_prices(
        refreshing.merge_downloads(store, inputs.files, inputs.products),
        previous_snapshot,
    )


def incremental_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Store the historical panel, refresh it incrementally from the downloads and return only the changed rows."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target, grain)
    building.import_history(store, inputs.prices, inputs.routes)
    return refreshing.refresh_panel(store, inputs.files, inputs.products).read(
        refreshing.PANEL_CHANGES
    )


def price_revision_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return every version of each downloaded price, with its validity interval."""
    inputs = Inputs(spark, data_dir)
    versions = revisions.build_version_history(
        inputs.read(PRICE_FILES), inputs.products
    )
    return reviews.publish_reports(open_store(spark, target), price_versions=versions)[
        "price_versions"
    ]


def approx_distinct_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct prints across overlapping downloads, by folder and month."""
    return revisions.estimate_distinct_prints(load_validated_files(spark, data_dir))


def lost_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series to re-download because some of their dates appear only in rejected files."""
    return revisions.lost_prints(load_validated_files(spark, data_dir))


def download_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's latency from publication to first arrival, and count prints that missed the as-of cutoff."""
    return revisions.compute_download_latency(load_validated_files(spark, data_dir))
