"""Loads downloaded files into the typed price tables of a store."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keelmark.conventions import MARKETS
from keelmark.errors import ConstraintViolationError, NoInput, RejectedFilesError
from keelmark.frames import (
    ROW_EXPANSION,
    cached,
    estimated_bytes,
    aliased_expressions,
    fits_broadcast,
    estimate_partitions,
)
from keelmark.operators import downloads, gates
from keelmark.prices import Prices
from keelmark.schemas import PRICE_TABLES, REJECTED_FILES, Table
from keelmark.sources.csv_folders import read_folders
from keelmark.sources.store import Draft, Snapshot, Store

log = logging.getLogger(__name__)

FILE_VERDICTS = Table(
    "file_verdicts",
    "file_id bigint, folder string, file_name string, verdict string, line_count bigint",
    key=("file_id",),
    optional=("line_count",),
)

TABLE_CHECKS = Table(
    "table_checks",
    "table_name string, candidate_rows bigint, null_rows bigint, repeated_keys bigint, surplus_rows bigint, "
    "writable boolean",
    key=("table_name",),
)

# Human-readable rejection reasons, used in the error message of a strict load.
REJECTION_REASONS = {
    "bad_name": "its name is not a contract symbol for this folder",
    "blank": "it is empty or has a blank field",
    "unparseable": "it has a line that is not a date and a number",
    "expired": "it prints after the cutoff, so it is not this contract",
    "ambiguous_time": "it has a date on which the settle time occurs twice",
    "duplicate": "it has a duplicate trade date",
    "non_positive": "it has a gas price at or below zero",
}

# Target shuffle write size per task, in bytes of parsed lines. The shuffle may buffer them all until the task ends.
LINE_TASK = 128 << 20

_MAX_ERROR_EXAMPLES = 5


def require_input(files: DataFrame, markets: Sequence[str] = MARKETS) -> None:
    """Raise ``NoInput`` if any market's folder has no loadable file. Does not read file contents."""
    loadable_folders = files.filter(downloads.IS_LOADABLE).select("folder").distinct()
    missing_markets = set(markets) - {row.folder for row in loadable_folders.collect()}
    if missing_markets:
        raise NoInput(f"nothing to load in: {', '.join(sorted(missing_markets))}")


def require_accepted(validated_files: DataFrame) -> None:
    """Raise ``RejectedFilesError`` with a few examples if any file failed validation."""
    examples = (
        validated_files.filter(downloads.IS_REJECTED)
        .select("folder", "file_name", "verdict")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        reasons = (
            f"{row.folder}/{row.file_name}: {REJECTION_REASONS[row.verdict]}"
            for row in examples
        )
        raise RejectedFilesError(f"files were refused, among them {'; '.join(reasons)}")


def _repartition_and_validate(files: DataFrame, products: DataFrame) -> DataFrame:
    """Validate files in partitions of about ``LINE_TASK`` bytes of parsed lines. Small inputs are not repartitioned."""
    # The optimizer greatly overestimates the size of joins and unknown sources; ``estimate_partitions`` handles this.
    num_partitions = min(
        estimated_bytes(files) * ROW_EXPANSION // LINE_TASK, estimate_partitions(files)
    )
    if num_partitions <= files.sparkSession.sparkContext.defaultParallelism:
        return downloads.judge_files(files, products)
    if fits_broadcast(products):
        # If the files were just repartitioned, Spark collapses both repartitions into one shuffle.
        return downloads.judge_files(
            files.repartition(num_partitions, "file_id"), products
        )
    # Repartition afterwards, because the shuffle join with products would discard any earlier partitioning.
    return downloads.judge_files(files, products).repartition(num_partitions, "file_id")


@contextmanager
def gated(
    files: DataFrame,
    products: DataFrame,
    markets: Sequence[str] = MARKETS,
    *,
    strict: bool = False,
) -> Iterator[DataFrame]:
    """Yield the files of ``markets`` with their validation results, cached so they are parsed only once.

    With ``strict``, raise if any file is rejected.
    """
    with cached(
        _repartition_and_validate(files.filter(col("folder").isin(*markets)), products)
    ) as validated_files:
        if strict:
            require_accepted(validated_files)
        yield validated_files


def _build_load_tables(
    draft: Draft, validated_files: DataFrame, markets: Sequence[str]
) -> dict[Table, DataFrame]:
    prices_by_market = Prices.unstack(
        downloads.get_latest_prints(validated_files)
    )._asdict()
    other_market_rejections = draft.read(REJECTED_FILES).filter(
        ~col("folder").isin(*markets)
    )
    tables = {PRICE_TABLES[market]: prices_by_market[market] for market in markets}
    return {
        **tables,
        REJECTED_FILES: downloads.refused_files(validated_files).unionByName(
            other_market_rejections
        ),
    }


def stage_prices(
    draft: Draft,
    files: DataFrame,
    products: DataFrame,
    markets: Sequence[str] = MARKETS,
    *,
    strict: bool = False,
) -> None:
    """Overwrite the price tables of ``markets`` in ``draft`` and quarantine their rejected files."""
    require_input(files, markets)
    with gated(files, products, markets, strict=strict) as validated_files:
        draft.replace_all(_build_load_tables(draft, validated_files, markets))


def load_prices(
    store: Store,
    files: DataFrame,
    products: DataFrame,
    markets: Sequence[str] = MARKETS,
    *,
    strict: bool = False,
) -> Snapshot:
    """Overwrite the price tables of ``markets`` with the prices from the accepted files.

    Rejected files are quarantined in full in ``refused_files``. With ``strict``, any rejection fails the load instead.
    """
    draft = store.draft()
    stage_prices(draft, files, products, markets, strict=strict)
    return draft.publish()


def audit_files(store: Store, files: DataFrame, products: DataFrame) -> Snapshot:
    """Record each file's validation result and quarantine rejected files, without loading prices."""
    draft = store.draft()
    with cached(
        downloads.judge_files(files, products).drop("dates", "settles")
    ) as validated_files:
        draft.replace_all(
            {
                FILE_VERDICTS: downloads.file_verdicts(validated_files),
                REJECTED_FILES: downloads.refused_files(validated_files),
            }
        )
    return draft.publish()


def load_verbatim(store: Store, files: DataFrame, products: DataFrame) -> Snapshot:
    """Load a one-off batch as is, without line-level validation or deduplication across files.

    Each table's constraints are checked on its candidate rows first, and the results are written to ``table_checks``.
    A table is left unchanged if it fails those checks or if any of its prints has an ambiguous local settle time.
    """
    draft = store.draft()
    candidates = gates.get_candidate_files(files, products)
    draft.replace(TABLE_CHECKS, gates.check_table_constraints(candidates))
    writable_tables = {
        row.table_name
        for row in draft.read(TABLE_CHECKS)
        .filter("writable AND candidate_rows > 0")
        .collect()
    }
    if writable_tables:
        lines = downloads.explode_lines(
            downloads.with_series(candidates.dropDuplicates(["file_id"]))
        )
        for table, df in zip(
            PRICE_TABLES.values(),
            Prices.unstack(downloads.with_print_metadata(lines)),
            strict=True,
        ):
            if table.name in writable_tables:
                try:
                    draft.replace(table, df)
                except ConstraintViolationError as exc:
                    log.warning("not written: %s", exc)
    return draft.publish()


def load_folders(
    store: Store, root: str, products: DataFrame, *, strict: bool = False
) -> Snapshot:
    """Load the CSV folders under ``root`` into the three price tables and record each file's validation result."""
    draft = store.draft()
    files = read_folders(store.spark, root)
    require_input(files)
    with gated(files, products, strict=strict) as validated_files:
        draft.replace_all(
            {
                **_build_load_tables(draft, validated_files, MARKETS),
                FILE_VERDICTS: validated_files,
            }
        )
    return draft.publish()


def file_report(snapshot: Snapshot) -> DataFrame:
    """Summarize the load result of each file from the stored tables, excluding files ``load_folders`` ignored."""
    prints_by_contract = snapshot.prices().stacked().groupBy("market", "contract")
    contract_stats = prints_by_contract.agg(
        *aliased_expressions(
            prints="count(*)",
            first_date="min(trade_date)",
            last="max(struct(trade_date, settle, settle_timestamp_utc))",
        )
    )
    files = downloads.with_series(
        snapshot.read(FILE_VERDICTS).filter("verdict <> 'ignored'")
    )
    return files.join(contract_stats, ["market", "contract"], "left").selectExpr(
        "folder",
        "file_name",
        "verdict",
        "coalesce(prints, 0) AS prints",
        "first_date",
        "last.trade_date AS last_date",
        "last.settle AS last_price",
        "last.settle_timestamp_utc AS last_knowable_at",
    )
