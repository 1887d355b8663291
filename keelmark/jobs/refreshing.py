"""Incrementally refreshes a store from new downloads, updating only the affected routes and dates."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from keelmark.frames import (
    cached,
    run_concurrently,
    date_in,
    with_columns,
    distinct_dates,
    aliased_expressions,
    spread,
)
from keelmark.jobs.building import get_panel_config
from keelmark.jobs.loading import gated
from keelmark.jobs.repricing import (
    RepricingScope,
    find_repricing_scope,
    replace_reached,
    repriced_tables,
    source_dates,
)
from keelmark.operators import downloads, revisions
from keelmark.operators.asof import asof_join
from keelmark.prices import Prices
from keelmark.schemas import LNG_FUTURES, PANEL, PRICE_TABLES, REJECTED_FILES, Table
from keelmark.sources.store import Draft, Snapshot, Store

# Change logs: the outcome of each downloaded print in the last merge, and the panel rows changed by the last refresh.
PRICE_CHANGES = Table(
    "price_changes",
    "market string, contract string, trade_date date, outcome string",
    key=revisions.PRINT_KEY,
)
PANEL_CHANGES = Table(
    "panel_changes",
    "route string, trade_date date, change_kind string, old_netback double, new_netback double, "
    "old_staleness int, new_staleness int",
    key=PANEL.key,
    optional=("old_netback", "new_netback", "old_staleness", "new_staleness"),
)


def dates_by_market(prints: DataFrame) -> dict[str, set[date]]:
    """Return the distinct trade dates per market. Safe to collect, as there is at most one row per market and day."""
    dates = {market: set() for market in PRICE_TABLES}
    for market, trade_date in (
        prints.select("market", "trade_date").distinct().collect()
    ):
        dates[market].add(trade_date)
    return dates


def _overwrite_dates(
    draft: Draft, prints: DataFrame, market: str, dates: Collection[date]
) -> None:
    market_prices = getattr(Prices.unstack(prints), market).filter(
        date_in("trade_date", dates)
    )
    draft.replace(PRICE_TABLES[market], market_prices, dates)


@contextmanager
def _merge_context(
    draft: Draft, files: DataFrame, products: DataFrame, strict: bool
) -> Iterator[DataFrame]:
    """Upsert the downloads into the price tables in ``draft`` and yield the changed prints, cached for the block."""
    with gated(files, products, strict=strict) as validated_files:
        existing_prints = draft.prices(
            distinct_dates(downloads.accepted_lines(validated_files), "trade_date")
        ).stacked()
        with cached(
            revisions.merge_prints(
                existing_prints, downloads.get_latest_prints(validated_files)
            )
        ) as merged:
            changed_prints = merged.filter("outcome IN ('inserted', 'updated')")
            run_concurrently(
                draft.spark,
                *(
                    partial(_overwrite_dates, draft, merged, *market_dates)
                    for market_dates in dates_by_market(changed_prints).items()
                ),
                partial(
                    draft.replace, PRICE_CHANGES, merged.filter("outcome <> 'kept'")
                ),
                partial(
                    draft.append,
                    REJECTED_FILES,
                    downloads.refused_files(validated_files),
                ),
            )
            yield changed_prints


def merge_downloads(
    store: Store, files: DataFrame, products: DataFrame, *, strict: bool = False
) -> Snapshot:
    """Upsert new and restated prints. An unchanged price keeps its existing row and timestamp."""
    draft = store.draft()
    with _merge_context(draft, files, products, strict):
        return draft.publish()


def _price_dates(snapshot: Snapshot) -> set[date]:
    return {day for table in PRICE_TABLES.values() for day in snapshot.dates(table)}


def _with_merge_outcomes(prices: DataFrame, changes: DataFrame) -> DataFrame:
    # Keys are unique in each table, so a union and groupBy can replace a join. This keeps each contract's rows
    # in one partition, which compresses well.
    combined = prices.unionByName(changes, allowMissingColumns=True)
    grouped = spread(combined, "contract").groupBy("contract", "trade_date", "market")
    aggregations = {
        "price": "max(settle)",
        "knowable_at": "max(settle_timestamp_utc)",
        "outcome": "nvl(max(outcome), 'kept')",
    }
    stored_prices = grouped.agg(*aliased_expressions(**aggregations)).filter(
        "price IS NOT NULL"
    )
    return stored_prices.select("market", "contract", "trade_date", *aggregations)


def merged_prices(snapshot: Snapshot, before: Snapshot | None = None) -> DataFrame:
    """Return every stored price with its outcome in the last merge, or 'kept' if it was not in that merge.

    Only prices on the merged dates are shuffled to match them with the change log. If ``before`` is the pre-merge
    snapshot, newly added dates also skip the shuffle, because all their prices are inserts.
    """
    prices = snapshot.prices().stacked()
    changes = snapshot.read(PRICE_CHANGES)
    new_dates = _price_dates(snapshot) - _price_dates(before) if before else set()
    lookup_dates = distinct_dates(changes, "trade_date") - new_dates
    needs_lookup = date_in("trade_date", lookup_dates)
    logged_outcomes = _with_merge_outcomes(
        prices.filter(needs_lookup), changes.filter(needs_lookup)
    )
    inferred_outcomes = with_columns(
        prices.filter(~needs_lookup),
        price="settle",
        knowable_at="settle_timestamp_utc",
        outcome=when(date_in("trade_date", new_dates), "inserted").otherwise("kept"),
    )
    return logged_outcomes.union(inferred_outcomes.select(logged_outcomes.columns))


def _panel_with_settles(
    snapshot: Snapshot, scope: RepricingScope, tolerance_days: int
) -> DataFrame:
    """Read the panel rows in ``scope`` and add the quoted destination settle, which the panel does not store."""
    panel = snapshot.read(PANEL, scope.dates).join(scope.routes, "route", "left_semi")
    prints = snapshot.read(LNG_FUTURES, source_dates(scope.old_dates, tolerance_days))
    quotes = prints.selectExpr("contract AS dest_contract", "trade_date", "settle")
    matched = asof_join(
        panel, quotes, by=["dest_contract"], tolerance_days=tolerance_days
    )
    return with_columns(matched, dest_settle="quote.settle")


def refresh_panel(
    store: Store, files: DataFrame, products: DataFrame, *, strict: bool = False
) -> Snapshot:
    """Merge the downloads, reprice the affected routes and dates, and log the changed rows.

    Reuses the routes and assumptions the panel was built with. Prices, panel and change log are published
    atomically, so an interrupted run cannot leave new prices with a stale panel.
    """
    before, draft = store.current(), store.draft()
    routes, assumptions = get_panel_config(before)
    with _merge_context(draft, files, products, strict) as changed_prints:
        scope = find_repricing_scope(draft, changed_prints, routes, assumptions)
    if not scope.dates:
        draft.replace(PANEL_CHANGES, PANEL_CHANGES.empty(store.spark))
        return draft.publish()
    with repriced_tables(draft, scope, routes, assumptions, strict=strict) as repriced:
        old_panel = _panel_with_settles(before, scope, assumptions.tolerance_days)
        run_concurrently(
            draft.spark,
            partial(
                replace_reached, draft, repriced, scope, scope.routes.select("route")
            ),
            partial(
                draft.replace,
                PANEL_CHANGES,
                revisions.panel_changes(old_panel, repriced[PANEL]),
            ),
        )
    return draft.publish()
