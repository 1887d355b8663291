"""Jobs that build the netback panel or a complete store."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from keelmark.conventions import DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.errors import LookAheadError, NoInput
from keelmark.frames import cached, run_concurrently, with_columns
from keelmark.jobs.loading import stage_prices
from keelmark.operators import alignment, panel
from keelmark.operators.alignment import MarketData
from keelmark.prices import Prices
from keelmark.schemas import (
    LOOKAHEAD_PRICES,
    PANEL,
    PRICE_TABLES,
    ROUTE_PAIRS,
    ROUTES,
    Table,
)
from keelmark.sources.csv_folders import read_folders
from keelmark.sources.store import Draft, Snapshot, Store
from keelmark.sources.views import ARB_VIEWS, attach_views

log = logging.getLogger(__name__)


@contextmanager
def panel_tables(
    routes: DataFrame,
    market: MarketData,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    *,
    strict: bool = False,
) -> Iterator[dict[Table, DataFrame]]:
    """Yield the panel and its quarantine table, both derived from one join cached within the ``with`` block.

    The quarantine table lists every look-ahead price, even for rows missing another price. With ``strict``,
    any look-ahead price raises ``LookAheadError`` instead.
    """
    route_books = alignment.join_route_books(routes, market, assumptions)
    with cached(market.calendar.group_by_month(route_books.months, "route")) as months:
        route_books = route_books._replace(months=months)
        lookahead = with_columns(
            alignment.lookahead_prices(route_books),
            reason="concat(leg, ' price published after the anchor')",
        )
        if strict and (violation := lookahead.first()):
            raise LookAheadError(
                f"look-ahead on {violation.route}, {violation.trade_date}: {violation.reason}"
            )
        yield {
            PANEL: panel.price(alignment.match_days(route_books)),
            LOOKAHEAD_PRICES: lookahead,
        }


def stage_panel(
    draft: Draft,
    routes: DataFrame,
    prices: Prices,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    *,
    strict: bool = False,
) -> None:
    """Overwrite the panel in the transaction, saving its routes and assumptions for refreshes and audits."""
    with panel_tables(
        routes, MarketData.of(prices), assumptions, strict=strict
    ) as tables:
        draft.replace_all({**tables, ROUTES: routes})
    draft.manifest.assumptions = asdict(assumptions)


def get_panel_config(snapshot: Snapshot) -> tuple[DataFrame, Assumptions]:
    """Return the routes and assumptions used to build the snapshot's panel."""
    if not snapshot.manifest.assumptions:
        raise NoInput(f"no panel has been built at {snapshot.store.root}")
    return snapshot.read(ROUTES), Assumptions(**snapshot.manifest.assumptions)


def stage_views(draft: Draft, pairs: DataFrame) -> None:
    """Stage the route pairs and arb views so that they are available to any session that opens the store."""
    draft.replace(ROUTE_PAIRS, pairs)
    draft.manifest.views.update(ARB_VIEWS)


def build_panel(
    store: Store,
    routes: DataFrame,
    prices: Prices,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    *,
    pairs: DataFrame | None = None,
    strict: bool = False,
) -> Snapshot:
    """Overwrite the store's panel and look-ahead quarantine table. Add the arb views if ``pairs`` is given."""
    draft = store.draft()
    stage_panel(draft, routes, prices, assumptions, strict=strict)
    if pairs is not None:
        stage_views(draft, pairs)
    return draft.publish()


def import_history(
    store: Store,
    prices: Prices,
    routes: DataFrame | None = None,
    pairs: DataFrame | None = None,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> Snapshot:
    """Initialize a store from parsed prices whose source files are no longer available.

    Also builds the panel if ``routes`` is given and adds the arb views if ``pairs`` is given.
    """
    draft = store.draft(from_scratch=True)
    steps = [
        partial(
            draft.replace_all, dict(zip(PRICE_TABLES.values(), prices, strict=True))
        )
    ]
    if routes is not None:
        steps.append(partial(stage_panel, draft, routes, prices, assumptions))
    if pairs is not None:
        steps.append(partial(stage_views, draft, pairs))
    run_concurrently(store.spark, *steps)
    return draft.publish()


def rebuild_store(
    store: Store,
    files: DataFrame | str,
    products: DataFrame,
    routes: DataFrame,
    pairs: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    *,
    strict: bool = False,
) -> Snapshot:
    """Rebuild the entire store from downloaded files: three price tables, the panel and the arb views.

    ``files`` is a ``price_files`` table or the root path of the CSV folders. Rejected files and look-ahead prices
    are quarantined with a reason. With ``strict``, either fails the build and leaves the existing store unchanged.
    """
    if isinstance(files, str):
        files = read_folders(store.spark, files)
    draft = store.draft(from_scratch=True)
    run_concurrently(
        store.spark,
        partial(stage_prices, draft, files, products, strict=strict),
        partial(stage_views, draft, pairs),
    )
    stage_panel(draft, routes, draft.prices(), assumptions, strict=strict)
    snapshot = draft.publish()
    attach_views(snapshot)
    for name, row_count in snapshot.row_counts().items():
        log.info("%s: %d rows", name, row_count)
    return snapshot
