"""Recurring review jobs. They read prices and panels without modifying them, and publish to a report store."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from keelmark.conventions import DEFAULT_ASSUMPTIONS
from keelmark.errors import ReconciliationError
from keelmark.frames import cached, union_all
from keelmark.jobs.building import get_panel_config
from keelmark.operators import audits, pairs, route_reports, series
from keelmark.operators.panel import netback_panel
from keelmark.prices import Prices
from keelmark.schemas import PANEL, ROUTE_PAIRS, Table
from keelmark.sources.scratch import materialize
from keelmark.sources.store import Snapshot, Store
from keelmark.sources.views import ARB_SPREAD_VIEW, attach_views, create_view

REPORT_KEYS = {
    "table_summary": ("table_name",),
    "contracts_per_product": ("market", "product"),
    "contract_strips": ("market", "contract", "trade_date"),
    "knowable_at_audit": ("source", "trade_date", "knowable_at"),
    "staleness_crosstab": ("route",),
    "routing_summary": ("pair_id",),
    "arb_spread": ("pair_id", "trade_date"),
    "cost_stack": ("pair_id", "side"),
    "cost_stack_by_component": ("pair_id", "component"),
    "latest_per_route": ("route",),
    "recent_flips": ("pair_id", "trade_date"),
    "price_versions": ("series", "trade_date", "version_no"),
    "model_evaluation": ("metric",),
}


def publish_reports(reports: Store, **report_dfs: DataFrame) -> dict[str, DataFrame]:
    """Publish the reports atomically and return the published tables. Each name must be in ``REPORT_KEYS``."""
    tables = {
        Table.like(name, df, *REPORT_KEYS[name]): df for name, df in report_dfs.items()
    }
    draft = reports.draft()
    draft.replace_all(tables)
    snapshot = draft.publish()
    return {table.name: snapshot.read(table) for table in tables}


def review_data(
    reports: Store,
    prices: Prices,
    panel: DataFrame,
    products: DataFrame,
    audit_dates: Iterable[date],
    tolerance_days: int = DEFAULT_ASSUMPTIONS.tolerance_days,
) -> dict[str, DataFrame]:
    """Publish reports on table contents, contract history, price availability timestamps and staleness."""
    futures = prices.futures()
    with cached(panel.select("route", "trade_date", "max_staleness_days")) as staleness:
        return publish_reports(
            reports,
            table_summary=audits.table_summary(prices, staleness),
            contracts_per_product=series.contracts_per_product(futures),
            contract_strips=series.contract_strips(futures, products),
            knowable_at_audit=audits.knowable_at(prices, audit_dates),
            staleness_crosstab=route_reports.build_staleness_crosstab(
                staleness, tolerance_days
            ),
        )


def review_routing(
    reports: Store, panel: DataFrame, route_pairs: DataFrame
) -> dict[str, DataFrame]:
    """Publish each pair's routing summary, arb spread, cost stack and recent flips, and each route's latest values."""
    sides = pairs.join_sides_to_panel(route_pairs, panel)
    with cached(pairs.arb_spread(sides)) as arb_spreads, cached(
        pairs.cost_stack(sides)
    ) as cost_stack:
        return publish_reports(
            reports,
            routing_summary=pairs.routing_summary(route_pairs, arb_spreads),
            arb_spread=arb_spreads,
            cost_stack=cost_stack,
            cost_stack_by_component=pairs.transpose_cost_stack(cost_stack),
            latest_per_route=route_reports.format_latest_per_route(panel),
            recent_flips=pairs.recent_flips(arb_spreads),
        )


def verified_arb_spread(panel: DataFrame, route_pairs: DataFrame) -> DataFrame:
    """Return the library's arb spread. Also register the ``arb_spread`` SQL view, and raise if the two differ."""
    library_spreads = materialize(
        pairs.arb_spread(pairs.join_sides_to_panel(route_pairs, panel))
    )
    check = audits.reconcile_arbs(
        create_view("arb_spread", ARB_SPREAD_VIEW, panel, route_pairs), library_spreads
    ).first()
    if not check.passed:
        raise ReconciliationError(f"the arb view and the library disagree: {check}")
    return library_spreads


def reconcile_store(snapshot: Snapshot, prices: Prices) -> DataFrame:
    """Reconcile the stored panel with a rebuild, the arb view with the library, and netbacks with their components."""
    stored_panel = snapshot.read(PANEL)
    routes, assumptions = get_panel_config(snapshot)
    library_spreads = pairs.arb_spread(
        pairs.join_sides_to_panel(snapshot.read(ROUTE_PAIRS), stored_panel)
    )
    return union_all(
        [
            audits.reconcile_panels(
                stored_panel, netback_panel(routes, prices, assumptions)
            ),
            audits.reconcile_arbs(
                attach_views(snapshot)["arb_spread"], library_spreads
            ),
            audits.reconcile_parts(stored_panel),
        ]
    )
