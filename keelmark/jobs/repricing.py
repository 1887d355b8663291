"""Incrementally reprices the routes and dates affected by price changes."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from keelmark.conventions import FREIGHT, FX, FX_SYMBOL, LNG, Assumptions
from keelmark.frames import (
    run_concurrently,
    date_in,
    distinct_dates,
    create_local_dataframe,
    union_all,
)
from keelmark.jobs.building import panel_tables
from keelmark.operators.alignment import MarketData
from keelmark.operators.skew import salted_join
from keelmark.operators.voyages import (
    TradingCalendar,
    plan_voyages,
    expand_voyage_months,
)
from keelmark.schemas import LNG_FUTURES, LOOKAHEAD_PRICES, PANEL, Table
from keelmark.sources.scratch import materialize
from keelmark.sources.store import Draft, Snapshot


@dataclass(frozen=True)
class RepricingScope:
    """The routes and dates a price change can affect: all routes on ``new_dates``, only ``routes`` on ``old_dates``."""

    new_dates: set[date]
    old_dates: set[date]
    routes: DataFrame

    @property
    def dates(self) -> set[date]:
        return self.new_dates | self.old_dates

    def scopes(
        self, all_df: DataFrame, affected_df: DataFrame
    ) -> list[tuple[DataFrame, set[date]]]:
        """Return the routes or pairs to price with their dates: ``all_df`` on new dates, ``affected_df`` on old."""
        return [
            (df, dates)
            for df, dates in ((all_df, self.new_dates), (affected_df, self.old_dates))
            if dates
        ]


def source_dates(dates: Collection[date], tolerance_days: int) -> set[date]:
    """Return ``dates`` plus every date in their ``tolerance_days`` lookback windows."""
    return {day - timedelta(lag) for day in dates for lag in range(tolerance_days + 1)}


def load_market_for_dates(
    snapshot: Snapshot, dates: Collection[date], tolerance_days: int
) -> MarketData:
    """Load market data for ``dates``, reading only the prices in their lookback windows."""
    return MarketData.of(
        snapshot.prices(source_dates(dates, tolerance_days)),
        date_in("trade_date", dates),
    )


def find_repricing_scope(
    draft: Draft, changed_prints: DataFrame, routes: DataFrame, assumptions: Assumptions
) -> RepricingScope:
    """Find the routes and dates affected by ``changed_prints``, which are staged in ``draft`` but not yet published.

    On existing dates, a route is affected if it depends on a changed contract or FX bar.
    """
    published_dates = draft.store.current().dates(LNG_FUTURES)
    new_dates = draft.dates(LNG_FUTURES) - published_dates
    changed_dates = (
        distinct_dates(changed_prints, "trade_date") if published_dates else ()
    )
    old_dates = published_dates & {
        day + timedelta(lag)
        for day in changed_dates
        for lag in range(assumptions.tolerance_days + 1)
    }
    if not old_dates:
        return RepricingScope(new_dates, set(), routes.limit(0))

    calendar = TradingCalendar(
        create_local_dataframe(
            routes.sparkSession, ((day,) for day in old_dates), "trade_date date"
        )
    )
    unpivot_legs_expr = f"""stack(3,
        '{LNG}', dest_contract, '{FREIGHT}', freight_contract, '{FX}', IF(needs_fx, '{FX_SYMBOL}', NULL)
    ) AS (market, contract)"""
    dependencies = (
        expand_voyage_months(plan_voyages(routes, assumptions), calendar)
        .selectExpr("route", unpivot_legs_expr)
        .dropna()
    )
    changed_series = materialize(changed_prints.select("market", "contract").distinct())
    affected_routes = materialize(
        routes.join(
            salted_join(dependencies, changed_series, changed_series.columns),
            "route",
            "left_semi",
        )
    )
    return RepricingScope(
        new_dates, set() if affected_routes.isEmpty() else old_dates, affected_routes
    )


@contextmanager
def repriced_tables(
    draft: Draft,
    reach: RepricingScope,
    routes: DataFrame,
    assumptions: Assumptions,
    *,
    strict: bool = False,
) -> Iterator[dict[Table, DataFrame]]:
    """Yield ``panel_tables`` recomputed from the prices in ``draft`` for the scope ``reach``, which must have dates."""
    with ExitStack() as stack:
        results = []
        for scoped_routes, dates in reach.scopes(routes, reach.routes):
            market = load_market_for_dates(draft, dates, assumptions.tolerance_days)
            results.append(
                stack.enter_context(
                    panel_tables(scoped_routes, market, assumptions, strict=strict)
                )
            )
        yield {
            table: union_all(result[table] for result in results)
            for table in (PANEL, LOOKAHEAD_PRICES)
        }


def replace_reached(
    draft: Draft,
    tables: Mapping[Table, DataFrame],
    reach: RepricingScope,
    owners: DataFrame,
) -> None:
    """On ``reach.dates``, delete the rows matching the keys in ``owners`` and insert the new rows from ``tables``."""

    def replace_rows(table: Table, existing_df: DataFrame) -> DataFrame:
        return existing_df.join(owners, owners.columns, "left_anti").unionByName(
            table.conform(tables[table])
        )

    run_concurrently(
        draft.spark,
        *(
            partial(draft.rewrite, table, reach.dates, partial(replace_rows, table))
            for table in tables
        ),
    )


def reprice(
    draft: Draft, changed_prints: DataFrame, routes: DataFrame, assumptions: Assumptions
) -> RepricingScope:
    """Update the panel and its lookahead quarantine table in ``draft`` to reflect ``changed_prints``."""
    scope = find_repricing_scope(draft, changed_prints, routes, assumptions)
    if scope.dates:
        with repriced_tables(draft, scope, routes, assumptions) as tables:
            replace_reached(draft, tables, scope, scope.routes.select("route"))
    return scope
