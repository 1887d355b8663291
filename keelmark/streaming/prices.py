"""Streaming queries over typed price records and FX bars."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from keelmark.conventions import DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.frames import (
    cached,
    run_concurrently,
    with_columns,
    distinct_dates,
    aliased_expressions,
    union_all,
)
from keelmark.functions import clock, symbols
from keelmark.jobs.refreshing import dates_by_market
from keelmark.jobs.repricing import (
    find_repricing_scope,
    load_market_for_dates,
    replace_reached,
    reprice,
)
from keelmark.operators import pairs
from keelmark.prices import Prices
from keelmark.schemas import PRICE_TABLES, Table
from keelmark.sources.store import Draft, Store
from keelmark.streaming.runner import build_store_writer

SHARED_ARBS = Table(
    "shared_arbs",
    "pair_id bigint, trade_date date, arb_usd_mmbtu double",
    key=("pair_id", "trade_date"),
    dated_by="trade_date",
)

FLIP_ALERTS = Table(
    "flip_alerts",
    "pair_id bigint, trade_date date, previous_date date, previous_arb double, arb_usd_mmbtu double, "
    "now_pays_more string",
    key=("pair_id", "trade_date"),
    dated_by="trade_date",
)

# Partitioned by the month in the contract's symbol, so that expired contracts are not rewritten.
LATEST_SETTLES = Table(
    "latest_settles",
    "market string, contract string, trade_date date, settle double, settle_timestamp_utc timestamp, "
    "previous_date date, previous_settle double, prints bigint, contract_month date",
    key=("market", "contract"),
    optional=("previous_date", "previous_settle"),
    dated_by="contract_month",
)

# Partitioned by session end date, so that sessions which closed long ago are not rewritten.
PUBLICATION_SESSIONS = Table(
    "publication_spells",
    "market string, product string, first_print_at timestamp, last_print_at timestamp, prints bigint",
    key=("market", "product", "first_print_at"),
    dated_by=clock.utc_date_sql("last_print_at"),
)

# The gap between a pair's shared trade dates is rarely this long.
_DEFAULT_SESSION_GAP = timedelta(days=14)

# Partition value for contracts whose name is not a valid symbol.
_SENTINEL_MONTH = date(1970, 1, 1)


def _store_batch(txn: Draft, batch_df: DataFrame) -> None:
    """Upsert a batch with the ``Prices.stacked`` schema into the three price tables."""
    dates = dates_by_market(batch_df)
    market_dfs = Prices.unstack(batch_df)._asdict()
    upserts = (
        partial(txn.upsert, table, dates[market], market_dfs[market])
        for market, table in PRICE_TABLES.items()
    )
    run_concurrently(txn.spark, *upserts)


def netback_panel(
    prices: Prices,
    routes: DataFrame,
    store: Store,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataStreamWriter:
    """Maintain the panel and its look-ahead quarantine, repricing only the rows each batch can affect."""

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        with cached(batch_df):
            _store_batch(txn, batch_df)
            reprice(txn, batch_df, routes, assumptions)

    return build_store_writer(prices.stacked(), store, process_batch)


def _update_alerts(txn: Draft, dates: Collection[date]) -> None:
    """Recompute alerts from the first repriced date onward, since a changed arb also affects whether the next flips.

    The arb preceding that date is almost always in the lookback window. Older dates are read only if it is missing
    for some pair.
    """
    start = min(dates)
    recent_dates = {
        day for day in txn.dates(SHARED_ARBS) if day >= start - _DEFAULT_SESSION_GAP
    }
    older_arbs = txn.read(SHARED_ARBS, txn.dates(SHARED_ARBS) - recent_dates)
    arbs = txn.read(SHARED_ARBS, recent_dates)
    affected_dates = {day for day in recent_dates if day >= start} | set(dates)
    missing_prior = (
        arbs.groupBy("pair_id")
        .agg(F.min("trade_date").alias("first"))
        .filter(col("first") >= start)
    )
    if not (older_arbs.isEmpty() or missing_prior.isEmpty()):
        latest_aggs = aliased_expressions(
            trade_date="max(trade_date)",
            arb_usd_mmbtu="max_by(arb_usd_mmbtu, trade_date)",
        )
        arbs = arbs.unionByName(
            older_arbs.join(missing_prior, "pair_id", "left_semi")
            .groupBy("pair_id")
            .agg(*latest_aggs)
        )
    txn.replace(
        FLIP_ALERTS,
        pairs.find_flips(arbs).filter(col("trade_date") >= start),
        affected_dates,
    )


def flip_alerts(
    prices: Prices,
    routes: DataFrame,
    route_pairs: DataFrame,
    store: Store,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataStreamWriter:
    """Maintain the table of valid flip alerts. Late-arriving prices update or retract the alerts they invalidate."""

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        with cached(batch_df):
            _store_batch(txn, batch_df)
            scope = find_repricing_scope(txn, batch_df, routes, assumptions)
        if scope.dates:
            affected_pairs = pairs.filter_pairs_by_routes(route_pairs, scope.routes)
            sides = (
                pairs.price_pair_sides(
                    pairs_df,
                    routes,
                    load_market_for_dates(txn, dates, assumptions.tolerance_days),
                    assumptions,
                )
                for pairs_df, dates in scope.scopes(route_pairs, affected_pairs)
            )
            arbs = pairs.filter_shared_arbs(union_all(map(pairs.arb_spread, sides)))
            replace_reached(
                txn, {SHARED_ARBS: arbs}, scope, affected_pairs.select("pair_id")
            )
            _update_alerts(txn, scope.dates)

    return build_store_writer(prices.stacked(), store, process_batch)


def _merge_latest(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Unpivot each stored row into two settles, union the new ones, and keep the latest two in one row per contract."""
    unpivoted_df = stored.selectExpr(
        "market",
        "contract",
        "contract_month",
        """stack(2, trade_date, settle, settle_timestamp_utc, prints, previous_date, previous_settle, NULL, 0L)
           AS (trade_date, settle, settle_timestamp_utc, prints)""",
    ).filter("trade_date IS NOT NULL")
    window_spec = "PARTITION BY contract, market ORDER BY trade_date DESC"
    ranked_df = with_columns(
        unpivoted_df.unionByName(
            with_columns(arrived, prints="1L").select(unpivoted_df.columns)
        ),
        recency=f"row_number() OVER ({window_spec})",
        previous_date=f"lead(trade_date) OVER ({window_spec})",
        previous_settle=f"lead(settle) OVER ({window_spec})",
        prints=f"sum(prints) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    return ranked_df.filter("recency = 1")


def latest_settles(futures: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each contract's latest two settles by trade date and its print count. Input must be deduplicated."""
    month = when(
        symbols.is_symbol("contract"), symbols.symbol_month("contract")
    ).otherwise(_SENTINEL_MONTH)

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        months = distinct_dates(batch_df.select("contract").distinct(), month)
        txn.rewrite(
            LATEST_SETTLES,
            months,
            partial(_merge_latest, with_columns(batch_df, contract_month=month)),
        )

    return build_store_writer(futures, store, process_batch)


def _merge_sessions(
    stored: DataFrame, arrived: DataFrame, max_silence: timedelta
) -> DataFrame:
    """Merge stored sessions and new prints wherever the gap between them is at most ``max_silence``.

    Prints in the same time bucket of that length always share a session, so they are aggregated before the window.
    """
    gap_micros = max_silence // timedelta(microseconds=1)
    time_bucket = expr(
        f"unix_micros(settle_timestamp_utc) - pmod(unix_micros(settle_timestamp_utc), {gap_micros + 1})"
    )
    partial_sessions = arrived.groupBy("market", "product", time_bucket).agg(
        *aliased_expressions(
            first_print_at="min(settle_timestamp_utc)",
            last_print_at="max(settle_timestamp_utc)",
            prints="count(*)",
        )
    )
    window_spec = "PARTITION BY product, market ORDER BY first_print_at"
    previous_end = f"max(last_print_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = with_columns(
        stored.unionByName(partial_sessions.select(stored.columns)),
        breaks=f"unix_micros(first_print_at) - unix_micros({previous_end}) > {gap_micros}",
    )
    return (
        with_columns(flagged_df, spell=f"count_if(breaks) OVER ({window_spec})")
        .groupBy("market", "product", "spell")
        .agg(
            *aliased_expressions(
                first_print_at="min(first_print_at)",
                last_print_at="max(last_print_at)",
                prints="sum(prints)",
            )
        )
    )


def sessionize_publications(
    futures: DataFrame,
    store: Store,
    max_silence: timedelta = timedelta(days=DEFAULT_ASSUMPTIONS.tolerance_days),
) -> DataStreamWriter:
    """Maintain each product's publication sessions. A late-arriving print can merge two sessions."""

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        if batch_dates := distinct_dates(
            batch_df, clock.utc_date("settle_timestamp_utc")
        ):
            cutoff_date = min(batch_dates) - timedelta(max_silence.days + 1)
            dates = batch_dates | {
                day for day in txn.dates(PUBLICATION_SESSIONS) if day >= cutoff_date
            }
            txn.rewrite(
                PUBLICATION_SESSIONS,
                dates,
                partial(_merge_sessions, arrived=batch_df, max_silence=max_silence),
            )

    return build_store_writer(futures, store, process_batch)
