"""Timestamp audits and reconciliation checks between two versions of the same data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when

from keelmark.conventions import AS_OF_CLOSE, DEFAULT_ASSUMPTIONS, Assumptions
from keelmark.frames import date_in, with_columns, aliased_expressions, union_all
from keelmark.functions import clock, economics
from keelmark.operators.panel import netback_panel
from keelmark.operators.skew import salted_join, sharded_join
from keelmark.operators.voyages import TradingCalendar
from keelmark.prices import Prices
from keelmark.schemas import FREIGHT_FUTURES, FX_RATES, LNG_FUTURES, PANEL

# Absolute tolerances for reconciling stored prices and netbacks, and for reconciling the arb view.
STORAGE_TOLERANCE = 1e-9
VIEW_TOLERANCE = 1e-12

# Maximum number of settlement timestamps (one per time zone, settlement time and date) to broadcast.
MAX_BROADCAST_INSTANTS = 1_000_000


def build_settle_calendar(products: DataFrame, year: int) -> DataFrame:
    """Return each product's settlement timestamp for every day of ``year``, with minutes before the as-of time.

    ``status`` flags local times that are skipped or ambiguous because of a clock change. Many products share a
    time zone and settlement time, so the calendar is computed once per distinct combination.
    """
    last_day_offset = (date(year, 12, 31) - date(year, 1, 1)).days
    settle_times = products.select("settle_zone", "settle_minute").distinct()
    days = with_columns(
        settle_times, days_on=f"explode(sequence(0, {last_day_offset}))"
    )
    local_time_columns = ("trade_date", "settle_minute", "settle_zone")
    timestamps = with_columns(
        with_columns(days, trade_date=f"date_add(make_date({year}, 1, 1), days_on)"),
        status=when(clock.is_nonexistent_time(*local_time_columns), "skipped").when(
            clock.is_ambiguous_time(*local_time_columns), "ambiguous"
        ),
        settle_timestamp_utc=clock.unambiguous_timestamp(*local_time_columns),
        anchor=clock.as_of_timestamp("trade_date"),
    )
    day_struct = """struct(trade_date, coalesce(status, 'ok') AS status, settle_timestamp_utc,
        int((unix_seconds(anchor) - unix_seconds(settle_timestamp_utc)) / 60) AS minutes_before_anchor)"""
    calendars = timestamps.groupBy(settle_times.columns).agg(
        expr(f"collect_list({day_struct}) AS days")
    )
    joined = sharded_join(products, calendars.hint("merge"), settle_times.columns)
    return joined.selectExpr("product", "inline(days)")


def knowable_at(prices: Prices, dates: Iterable[date]) -> DataFrame:
    """Return each source's distinct stored timestamps on ``dates``. Pass a summer and a winter date to cover DST."""
    prints = prices.stacked().filter(date_in("trade_date", dates))
    return prints.selectExpr(
        "product AS source", "trade_date", "settle_timestamp_utc AS knowable_at"
    ).distinct()


def summarize_timestamp_delays(futures: DataFrame, products: DataFrame) -> DataFrame:
    """Count, per product, the prints timestamped after the expected settlement time and after the as-of time.

    Expected timestamps are computed once per time zone, settlement time and date. Triggers a Spark job to check
    whether they can be broadcast.
    """
    settle_times = products.select("settle_zone", "settle_minute").distinct()
    expected_timestamps = with_columns(
        TradingCalendar(futures).for_each_date(settle_times),
        usual=clock.unambiguous_timestamp("trade_date", "settle_minute", "settle_zone"),
    )
    prints = salted_join(futures, products, ["product"], "left")
    join_keys = [*settle_times.columns, "trade_date"]
    if expected_timestamps.count() <= MAX_BROADCAST_INSTANTS:
        joined = prints.join(broadcast(expected_timestamps), join_keys, "left")
    else:
        joined = sharded_join(
            prints,
            expected_timestamps.hint("merge"),
            join_keys,
            "left",
            products.groupBy(settle_times.columns).count(),
        )
    delays = with_columns(
        joined,
        delay="unix_seconds(settle_timestamp_utc) - unix_seconds(usual)",
        anchor=clock.as_of_timestamp("trade_date"),
    )
    return delays.groupBy("market", "product").agg(
        *aliased_expressions(
            prints="count(*)",
            after_anchor="count_if(settle_timestamp_utc > anchor)",
            late_prints="count_if(delay > 0)",
            max_delay_seconds="max(delay)",
        )
    )


def table_summary(prices: Prices, panel: DataFrame) -> DataFrame:
    """Return the row count, series count and date range of each of the four store tables."""

    def summarize_table(
        table_name: str,
        df: DataFrame,
        series_column: str | None,
        staleness_expr: str = "NULL",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            f"bigint({f'count(DISTINCT {series_column})' if series_column else 'NULL'}) AS series",
            "count(DISTINCT trade_date) AS trade_dates",
            "min(trade_date) AS first_date",
            "max(trade_date) AS last_date",
            f"int(max({staleness_expr})) AS worst_staleness_days",
        )

    return union_all(
        [
            summarize_table(LNG_FUTURES.name, prices.lng, "contract"),
            summarize_table(FREIGHT_FUTURES.name, prices.freight, "contract"),
            summarize_table(FX_RATES.name, prices.fx, None),
            summarize_table(PANEL.name, panel, "route", "max_staleness_days"),
        ]
    )


def audit_restatements(
    routes: DataFrame,
    prices: Prices,
    cut: datetime,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare the point-in-time panel as of the timestamp ``cut`` with the current panel for the same dates."""
    if cut.tzinfo is None:
        raise ValueError("cut must carry a time zone")
    last_date = cut.astimezone(ZoneInfo(AS_OF_CLOSE.zone)).date()
    current_prices = prices.map(lambda df: df.filter(col("trade_date") <= last_date))
    is_settled, is_available = (
        col(name) <= cut for name in ("settle_timestamp_utc", "available_timestamp_utc")
    )
    as_of_prices = Prices(
        current_prices.lng.filter(is_settled),
        current_prices.freight.filter(is_settled),
        current_prices.fx.filter(is_available),
    )
    before, after = (
        netback_panel(routes, snapshot, assumptions).selectExpr(
            *PANEL.key, f"netback_usd_mmbtu AS netback_{suffix}"
        )
        for suffix, snapshot in (("before", as_of_prices), ("after", current_prices))
    )
    status_expr = """CASE WHEN netback_after IS NULL THEN 'lost' WHEN netback_before IS NULL THEN 'added'
        WHEN netback_before = netback_after THEN 'same' ELSE 'changed' END"""
    return with_columns(before.join(after, list(PANEL.key), "full"), status=status_expr)


def _summarize_check(
    check_name: str, comparison: DataFrame, tolerance: float
) -> DataFrame:
    metrics = comparison.selectExpr(
        "count(in_left) AS left_rows",
        "count(in_right) AS right_rows",
        "count_if(in_left IS NULL OR in_right IS NULL OR (left IS NULL) <> (right IS NULL)) AS unmatched",
        "coalesce(max(IF(left = right, 0, abs(left - right))), 0) AS max_abs_diff",
    )
    passed = expr(f"unmatched = 0 AND max_abs_diff <= {tolerance}D AS passed")
    return metrics.select(lit(check_name).alias("check_name"), "*", passed)


def reconcile(
    check_name: str,
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    measure: str,
    tolerance: float,
) -> DataFrame:
    """Compare two versions of ``measure`` row by row. Any mismatched, missing or extra row fails the check."""
    left_values = left.selectExpr(*join_keys, "true AS in_left", f"{measure} AS left")
    right_values = right.selectExpr(
        *join_keys, "true AS in_right", f"{measure} AS right"
    )
    return _summarize_check(
        check_name, left_values.join(right_values, list(join_keys), "full"), tolerance
    )


def reconcile_arbs(view_arbs: DataFrame, library_arbs: DataFrame) -> DataFrame:
    """Check the SQL view's arbs against the library's."""
    return reconcile(
        "view_vs_library",
        view_arbs,
        library_arbs,
        ["pair_id", "trade_date"],
        "arb_usd_mmbtu",
        VIEW_TOLERANCE,
    )


def reconcile_panels(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Check stored netbacks against freshly built ones."""
    return reconcile(
        "stored_vs_built",
        stored,
        rebuilt,
        PANEL.key,
        "netback_usd_mmbtu",
        STORAGE_TOLERANCE,
    )


def reconcile_parts(panel: DataFrame) -> DataFrame:
    """Check that each netback exactly equals its price minus its five cost components."""
    comparison = with_columns(
        panel,
        in_left="true",
        in_right="true",
        left="netback_usd_mmbtu",
        right=economics.netback(),
    )
    return _summarize_check("netback_vs_parts", comparison, 0.0)


def reconcile_prints(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare two ``Prices.futures()`` tables, returning match counts and the largest price difference per product."""
    join_keys = ["contract", "trade_date", "product", "market"]
    joined = stored.selectExpr(*join_keys, "settle AS stored").join(
        loaded.selectExpr(*join_keys, "settle AS loaded"), join_keys, "full"
    )
    return joined.groupBy("market", "product").agg(
        *aliased_expressions(
            matched="count(stored, loaded)",
            only_stored="count_if(loaded IS NULL)",
            only_files="count_if(stored IS NULL)",
            differing=f"count_if(abs(stored - loaded) > {STORAGE_TOLERANCE}D)",
            max_abs_diff="max(abs(stored - loaded))",
        )
    )
