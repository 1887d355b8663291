"""Voyages, and the contracts they price against on each trade date.

A *voyage* is a route together with one set of assumptions and how many months ahead it loads. Its contracts
depend only on the trade month, so they are resolved and joined at monthly rather than daily grain.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, expr, inline, lit, struct

from keelmark.conventions import (
    FREIGHT,
    FX,
    FX_SYMBOL,
    LNG,
    DEFAULT_ASSUMPTIONS,
    Assumptions,
)
from keelmark.frames import (
    with_columns,
    estimate_partitions,
    shuffle_partitions,
    single_row,
)
from keelmark.functions import clock, economics, symbols
from keelmark.operators.skew import salted_join

# The assumptions that determine which contracts a voyage needs. Both are day counts, so cardinality is low.
TIMETABLE_COLUMNS = ("load_day", "detour_days")

_SEA_DAYS_SQL = "laden_days + IF(canal_usd > 0, detour_days, 0)"
_ARRIVAL_DAYS_SQL = f"load_day - 1 + {_SEA_DAYS_SQL}"


def plan_voyages(
    routes: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    horizon_months: int = 1,
) -> DataFrame:
    """Return one voyage per route and ``months_ahead`` up to the horizon. Other columns are passed through."""
    if horizon_months < 1:
        raise ValueError(f"horizon_months must be at least 1, not {horizon_months}")
    months_ahead_sql = (
        f"explode(sequence(1, {horizon_months}))" if horizon_months > 1 else "1"
    )
    assumption_columns = {
        name: lit(value) for name, value in asdict(assumptions).items()
    }
    return _with_sailing_terms(
        with_columns(routes, **assumption_columns, months_ahead=months_ahead_sql)
    )


def plan_timetables(routes: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return one voyage, loading next month, per route and distinct ``TIMETABLE_COLUMNS`` value in ``scenarios``."""
    timetables = scenarios.select(collect_set(struct(*TIMETABLE_COLUMNS))).scalar()
    voyages = routes.withColumn("timetables", timetables).select(
        *routes.columns, inline("timetables")
    )
    return with_columns(voyages, months_ahead="1", arrival_days=_ARRIVAL_DAYS_SQL)


def join_scenarios(voyages: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Join rows derived from ``plan_timetables`` to every scenario with the same timetable."""
    # Every timetable has the same number of voyages, so there is no need to count them.
    key_counts = (
        scenarios.select(*TIMETABLE_COLUMNS)
        .distinct()
        .withColumn("count", lit(1 << 30))
    )
    return _with_sailing_terms(
        salted_join(voyages, scenarios, TIMETABLE_COLUMNS, sizes=key_counts)
    )


def count_legs_per_product(routes: DataFrame) -> DataFrame:
    """Return the ``count`` of routes that use a price from each ``market`` and ``product``."""
    legs_sql = f"""stack(3, '{LNG}', dest_product, '{FREIGHT}', freight_product, '{FX}', IF(needs_fx, '{FX_SYMBOL}', NULL))
        AS (market, product)"""
    return routes.selectExpr(legs_sql).dropna().groupBy("market", "product").count()


def _with_sailing_terms(voyages: DataFrame) -> DataFrame:
    return with_columns(
        voyages,
        arrival_days=_ARRIVAL_DAYS_SQL,
        delivered=economics.delivered_share(_SEA_DAYS_SQL),
        hire_days=economics.hire_days(_SEA_DAYS_SQL),
    )


class TradingCalendar:
    """The distinct trade dates of a table, computed once per query and reused.

    There is at most one per calendar day regardless of data volume, so the dates are held in an array that can
    be exploded without a join, and the DataFrame of days can always be broadcast.
    """

    def __init__(self, df: DataFrame) -> None:
        self._spark = df.sparkSession
        dates_sql = "collect_set(trade_date)"
        months_sql = f"sort_array(array_distinct(transform({dates_sql}, day -> trunc(day, 'month'))))"
        self._arrays = df.selectExpr(
            f"struct({dates_sql} AS dates, {months_sql} AS months)"
        ).scalar()

    def _fan_out(self, df: DataFrame, column_name: str, array_field: str) -> DataFrame:
        return df.withColumn(column_name, self._arrays[array_field]).withColumn(
            column_name, expr(f"explode(sort_array({column_name}))")
        )

    def size(self) -> Column:
        return F.size(self._arrays["dates"])

    def days(self) -> DataFrame:
        """Return each ``trade_date`` with its ``trade_month`` and ``asof_timestamp_utc``."""
        days = self.for_each_date(single_row(self._spark))
        month = symbols.month_of("trade_date")
        asof_timestamp = clock.as_of_timestamp("trade_date")
        return with_columns(days, trade_month=month, asof_timestamp_utc=asof_timestamp)

    def for_each_date(self, df: DataFrame) -> DataFrame:
        """Explode each row of ``df`` into one row per ``trade_date``."""
        return self._fan_out(df, "trade_date", "dates")

    def for_each_month(self, df: DataFrame) -> DataFrame:
        """Explode each row of ``df`` into one row per ``trade_month``."""
        return self._fan_out(df, "trade_month", "months")

    def group_by_month(self, df: DataFrame, hash_key: str) -> DataFrame:
        """Repartition ``df`` evenly with few trade months per partition, avoiding range partitioning's sampling pass."""
        num_partitions = estimate_partitions(df)
        month_index = "array_position(months, trade_month) - 1"
        partition_id = f"int((({month_index}) * {num_partitions} + pmod(hash({hash_key}), {num_partitions})) DIV size(months))"
        with_partition_id = with_columns(
            df.withColumn("months", self._arrays["months"]), partition=partition_id
        ).drop("months")
        return with_partition_id.repartitionById(num_partitions, "partition").drop(
            "partition"
        )


def expand_voyage_months(voyages: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return one row per voyage and ``trade_month``, with its loading and delivery months and their contracts."""
    monthly = calendar.for_each_month(voyages)
    monthly = with_columns(
        monthly, loading_month=symbols.loading_month("trade_month", "months_ahead")
    )
    monthly = with_columns(
        monthly, delivery_month=symbols.delivery_month("loading_month", "arrival_days")
    )
    return with_columns(
        monthly,
        dest_contract=symbols.contract_symbol("dest_product", "delivery_month"),
        freight_contract=symbols.contract_symbol("freight_product", "loading_month"),
    )


def build_contract_schedule(
    routes: DataFrame, lng: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the months and contracts for every route and gas trade date, whether or not they have prices."""
    calendar = TradingCalendar(lng)
    monthly = expand_voyage_months(plan_voyages(routes, assumptions), calendar)
    monthly = monthly.repartition(shuffle_partitions(routes.sparkSession), "route")
    return monthly.join(broadcast(calendar.days()), "trade_month").select(
        "route",
        "trade_date",
        "asof_timestamp_utc",
        "loading_month",
        "delivery_month",
        "dest_contract",
        "freight_contract",
    )
