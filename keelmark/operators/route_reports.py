"""Reports on single routes and groups of routes.

``panel`` is any netback panel. ``priced_routes`` also has each row's route columns and raw prices, as returned
by ``panel.price_routes``. A route has at most one row per day, which bounds the size of every window over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from keelmark.conventions import FREIGHT, LNG, MMBTU_PER_MWH, DEFAULT_ASSUMPTIONS
from keelmark.frames import with_columns, aliased_expressions
from keelmark.functions import economics
from keelmark.functions.symbols import month_of, symbol_product
from keelmark.operators.skew import find_hot_keys, salted_join
from keelmark.operators.voyages import count_legs_per_product

ROUTE_WINDOW = "PARTITION BY route ORDER BY trade_date"


def build_staleness_histogram(panel: DataFrame) -> DataFrame:
    """Count each route's rows by the age in days of their oldest price."""
    return panel.groupBy("route", "max_staleness_days").agg(
        expr("count(*) AS row_count")
    )


def build_staleness_crosstab(
    panel: DataFrame, tolerance_days: int = DEFAULT_ASSUMPTIONS.tolerance_days
) -> DataFrame:
    """Return one row per route, with a zero-filled row count for each age from 0 to ``tolerance_days``."""
    age_counts = {
        f"age_{age}": f"count_if(max_staleness_days = {age})"
        for age in range(tolerance_days + 1)
    }
    return panel.groupBy("route").agg(*aliased_expressions(**age_counts))


def get_latest_rows(panel: DataFrame) -> DataFrame:
    """Return the latest row for each route, unrounded.

    Aggregating string columns requires a sort, so a hash aggregate first reduces to one row per contract pair.
    """
    latest_exprs = {
        name: f"max_by({name}, trade_date)"
        for name in ("trade_date", "netback_usd_mmbtu", "max_staleness_days")
    }
    latest_per_contract_pair = panel.groupBy(
        "route", "dest_contract", "freight_contract"
    ).agg(*aliased_expressions(**latest_exprs))
    latest_row_sql = "max(struct(trade_date, dest_contract, freight_contract, netback_usd_mmbtu, max_staleness_days))"
    return (
        latest_per_contract_pair.groupBy("route")
        .agg(expr(f"{latest_row_sql} AS newest"))
        .select("route", "newest.*")
    )


def format_latest_per_route(panel: DataFrame) -> DataFrame:
    """Format ``get_latest_rows`` for display, rounding the netback to three decimals."""
    return with_columns(
        get_latest_rows(panel), netback_usd_mmbtu="round(netback_usd_mmbtu, 3)"
    )


def with_origin_shards(routes: DataFrame) -> DataFrame:
    """Drop routes with a null origin and add ``heat``, a shard key that splits large origins into several shards."""
    routes_with_origin = routes.filter("origin IS NOT NULL")
    with_shard_counts = routes_with_origin.join(
        broadcast(find_hot_keys(routes_with_origin.groupBy("origin").count())),
        "origin",
        "left",
    )
    return with_columns(
        with_shard_counts, heat="xxhash64(origin, pmod(hash(route), _shards))"
    ).drop("_shards")


def best_destination(sharded_routes: DataFrame) -> DataFrame:
    """Return the best route per origin and date, and its margin over the runner-up. Ties are broken by route name.

    ``sharded_routes`` are priced routes with the ``heat`` shard key from ``with_origin_shards``. If they are
    clustered by that key, only the top two rows per shard and date are shuffled.
    """
    shard_window = (
        "PARTITION BY heat, trade_date, origin ORDER BY netback_usd_mmbtu DESC, route"
    )
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    ranked = with_columns(
        sharded_routes,
        place=f"row_number() OVER ({shard_window})",
        entrants=f"count(*) OVER ({shard_window} {unbounded_frame})",
    )
    top_routes = (
        ranked.filter("place <= 2")
        .groupBy("origin", "trade_date")
        .agg(
            *aliased_expressions(
                priced_routes="sum(entrants) FILTER (WHERE place = 1)",
                ranked="sort_array(collect_list(struct(-netback_usd_mmbtu AS lag, route, netback_usd_mmbtu)))",
            )
        )
    )
    return with_columns(
        top_routes, winner="ranked[0]", next="get(ranked, 1)"
    ).selectExpr(
        "origin",
        "trade_date",
        "priced_routes",
        "winner.route AS best_route",
        "winner.netback_usd_mmbtu AS best_netback",
        "next.route AS runner_up",
        "winner.netback_usd_mmbtu - next.netback_usd_mmbtu AS margin",
    )


def compute_monthly_rollup(priced_routes: DataFrame) -> DataFrame:
    """Aggregate netbacks by month, basin and origin (level 0), with subtotals (1, 2) and a grand total (3).

    Pre-aggregating to one row per route and month lets plain counts replace distinct route counts.
    """
    route_months = (
        with_columns(
            priced_routes,
            trade_month=month_of("trade_date"),
            netback="netback_usd_mmbtu",
        )
        .groupBy("route", "trade_month", "basin", "origin")
        .agg(
            *aliased_expressions(
                days="count(*)",
                total="sum(netback)",
                low="min(netback)",
                high="max(netback)",
            )
        )
    )
    flagged = with_columns(
        route_months,
        is_first="trade_month = min(trade_month) OVER (PARTITION BY route)",
    )
    rollup = flagged.rollup("trade_month", "basin", "origin").agg(
        *aliased_expressions(
            rollup_level="bit_count(grouping_id())",
            route_days="sum(days)",
            route_count="IF(grouping(trade_month) = 1, count_if(is_first), count(*))",
            mean_netback="sum(total) / sum(days)",
            min_netback="min(low)",
            max_netback="max(high)",
        )
    )
    other_columns = [column for column in rollup.columns if column != "rollup_level"]
    return rollup.filter("route_days > 0").select("rollup_level", *other_columns)


def compute_monthly_quantiles(
    priced_routes: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile netback per basin and month, with rank error ``1 / accuracy``."""
    percentiles_sql = (
        f"percentile_approx(netback_usd_mmbtu, array(0.05, 0.5, 0.95), {accuracy})"
    )
    grouped = with_columns(priced_routes, trade_month=month_of("trade_date")).groupBy(
        "basin", "trade_month"
    )
    return grouped.agg(
        *aliased_expressions(route_days="count(*)", cuts=percentiles_sql)
    ).selectExpr(
        "basin",
        "trade_month",
        "route_days",
        "cuts[0] AS p05",
        "cuts[1] AS p50",
        "cuts[2] AS p95",
    )


def _lag_sql(column: str) -> str:
    return f"lag({column}) OVER ({ROUTE_WINDOW})"


_IS_CONTRACT_ROLL = f"(dest_contract <> {_lag_sql('dest_contract')} OR freight_contract <> {_lag_sql('freight_contract')})"


def compute_risk_metrics(
    panel: DataFrame,
    cargo_mmbtu: float = DEFAULT_ASSUMPTIONS.cargo_mmbtu,
    min_moves: int = 20,
) -> DataFrame:
    """Compute historical 95% value at risk, expected shortfall and maximum drawdown for one cargo, in USD.

    A move across a contract roll is a change of instrument, not of price, so it is included only in the drawdown.
    """
    daily_moves = with_columns(
        panel,
        move=f"IF({_IS_CONTRACT_ROLL}, NULL, netback_usd_mmbtu - {_lag_sql('netback_usd_mmbtu')})",
        fall=f"max(netback_usd_mmbtu) OVER ({ROUTE_WINDOW} ROWS UNBOUNDED PRECEDING) - netback_usd_mmbtu",
    )
    route_stats = daily_moves.groupBy("route").agg(
        *aliased_expressions(
            moves="count(move)",
            worst="slice(sort_array(collect_list(move)), 1, int(ceil(count(move) / 20)))",
            drawdown="max(fall)",
        )
    )
    return route_stats.filter(f"moves >= {max(min_moves, 1)}").selectExpr(
        "route",
        "moves",
        f"(0 - array_max(worst)) * {cargo_mmbtu}D AS var_95_usd",
        f"aggregate(worst, 0D, (loss, move) -> loss - move) / size(worst) * {cargo_mmbtu}D AS shortfall_95_usd",
        f"drawdown * {cargo_mmbtu}D AS max_drawdown_usd",
    )


def attribute_netback_moves(priced_routes: DataFrame) -> DataFrame:
    """Decompose each netback change since the route's previous row into price, FX and freight effects."""
    with_previous = with_columns(
        with_columns(priced_routes, conversion=economics.usd_per_mmbtu("1D", "eurusd")),
        previous_date=_lag_sql("trade_date"),
        rolled=_IS_CONTRACT_ROLL,
        old_settle=_lag_sql("dest_settle"),
        old_conversion=_lag_sql("conversion"),
        old_hire=_lag_sql("freight_settle"),
    )
    effects = with_previous.filter("previous_date IS NOT NULL").selectExpr(
        "route",
        "trade_date",
        "previous_date",
        "rolled",
        "(dest_settle - old_settle) * old_conversion * delivered AS price_effect",
        "dest_settle * (conversion - old_conversion) * delivered AS fx_effect",
        "(old_hire - freight_settle) * hire_days / cargo_mmbtu AS freight_effect",
    )
    return with_columns(
        effects, netback_change="price_effect + fx_effect + freight_effect"
    )


def compute_fx_lag_cost(priced_routes: DataFrame, fx: DataFrame) -> DataFrame:
    """Measure how much each route's netback would change if it could use the same-day FX rate."""
    same_day_rates = broadcast(
        fx.selectExpr("trade_date", "eurusd AS same_day")
    )  # Small: one row per calendar day
    joined = priced_routes.filter("needs_fx").join(same_day_rates, "trade_date")
    shifts = with_columns(
        joined,
        shift=f"dest_settle * (same_day - eurusd) / {MMBTU_PER_MWH}D * delivered",
    )
    return shifts.groupBy("route").agg(
        *aliased_expressions(
            compared_days="count(*)",
            mean_shift="avg(shift)",
            mean_abs_shift="avg(abs(shift))",
            max_abs_shift="max(abs(shift))",
        )
    )


def compute_spike_exposure(
    priced_routes: DataFrame, routes: DataFrame, spikes: DataFrame
) -> DataFrame:
    """Return one row per route, date and leg that uses a price flagged by ``screens.find_price_spikes``.

    ``netback_error`` is the netback minus its value with the spike replaced by the local median. The join is
    salted for products used by many ``routes``.
    """
    legs_sql = f"""stack(2,
        'dest', '{LNG}', dest_product, dest_contract, dest_price_date, conversion * delivered,
        'freight', '{FREIGHT}', freight_product, freight_contract, freight_price_date, -hire_days / cargo_mmbtu
    ) AS (leg, market, product, contract, price_date, sensitivity)"""
    with_conversion = with_columns(
        priced_routes, conversion=economics.usd_per_mmbtu("1D", "eurusd")
    )
    route_legs = with_conversion.selectExpr(
        "route", "trade_date", "netback_usd_mmbtu", legs_sql
    )
    spike_prints = with_columns(
        spikes, product=symbol_product("contract")
    ).withColumnRenamed("trade_date", "price_date")
    join_keys = ["contract", "price_date", "market", "product"]
    exposed_legs = salted_join(
        route_legs, spike_prints, join_keys, sizes=count_legs_per_product(routes)
    )
    return exposed_legs.selectExpr(
        "route",
        "trade_date",
        "leg",
        "contract",
        "price_date",
        "settle",
        "local_median",
        "netback_usd_mmbtu",
        "(settle - local_median) * sensitivity AS netback_error",
    )
