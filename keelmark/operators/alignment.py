"""Point-in-time price lookup for each voyage and trade date.

A voyage has three *legs*: the destination gas price, the freight rate and, for gas quoted in euros, the
FX bar. Voyages are joined to monthly quote books before being expanded to days, so the joins never shuffle
a row per route and day. Prices are matched by date; their availability timestamps are checked afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from keelmark.conventions import DEFAULT_ASSUMPTIONS, Assumptions, MarketClose
from keelmark.frames import (
    SMALL_TASK,
    with_columns,
    with_columns_no_pushdown,
    aliased_expressions,
    explode_rows,
    estimate_partitions,
    shuffle_partitions,
)
from keelmark.functions import clock, symbols
from keelmark.operators import asof
from keelmark.operators.voyages import (
    TradingCalendar,
    plan_voyages,
    expand_voyage_months,
)
from keelmark.prices import Prices

FUTURES_LEGS = ("dest", "freight")
LEGS = (*FUTURES_LEGS, "fx")

ALIGNED_COLUMNS = (
    "route",
    "trade_date",
    "asof_timestamp_utc",
    "dest_contract",
    "dest_settle",
    "dest_price_date",
    "freight_contract",
    "freight_settle",
    "freight_price_date",
    "eurusd",
    "fx_price_date",
    "max_staleness_days",
)

# Voyage demand per product is aggregated into at most this many hash buckets to bound the broadcast size.
# Hash collisions affect only how much data is shuffled for a product, never its result.
DEMAND_BUCKETS = 1 << 20

# Skew threshold: above this many voyages, a product's books are replicated and its voyages salted across the shards.
VOYAGES_PER_SHARD = 200
MAX_SHARDS = 1_024

# Approximate size of a year of a voyage's daily rows, relative to the size of its route in Parquet.
DAILY_EXPANSION = 1_000

_HAS_LOOKAHEAD = "coalesce(greatest(dest.knowable_at, freight.knowable_at, fx.knowable_at) > asof_timestamp_utc, false)"

# Reasons a matched row cannot be priced.
_DROP_CONDITIONS = {
    "no_dest": "dest IS NULL",
    "no_freight": "freight IS NULL",
    "no_fx": "needs_fx AND fx IS NULL",
    "look_ahead": _HAS_LOOKAHEAD,
}
_ANY_DROP_CONDITION = " OR ".join(_DROP_CONDITIONS.values())


class MarketData(NamedTuple):
    """The trading calendar and the quotes for each leg.

    Quotes have ``usable_from``, ``price_date``, ``price`` and ``knowable_at``; futures also have a ``contract``.
    ``details`` lists extra columns to pass through to the matched quotes.
    """

    calendar: TradingCalendar
    dest: DataFrame
    freight: DataFrame
    fx: DataFrame
    details: tuple[str, ...] = ()

    def book(self, leg: str) -> asof.QuoteBook:
        return asof.QuoteBook(f"{leg}_book", ("price", "knowable_at", *self.details))

    @classmethod
    def of(
        cls, prices: Prices, dates: Column | None = None, details: tuple[str, ...] = ()
    ) -> MarketData:
        """Build market data for the gas trade dates, optionally filtered by ``dates``. FX bars apply from the next day."""
        futures_exprs = (
            "contract",
            "trade_date AS usable_from",
            "trade_date AS price_date",
            "settle AS price",
            "settle_timestamp_utc AS knowable_at",
        )
        fx_exprs = (
            "date_add(trade_date, 1) AS usable_from",
            "trade_date AS price_date",
            "eurusd AS price",
            "available_timestamp_utc AS knowable_at",
        )
        return cls(
            TradingCalendar(prices.lng if dates is None else prices.lng.filter(dates)),
            prices.lng.selectExpr(*futures_exprs, *details),
            prices.freight.selectExpr(*futures_exprs, *details),
            prices.fx.selectExpr(*fx_exprs, *details),
            details,
        )


class VoyageQuoteBooks(NamedTuple):
    """One row per voyage and trade month, with ``dest`` and ``freight`` quote books that look back ``carry_days``."""

    months: DataFrame
    market: MarketData
    carry_days: int


def _bucket_sql(leg: str, product: str) -> str:
    return f"hash('{leg}', {product}) & {DEMAND_BUCKETS - 1}"


def _compute_bucket_demand(voyages: DataFrame) -> DataFrame:
    """Compute each product bucket's required range of months ahead (``near`` to ``far``) and its number of ``shards``."""
    transit_months = "int(floor(arrival_days / 28)), int(floor(arrival_days / 31))"
    legs = voyages.selectExpr(f"""stack(2,
        {_bucket_sql("dest", "dest_product")}, dest_product,
            months_ahead + least({transit_months}), months_ahead + greatest({transit_months}),
        {_bucket_sql("freight", "freight_product")}, freight_product,
            months_ahead, months_ahead
    ) AS (bucket, product, near, far)""")
    voyages_per_product = "count(*) / greatest(approx_count_distinct(product, 0.25), 1)"
    num_shards = (
        f"int(least(ceil({voyages_per_product} / {VOYAGES_PER_SHARD}), {MAX_SHARDS}))"
    )
    # Pack the three values into one array so column pruning keeps them together and every join reuses one broadcast.
    return legs.groupBy("bucket").agg(
        expr(f"array(min(near), max(far), {num_shards}) AS demand")
    )


def _with_demand(df: DataFrame, demand: DataFrame, leg: str, product: str) -> DataFrame:
    joined = df.join(demand, expr(f"bucket = {_bucket_sql(leg, product)}"))
    return with_columns(
        joined, near="demand[0]", far="demand[1]", shards="demand[2]"
    ).drop("bucket", "demand")


def _build_quote_books(
    monthly_quotes: DataFrame, book: asof.QuoteBook, *by: str
) -> DataFrame:
    with_anchor = with_columns(
        monthly_quotes, first_anchor=clock.as_of_timestamp("usable_from")
    )
    return book.pack(with_anchor, by, has_late="any(knowable_at > first_anchor)")


def _join_leg_books(
    monthly: DataFrame,
    market: MarketData,
    demand: DataFrame,
    leg: str,
    carry_days: int,
    num_partitions: int,
) -> DataFrame:
    """Left-join one futures leg's books. Quotes outside every voyage's delivery range are dropped before the shuffle."""
    parsed = with_columns_no_pushdown(
        getattr(market, leg),
        product=symbols.symbol_product("contract"),
        due=symbols.symbol_month_number("contract"),
    )
    monthly_quotes = asof.explode_to_trade_months(
        _with_demand(parsed, demand, leg, "product"),
        carry_days,
        "due - far",
        "due - near",
    )
    replicated = with_columns(
        monthly_quotes,
        shard="explode(sequence(0, shards - 1))",
        **{f"{leg}_contract": "contract"},
    )
    salted = with_columns(
        _with_demand(monthly, demand, leg, f"{leg}_product"), shard="pmod(salt, shards)"
    )
    join_keys = [f"{leg}_contract", "shard", "trade_month"]
    if num_partitions > shuffle_partitions(monthly.sparkSession):
        salted, replicated = (
            df.repartition(num_partitions, *join_keys) for df in (salted, replicated)
        )
    books = _build_quote_books(replicated, market.book(leg), f"{leg}_contract", "shard")
    # Force a sort-merge join: Spark's size estimates ignore both fan-outs, so it could wrongly choose a broadcast.
    return salted.join(books.hint("merge"), join_keys, "left")


def join_voyage_books(
    voyages: DataFrame,
    market: MarketData,
    carry_days: int,
    cluster_by: str | None = None,
    variants: int = 1,
) -> VoyageQuoteBooks:
    """Join voyages to the quote books of their contracts. No voyage's tolerance may exceed ``carry_days``.

    ``cluster_by`` names a high-cardinality column. If given, the result is repartitioned by it while still at monthly
    grain, so that later windows and aggregates over its daily rows need no shuffle. The partitions are sized
    for those daily rows, with ``variants`` pricing variants per route.
    """
    demand = broadcast(_compute_bucket_demand(voyages))
    monthly = expand_voyage_months(
        with_columns(voyages, salt=f"hash({cluster_by or 'route'})"), market.calendar
    )
    # Variants and pairs also multiply the monthly rows, and each row carries a full book through the sort.
    join_partitions = (
        estimate_partitions(monthly, market.dest, market.freight)
        if variants > 1 or cluster_by
        else 0
    )
    for leg in FUTURES_LEGS:
        monthly = _join_leg_books(
            monthly, market, demand, leg, carry_days, join_partitions
        )
    monthly = monthly.drop("salt", "shard", "shards", "near", "far")
    if cluster_by:
        daily_partitions = estimate_partitions(
            voyages, expansion=DAILY_EXPANSION * variants
        )
        monthly = monthly.repartition(
            max(daily_partitions, estimate_partitions(monthly, task_bytes=SMALL_TASK)),
            cluster_by,
        )
    return VoyageQuoteBooks(monthly, market, carry_days)


def join_route_books(
    routes: DataFrame,
    market: MarketData,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    cluster_by: str | None = None,
) -> VoyageQuoteBooks:
    """Apply ``join_voyage_books`` to routes that load next month under one set of assumptions."""
    return join_voyage_books(
        plan_voyages(routes, assumptions),
        market,
        assumptions.tolerance_days,
        cluster_by,
    )


def _fan_out(
    voyage_books: VoyageQuoteBooks, days: DataFrame, only: str = "true"
) -> DataFrame:
    """Expand each voyage month to one row per matching row of ``days``, with the index of each leg's latest quote."""
    market = voyage_books.market
    fx_books = _build_quote_books(
        asof.explode_to_trade_months(market.fx, voyage_books.carry_days),
        market.book("fx"),
    )
    daily = voyage_books.months.join(
        broadcast(days.join(broadcast(fx_books), "trade_month", "left")), "trade_month"
    )
    return with_columns_no_pushdown(
        daily.filter(only),
        **{f"{leg}_place": market.book(leg).place_on("trade_date") for leg in LEGS},
    )


def _with_quotes(daily: DataFrame, market: MarketData) -> DataFrame:
    """Add a struct column for each of ``LEGS``: the quote at the leg's index, or null if it is stale or not needed."""
    quotes = {
        leg: market.book(leg).quote_at(f"{leg}_place", "trade_date", "tolerance_days")
        for leg in LEGS
    }
    return daily.withColumns({**quotes, "fx": when(expr("needs_fx"), quotes["fx"])})


def match_days(voyage_books: VoyageQuoteBooks) -> DataFrame:
    """Match every voyage and calendar date to each leg's latest quote, regardless of its availability timestamp."""
    return _with_quotes(
        _fan_out(voyage_books, voyage_books.market.calendar.days()), voyage_books.market
    )


def match_closes(
    voyage_books: VoyageQuoteBooks, closes: Mapping[str, MarketClose]
) -> DataFrame:
    """Like ``match_days``, but as of each ``market_close``, using the latest quotes published by then."""
    close_timestamps = explode_rows(
        {
            "market_close": name,
            "asof_timestamp_utc": clock.close_timestamp("trade_date", close),
        }
        for name, close in closes.items()
    )
    daily = _fan_out(
        voyage_books,
        voyage_books.market.calendar.days().select(
            "trade_date", "trade_month", close_timestamps
        ),
    )
    for leg in LEGS:
        book = voyage_books.market.book(leg)
        index = book.step_back_until(
            "knowable_at", "asof_timestamp_utc", f"{leg}_place", voyage_books.carry_days
        )
        daily = (
            with_columns_no_pushdown(daily, published=index)
            .withColumn(f"{leg}_place", col("published"))
            .drop("published")
        )
    return _with_quotes(daily, voyage_books.market)


def match_routes(
    routes: DataFrame,
    market: MarketData,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    cluster_by: str | None = None,
) -> DataFrame:
    """Join routes to their quote books under one set of assumptions and match quotes on every date."""
    return match_days(join_route_books(routes, market, assumptions, cluster_by))


def align_prices(matched: DataFrame) -> DataFrame:
    """Keep rows whose required prices were all available by the as-of timestamp, and add the ``ALIGNED_COLUMNS``."""
    # The extra null checks on the books let Spark drop a month that lacks one before it is shuffled or expanded.
    return with_columns(
        matched.filter(
            f"dest_book_start_days IS NOT NULL AND freight_book_start_days IS NOT NULL AND NOT ({_ANY_DROP_CONDITION})"
        ),
        dest_settle="dest.price",
        freight_settle="freight.price",
        eurusd="fx.price",
        **{f"{leg}_price_date": f"{leg}.price_date" for leg in LEGS},
        max_staleness_days="datediff(trade_date, least(dest.price_date, freight.price_date, fx.price_date))",
    )


def get_dropped_days(matched: DataFrame) -> DataFrame:
    """Return the rows that ``align_prices`` drops, with a flag for each reason."""
    return matched.filter(_ANY_DROP_CONDITION).select(
        "route", "trade_date", *aliased_expressions(**_DROP_CONDITIONS)
    )


def lookahead_prices(voyage_books: VoyageQuoteBooks) -> DataFrame:
    """Return one row per route, date and leg whose price was published strictly after the as-of timestamp."""
    has_late_quote = (
        "dest_book_has_late OR freight_book_has_late OR needs_fx AND fx_book_has_late"
    )
    matched = _with_quotes(
        _fan_out(
            voyage_books, voyage_books.market.calendar.days(), only=has_late_quote
        ),
        voyage_books.market,
    )
    legs = ", ".join(f"'{leg}', {leg}.price_date, {leg}.knowable_at" for leg in LEGS)
    stack_expr = f"stack({len(LEGS)}, {legs}) AS (leg, price_date, knowable_at)"
    unpivoted = matched.filter(_HAS_LOOKAHEAD).selectExpr(
        "route", "trade_date", stack_expr, "asof_timestamp_utc"
    )
    return unpivoted.filter("knowable_at > asof_timestamp_utc")


def get_matched_settles(matched: DataFrame) -> DataFrame:
    """Return one row per route, date and futures leg with its matched settlement, or nulls if unmatched."""
    legs = ", ".join(
        f"struct('{leg}' AS leg, {leg}_contract AS contract, {leg} AS quote)"
        for leg in FUTURES_LEGS
    )
    return matched.selectExpr(
        "route", "trade_date", f"inline(array({legs}))"
    ).selectExpr(
        "route",
        "trade_date",
        "leg",
        "contract",
        "quote.price_date",
        "quote.price AS settle",
        "quote.knowable_at AS settle_timestamp_utc",
        "datediff(trade_date, quote.price_date) AS age_days",
    )


def match_fx_rates(
    lng: DataFrame,
    fx: DataFrame,
    tolerance_days: int = DEFAULT_ASSUMPTIONS.tolerance_days,
) -> DataFrame:
    """Return each gas trade date with its as-of timestamp and the latest FX bar from an earlier day, or nulls."""
    days = asof.asof_join(
        TradingCalendar(lng).days(), fx, tolerance_days=tolerance_days, same_day=False
    )
    return days.selectExpr(
        "trade_date",
        "asof_timestamp_utc",
        "quote.price_date AS fx_price_date",
        "quote.eurusd",
        "quote.available_timestamp_utc",
    )
