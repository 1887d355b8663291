"""Backward as-of joins on dates, implemented as equi-joins on calendar months.

The quotes usable for one series in one month are packed into a *quote book*. A series has at most one quote a
day, so a book holds at most 31 quotes plus those carried forward from earlier months. Rows are equi-joined to
their book and look up their quote in constant time, without a range join or a window over a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest, least

from keelmark.conventions import FIRST_YEAR, LAST_YEAR
from keelmark.frames import with_columns
from keelmark.functions import symbols
from keelmark.operators.skew import sharded_join

# Carry-forward is capped at the length of the supported calendar.
_CALENDAR_DAYS = 366 * (LAST_YEAR - FIRST_YEAR + 1)


def explode_to_trade_months(
    quotes: DataFrame, carry_days: int, min_month: str = "NULL", max_month: str = "NULL"
) -> DataFrame:
    """Emit each quote once per ``trade_month`` it is valid in, between month numbers ``min_month`` and ``max_month``.

    A quote is valid from its ``usable_from`` until ``carry_days`` after its ``price_date``.
    """
    expiry = f"date_add(price_date, {min(carry_days, _CALENDAR_DAYS)})"
    with_bounds = with_columns(
        quotes,
        first_month=greatest(symbols.month_number("usable_from"), F.expr(min_month)),
        last_month=least(symbols.month_number(expiry), F.expr(max_month)),
    )
    exploded = with_columns(
        with_bounds.filter("first_month <= last_month"),
        month_no="explode(sequence(first_month, last_month))",
    )
    return with_columns(exploded, trade_month=symbols.month_from_number("month_no"))


@dataclass(frozen=True)
class QuoteBook:
    """Layout of a book's ``<name>_*`` columns: an array for ``price_date`` and for each of ``values``, plus an index.

    The index consists of the ``carried_in`` quote count and a bitmask of the days on which a quote becomes usable.
    """

    name: str
    values: Sequence[str]

    def column(self, suffix: str) -> str:
        return f"`{self.name}_{suffix}`"

    def pack(
        self, monthly_quotes: DataFrame, by: Sequence[str], **extra_aggs: str
    ) -> DataFrame:
        """Aggregate quotes into one book per series and ``trade_month``, along with any ``extra_aggs``.

        The query fails if a series has duplicate ``usable_from`` dates.
        """
        fields = ("price_date", *self.values)
        sorted_quotes = f"sort_array(collect_list(struct(usable_from, {', '.join(f'`{field}`' for field in fields)})))"
        start_day_mask = (
            "bit_or(IF(usable_from < trade_month, 0L, shiftleft(1L, day(usable_from))))"
        )
        aggregates = {
            **{field: f"{sorted_quotes}.`{field}`" for field in fields},
            "carried_in": "int(count_if(usable_from < trade_month))",
            "start_days": f"""IF(bit_count({start_day_mask}) = count_if(usable_from >= trade_month), {start_day_mask},
                raise_error('duplicate: a price series holds the same date twice'))""",
            **extra_aggs,
        }
        columns = (
            F.expr(f"{expr} AS {self.column(suffix)}")
            for suffix, expr in aggregates.items()
        )
        return monthly_quotes.groupBy(*by, "trade_month").agg(*columns)

    def place_on(self, day: str) -> Column:
        """Return the array index of the latest quote usable on ``day``."""
        in_month_count = (
            f"bit_count({self.column('start_days')} & (shiftleft(2L, day({day})) - 1))"
        )
        return F.expr(f"{self.column('carried_in')} + {in_month_count} - 1")

    def step_back_until(
        self, field: str, limit: str, index: str, max_steps: int
    ) -> Column:
        """Scan back from ``index`` by up to ``max_steps`` and return the first index where ``field <= limit``, or null."""
        candidates = (f"{index} - {offset}" for offset in range(max(max_steps, 0) + 1))
        when_clauses = " ".join(
            f"WHEN get({self.column(field)}, {candidate}) <= {limit} THEN {candidate}"
            for candidate in candidates
        )
        return F.expr(f"CASE {when_clauses} END")

    def quote_at(self, index: str, day: str, tolerance_days: str | int) -> Column:
        """Return the quote at ``index`` as a struct, or null if it is missing or stale on ``day``."""
        fields = ", ".join(
            f"get({self.column(name)}, {index}) AS `{name}`"
            for name in ("price_date", *self.values)
        )
        age = f"datediff({day}, get({self.column('price_date')}, {index}))"
        return F.expr(f"IF({age} <= {tolerance_days}, struct({fields}), NULL)")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    tolerance_days: int,
    on: str = "trade_date",
    by: Sequence[str] = (),
    same_day: bool = True,
    name: str = "quote",
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row of its series that is 0 to ``tolerance_days`` days old.

    ``right`` must be unique on ``by`` and ``on``. The match is returned in the struct column ``name``, holding
    its own date as ``price_date`` and the other columns of ``right``; it is null for unmatched rows. If
    ``same_day`` is false, a match must be at least one day old.
    """
    book = QuoteBook(
        "_book",
        [column for column in right.columns if column != on and column not in by],
    )
    quotes = with_columns(
        right, price_date=on, usable_from=on if same_day else f"date_add({on}, 1)"
    )
    books = book.pack(
        explode_to_trade_months(quotes, tolerance_days), by
    ).withColumnRenamed("trade_month", "_month")
    monthly = left.withColumn("_month", symbols.month_of(on))
    if by:
        joined = sharded_join(monthly, books.hint("merge"), [*by, "_month"], how="left")
    else:
        joined = monthly.join(
            broadcast(books), "_month", "left"
        )  # Safe to broadcast: one book per calendar month
    indexed = joined.withColumn("_place", book.place_on(on))
    return indexed.select(
        *left.columns, book.quote_at("_place", on, tolerance_days).alias(name)
    )
