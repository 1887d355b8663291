"""Expressions for contract symbols, such as ``TTFV2024``, and for cargo loading and delivery months.

A product code may itself end in a digit or a month code, so symbols are always parsed from the right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keelmark.conventions import FIRST_YEAR, LAST_YEAR, MONTH_CODES


def contract_symbol(product: str, month: str) -> Column:
    """Build a contract symbol from the product code, month code and four-digit year."""
    year = (
        f"IF(year({month}) < 1000, lpad(year({month}), 4, '0'), string(year({month})))"
    )
    return expr(
        f"concat({product}, substr('{MONTH_CODES}', month({month}), 1), {year})"
    )


def symbol_product(symbol: str) -> Column:
    """Extract the product code, which precedes the month code and year."""
    return expr(f"left({symbol}, length({symbol}) - 5)")


def _year(symbol: str) -> str:
    return f"try_cast(substr({symbol}, -4) AS int)"


def _month(symbol: str) -> str:
    return f"instr('{MONTH_CODES}', substr({symbol}, -5, 1))"


def symbol_month(symbol: str) -> Column:
    """Return the first day of the contract month, or null if ``symbol`` cannot be parsed."""
    return expr(f"make_date({_year(symbol)}, nullif({_month(symbol)}, 0), 1)")


def symbol_month_number(symbol: str) -> Column:
    """Return the ``month_number`` of the contract month in ``symbol``."""
    return expr(f"{_year(symbol)} * 12 + {_month(symbol)} - 1")


def is_symbol(text: str) -> Column:
    """Return whether ``text`` ends in a month code and a supported year in ASCII digits."""
    well_formed = expr(text).rlike(rf"[{MONTH_CODES}][0-9]{{4}}\z")
    return well_formed & expr(f"{_year(text)} BETWEEN {FIRST_YEAR} AND {LAST_YEAR}")


def expiry_cutoff(delivery_month: str, months: str, days: str) -> Column:
    """Return the last plausible trade date for a contract."""
    return expr(f"date_add(add_months({delivery_month}, {months}), {days})")


def month_of(day: str) -> Column:
    return expr(f"trunc({day}, 'month')")


def month_number(day: str) -> Column:
    """Return the number of months since January of year 0, so month intervals can be computed by subtraction."""
    return expr(f"year({day}) * 12 + month({day}) - 1")


def month_from_number(number: str) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return expr(f"make_date({number} DIV 12, {number} % 12 + 1, 1)")


def loading_month(trade_date: str, months_ahead: str | int = 1) -> Column:
    """Return the first day of the loading month for a cargo traded on ``trade_date``."""
    return expr(f"add_months(trunc({trade_date}, 'month'), {months_ahead})")


def delivery_month(load_month: str, arrival_days: str | int) -> Column:
    """Return the month of the date ``arrival_days`` after the first day of the loading month."""
    return month_of(f"date_add({load_month}, {arrival_days})")
