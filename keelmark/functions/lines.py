"""Strict parsing of the headerless ``date,value`` lines in a downloaded file.

Spark's casts accept ``nan``, ``12.5d`` and dates with a trailing time, so a line must match a regex before
it is cast. Possessive quantifiers keep matching time linear on long malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keelmark.conventions import FIRST_YEAR, LAST_YEAR

# Tokens that vendors use for missing values.
MISSING_VALUES = ("nan", "NaN", "NA", "N/A", "null", "NULL", "None")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_MISSING_PATTERN = f"(?:{'|'.join(MISSING_VALUES)})?"


def _filled(line: str) -> str:
    return rf"ltrim({line}) NOT IN ('', '\r')"


def _is_well_formed_sql(line: str) -> str:
    return rf"{line} RLIKE r'\A{_DATE_PATTERN}, *+{_NUMBER_PATTERN} *+\r?\z'"


def _has_missing_field_sql(line: str) -> str:
    return rf"{line} RLIKE r'\A(?:{_MISSING_PATTERN},|[^,]*+(?:\z|, *+{_MISSING_PATTERN} *+(?:,|\r?\z)))'"


def _parse_date_sql(line: str) -> str:
    return f"try_cast(substring_index({line}, ',', 1) AS date)"


def _parse_value_sql(line: str) -> str:
    return f"try_cast(substring_index({line}, ',', -1) AS double)"


def _in_valid_range_sql(
    min_date: str, max_date: str, min_value: str, max_value: str
) -> str:
    return f"""coalesce(
        {min_date} >= DATE '{FIRST_YEAR}-01-01' AND {max_date} <= DATE '{LAST_YEAR}-12-31'
        AND {min_value} > double('-inf') AND {max_value} < double('inf'), false)"""


def split_lines(body: str) -> Column:
    """Split file contents into lines, stripping one leading byte-order mark. Carriage returns are preserved."""
    return expr(
        f"split(IF(startswith({body}, '{_BYTE_ORDER_MARK}'), substr({body}, 2), {body}), chr(10))"
    )


def is_non_empty(line: str) -> Column:
    """Return whether a line contains anything other than spaces and a trailing carriage return."""
    return expr(_filled(line))


def has_missing_field(line: str) -> Column:
    """Return whether the date or value of a non-empty line is absent or a missing-value token."""
    return expr(_has_missing_field_sql(line))


def parse_line(line: str) -> Column:
    """Parse a line into a struct of ``trade_date`` and ``settle``, or null if it is malformed."""
    return expr(
        f"IF({_is_well_formed_sql(line)}, struct({_parse_date_sql(line)} AS trade_date, {_parse_value_sql(line)} AS settle), NULL)"
    )


def is_valid(parsed: str) -> Column:
    """Return whether a ``parse_line`` result has a valid date in the supported range and a finite value."""
    day = f"{parsed}.trade_date"
    value = f"{parsed}.settle"
    return expr(_in_valid_range_sql(day, day, value, value))


def non_empty_line_numbers(lines: str) -> Column:
    """Return the 1-based line numbers of the non-empty lines."""
    return expr(
        f"array_compact(transform({lines}, (line, place) -> IF({_filled('line')}, place + 1, NULL)))"
    )


def count_non_empty(lines: str) -> Column:
    return expr(f"bigint(array_size(filter({lines}, line -> {_filled('line')})))")


def any_missing_field(lines: str) -> Column:
    return expr(
        f"exists({lines}, line -> {_filled('line')} AND {_has_missing_field_sql('line')})"
    )


def well_formed_lines(lines: str) -> Column:
    """Return the lines that match the ``date,value`` format."""
    return expr(f"filter({lines}, line -> {_is_well_formed_sql('line')})")


def parse_dates(lines: str) -> Column:
    """Parse the date of each line from ``well_formed_lines``. Invalid calendar dates become null."""
    return expr(f"transform({lines}, line -> {_parse_date_sql('line')})")


def parse_values(lines: str) -> Column:
    return expr(f"transform({lines}, line -> {_parse_value_sql('line')})")


def all_valid(dates: str, values: str) -> Column:
    """Return whether all parsed dates are valid and in range and all parsed values are finite. False if empty."""
    earliest_or_null = f"get(sort_array({dates}), 0)"
    return expr(
        _in_valid_range_sql(
            earliest_or_null,
            f"array_max({dates})",
            f"array_min({values})",
            f"array_max({values})",
        )
    )


def valid_dates(dates: str, values: str) -> Column:
    """Return the dates from ``parse_dates`` that are valid, in range and paired with a finite value."""
    value = f"{values}[position]"
    return expr(
        f"filter({dates}, (day, position) -> {_in_valid_range_sql('day', 'day', value, value)})"
    )
