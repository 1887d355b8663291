"""Data lineage from each netback to the source file and line of each input price."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelmark.conventions import (
    FILE_SUFFIX,
    FX_FILE_NAME,
    DEFAULT_ASSUMPTIONS,
    Assumptions,
)
from keelmark.frames import with_columns, aliased_expressions
from keelmark.functions import lines
from keelmark.operators import alignment, downloads, panel
from keelmark.prices import Prices

_LINEAGE_COLUMNS = ("file_id", "line_no", "landed_at", "disputed")


def get_prints_with_lineage(files: DataFrame, products: DataFrame) -> DataFrame:
    """Return the same prints as ``downloads.get_latest_prints``, with lineage columns.

    Adds ``series``, ``line_no`` and ``disputed``, which is true if another file has a conflicting price.
    """
    with_line_numbers = with_columns(
        with_columns(files, lines=lines.split_lines("body")),
        line_nos=lines.non_empty_line_numbers("lines"),
    )
    accepted = downloads.accepted_files(
        downloads.judge_files(with_line_numbers.drop("lines"), products)
    )
    source_lines = accepted.selectExpr(
        "*",
        "inline(arrays_zip(dates, settles, line_nos)) AS (trade_date, settle, line_no)",
    )
    series_lines = with_columns(source_lines, series=downloads.FILE_STEM)
    prints = downloads.group_by_series_day(
        series_lines, "series", "trade_date", *downloads.SERIES_COLUMNS
    ).agg(
        *aliased_expressions(
            newest="max(struct(landed_at, file_id, line_no, settle, utc_offset))",
            disputed="min(settle) <> max(settle)",
        )
    )
    return downloads.with_print_metadata(
        prints.select("*", "newest.*").drop("newest", "week", "sort_key")
    )


def netback_lineage(
    routes: DataFrame, prints: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the source print for each route, date and leg of the panel built from ``prints``.

    ``prints`` is the output of ``get_prints_with_lineage``. It is read several times, so it should be materialised.
    Lineage columns are carried with each price, so daily rows are never shuffled, and each task outputs rows for
    only a few months.
    """
    market = alignment.MarketData.of(Prices.unstack(prints), details=_LINEAGE_COLUMNS)
    route_books = alignment.join_route_books(routes, market, assumptions)
    route_books = route_books._replace(
        months=market.calendar.group_by_month(route_books.months, "route")
    )
    unpivot_expr = f"""stack(3,
        'dest', dest_contract, dest,
        'freight', freight_contract, freight,
        'fx', '{FX_FILE_NAME.removesuffix(FILE_SUFFIX)}', fx
    ) AS (leg, series, quote)"""
    leg_quotes = panel.price(alignment.match_days(route_books)).selectExpr(
        "route", "trade_date", "netback_usd_mmbtu", unpivot_expr
    )
    return leg_quotes.filter("quote IS NOT NULL").select("*", "quote.*").drop("quote")
