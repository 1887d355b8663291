"""Individual load validation checks that report the violations behind each file's verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, expr

from keelmark.conventions import LNG, MARKETS
from keelmark.frames import (
    with_columns,
    with_columns_no_pushdown,
    aliased_expressions,
    explode_rows,
    single_row,
)
from keelmark.functions import clock, lines
from keelmark.operators import downloads
from keelmark.operators.downloads import FILE_STEM, IS_LOADABLE, HAS_VALID_NAME
from keelmark.schemas import PRICE_TABLES, Table

NULL_ERROR_MESSAGE = "null in the required column"


def find_expired_prints(files: DataFrame, products: DataFrame) -> DataFrame:
    """Find files with lines dated after the contract's cutoff, which indicates that they contain a different series."""
    contracts = downloads.parse_file_names(files, products).filter("status = 'ok'")
    parsed_lines = downloads.parse_lines(
        contracts.select("file_id", "file_name", "cutoff_date", "body")
    )
    expired_lines = with_columns(
        parsed_lines.filter("trade_date > cutoff_date").distinct(), contract=FILE_STEM
    )
    return expired_lines.groupBy("file_id", "contract", "cutoff_date").agg(
        *aliased_expressions(
            late_lines="count(*)",
            first_late="min(trade_date)",
            last_late="max(trade_date)",
        )
    )


def find_duplicate_dates(files: DataFrame) -> DataFrame:
    """Find dates that appear more than once within a file. Only files with duplicates are exploded into rows."""
    with_lines = with_columns(files, lines=lines.split_lines("body"))
    with_dates = with_columns_no_pushdown(
        with_lines, dates=array_compact(lines.parse_dates("lines"))
    )
    files_with_duplicates = with_dates.filter(
        "size(array_distinct(dates)) < size(dates)"
    )
    parsed_lines = downloads.parse_lines(
        files_with_duplicates.select("file_id", "file_name", "body").distinct()
    )
    return (
        parsed_lines.filter("fault IS NULL")
        .groupBy("file_id", "file_name", "trade_date")
        .agg(
            *aliased_expressions(
                copies="count(*)",
                distinct_settles="count(DISTINCT settle)",
                first_line_no="min(line_no)",
            )
        )
        .filter("copies > 1")
    )


def find_non_positive_prices(files: DataFrame) -> DataFrame:
    """Gas prices at or below zero. Ship hire does go negative in a glut, so it is not checked."""
    parsed_lines = downloads.parse_lines(
        files.filter(f"folder = '{LNG}'").select("file_id", "file_name", "body")
    )
    return parsed_lines.filter("settle <= 0").drop("fault").distinct()


def summarize_daily_input(files: DataFrame) -> DataFrame:
    """Count the files received per download folder for every UTC day from the first landing date to the last."""
    landed_files = with_columns(
        files, landed_date=clock.utc_date("landed_at"), loadable=IS_LOADABLE
    )
    counts = (
        landed_files.filter(col("folder").isin(*MARKETS))
        .select("file_id", "folder", "landed_date", "loadable")
        .distinct()
        .groupBy("folder", "landed_date")
        .agg(
            *aliased_expressions(
                loadable_files="count_if(loadable)",
                other_files="count_if(NOT loadable)",
            )
        )
    )
    date_spine = (
        landed_files.selectExpr(
            "min(landed_date) AS first_date", "max(landed_date) AS last_date"
        )
        .selectExpr(
            "first_date",
            "explode(sequence(0, datediff(last_date, first_date))) AS days_on",
        )
        .selectExpr(
            f"explode(array{MARKETS}) AS folder",
            "date_add(first_date, days_on) AS landed_date",
        )
    )
    daily_counts = date_spine.join(counts, ["folder", "landed_date"], "left").fillna(0)
    return with_columns(daily_counts, no_input="loadable_files = 0")


def get_candidate_files(files: DataFrame, products: DataFrame) -> DataFrame:
    """Return files with valid names and their parsed content, without applying line-level validation."""
    candidates = downloads.parse_file_names(files, products).filter(HAS_VALID_NAME)
    return with_columns(
        downloads.with_parsed_content(candidates).drop("body"), utc_offset="int(NULL)"
    )


def check_table_constraints(candidates: DataFrame) -> DataFrame:
    """Check the lines from ``get_candidate_files`` against each price table's not-null and unique key constraints."""
    with_valid_dates = with_columns(
        candidates, dates=lines.valid_dates("dates", "settles")
    )
    deduplicated = with_valid_dates.select(
        "file_id", "folder", "file_name", "line_count", "dates"
    ).distinct()
    null_padded_dates = (
        "concat(dates, array_repeat(date(NULL), int(line_count) - size(dates)))"
    )
    keys = deduplicated.selectExpr(
        "folder", "file_name", f"explode({null_padded_dates}) AS trade_date"
    )
    key_counts = keys.groupBy("folder", "file_name", "trade_date").agg(
        expr("count(*) AS copies")
    )
    folder_counts = key_counts.groupBy("folder").agg(
        *aliased_expressions(
            candidate_rows="sum(copies)",
            null_rows="sum(copies) FILTER (WHERE trade_date IS NULL)",
            repeated_keys="count_if(trade_date IS NOT NULL AND copies > 1)",
            surplus_rows="sum(copies - 1) FILTER (WHERE trade_date IS NOT NULL)",
        )
    )
    target_tables = explode_rows(
        {"folder": market, "table_name": table.name}
        for market, table in PRICE_TABLES.items()
    )
    table_counts = (
        single_row(candidates.sparkSession)
        .select(target_tables)
        .join(folder_counts, "folder", "left")
    )
    return with_columns(
        table_counts.fillna(0).drop("folder"),
        writable="null_rows = 0 AND repeated_keys = 0",
    )


def enforce_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the schema of ``table``. A null in a required column fails the job when it is evaluated."""
    null_checks = {
        name: f"coalesce({name}, raise_error('{NULL_ERROR_MESSAGE} {name}'))"
        for name in table.required
    }
    return with_columns(table.conform(df), **null_checks)


def count_keys(df: DataFrame, table: Table) -> DataFrame:
    """Count distinct ``keys`` per ``day``, along with duplicate rows as ``surplus``.

    ``day`` is the table's date as a string, or empty if it has none. If that date is part of the key, or an undated
    table has a required date in its key, each series is aggregated into 64-day bitmaps before the shuffle. A
    bitmap's duplicates are attributed to its earliest day present, so ``surplus`` is exact only in total.
    """
    date_key_columns = (
        column
        for column in table.required
        if column in table.key and table.types[column] == "date"
    )
    if (date_column := table.dated_by or next(date_key_columns, None)) in table.key:
        epoch_day = f"unix_date({date_column})"
        series_columns = [column for column in table.key if column != date_column]
        bitmaps = df.groupBy(
            *series_columns, expr(f"{epoch_day} & -64 AS first_day")
        ).agg(
            *aliased_expressions(
                held="count(*)", days=f"bit_or(shiftleft(1L, {epoch_day} & 63))"
            )
        )
        keys = with_columns(bitmaps, place="explode(sequence(0, 63))").filter(
            "bit_get(days, place) = 1"
        )
        is_lowest_set_bit = "days & ~shiftleft(-1L, place) = 0"
        day_no = "first_day + place" if table.dated_by else "int(NULL)"
        keys = with_columns(
            keys,
            day_no=day_no,
            surplus=f"IF({is_lowest_set_bit}, held - bit_count(days), 0)",
        )
    else:
        epoch_day = (
            f"min(unix_date({table.dated_by}))" if table.dated_by else "int(NULL)"
        )
        keys = df.groupBy(*table.key).agg(
            *aliased_expressions(day_no=epoch_day, surplus="count(*) - 1")
        )
    daily_counts = keys.groupBy("day_no").agg(
        *aliased_expressions(keys="count(*)", surplus="sum(surplus)")
    )
    return daily_counts.selectExpr(
        "coalesce(string(date_from_unix_date(day_no)), '') AS day", "keys", "surplus"
    )
