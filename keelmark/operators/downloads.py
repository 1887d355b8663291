"""From downloaded files to typed, stamped prints.

A download is one row of ``price_files``. Every gate judges a file alone, so the verdict is worked out inside
that row, and lines are shuffled only once they are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, coalesce, col, expr, posexplode, when

from keelmark.conventions import FILE_SUFFIX, FREIGHT, FX, FX_FILE_NAME, FX_SYMBOL, LNG
from keelmark.frames import (
    SMALL_TASK,
    with_columns,
    with_columns_no_pushdown,
    fits_broadcast,
    spread,
)
from keelmark.functions import clock, lines, symbols
from keelmark.operators.skew import salted_join
from keelmark.schemas import REJECTED_FILES

# Tests on a file's folder and name. Only loadable files are input to a load; all others are ignored.
IS_CSV = f"endswith(file_name, '{FILE_SUFFIX}')"
IS_CONTRACT_FILE = f"(folder IN ('{LNG}', '{FREIGHT}') AND {IS_CSV})"
IS_LOADABLE = (
    f"({IS_CONTRACT_FILE} OR folder = '{FX}' AND file_name = '{FX_FILE_NAME}')"
)
FILE_STEM = f"left(file_name, length(file_name) - {len(FILE_SUFFIX)})"

# Tests on the results of ``identify_files`` and ``judge_files``.
HAS_VALID_NAME = f"({IS_LOADABLE} AND coalesce(status = 'ok', true))"
IS_REJECTED = "verdict NOT IN ('accepted', 'ignored')"

# What identifies a series and says when its prices are published.
SERIES_COLUMNS = ("market", "contract", "settle_zone", "settle_minute")

_SETTLE_TIME_COLUMNS = ("settle_minute", "settle_zone")


def parse_file_names(files: DataFrame, products: DataFrame) -> DataFrame:
    """Read each contract file's name.

    Adds ``status`` ('ok', 'bad_symbol' or 'wrong_folder'; null for other files) and, where it is 'ok',
    ``product``, ``delivery_month``, ``cutoff_date``, ``settle_zone`` and ``settle_minute``. The files of a
    much-downloaded product are split over tasks.
    """
    known = products.withColumnRenamed("folder", "home_folder")
    joined = salted_join(
        with_columns(files, product=symbols.symbol_product(FILE_STEM)),
        known,
        ["product"],
        "left",
    )
    joined = with_columns(
        joined,
        is_symbol=symbols.is_symbol(FILE_STEM),
        delivery_month=symbols.symbol_month(FILE_STEM),
    )
    joined = with_columns(
        joined,
        cutoff_date=symbols.expiry_cutoff(
            "delivery_month", "cutoff_months", "cutoff_days"
        ),
        status=f"""CASE
            WHEN NOT {IS_CONTRACT_FILE} THEN NULL
            WHEN home_folder IS NULL OR NOT is_symbol THEN 'bad_symbol'
            WHEN home_folder <> folder THEN 'wrong_folder'
            ELSE 'ok' END""",
    )
    facts = ("product", "delivery_month", "cutoff_date", "settle_zone", "settle_minute")
    return joined.selectExpr(
        *files.columns,
        "status",
        *(f"IF(status = 'ok', {f}, NULL) AS {f}" for f in facts),
    )


def contract_catalog(files: DataFrame, products: DataFrame) -> DataFrame:
    """One row per contract file name, with how often it was downloaded and what the name says."""
    names = files.filter(IS_CONTRACT_FILE).groupBy("folder", "file_name")
    counted = names.agg(expr("count(DISTINCT file_id) AS file_count"))
    return parse_file_names(counted, products).drop("settle_zone", "settle_minute")


def parse_lines(files: DataFrame) -> DataFrame:
    """Swap ``body`` for a row per filled line, with ``line_no``, ``trade_date``, ``settle`` and ``fault``.

    ``fault`` is 'blank', 'unparseable' or null; a faulty line has neither a date nor a value. A download
    that is listed twice gives its lines twice.
    """
    kept = [column for column in files.columns if column != "body"]
    numbered = posexplode(lines.split_lines("body")).alias("position", "line")
    split = with_columns_no_pushdown(
        files.filter(IS_CSV).select(*kept, numbered), fields=lines.parse_line("line")
    )
    filled = split.filter(expr("fields IS NOT NULL") | lines.is_non_empty("line"))
    return with_columns(
        filled, valid=lines.is_valid("fields"), blank=lines.has_missing_field("line")
    ).selectExpr(
        *kept,
        "position + 1 AS line_no",
        "IF(valid, fields.trade_date, NULL) AS trade_date",
        "IF(valid, fields.settle, NULL) AS settle",
        "CASE WHEN valid THEN NULL WHEN blank THEN 'blank' ELSE 'unparseable' END AS fault",
    )


def parse_deduplicated_files(
    files: DataFrame, repeated_ids: DataFrame | None = None
) -> DataFrame:
    """``typed_lines`` of each download once, however often it is listed.

    Given ``repeated_ids`` from ``listed_twice`` that are few enough to broadcast, only those files are shuffled.
    """
    texts = files.filter(IS_CSV).select("file_id", "file_name", "body")
    if repeated_ids is not None and fits_broadcast(repeated_ids):
        single, repeated = (
            texts.join(broadcast(repeated_ids), "file_id", how)
            for how in ("anti", "semi")
        )
        return parse_lines(single.union(repeated.distinct())).drop("file_name")
    return parse_lines(texts.distinct()).drop("file_name")


def find_duplicate_file_ids(listing: DataFrame) -> DataFrame:
    """The ``file_id`` of each download that is listed more than once. No text is read."""
    return listing.groupBy("file_id").count().filter("count > 1").select("file_id")


def with_parsed_content(files: DataFrame, readable: str = "true") -> DataFrame:
    """Add the number of filled lines, ``line_count``, and the well-shaped ones as arrays ``dates`` and ``settles``.

    They are null for files that fail the test ``readable``.
    """
    split = with_columns(
        files, lines=when(expr(readable), lines.split_lines("coalesce(body, '')"))
    )
    shaped = with_columns(
        split,
        shaped=lines.well_formed_lines("lines"),
        filled=lines.count_non_empty("lines"),
    )
    content = with_columns_no_pushdown(
        shaped,
        line_count=col("filled"),
        dates=lines.parse_dates("shaped"),
        settles=lines.parse_values("shaped"),
    )
    return content.drop("lines", "shaped", "filled")


def _build_verdict_column() -> Column:
    typed_whole = expr("size(dates) = line_count") & lines.all_valid("dates", "settles")
    blank = expr("line_count = 0") | lines.any_missing_field("lines")
    ambiguous = expr(
        "settle_zone IS NOT NULL AND utc_offset IS NULL"
    ) & clock.any_ambiguous_time("dates", *_SETTLE_TIME_COLUMNS)
    return (
        when(expr(f"NOT {IS_LOADABLE}"), "ignored")
        .when(expr("status <> 'ok'"), "bad_name")
        .when(~typed_whole, when(blank, "blank").otherwise("unparseable"))
        .when(expr("array_max(dates) > cutoff_date"), "expired")
        .when(ambiguous, "ambiguous_time")
        .when(expr("size(array_distinct(dates)) < line_count"), "duplicate")
        .when(expr(f"folder = '{LNG}' AND array_min(settles) <= 0"), "non_positive")
        .otherwise("accepted")
    )


def judge_files(files: DataFrame, products: DataFrame) -> DataFrame:
    """Put every file through all load gates. One bad line refuses the whole file.

    ``verdict`` names the first gate that fails. Accepted files carry their lines as the parallel arrays
    ``dates`` and ``settles``, and their ``utc_offset`` if it is the same for all. Only refused files keep their
    ``body``.
    """
    read = with_parsed_content(parse_file_names(files, products), HAS_VALID_NAME)
    timed = with_columns(
        read,
        utc_offset=clock.constant_utc_offset("dates", *_SETTLE_TIME_COLUMNS),
        lines=lines.split_lines("body"),
    )
    judged = with_columns_no_pushdown(timed, verdict=_build_verdict_column())
    return with_columns(judged, body=f"IF({IS_REJECTED}, body, NULL)").drop(
        "lines", "status"
    )


def file_verdicts(judged: DataFrame) -> DataFrame:
    """Each download once, with its verdict and its number of filled lines."""
    return judged.select(
        "file_id", "folder", "file_name", "verdict", "line_count"
    ).distinct()


def refused_files(judged: DataFrame) -> DataFrame:
    """Each refused download once, unchanged, with its verdict."""
    return judged.filter(IS_REJECTED).select(REJECTED_FILES.columns).distinct()


def with_series(files: DataFrame) -> DataFrame:
    """Add the ``market`` and ``contract`` that each well-named file holds."""
    return with_columns(
        files,
        market="folder",
        contract=f"IF(folder = '{FX}', '{FX_SYMBOL}', {FILE_STEM})",
    )


def accepted_files(judged: DataFrame) -> DataFrame:
    """The judged files that passed every gate, with their series."""
    return with_series(judged.filter("verdict = 'accepted'").drop("verdict", "body"))


def explode_lines(accepted: DataFrame) -> DataFrame:
    """Swap ``dates`` and ``settles`` for one row per line, with ``trade_date`` and ``settle``."""
    exploded = accepted.selectExpr("*", "posexplode(dates) AS (position, trade_date)")
    return with_columns(exploded, settle="settles[position]").drop(
        "dates", "settles", "position"
    )


def accepted_lines(judged: DataFrame) -> DataFrame:
    """The lines of accepted files. A download that is listed twice gives its lines twice."""
    return explode_lines(accepted_files(judged))


def with_print_metadata(rows: DataFrame) -> DataFrame:
    """Turn accepted lines into prints, by adding product, delivery month and the instant of publication."""
    is_future = expr(f"market <> '{FX}'")
    settled_at = coalesce(
        clock.timestamp_at_offset("trade_date", "settle_minute", "utc_offset"),
        clock.unambiguous_timestamp("trade_date", *_SETTLE_TIME_COLUMNS),
    )
    return with_columns(
        rows,
        product=when(is_future, symbols.symbol_product("contract")).otherwise(
            FX_SYMBOL
        ),
        delivery_month=when(is_future, symbols.symbol_month("contract")),
        settle_timestamp_utc=when(is_future, settled_at).otherwise(
            clock.fx_available_at("trade_date")
        ),
    ).drop(*_SETTLE_TIME_COLUMNS, "utc_offset")


def group_by_series_day(
    rows: DataFrame, series: str, day: str, *also: Column | str
) -> GroupedData:
    """Lines grouped by ``series``, the date column ``day`` and ``also``. Groups gain a ``week`` and a ``sort_key``.

    Lines are dealt out by series and week before any task holds them: a file's neighbouring lines then compress
    well, and a much-downloaded series is still split over tasks.
    """
    dealt = spread(
        with_columns(rows, week=f"unix_date({day}) DIV 7"),
        series,
        "week",
        task_bytes=SMALL_TASK,
    )
    # An aggregate may sort its input. A leading number settles nearly every comparison without reading any text.
    sort_key = expr(
        f"shiftleft(bigint(hash({series})), 24) + unix_date({day}) AS sort_key"
    )
    return dealt.groupBy(sort_key, "week", series, day, *also)


def get_latest_per_day(rows: DataFrame, day: str) -> DataFrame:
    """Per series and value of the date column ``day``, the latest-dated line of the latest file as ``newest``."""
    newest = expr(
        "max(struct(trade_date, landed_at, file_id, settle, utc_offset)) AS newest"
    )
    return (
        group_by_series_day(rows, "contract", day, "market", *_SETTLE_TIME_COLUMNS)
        .agg(newest)
        .drop("week", "sort_key")
    )


def get_latest_prints(judged: DataFrame) -> DataFrame:
    """One stamped print per series and date, shaped like ``Prices.stacked``.

    The file that landed last wins, then the greatest ``file_id``; both stay on the row. Dates that a newer
    file lacks are kept from older ones.
    """
    return with_print_metadata(
        get_latest_per_day(accepted_lines(judged), "trade_date").select(
            *SERIES_COLUMNS, "newest.*"
        )
    )
