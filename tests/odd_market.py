"""A small synthetic market dataset for tests, with edge-case rows and deliberately corrupted files."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from keelmark import schemas
from keelmark.conventions import (
    BENCHMARK_PRODUCTS,
    BENCHMARK_ROUTES,
    MONTH_CODES,
    ROTTERDAM_ROUTE,
    TOKYO_ROUTE,
)
from keelmark.schemas import Table

Rows = list[tuple]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

HISTORY_DATE_RANGE = date(2023, 1, 9), date(2023, 4, 21)
DOWNLOAD_DATE_RANGE = date(2023, 4, 17), date(2023, 5, 12)

PRODUCTS = [
    *BENCHMARK_PRODUCTS,
    (
        "TTFX",
        "lng",
        "EUR/MWh",
        "Europe/Amsterdam",
        150,
        0,
        0,
    ),  # ends in a month code; 02:30 falls in the March DST gap
    (
        "HOWE",
        "lng",
        "USD/MMBtu",
        "Australia/Lord_Howe",
        105,
        0,
        0,
    ),  # 01:45 is ambiguous when DST ends in April
    (
        "LATE9",
        "freight",
        "USD/day",
        "Europe/London",
        1290,
        1,
        6,
    ),  # settles after the anchor time in mid-March
    ("IDLE", "lng", "USD/MMBtu", "Pacific/Chatham", 180, -1, 21),
]

ROUTES = [
    *BENCHMARK_ROUTES,
    ("Tokyo twin", "JKM", "BLNG3", 20, 1e6, 0.0, False, "us_gulf", "Asia"),
    ("cheap_toll", "JKM", "BLNG3", 20, 5e5, 0.0, False, "east", "Asia"),
    ("ørsund_東港", "TTFX", "LATE9", 16, 0.0, 0.3, True, "us_gulf", "Europe"),
    ("long_haul", "JKM", "BLNG2", 50, 4e5, 0.1, False, None, "Asia"),
    ("month_end", "HOWE", "BLNG3", 14, 0.0, 0.0, False, "US_GULF", None),
    ("backwards", "TTF", "BLNG3", -1, 0.0, 0.2, True, "north", "Europe"),
    ("endless", "JKM", "BLNG2", 40_000, 0.0, 0.0, False, "north", "Asia"),
    ("typo", "jkm", "BLNG3", 20, 0.0, 0.0, True, "north", "Asia"),
    ("crossed", "BLNG2", "TTF", 5, 0.0, 0.0, False, None, None),
    ("unlisted", "NEW", "LATE9", 0, -5e4, 0.0, False, "south", "Asia"),
]

PAIRS = [
    (1, TOKYO_ROUTE, ROTTERDAM_ROUTE),
    (2, TOKYO_ROUTE, ROTTERDAM_ROUTE),
    (3, "Tokyo twin", TOKYO_ROUTE),
    (4, "long_haul", "ørsund_東港"),
    (5, "month_end", "month_end"),
    (6, "gone", ROTTERDAM_ROUTE),
    (7, "typo", "gone"),
    (8, "backwards", "month_end"),
    (-9, "unlisted", "backwards"),
    (
        10,
        "cheap_toll",
        TOKYO_ROUTE,
    ),  # the arb varies only by floating-point rounding error
]

SCENARIOS = [
    ("base", 3.5e6, 0.0015, 2.0, 2.0, 2e5, 1.0, 1.0, 0, 15, 5),
    ("canal closed/ß=1", 3.5e6, 0.0015, 2.0, 2.0, 2e5, 0.0, 1.0, 30, 15, 5),
    ("007", 2.9e6, 0.002, 1.0, 4.5, 3e5, 3.5, 1.8, 0, 28, 1),
    ("it's patient", 3.5e6, 0.0, 2.0, 2.0, 2e5, 1.0, 1.0, 0, 1, 45),
    ("", 3.5e6, 0.0015, 2.0, 2.0, 2e5, 1.0, 1.0, 0, 15, 0),
]

VALID_BODY = "2023-05-02,35.5\n2023-05-03,35.75\n"

EDGE_CASE_BODIES = [
    None,
    "",
    " \n\r\n",
    "\ufeff2023-5-4, +3.55E1 \r\n\r\n  \n2023-05-03,35.",
    "\ufeff\ufeff2023-05-04,35",
    "day,close\n" + VALID_BODY,
    "<html>\n<h1>Try later</h1>\n</html>\n",
    VALID_BODY + "2023-05-04,nan\n2023-05-05,abc\n",
    VALID_BODY + "2023-05-04,1e999\n",
    VALID_BODY + "2023-02-30,35\n",
    VALID_BODY + "1677-12-31,35\n",
    VALID_BODY + "2023-05-04,35,1\n",
    VALID_BODY + "2023-05-04,３５\n",
    VALID_BODY + "2023-05-04,35\r\r\n",
    VALID_BODY + "2023-5-2,35.50\n2023-05-03,36\n",
    VALID_BODY + "2023-05-04,-0\n2023-05-05,-.5\n",
    VALID_BODY + "2023-06-01,34\n",
    VALID_BODY + "2023-06-02,34\n2023-06-02,0\n",
]

EDGE_CASE_FILE_NAMES = [
    ("lng", "notes.csv"),
    ("lng", "_TTFM2023.csv"),
    ("lng", ".csv"),
    ("lng", "TTFM2023 17:30 [copy]*.csv"),
    ("lng", " TTFM2023 (1)+50%.csv"),
    ("lng", "TTFM２０２３.csv"),
    ("lng", "TTFM1677.csv"),
    ("lng", "TTFI2023.csv"),
    ("lng", "TTFM2023.CSV"),
    ("lng", "BLNG2M2023.csv"),
    ("lng/old", "TTFM2023.csv"),
    ("fx", "gbpusd_daily.csv"),
]


def days(start_date: date, end_date: date) -> Iterator[date]:
    return (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )


def local_time_to_utc(day: date, minute_of_day: int, timezone: str) -> datetime:
    return datetime(
        day.year,
        day.month,
        day.day,
        minute_of_day // 60,
        minute_of_day % 60,
        tzinfo=ZoneInfo(timezone),
    ).astimezone(UTC)


def get_anchor_time(day: date) -> datetime:
    return local_time_to_utc(day, 17 * 60, "America/New_York")


def format_contract_symbol(product: str, month: date) -> str:
    return f"{product}{MONTH_CODES[month.month - 1]}{month.year}"


def _generate_daily_prices(
    rng: random.Random, product: str, unit: str, timezone: str, settle_minute: int
) -> Iterator[tuple]:
    """Yield daily settlements per contract, with gaps, an outage, stale and copied prices, spikes and late timestamps."""
    base_price = {"USD/MMBtu": 12.0, "EUR/MWh": 36.0, "USD/day": 40_000.0}[unit]
    stale_prices = {}
    for day in days(HISTORY_DATE_RANGE[0], DOWNLOAD_DATE_RANGE[1]):
        base_price *= math.exp(rng.gauss(0, 0.02))
        for month in range(day.month + 1, day.month + 5):
            is_outage = product == "BLNG2" and date(2023, 2, 24) <= day <= date(
                2023, 3, 4
            )
            if is_outage or day.weekday() == 5 or rng.random() < 0.12:
                continue
            is_copied = product == "HOWE" and (month < 7 or day.day > 12)
            settle = (
                base_price
                if is_copied
                else base_price * (1 + month / 100) * (10 if rng.random() < 0.01 else 1)
            )
            if product == "TTF" and 10 <= day.day <= 18:
                settle = stale_prices.setdefault((month, day.month), settle)
            if product == "LATE9":
                settle -= 41_000
            delay = timedelta(
                seconds=rng.choice([0] * 60 + [0.5, -0.5, 30, 40_000, 200_000])
            )
            delivery_month = date(2023, month, 1)
            yield product, format_contract_symbol(
                product, delivery_month
            ), delivery_month, day, local_time_to_utc(
                day, settle_minute, timezone
            ) + delay, round(
                settle, 3
            )


def _generate_downloads(
    rng: random.Random, series: dict[tuple[str, str], dict[date, float]]
) -> Iterator[tuple]:
    """Yield overlapping downloads of each series, with restated prices, tied landing times and late-arriving files."""
    for (folder, file_name), prices in series.items():
        for day in days(*DOWNLOAD_DATE_RANGE):
            trade_dates = [
                trade_date
                for trade_date in days(
                    max(day - timedelta(8), DOWNLOAD_DATE_RANGE[0]), day
                )
                if trade_date in prices
            ]
            if trade_dates and rng.random() < 0.5:
                body = "".join(
                    f"{trade_date},{prices[trade_date] + rng.choice([0] * 6 + [0.01])}\n"
                    for trade_date in trade_dates
                )
                yield folder, file_name, get_anchor_time(day) + timedelta(
                    hours=rng.choice([0, 0, -3, 0.001, 24, 200])
                ), body
    landed_at = get_anchor_time(date(2023, 5, 5))
    yield from (("lng", "TTFM2023.csv", landed_at, body) for body in EDGE_CASE_BODIES)
    yield from (
        (folder, file_name, landed_at, VALID_BODY)
        for folder, file_name in EDGE_CASE_FILE_NAMES
    )
    yield "lng", "TTFXZ2023.csv", landed_at, "2023-10-28,40\n2023-10-29,41\n"
    yield "lng", "TTFXF2024.csv", landed_at, "2023-03-25,40\n2023-03-26,41\n"
    yield "lng", "HOWEZ2023.csv", landed_at, "2023-04-02,12\n"
    yield "lng", "JKMZ2023.csv", landed_at, None
    yield "freight", "BLNG2Z2023.csv", landed_at, "2023-05-02,0\n2023-05-03,-1200\n"
    yield "fx", "eurusd_daily.csv", landed_at, "2023-05-02,1.1\n2023-05-02,1.1\n"


def odd_market() -> dict[Table, Rows]:
    rng = random.Random(7)
    futures, series = {"lng": [], "freight": []}, {}
    for product, folder, unit, timezone, settle_minute, *_ in [
        *PRODUCTS[:-1],
        ("NEW", "lng", "USD/MMBtu", "UTC", 600),
    ]:
        for row in _generate_daily_prices(rng, product, unit, timezone, settle_minute):
            series.setdefault((folder, f"{row[1]}.csv"), {})[row[3]] = row[5]
            if row[3] <= HISTORY_DATE_RANGE[1]:
                futures[folder].append(row)
    # Add a contract with an invalid symbol, and one whose other columns are inconsistent with its symbol.
    futures["lng"].append(
        (
            "TTF",
            "spot",
            date(2023, 1, 1),
            HISTORY_DATE_RANGE[0],
            get_anchor_time(HISTORY_DATE_RANGE[0]),
            -1.0,
        )
    )
    futures["lng"].append(
        (
            "other",
            "jkmH2023",
            date(2020, 1, 1),
            HISTORY_DATE_RANGE[0],
            get_anchor_time(HISTORY_DATE_RANGE[0]),
            35.0,
        )
    )

    weekdays = (
        day
        for day in days(date(2023, 1, 11), DOWNLOAD_DATE_RANGE[1])
        if day.weekday() < 5
    )
    fx_rates = {
        day: round(rng.uniform(1.05, 1.15), 4)
        for day in weekdays
        if not (day.month == 2 and 6 <= day.day <= 13)
    }
    series["fx", "eurusd_daily.csv"] = fx_rates
    fx_bars = [
        (day, get_anchor_time(day + timedelta(2 if day.day == 17 else 1)), rate)
        for day, rate in fx_rates.items()
        if day <= HISTORY_DATE_RANGE[1]
    ]

    downloads = list(_generate_downloads(rng, series))
    rng.shuffle(downloads)
    files = [
        (file_id, *download) for file_id, download in enumerate(downloads, start=-5)
    ]
    return {
        schemas.PRICE_FILES: files + files[::3],
        schemas.LNG_FUTURES: futures["lng"],
        schemas.FREIGHT_FUTURES: futures["freight"],
        schemas.FX_RATES: fx_bars,
        schemas.MARKET_PRODUCTS: PRODUCTS,
        schemas.ROUTES: ROUTES,
        schemas.ROUTE_PAIRS: PAIRS,
        schemas.SCENARIOS: SCENARIOS,
    }


def write_rows(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: dict[Table, Rows]) -> str:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)
