"""Test the line parser against a pure-Python reference implementation, using deliberately malformed input."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

import pytest

from keelmark.frames import create_local_dataframe
from keelmark.operators import downloads
from keelmark.schemas import PRICE_FILES
from keelmark.sources.tables import benchmark_products
from tests.compare import values

MISSING_VALUES = ("", "nan", "NaN", "NA", "N/A", "null", "NULL", "None")
VALID_DATES = ("2024-02-29", "2024-6-3", "1678-01-01", "2261-12-31", "2024-06-03")
INVALID_DATES = (
    "2023-02-29",
    "1677-12-31",
    "2262-1-1",
    "24-06-03",
    "2024-06",
    " 2024-06-03",
    "2024-06-03T00",
    "2024-006-03",
    "２024-06-03",
)
VALID_NUMBERS = ("5", "5.", "-.5", "+1E3", " 12.5  ", "1e-999", "-0", "007.250e+01")
INVALID_NUMBERS = (
    ".",
    "1e",
    "1e999",
    "inf",
    "12.5d",
    "0x1A",
    "1_0",
    "1 0",
    "\t5",
    '"5"',
    "١٢",
    "NAN",
    "5\r ",
    "5\x85",
    "9" * 20_000 + "x",
)


def parse_line(line: str) -> tuple[date | None, float | None, str | None]:
    day, value, *extra_fields = line.split(",") if "," in line else (line, "")
    value = value.strip(" ")
    if day in MISSING_VALUES or value in MISSING_VALUES:
        return None, None, "blank"
    date_parts = day.split("-")
    has_date_format = [len(part) for part in date_parts] in (
        [4, m, d] for m in (1, 2) for d in (1, 2)
    )
    if (
        has_date_format
        and not extra_fields
        and set(day) <= set("0123456789-")
        and set(value) <= set("0123456789+-.eE")
    ):
        try:
            parsed_date = date(*map(int, date_parts))
            parsed_value = float(value)
        except ValueError:
            return None, None, "unparseable"
        if 1678 <= parsed_date.year <= 2261 and math.isfinite(parsed_value):
            return parsed_date, parsed_value, None
    return None, None, "unparseable"


def read_body(body: str) -> list[tuple]:
    lines = (
        line.removesuffix("\r") for line in body.removeprefix("\ufeff").split("\n")
    )
    return [
        (line_no, *parse_line(line))
        for line_no, line in enumerate(lines, start=1)
        if line.strip(" ")
    ]


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    rng = random.Random(1)
    valid_lines = [f"{day},{value}" for day in VALID_DATES for value in VALID_NUMBERS]
    mixed_lines = [
        f"{day},{value}"
        for day in VALID_DATES + INVALID_DATES + MISSING_VALUES
        for value in VALID_NUMBERS + INVALID_NUMBERS + MISSING_VALUES
    ]
    edge_case_lines = [
        "",
        "  ",
        "\r",
        "\t",
        "2024-06-03",
        "2024-06-03,5,",
        "2024-06-03, NA ,5",
        "\ufeff2024-06-03,5",
    ]
    files = [
        [line, *rng.sample(valid_lines, rng.randrange(3))]
        for line in mixed_lines + edge_case_lines * 10 + valid_lines * 3
    ]
    return [
        rng.choice(["", "", "\ufeff"])
        + rng.choice(["\n", "\r\n"]).join(
            [*rng.sample(lines, len(lines)), *[""] * rng.randrange(3)]
        )
        for lines in files
    ]


@pytest.fixture(scope="module")
def files(spark, bodies):
    landed_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (file_id, "fx", "eurusd_daily.csv", landed_at, body)
        for file_id, body in enumerate(bodies)
    ]
    return create_local_dataframe(spark, rows, PRICE_FILES.ddl)


def test_line_parsing_matches_strict_reference_parser(files, bodies):
    actual = values(
        downloads.parse_deduplicated_files(files),
        "file_id",
        "line_no",
        "trade_date",
        "settle",
        "fault",
    )
    assert actual == [
        (file_id, *line)
        for file_id, body in enumerate(bodies)
        for line in read_body(body)
    ]


def test_one_invalid_line_rejects_entire_file(spark, files, bodies):
    def get_expected_verdict(lines: list[tuple]) -> str:
        errors = {error for *_, error in lines}
        if not lines or "blank" in errors:
            return "blank"
        if "unparseable" in errors:
            return "unparseable"
        return (
            "accepted"
            if len({day for _, day, *_ in lines}) == len(lines)
            else "duplicate"
        )

    actual = values(
        downloads.judge_files(files, benchmark_products(spark)),
        "file_id",
        "verdict",
        "line_count",
    )
    assert actual == [
        (file_id, get_expected_verdict(lines), len(lines))
        for file_id, lines in enumerate(map(read_body, bodies))
    ]
    assert {row[1] for row in actual} == {
        "accepted",
        "blank",
        "unparseable",
        "duplicate",
    }
