from __future__ import annotations

from datetime import date

from keelmark.frames import with_columns, create_local_dataframe
from keelmark.functions import symbols
from keelmark.operators.downloads import parse_file_names
from keelmark.sources.tables import benchmark_products
from tests.compare import values


def test_cargo_loads_next_month_and_delivery_month_depends_on_laden_days(spark):
    trades = [
        (date(2025, 1, 5), 10),
        (date(2025, 1, 25), 20),
        (date(2025, 12, 31), 10),
        (date(2025, 11, 1), 20),
    ]
    loading_df = with_columns(
        create_local_dataframe(spark, trades, "day date, laden_days int"),
        loading=symbols.loading_month("day"),
    )
    months_df = with_columns(
        loading_df, delivery=symbols.delivery_month("loading", "14 + laden_days")
    )
    assert values(months_df, "loading", "delivery") == [
        (date(2025, 2, 1), date(2025, 2, 1)),
        (date(2025, 2, 1), date(2025, 3, 1)),
        (date(2025, 12, 1), date(2026, 1, 1)),
        (date(2026, 1, 1), date(2026, 1, 1)),
    ]


def test_contract_symbols_round_trip(spark):
    products = ("", "BLNG2", "TTFX", "F2024", "ガス")
    rows = [
        (product, date(year, month, 1))
        for product in products
        for year in (999, 2024)
        for month in range(1, 13)
    ]
    symbols_df = with_columns(
        create_local_dataframe(spark, rows, "product string, month date"),
        symbol=symbols.contract_symbol("product", "month"),
    )
    parsed_df = with_columns(
        symbols_df,
        product=symbols.symbol_product("symbol"),
        month=symbols.symbol_month("symbol"),
        number=symbols.symbol_month_number("symbol"),
    )
    assert values(parsed_df, "product", "month") == sorted(rows)
    assert values(
        with_columns(parsed_df, month=symbols.month_from_number("number")),
        "product",
        "month",
    ) == sorted(rows)


def test_benchmark_cutoffs(spark):
    expected_cutoffs = {
        ("lng", "JKMH2025.csv"): date(2025, 2, 22),
        ("lng", "JKMF2026.csv"): date(2025, 12, 22),
        ("lng", "TTFH2025.csv"): date(2025, 3, 1),
        ("freight", "BLNG2H2025.csv"): date(2025, 4, 7),
        ("freight", "BLNG3Z2025.csv"): date(2026, 1, 7),
        ("lng", "TTFH2025\n.csv"): None,
        ("freight", "TTFH2025.csv"): None,
    }
    parsed_df = parse_file_names(
        create_local_dataframe(
            spark, expected_cutoffs, "folder string, file_name string"
        ),
        benchmark_products(spark),
    )
    assert {
        (folder, name): cutoff
        for folder, name, cutoff in values(
            parsed_df, "folder", "file_name", "cutoff_date"
        )
    } == expected_cutoffs
