"""Merge outcomes are computed per price only on dates where they can vary between prices."""

from __future__ import annotations

from datetime import date

import pytest

from keelmark.frames import create_local_dataframe, spread
from keelmark.jobs import loading, refreshing
from keelmark.schemas import PRICE_FILES
from tests.compare import assert_frames_equal, values
from tests.odd_market import get_anchor_time

LANDED_AT = get_anchor_time(date(2023, 5, 5))

# Synthetic downloads used as test data.
STORED_FILES = [
    (1, "lng", "TTFM2023.csv", LANDED_AT, "2023-05-02,35\n2023-05-03,36\n"),
    (2, "lng", "JKMM2023.csv", LANDED_AT, "2023-05-03,11\n"),
    (3, "freight", "BLNG2M2023.csv", LANDED_AT, "2023-05-03,-5\n"),
]
NEW = [
    *[(4, "lng", "TTFM2023.csv", LANDED_AT, "2023-05-03,37\n2023-05-04,38\n")] * 2,
    (5, "lng", "JKMM2023.csv", LANDED_AT, "2023-05-03,11\n"),
    (None, "fx", "eurusd_daily.csv", LANDED_AT, "2023-05-03,1.1\n"),
    (6, "freight", "BLNG2M2023.csv", LANDED_AT, None),
]


@pytest.fixture
def merge(spark, odd, store):
    return lambda rows: refreshing.merge_downloads(
        store, create_local_dataframe(spark, rows, PRICE_FILES.ddl), odd.products
    )


def test_shuffles_only_dates_in_both_store_and_downloads(merge, monkeypatch):
    before = merge(STORED_FILES)
    after = merge(NEW)
    shuffled_dfs = []
    monkeypatch.setattr(
        refreshing,
        "spread",
        lambda df, *keys: shuffled_dfs.append(df) or spread(df, *keys),
    )
    merged_df = refreshing.merged_prices(after, before)
    assert values(merged_df, "contract", "day(trade_date)", "price", "outcome") == [
        ("BLNG2M2023", 3, -5, "kept"),
        ("EURUSD", 3, 1.1, "inserted"),
        ("JKMM2023", 3, 11, "unchanged"),
        ("TTFM2023", 2, 35, "kept"),
        ("TTFM2023", 3, 37, "updated"),
        ("TTFM2023", 4, 38, "inserted"),
    ]
    assert_frames_equal(refreshing.merged_prices(after), merged_df, atol=0)
    assert [set(values(df, "day(trade_date)")) for df in shuffled_dfs] == [{3}, {3, 4}]


def test_empty_store_inserts_all_prices_and_empty_batch_keeps_them(merge, store):
    empty = store.current()
    first = merge(STORED_FILES)
    second = merge([])
    assert refreshing.merged_prices(empty).isEmpty()
    assert values(refreshing.merged_prices(first, empty), "outcome") == ["inserted"] * 4
    assert values(refreshing.merged_prices(second, first), "outcome") == ["kept"] * 4
