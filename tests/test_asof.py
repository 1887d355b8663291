from __future__ import annotations

import random
from datetime import date, timedelta

import pandas as pd
import pytest

from keelmark.frames import create_local_dataframe
from keelmark.operators.asof import asof_join
from tests.compare import values

START_DATE = date(2023, 11, 20)
LEFT = "id int, series string, trade_date date"
RIGHT = "series string, trade_date date, price double"


def pandas_merge_asof(
    left: list[tuple], right: list[tuple], tolerance_days: int, same_day: bool
) -> list[tuple]:
    def make_sorted_df(rows, columns):
        return (
            pd.DataFrame(rows, columns=columns)
            .astype({"day": "datetime64[ns]"})
            .sort_values("day")
        )

    merged = pd.merge_asof(
        make_sorted_df(left, ["id", "series", "day"]),
        make_sorted_df(right, ["series", "day", "price"]),
        on="day",
        by="series",
        tolerance=pd.Timedelta(days=tolerance_days),
        allow_exact_matches=same_day,
    )
    return sorted(
        (row.id, None if pd.isna(row.price) else row.price)
        for row in merged.itertuples()
    )


@pytest.mark.parametrize("same_day", [True, False])
@pytest.mark.parametrize("tolerance_days", [0, 5, 100])
def test_matches_pandas_on_random_series(spark, tolerance_days, same_day):
    rng = random.Random(tolerance_days)
    left = [
        (row_id, rng.choice("aaabcde"), START_DATE + timedelta(rng.randrange(200)))
        for row_id in range(1500)
    ]
    densities = {"a": 1.0, "b": 0.5, "c": 0.1, "d": 0.01, "unwanted": 0.5}
    right = [
        (series, START_DATE + timedelta(offset), rng.random())
        for series, density in densities.items()
        for offset in range(10, 180)
        if rng.random() < density
    ]
    joined = asof_join(
        create_local_dataframe(spark, left, LEFT),
        create_local_dataframe(spark, right, RIGHT),
        by=["series"],
        tolerance_days=tolerance_days,
        same_day=same_day,
    )
    assert values(joined, "id", "quote.price") == pandas_merge_asof(
        left, right, tolerance_days, same_day
    )


def test_tolerance_is_inclusive_across_year_boundary(spark):
    price_date = date(2023, 12, 29)
    left = [(age, "a", price_date + timedelta(age)) for age in (-1, 0, 5, 6)] + [
        (7, "a", None)
    ]
    right = create_local_dataframe(
        spark, [(price_date, 2.0)], "trade_date date, price double"
    )
    joined = asof_join(
        create_local_dataframe(spark, left, LEFT), right, tolerance_days=5
    )
    assert values(joined, "id", "quote.price_date") == [
        (-1, None),
        (0, price_date),
        (5, price_date),
        (6, None),
        (7, None),
    ]


def test_duplicate_dates_in_series_raise_error(spark):
    right = create_local_dataframe(
        spark, [("a", START_DATE, 1.0), ("a", START_DATE, 2.0)], RIGHT
    )
    with pytest.raises(Exception, match="duplicate"):
        asof_join(
            create_local_dataframe(spark, [(1, "a", START_DATE)], LEFT),
            right,
            by=["series"],
            tolerance_days=5,
        ).collect()
