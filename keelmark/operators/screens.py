"""Data quality checks for stored prices that passed load validation but are probably still wrong.

``futures`` is ``Prices.futures()``. A contract prints at most once a day, which bounds its window and array sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelmark.conventions import DEFAULT_ASSUMPTIONS
from keelmark.frames import (
    with_columns,
    with_columns_no_pushdown,
    aliased_expressions,
    spread,
)
from keelmark.operators.series import CONTRACT_WINDOW


def find_print_gaps(
    futures: DataFrame, tolerance_days: int = DEFAULT_ASSUMPTIONS.tolerance_days
) -> DataFrame:
    """Find gaps in each contract's history, with the number of days that forward-filling cannot cover."""
    intervals = futures.selectExpr(
        "market",
        "contract",
        f"lag(trade_date) OVER ({CONTRACT_WINDOW}) AS last_before",
        "trade_date AS first_after",
    )
    gaps = with_columns(
        intervals,
        uncovered_days=f"datediff(first_after, last_before) - {tolerance_days + 1}",
    )
    return gaps.filter("uncovered_days > 0")


def find_flat_runs(futures: DataFrame, min_prints: int = 5) -> DataFrame:
    """Find runs of at least ``min_prints`` consecutive prints of one contract with the same settle."""
    partitioned = spread(futures, "contract")
    flagged = with_columns(
        partitioned,
        starts=f"settle IS DISTINCT FROM lag(settle) OVER ({CONTRACT_WINDOW})",
    )
    with_run_ids = with_columns(
        flagged,
        run=f"count_if(starts) OVER ({CONTRACT_WINDOW} ROWS UNBOUNDED PRECEDING)",
    )
    runs = with_run_ids.groupBy("market", "contract", "run").agg(
        *aliased_expressions(
            first_date="min(trade_date)",
            last_date="max(trade_date)",
            settle="max(settle)",
            prints="count(*)",
        )
    )
    return runs.filter(f"prints >= {min_prints}").drop("run")


def _median_sql(sorted_array: str) -> str:
    return f"({sorted_array}[int((size({sorted_array}) - 1) / 2)] + {sorted_array}[int(size({sorted_array}) / 2)]) / 2"


def find_price_spikes(
    futures: DataFrame,
    half_window: int = 5,
    mad_threshold: float = 6.0,
    min_relative_deviation: float = 0.1,
) -> DataFrame:
    """Find outliers against a centred rolling median of each print and the ``half_window`` prints on either side.

    A spike deviates by more than ``mad_threshold`` median absolute deviations and by more than
    ``min_relative_deviation`` times the absolute median. Medians are computed only where the window's range
    is wide enough to exceed the relative threshold.
    """
    history = expr("sort_array(collect_list(struct(trade_date, settle))) AS history")
    contracts = futures.groupBy("contract", "market").agg(history)
    arrays = with_columns(
        contracts,
        dates="transform(history, p -> p.trade_date)",
        settles="transform(history, p -> p.settle)",
    )
    prints = arrays.selectExpr(
        "market",
        "contract",
        "settles",
        "posexplode_outer(dates) AS (place, trade_date)",
    )
    window_slice = expr(
        f"slice(settles, greatest(place - {half_window}, 0) + 1, least(place, {half_window}) + {half_window + 1})"
    )
    windowed = with_columns_no_pushdown(
        prints, settle=expr("settles[place]"), nearby=window_slice
    ).filter(f"size(nearby) > {half_window}")
    low = "array_min(nearby)"
    high = "array_max(nearby)"
    candidates = windowed.filter(
        f"greatest(settle - {low}, {high} - settle) > {min_relative_deviation}D * greatest({low}, -{high}, 0)"
    )
    sorted_windows = with_columns_no_pushdown(
        candidates, ordered=expr("sort_array(nearby)")
    )
    with_median = with_columns_no_pushdown(
        sorted_windows, local_median=expr(_median_sql("ordered"))
    )
    with_deviations = with_columns_no_pushdown(
        with_median,
        offsets=expr("sort_array(transform(ordered, x -> abs(x - local_median)))"),
    )
    return (
        with_columns(with_deviations, local_mad=_median_sql("offsets"))
        .filter(
            f"abs(settle - local_median) > greatest({mad_threshold}D * local_mad, {min_relative_deviation}D * abs(local_median))"
        )
        .select(
            "market", "contract", "trade_date", "settle", "local_median", "local_mad"
        )
    )


def find_copy_candidates(futures: DataFrame, min_matches: int = 10) -> DataFrame:
    """Find possible copies: contracts sharing at least ``min_matches`` prints with others of the same product.

    Each row has the contract's ``dates``, its ``shared`` prints and a ``fingerprint`` hash of those prints.
    """
    quote_keys = ["product", "trade_date", "settle", "market"]
    duplicate_quotes = (
        futures.groupBy(*quote_keys)
        .agg(expr("count(*) > 1 AS is_shared"))
        .filter("is_shared")
    )
    contracts = (
        futures.join(duplicate_quotes, quote_keys, "left")
        .groupBy("contract", "market", "product")
        .agg(
            *aliased_expressions(
                dates="collect_list(trade_date)",
                shared="sort_array(collect_list(struct(trade_date, settle)) FILTER (WHERE is_shared))",
            )
        )
    )
    return with_columns(
        contracts.filter(f"size(shared) >= {min_matches}"),
        fingerprint="sha2(string(shared), 256)",
    )


def find_copied_pairs(candidates: DataFrame, min_matches: int = 10) -> DataFrame:
    """Find pairs of contracts of the same product whose settles are equal on at least ``min_matches`` dates.

    ``candidates`` comes from ``find_copy_candidates`` and is read several times, so it should be materialised.
    The self-join matches only equal prices, and exact copies are deduplicated by fingerprint beforehand.
    """
    product_keys = ["market", "product"]
    prints = candidates.dropDuplicates([*product_keys, "fingerprint"]).selectExpr(
        *product_keys, "fingerprint", "inline(shared)"
    )
    left, right = (
        prints.withColumnRenamed("fingerprint", f"fingerprint_{side}") for side in "ab"
    )
    overlaps = (
        left.join(right, [*product_keys, "trade_date", "settle"])
        .groupBy(*product_keys, "fingerprint_a", "fingerprint_b")
        .agg(
            *aliased_expressions(
                equal_dates="count(*)",
                first_equal="min(trade_date)",
                last_equal="max(trade_date)",
            )
        )
        .filter(f"equal_dates >= {min_matches}")
    )
    for side in "ab":
        contracts = candidates.selectExpr(
            *product_keys,
            *(f"{c} AS {c}_{side}" for c in ("fingerprint", "contract", "dates")),
        )
        overlaps = overlaps.join(contracts, [*product_keys, f"fingerprint_{side}"])
    return overlaps.filter("contract_a < contract_b").selectExpr(
        *product_keys,
        "contract_a",
        "contract_b",
        "bigint(size(array_intersect(dates_a, dates_b))) AS common_dates",
        "equal_dates",
        "first_equal",
        "last_equal",
    )
