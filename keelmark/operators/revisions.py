"""Track overlaps and restatements between downloads, and the resulting changes to a store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, trunc

from keelmark.frames import (
    with_columns,
    aliased_expressions,
    estimate_partitions,
    shuffle_partitions,
)
from keelmark.functions import clock
from keelmark.functions.lines import valid_dates
from keelmark.operators import downloads
from keelmark.schemas import PANEL

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

PRINT_KEY = ("contract", "trade_date", "market")


def _landing_window_sql(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY landed_at, file_id"


def _deduplicate_consecutive_settles(
    lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the first line of each run of equal settles, summing ``sightings`` over the run."""
    window = _landing_window_sql(keys)
    flagged = with_columns(
        lines,
        starts=f"settle IS DISTINCT FROM lag(settle) OVER ({window})",
        before=f"sum(sightings) OVER ({window} ROWS UNBOUNDED PRECEDING) - sightings",
        total=f"sum(sightings) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    runs = with_columns(
        flagged.filter("starts"),
        sightings=f"coalesce(lead(before) OVER ({window}), total) - before",
    )
    return runs.drop("starts", "before", "total")


def build_version_history(files: DataFrame, products: DataFrame) -> DataFrame:
    """Return every version of each accepted price with its validity interval (SCD Type 2).

    Downloads can be heavily skewed towards one file name, so files are range-partitioned by name and landing
    order. Consecutive duplicates are removed within each range first, then across ranges for each price.
    """
    partitioned_files = files.repartitionByRange(
        shuffle_partitions(files.sparkSession), "file_name", "landed_at", "file_id"
    )
    # Duplicate listings of a download fall in the same partition, so deduplicating them needs no extra shuffle.
    distinct_files = partitioned_files.distinct().withColumn(
        "stretch", spark_partition_id()
    )
    lines = downloads.accepted_lines(
        downloads.judge_files(distinct_files, products)
    ).selectExpr(
        f"{downloads.FILE_STEM} AS series",
        "trade_date",
        "stretch",
        "landed_at",
        "file_id",
        "settle",
        "1L AS sightings",
    )
    price_keys = ["series", "trade_date"]
    versions = _deduplicate_consecutive_settles(
        _deduplicate_consecutive_settles(lines, [*price_keys, "stretch"]), price_keys
    )
    return versions.selectExpr(
        *price_keys,
        f"row_number() OVER ({_landing_window_sql(price_keys)}) AS version_no",
        "settle",
        "file_id AS first_file_id",
        "landed_at AS valid_from",
        f"lead(landed_at) OVER ({_landing_window_sql(price_keys)}) AS valid_to",
        "sightings",
    )


def estimate_distinct_prints(validated_files: DataFrame) -> DataFrame:
    """Count accepted lines and estimate the number of distinct prints per folder and landing month.

    The row with a null month is the total over all months. It merges the monthly sketches to avoid a second scan.
    """
    accepted_files = with_columns(
        downloads.accepted_files(validated_files),
        landed_month=trunc(clock.utc_date("landed_at"), "month"),
    )
    distinct_files = accepted_files.select(
        "file_id", "folder", "landed_month", "file_name", "dates"
    ).distinct()
    sketch = f"hll_sketch_agg(xxhash64(file_name, trade_date), {SKETCH_BITS})"
    monthly_sketches = (
        with_columns(distinct_files, trade_date="explode(dates)")
        .groupBy("folder", "landed_month")
        .agg(*aliased_expressions(line_count="count(*)", sketch=sketch))
    )
    return (
        with_columns(
            monthly_sketches, landed_month="explode(array(landed_month, NULL))"
        )
        .groupBy("folder", "landed_month")
        .agg(
            *aliased_expressions(
                line_count="sum(line_count)",
                distinct_prints="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def lost_prints(validated_files: DataFrame) -> DataFrame:
    """Summarize, per series, the dates that have a valid line in a rejected file but none in an accepted file.

    Lines after a contract's cutoff belong to a different series, so they are not counted as lost.
    """
    files = with_columns(
        validated_files.filter("verdict NOT IN ('ignored', 'bad_name')"),
        dates=valid_dates("dates", "settles"),
    )
    lines = with_columns(files, trade_date="explode_outer(dates)").filter(
        "trade_date <= coalesce(cutoff_date, trade_date)"
    )
    series_dates = downloads.group_by_series_day(
        lines, "file_name", "trade_date", "folder"
    ).agg(
        *aliased_expressions(
            supplied="any(verdict = 'accepted')", refused_at="max(landed_at)"
        )
    )
    return (
        series_dates.filter("NOT supplied")
        .groupBy("folder", "file_name")
        .agg(
            *aliased_expressions(
                lost_dates="count(*)",
                first_lost="min(trade_date)",
                last_lost="max(trade_date)",
                last_refused_at="max(refused_at)",
            )
        )
    )


def compute_download_latency(validated_files: DataFrame) -> DataFrame:
    """Summarize, per product, the hours from each print's publication to its first arrival in an accepted file.

    ``missed_anchor`` counts prints that had not landed by the first as-of time at which they could have been used.
    """
    first_seen = (
        downloads.accepted_lines(validated_files)
        .groupBy(*downloads.SERIES_COLUMNS, "trade_date")
        .agg(
            *aliased_expressions(
                landed_at="min(landed_at)", utc_offset="max(utc_offset)"
            )
        )
    )
    latencies = with_columns(
        downloads.with_print_metadata(first_seen),
        hours="(unix_micros(landed_at) - unix_micros(settle_timestamp_utc)) / 3.6e9",
        missed=clock.first_as_of_date("landed_at")
        > clock.first_as_of_date("settle_timestamp_utc"),
    )
    return latencies.groupBy("market", "product").agg(
        *aliased_expressions(
            prints="count(*)",
            missed_anchor="count_if(missed)",
            mean_hours="avg(hours)",
            max_hours="max(hours)",
        )
    )


def _full_outer_join(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, which must include ``trade_date``, with partitions sized for both inputs.

    Rows are partitioned by week rather than by date, because consecutive rows of a series compress well.
    """
    partition_keys = ["week" if key == "trade_date" else key for key in keys]
    num_partitions = estimate_partitions(old, new)
    left, right = (
        with_columns(df, week="unix_date(trade_date) DIV 7").repartition(
            num_partitions, *partition_keys
        )
        for df in (old, new)
    )
    join_condition = " AND ".join(
        [
            *(f"a.{key} = b.{key}" for key in partition_keys),
            "datediff(a.trade_date, b.trade_date) = 0",
        ]
    )
    value_columns = [
        column for column in (*old.columns, *new.columns) if column not in keys
    ]
    joined = left.alias("a").join(right.alias("b"), expr(join_condition), "full")
    return joined.selectExpr(
        *(f"coalesce(a.{key}, b.{key}) AS {key}" for key in keys), *value_columns
    )


def merge_prints(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, both in the ``Prices.stacked`` schema, and add an ``outcome`` column.

    The outcome is 'kept', 'inserted', 'updated' or 'unchanged'. An unchanged price keeps its stored row and timestamp.
    """
    row_struct = "struct(product, delivery_month, settle_timestamp_utc, settle)"
    old, new = (
        prints.selectExpr(*PRINT_KEY, f"{row_struct} AS {alias}")
        for alias, prints in (("old", stored), ("new", incoming))
    )
    merged = with_columns(
        _full_outer_join(old, new, PRINT_KEY),
        survivor="IF(new IS NULL OR new.settle = old.settle, old, new)",
        outcome="""CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'
            WHEN new.settle = old.settle THEN 'unchanged' ELSE 'updated' END""",
    )
    return merged.select(*PRINT_KEY, "survivor.*", "outcome")


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows inserted, deleted or changed in price or staleness. Both panels must include ``dest_settle``."""
    inputs_struct = (
        "struct(dest_settle, freight_rate_usd_day, eurusd, max_staleness_days)"
    )
    before, after = (
        panel.selectExpr(
            *PANEL.key,
            f"{inputs_struct} AS {alias}",
            f"netback_usd_mmbtu AS {alias}_netback",
        )
        for alias, panel in (("old", old), ("new", new))
    )
    return (
        _full_outer_join(before, after, PANEL.key)
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *PANEL.key,
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind",
            "old_netback",
            "new_netback",
            "old.max_staleness_days AS old_staleness",
            "new.max_staleness_days AS new_staleness",
        )
    )
