"""Memory-bound steps use more partitions as their input outgrows one task, without changing their results."""

from __future__ import annotations

import re

import pytest

from keelmark.cli import plans
from keelmark.frames import estimate_partitions, session_with
from keelmark.jobs import exports
from keelmark.models import profiles, proxies, suspect_series
from keelmark.operators import alignment, downloads, gates, panel, revisions, series
from keelmark.schemas import Table
from keelmark.sources.scratch import materialize
from keelmark.sources.tables import Inputs
from keelmark.streaming import files
from tests.compare import assert_frames_equal, run_reference_query

SHUFFLE_PARTITIONS = 2


def session_with_partition_size(spark, size: str):
    return session_with(
        spark,
        {
            "spark.sql.shuffle.partitions": SHUFFLE_PARTITIONS,
            "spark.sql.files.maxPartitionBytes": size,
        },
    )


@pytest.fixture(scope="module")
def large(spark, data_root) -> Inputs:
    """Input tables that are large relative to the session's maximum partition size."""
    return Inputs(session_with_partition_size(spark, "256k"), f"{data_root}/sf0.001")


@pytest.fixture
def shuffles(capsys):
    def get_hash_shuffles(df) -> list[tuple[str, int]]:
        """Return the keys and partition count of each hash shuffle in the plan, last shuffle first."""
        df.explain()
        matches = re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), ", capsys.readouterr().out
        )
        return [(re.sub(r"#\w+", "", keys), int(count)) for keys, count in matches]

    return get_hash_shuffles


def run_plan(name: str, inputs: Inputs):
    return plans()[name](inputs.spark, inputs.folder)


def test_partition_estimate_scales_with_sum_of_table_sizes_not_product(large):
    small_df, large_df = (
        materialize(large.spark.range(num_rows).selectExpr("xxhash64(id) AS id"))
        for num_rows in (10_000, 100_000)
    )
    assert estimate_partitions(large_df) == pytest.approx(
        10 * estimate_partitions(small_df), rel=0.2
    )
    assert (
        estimate_partitions(small_df.join(large_df, "id"))
        == estimate_partitions(small_df, large_df)
        < 2 * estimate_partitions(large_df)
    )
    assert (
        estimate_partitions(large.spark.createDataFrame(small_df.rdd, small_df.schema))
        == SHUFFLE_PARTITIONS
    )


def test_comparison_partitions_scale_with_scenario_count(large, shuffles):
    changes_df = run_plan("scenario_decision_changes", large)
    assert (
        dict(shuffles(changes_df))["pair_id"]
        > 4 * dict(shuffles(run_plan("arb_flips", large)))["pair_id"]
    )


def test_flat_price_run_partitions_scale_with_input_size(large, shuffles):
    runs_df = run_plan("flat_price_runs", large)
    assert [count > SHUFFLE_PARTITIONS for _, count in shuffles(runs_df)] == [True]
    assert_frames_equal(runs_df, run_reference_query("flat_price_runs", large.folder))


def test_file_curve_join_shuffles_by_month_and_scales_with_input_size(
    large, shuffles, monkeypatch
):
    captured_shuffles = []
    monkeypatch.setattr(
        suspect_series,
        "materialize",
        lambda df: captured_shuffles.extend(shuffles(df)) or materialize(df),
    )
    run_plan("suspect_series_score", large)
    assert not any("trade_date" in keys for keys, _ in captured_shuffles)
    assert (
        min(count for keys, count in captured_shuffles if "trade_month" in keys)
        > SHUFFLE_PARTITIONS
    )


def test_print_merge_and_panel_diff_partitions_scale_with_input_size(large, shuffles):
    incoming_df = downloads.get_latest_prints(
        downloads.judge_files(large.files, large.products)
    )
    panel_df = panel.price_routes(large.routes, large.prices)
    for result_df in revisions.merge_prints(
        large.prices.stacked(), incoming_df
    ), revisions.panel_changes(panel_df, panel_df):
        assert shuffles(result_df)[0][1] > SHUFFLE_PARTITIONS


def test_count_keys_does_not_shuffle_by_date_for_undated_table(spark, shuffles):
    table = Table(
        "changes", "route string, trade_date date", key=("route", "trade_date")
    )
    df = spark.range(500).selectExpr(
        "string(id % 2) AS route", "date_from_unix_date(int(id % 400) - 99) trade_date"
    )
    counts_df = gates.count_keys(df, table)
    assert not any("trade_date" in keys for keys, _ in shuffles(counts_df))
    assert counts_df.collect() == [("", 400, 100)]


def test_partitioned_scenario_write_tasks_scale_with_input_size(spark, large):
    netbacks_df = run_plan(
        "scenario_netbacks",
        Inputs(session_with_partition_size(spark, "4m"), large.folder),
    )
    assert (
        sum("scenario=base/" in path for path in netbacks_df.inputFiles())
        > SHUFFLE_PARTITIONS
    )
    assert_frames_equal(
        netbacks_df, run_reference_query("scenario_netbacks", large.folder)
    )


def test_front_month_return_partitions_scale_with_input_size(large, shuffles):
    returns_df = run_plan("front_month_returns", large)
    assert min(count for _, count in shuffles(returns_df)) > SHUFFLE_PARTITIONS
    assert_frames_equal(
        returns_df, run_reference_query("front_month_returns", large.folder)
    )


def test_return_profile_partitions_scale_with_input_size(spark, sample_dir):
    returns_df = run_plan(
        "front_month_returns",
        Inputs(session_with_partition_size(spark, "1m"), sample_dir),
    )
    assert (
        len(profiles.ReturnProfiles.of(returns_df).rows.inputFiles())
        > SHUFFLE_PARTITIONS
    )


def test_proxy_search_partitions_scale_with_block_pair_count(
    spark, sample_dir, shuffles
):
    returns_df = materialize(
        run_plan(
            "front_month_returns",
            Inputs(session_with_partition_size(spark, "128m"), sample_dir),
        )
    )
    proxies_df = proxies.find_proxy_products(returns_df, block_rows=8)
    assert dict(shuffles(proxies_df))["cell, row, column"] > SHUFFLE_PARTITIONS


def test_upsert_outcome_join_uses_single_shuffle_scaled_to_input_size(
    spark, large, shuffles
):
    merged_df = run_plan(
        "upsert_price_store",
        Inputs(session_with_partition_size(spark, "1m"), large.folder),
    )
    assert [count > SHUFFLE_PARTITIONS for _, count in shuffles(merged_df)] == [True]
    assert_frames_equal(
        merged_df, run_reference_query("upsert_price_store", large.folder)
    )


def test_breakeven_laden_days_partitions_scale_with_daily_row_count(large, shuffles):
    breakeven_df = run_plan("breakeven_laden_days", large)
    assert dict(shuffles(breakeven_df))["pair_id"] > SHUFFLE_PARTITIONS
    assert_frames_equal(
        breakeven_df, run_reference_query("breakeven_laden_days", large.folder)
    )


def test_volatility_reuses_partitioning_of_returns(large, shuffles):
    volatility_df = run_plan("ewma_volatility", large)
    assert shuffles(volatility_df) == shuffles(run_plan("front_month_returns", large))
    assert_frames_equal(
        volatility_df, run_reference_query("ewma_volatility", large.folder)
    )


def test_export_sort_and_write_tasks_scale_with_input_size(large, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        exports,
        "materialize",
        lambda df: staged_dfs.append(materialize(df)) or staged_dfs[-1],
    )
    export_df = run_plan("ordered_panel_export", large)
    assert (
        min(len(df.inputFiles()) for df in (*staged_dfs, export_df))
        > SHUFFLE_PARTITIONS
    )
    assert_frames_equal(
        export_df, run_reference_query("ordered_panel_export", large.folder)
    )


def test_get_latest_prints_repartitions_before_sorting(large, shuffles, capsys):
    prints_df = downloads.get_latest_prints(
        downloads.judge_files(large.files, large.products)
    )
    assert shuffles(prints_df)[0][1] > SHUFFLE_PARTITIONS
    prints_df.explain()
    _, plan_before_last_shuffle = capsys.readouterr().out.split(" Exchange ", 1)
    assert "Sort" not in plan_before_last_shuffle


def test_lost_prints_partitions_scale_with_line_count(large, shuffles):
    lost_prints_df = run_plan("lost_prints", large)
    assert shuffles(lost_prints_df)[1][1] > SHUFFLE_PARTITIONS
    assert_frames_equal(
        lost_prints_df, run_reference_query("lost_prints", large.folder)
    )


def test_breakeven_terms_partitions_scale_with_daily_row_count(spark, large, shuffles):
    terms_df = run_plan("breakeven_terms", large)
    assert dict(shuffles(terms_df))["pair_id"] > SHUFFLE_PARTITIONS
    assert_frames_equal(
        terms_df, run_plan("breakeven_terms", Inputs(spark, large.folder)), 0
    )


@pytest.fixture
def large_splits(spark, large) -> Inputs:
    """The same tables as `large`, in a session whose file split size is big enough to hold each table."""
    return Inputs(session_with_partition_size(spark, "1g"), large.folder)


def test_returns_sort_uses_small_partitions_regardless_of_split_size(
    large_splits, shuffles, monkeypatch
):
    monkeypatch.setattr(series, "SMALL_TASK", 256 << 10)
    returns_df = run_plan("front_month_returns", large_splits)
    assert min(count for _, count in shuffles(returns_df)) > SHUFFLE_PARTITIONS
    assert_frames_equal(
        returns_df, run_reference_query("front_month_returns", large_splits.folder)
    )


def test_volatility_sorts_returns_only_once(large, capsys):
    def count_sorts(name: str) -> int:
        run_plan(name, large).explain()
        return capsys.readouterr().out.count(" Sort [")

    assert count_sorts("ewma_volatility") == count_sorts("front_month_returns") + 1


def test_pair_price_book_join_partitions_scale_with_input_size(large, shuffles):
    partition_counts = [
        count
        for keys, count in shuffles(run_plan("breakeven_laden_days", large))
        if "_contract, shard" in keys
    ]
    assert len(partition_counts) == 4 and min(partition_counts) > SHUFFLE_PARTITIONS


def test_side_comparison_uses_small_partitions_regardless_of_split_size(
    large, large_splits, shuffles, monkeypatch
):
    monkeypatch.setattr(alignment, "SMALL_TASK", 256 << 10)
    terms_df = run_plan("breakeven_terms", large_splits)
    assert dict(shuffles(terms_df))["pair_id"] > SHUFFLE_PARTITIONS
    assert_frames_equal(terms_df, run_plan("breakeven_terms", large), 0)
