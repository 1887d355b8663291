"""Test that physical plans stay scalable and that splitting hot keys does not change results."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import desc

from keelmark import schemas
from keelmark.cli import plans
from keelmark.frames import (
    with_columns,
    create_local_dataframe,
    session_with,
    shuffle_partitions,
)
from keelmark.jobs.building import panel_tables
from keelmark.operators import (
    alignment,
    downloads,
    exposure,
    pairs,
    panel,
    revisions,
    route_reports,
)
from keelmark.operators.components import connected_components
from keelmark.operators.ordering import add_global_row_number
from keelmark.operators.skew import salted_join
from keelmark.sources.scratch import materialize
from keelmark.sources.tables import Inputs
from keelmark.sources.views import ARB_SPREAD_VIEW
from tests.compare import assert_frames_equal, run_reference_query, values
from tests.odd_market import get_anchor_time, write_tables

LAZY_PLANS = (
    "aligned_prices",
    "arb_flips",
    "best_destination",
    "cargo_contract_schedule",
    "forward_netback_curve",
    "gate_lookahead",
    "gate_no_input",
    "netbacks_at_market_closes",
    "reconcile_store_with_files",
    "scenario_decision_changes",
    "settle_clock_calendar",
    "switching_plan",
    "tolerance_coverage",
)


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Simulate a cluster: disable auto-broadcast and partition coalescing, and write many small files."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.files.maxRecordsPerFile": "100",
    }
    return session_with(spark, settings)


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", LAZY_PLANS)
def test_no_cross_join_python_udf_or_unpartitioned_window(
    spark, odd_dir, explain, name
):
    plan = explain(plans()[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "key"),
    [("netback_risk", "route"), ("recent_flips", "pair_id"), ("cost_stack", "pair_id")],
)
def test_no_shuffle_after_fan_out_to_daily_rows(spark, odd_dir, explain, name, key):
    after_last_shuffle, last_shuffle = explain(plans()[name](spark, odd_dir)).split(
        " Exchange "
    )[:2]
    assert "BroadcastHashJoin [trade_month" in after_last_shuffle
    assert last_shuffle.startswith(f"hashpartitioning({key}")


def test_best_destination_shuffles_only_top_two_per_shard(spark, odd_dir, explain):
    _, before_last_shuffle, previous_shuffle = explain(
        plans()["best_destination"](spark, odd_dir)
    ).split(" Exchange ")[:3]
    assert re.search(
        r"Filter \(place#\d+ <= 2\)[\s\S]*BroadcastHashJoin \[trade_month",
        before_last_shuffle,
    )
    assert previous_shuffle.startswith("hashpartitioning(heat")


def test_scans_prune_columns_and_push_down_filters(spark, odd_dir, explain):
    assert "body" not in explain(plans()["contract_catalog"](spark, odd_dir))
    assert (
        explain(plans()["knowable_at_audit"](spark, odd_dir)).count(
            "PushedFilters: [In(trade_date"
        )
        == 3
    )


def test_sharding_all_products_with_shared_buckets_preserves_results(
    cluster_like, odd_dir, monkeypatch
):
    monkeypatch.setattr(alignment, "VOYAGES_PER_SHARD", 1)
    monkeypatch.setattr(alignment, "DEMAND_BUCKETS", 4)
    inputs = Inputs(cluster_like, odd_dir)
    panel_df = materialize(panel.netback_panel(inputs.routes, inputs.prices))
    assert_frames_equal(panel_df, run_reference_query("netback_panel", odd_dir))
    assert_frames_equal(
        pairs.arb_spread(pairs.join_sides_to_panel(inputs.pairs, panel_df)),
        run_reference_query("arb_spread", odd_dir),
    )


def test_version_history_merges_across_partitions(cluster_like, odd_dir):
    inputs = Inputs(cluster_like, odd_dir)
    assert_frames_equal(
        revisions.build_version_history(inputs.files, inputs.products),
        run_reference_query("price_revision_history", odd_dir),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_across_partitions(cluster_like, how):
    skewed_df = cluster_like.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END AS key", "id"
    )
    other_df = cluster_like.range(0, 40_000, 2).selectExpr(
        "id % 20000 AS key", "id AS other_id"
    )
    joined_df = salted_join(skewed_df, other_df, ["key"], how)
    assert_frames_equal(joined_df, skewed_df.join(other_df, "key", how))
    assert_balanced_partitions(joined_df)


def assert_balanced_partitions(df) -> None:
    """Assert that no output partition has more than twice the mean row count."""
    partition_sizes = Counter(values(df, "spark_partition_id()"))
    assert max(
        partition_sizes.values()
    ) <= 2 * partition_sizes.total() / shuffle_partitions(df.sparkSession)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed dataset in which a third of the files, routes and pair sides each share one key."""
    day = date(2024, 1, 2)
    landed_at = get_anchor_time(date(2024, 1, 2))
    tables = {}

    def get_skewed_key(index: int) -> int:
        return index % 3 and index % 1_000

    tables[schemas.MARKET_PRODUCTS] = [
        (f"P{n}", "lng", "USD/MMBtu", "UTC", 600, 0, 0) for n in range(1_000)
    ]
    tables[schemas.PRICE_FILES] = [
        (n, "lng", f"P{get_skewed_key(n)}G2024.csv", landed_at, f"{day},{n}\n")
        for n in range(3_000)
    ]
    tables[schemas.ROUTES] = [
        (f"r{n}", *[f"P{get_skewed_key(n)}"] * 2, 5, 0, 0, False, "port", None)
        for n in range(1_000)
    ]
    tables[schemas.ROUTE_PAIRS] = [
        (n, f"r{get_skewed_key(n)}", f"r{get_skewed_key(n + 1)}") for n in range(3_000)
    ]
    tables[schemas.LNG_FUTURES] = tables[schemas.FREIGHT_FUTURES] = [
        (f"P{n}", f"P{n}G2024", date(2024, 2, 1), day, landed_at, 10.0 + n)
        for n in range(1_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        tables | {schemas.FX_RATES: [], schemas.SCENARIOS: []},
    )


def judged_files(inputs):
    return downloads.judge_files(inputs.files, inputs.products).select(
        "file_id", "verdict"
    )


def paired_routes(inputs):
    return pairs._join_pair_routes(inputs.pairs, inputs.routes)


def stored_sides(inputs):
    return pairs.join_sides_to_panel(
        inputs.pairs, materialize(panel.netback_panel(inputs.routes, inputs.prices))
    )


def joined_in_the_view(inputs):
    ctes, _ = ARB_SPREAD_VIEW.split("\nSELECT")
    panel_df = materialize(panel.netback_panel(inputs.routes, inputs.prices))
    (join_clause,) = re.findall("FROM dealt .*", ARB_SPREAD_VIEW)
    return inputs.spark.sql(
        f"{ctes} SELECT pair_id, route {join_clause}",
        netback_panel=panel_df,
        route_pairs=inputs.pairs,
    )


def exposed_to_spikes(inputs):
    spikes_df = materialize(
        inputs.futures.selectExpr(
            "market", "contract", "trade_date", "settle", "1D AS local_median"
        )
    )
    return route_reports.compute_spike_exposure(
        panel.price_routes(inputs.routes, inputs.prices), inputs.routes, spikes_df
    )


@pytest.mark.parametrize(
    "join",
    [judged_files, paired_routes, stored_sides, joined_in_the_view, exposed_to_spikes],
)
def test_joins_split_hot_key_and_preserve_results(spark, cluster_like, hot_dir, join):
    joined_df = join(Inputs(cluster_like, hot_dir))
    assert_balanced_partitions(joined_df)
    assert_frames_equal(joined_df, join(Inputs(spark, hot_dir)))


def test_feed_health_stream_splits_hot_product_key(cluster_like, hot_dir, monkeypatch):
    original_judge_files = downloads.judge_files
    batches = []

    def validate_and_assert_balanced(files, products):
        batches.append(original_judge_files(files, products))
        assert_balanced_partitions(batches[-1])
        return batches[-1]

    monkeypatch.setattr(downloads, "judge_files", validate_and_assert_balanced)
    assert_frames_equal(
        plans()["stream_feed_health"](cluster_like, hot_dir),
        run_reference_query("stream_feed_health", hot_dir),
    )
    assert batches


def test_plans_avoid_redundant_joins_scans_and_shuffles(spark, odd, explain):
    assert "Join" not in explain(plans()["arb_spread"](spark, odd.folder))
    route_scans = re.findall(
        r"FileScan parquet \[route.*",
        explain(plans()["benchmark_arb"](spark, odd.folder)),
    )
    assert route_scans and all("In(route" in scan for scan in route_scans)
    assert (
        explain(
            revisions.build_version_history(odd.read(schemas.PRICE_FILES), odd.products)
        ).count(" Exchange ")
        == 3
    )
    lines_df = downloads.parse_deduplicated_files(
        odd.read(schemas.PRICE_FILES),
        materialize(downloads.find_duplicate_file_ids(odd.file_listing)),
    )
    _, shuffle_subplan = explain(lines_df).split(" Exchange ")
    assert "LeftSemi" in shuffle_subplan and "LeftAnti" not in shuffle_subplan
    with panel_tables(odd.routes, alignment.MarketData.of(odd.prices)) as tables:
        assert "rangepartitioning" not in explain(tables[schemas.PANEL])
        assert (
            len(
                set(
                    values(tables[schemas.PANEL], "spark_partition_id()", "trade_month")
                )
            )
            <= 7
        )


def test_scenario_comparison_scales_to_1001_scenarios(odd):
    base_df = odd.scenarios.filter("scenario = 'base'")
    scenarios_df = with_columns(
        with_columns(base_df, n="explode(sequence(0, 1000))"),
        scenario="string(n)",
        canal_factor="n / 100",
    ).drop("n")
    changes_df = pairs.compare_scenario_decisions(
        odd.pairs.filter("pair_id = 1"), odd.routes, odd.prices, scenarios_df
    )
    arb_deltas = dict(
        values(changes_df, "int(scenario)", "mean_standard_arb - mean_scenario_arb")
    )
    assert arb_deltas == pytest.approx({n: (n / 100 - 1) / 3.5 for n in range(1_001)})
    assert values(changes_df.filter("scenario = '100'"), "to_asia", "to_europe") == [
        (0, 0)
    ]


def test_global_row_numbers_are_consecutive_across_files(cluster_like):
    numbered_df, count = add_global_row_number(
        cluster_like.range(5_000), [desc("id")], "place", materialize
    )
    assert count == 5_000
    assert values(numbered_df, "place", "id") == [
        (row_number, 5_000 - row_number) for row_number in range(1, 5_001)
    ]


def make_chain_and_star_routes(spark, length: int):
    chain = [(f"chain{n:04}", f"d{n // 2}", f"f{(n + 1) // 2}") for n in range(length)]
    star = [(f"star{n:04}", "hub", f"s{n}") for n in range(length)]
    rows = [*chain, *star, ("alone", "f0", "d0")]
    return create_local_dataframe(
        spark,
        random.Random(0).sample(rows, len(rows)),
        "route string, dest_product string, freight_product string",
    )


@pytest.mark.parametrize(("session", "length"), [("spark", 1_000), ("cluster_like", 6)])
def test_exposure_groups_converge_in_few_iterations_on_long_chain(
    request, session, length
):
    spark = request.getfixturevalue(session)
    edge_dfs = []

    def record_and_materialize(df):
        if df.columns == ["a", "b"]:
            edge_dfs.append(df)
        return materialize(df)

    groups_df = exposure.find_exposure_groups(
        make_chain_and_star_routes(spark, length), record_and_materialize
    )
    assert Counter(
        values(
            groups_df,
            "group_route",
            "group_routes",
            "dest_products",
            "freight_products",
        )
    ) == {
        ("alone", 1, 1, 1): 1,
        ("chain0000", length, length // 2, length // 2 + 1): length,
        ("star0000", length, 1, length): length,
    }
    assert len(edge_dfs) < 25


def test_connected_components_converge_to_smallest_node_id(spark):
    edges_df = spark.range(600).selectExpr("id AS a", "id + 3 AS b")
    assert values(connected_components(edges_df, materialize), "node", "component") == [
        (n, n % 3) for n in range(603)
    ]
