"""Tests for source targets against a reference redistribution, and for splitting tree and mixing invariants."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from math import ceil

import numpy as np
import pytest

from keelmark.frames import create_local_dataframe
from keelmark.llm import mixing, queries
from keelmark.llm.splitting_tree import permute_indices, split_quotas
from tests.compare import assert_frames_equal, collect_records, values
from tests.llm.corpus import read_sample_rows, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(
    totals: dict[str | None, int],
) -> dict[str | None, float]:
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        remaining_budget = 1.5 * sum(totals.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in weights if shares[source] > 2 * totals[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * totals[source]
            del weights[source]
    return targets


def check_report(report: list[dict], docs: list[dict]) -> None:
    sizes = {row["doc_id"]: len((row["text"] or "").encode().split()) for row in docs}
    assert (
        len(report) == len(sizes)
        and {row["doc_id"]: row["size"] for row in report} == sizes
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row["source"]].append(row)
    totals = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_redistributed_targets(totals).items():
        rows = by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (totals[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        epochs = {row["taken"] / row["size"] for row in rows if row["size"]}
        assert epochs <= {0, 1} or epochs <= {1, 2}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permutation_can_be_computed_in_slices(size):
    permutation = permute_indices(np.arange(size), size, [1, 2])
    assert sorted(permutation) == list(range(size))
    assert (
        permute_indices(np.arange(size // 2, size), size, [1, 2]).tolist()
        == permutation[size // 2 :].tolist()
    )
    assert size < 100 or abs(np.corrcoef(permutation, np.arange(size))[0, 1]) < 0.1


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_split_quotas_yields_exact_totals_balanced_shards_and_disjoint_ranges(shards):
    quotas = np.array([100, 0, 1, 37])
    leaves = list(split_quotas(quotas, shards, range(shards), [0]))
    offsets, counts = (np.array([leaf[i] for leaf in leaves]) for i in (1, 2))
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    ((_, _, last_shard_counts),) = split_quotas(
        quotas, shards, range(shards - 1, shards + 9), [0]
    )
    assert (last_shard_counts == counts[-1]).all()


def test_shard_counts_follow_hypergeometric_distribution():
    counts = [
        next(split_quotas(np.array([300, 700]), 10, range(6, 7), [seed]))[2][0]
        for seed in range(2_000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


def test_source_mix_meets_all_targets_on_sample_data(spark, sample_dir):
    report = collect_records(queries.source_mix(spark, sample_dir))
    check_report(report, read_sample_rows(sample_dir, "documents"))
    assert sum(row["taken"] for row in report) == pytest.approx(
        1.5 * sum(row["size"] for row in report), rel=0.005
    )


def test_mix_handles_source_skew_and_edge_cases_across_blocks_shards_and_trees(
    no_broadcast, monkeypatch
):
    for name, value in {
        "SOURCES_PER_TREE": 4,
        "SHARDS_PER_TASK": 3,
        "BLOCKS_PER_STRETCH": 5,
    }.items():
        monkeypatch.setattr(mixing, name, value)
    sources = ["hot", "hot", "hot", "hot", None, "", "Z", "é", "￿", "😀"]
    rows = [
        (doc_id, sources[doc_id % 10], "word " * (1 + doc_id * 7 % 23))
        for doc_id in range(1_500)
    ]
    rows += [
        (-1, "silent", None),
        (-2, "silent", " "),
        (-3, "long", "word " * 2_000),
        (None, "hot", "no id"),
    ]
    docs = create_local_dataframe(no_broadcast, rows, DOCUMENTS_SCHEMA)
    sizes = mixing.document_sizes(docs)
    targets = queries.mix_targets(sizes)
    layout = mixing.Layout(shard_words=3_000, block_words=100)
    plan = mixing.plan_mix(sizes, targets, layout)
    check_report(
        collect_records(mixing.mix_report(sizes, targets, plan)), collect_records(docs)
    )
    assert_frames_equal(mixing.plan_mix(sizes.repartition(3), targets, layout), plan)

    mixed_rows = collect_records(
        mixing.mix_documents(with_clashing_columns(docs, "shard", "takes"), plan)
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        values(plan, "doc_id")
    )
    assert all(row["takes"] == row["size"] == "mine" for row in mixed_rows)
    shards = [list(group) for _, group in groupby(mixed_rows, lambda row: row["shard"])]
    assert (
        len(shards)
        == len({row["shard"] for row in mixed_rows})
        == ceil(1.5 * sum(values(sizes, "size")) / 3_000)
    )
    assert all(
        len(list(groupby(row["source"] for row in shard))) > len(shard) / 2
        for shard in shards
    )


def test_mix_handles_custom_weights_duplicate_rows_and_budget_above_epoch_cap(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "b", "x"),
        (3, "unweighted", "x"),
        (4, "zero", "x"),
    ]
    docs = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    sizes = mixing.document_sizes(docs)
    weights = create_local_dataframe(
        spark, [("a", 1.0), ("b", 5.0), ("zero", 0.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    targets = mixing.source_targets(sizes, weights, share=100, max_epochs=3)
    assert values(targets, "source", "target") == [
        ("a", 12),
        ("b", 3),
        ("unweighted", 0),
        ("zero", 0),
    ]
    assert (
        values(mixing.mix_documents(docs, mixing.plan_mix(sizes, targets)), "doc_id")
        == [1] * 6 + [2] * 3
    )


def test_empty_input_returns_no_rows(spark):
    sizes = mixing.document_sizes(create_local_dataframe(spark, [], DOCUMENTS_SCHEMA))
    targets = queries.mix_targets(sizes)
    assert (
        collect_records(
            mixing.mix_report(sizes, targets, mixing.plan_mix(sizes, targets))
        )
        == []
    )
