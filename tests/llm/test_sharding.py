"""Test shard lookup table balance and stability, shard assignment and sharded writes."""

from __future__ import annotations

import numpy as np
import pytest

from keelmark.frames import create_local_dataframe
from keelmark.llm import queries
from keelmark.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.compare import assert_frames_equal, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    read_sample_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize(("shards", "slots"), [(1, 2), (7, 7), (64, 65_537)])
def test_equal_weight_shards_differ_by_at_most_one_slot(shards, slots):
    assert np.ptp(np.bincount(build_lookup_table(shards, slots), minlength=shards)) <= 1


def test_slot_counts_are_proportional_to_shard_weights():
    counts = np.bincount(build_lookup_table({0: 1.0, 1: 2.5, 3: 0.5}, 10_007))
    assert counts == pytest.approx(np.array([1.0, 2.5, 0.0, 0.5]) / 4 * 10_007, abs=2)


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = build_lookup_table(50)
    after = build_lookup_table({shard: 1.0 for shard in range(50) if shard != 17})
    assert 17 not in after
    assert (before != after)[before != 17].mean() < 0.02


@pytest.mark.parametrize(
    ("shards", "slots"), [(4, 100), (0, 7), (8, 7), ({0: 0.0}, 7), (4, 2**31 - 1)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_sharded_by_hash_slot_and_written_unchanged(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        (1, ""),
        (None, "no id"),
        (None, None),
        (-(2**63), "least"),
    ]
    docs = with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"), "shard"
    )
    lookup_table = build_lookup_table(5, 101)
    sharded_df = assign_shards(docs, lookup_table)
    assert "Exchange hashpartitioning" not in get_physical_plan(sharded_df)
    assert all(
        shard == lookup_table[slot]
        for shard, slot in values(sharded_df, "shard", "pmod(xxhash64(doc_id), 101)")
    )
    assert_frames_equal(
        sharded_df.drop("shard", "odd.name"), docs.drop("shard", "odd.name")
    )
    assert_frames_equal(
        write_shards(docs, lookup_table, str(tmp_path / "shards")).drop("odd.name"),
        sharded_df.drop("odd.name"),
    )
    assert (
        write_shards(
            make_corpus(spark, []), lookup_table, str(tmp_path / "empty")
        ).count()
        == 0
    )


def test_shards_query_assigns_each_sample_document_to_one_shard(spark, sample_dir):
    actual = values(
        queries.document_shards(spark, sample_dir), "doc_id", "n_bytes", "shard"
    )
    expected = sorted(
        (row["doc_id"], len(row["text"].encode()))
        for row in read_sample_rows(sample_dir, "documents")
    )
    assert [row[:2] for row in actual] == expected
    assert {row[2] for row in actual} == set(range(queries.SHARDS))
