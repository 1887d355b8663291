"""Test that large file batches are validated in many small tasks, limiting the rows each task writes to a shuffle."""

from __future__ import annotations

from datetime import date

import pytest

from keelmark.frames import (
    ROW_EXPANSION,
    estimated_bytes,
    create_local_dataframe,
    session_with,
)
from keelmark.jobs import loading
from keelmark.operators import downloads
from keelmark.schemas import PRICE_FILES
from keelmark.sources.scratch import materialize
from keelmark.sources.tables import Inputs
from tests.compare import assert_frames_equal, values
from tests.odd_market import get_anchor_time

with_and_without_broadcast = pytest.mark.parametrize("threshold", ["10m", "-1"])


def make_inputs(spark, folder: str, threshold: str = "10m") -> Inputs:
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.shuffle.partitions": "16",
    }
    return Inputs(session_with(spark, conf), folder)


def patch_line_task_size(monkeypatch, files_df, num_tasks: int) -> None:
    monkeypatch.setattr(
        loading, "LINE_TASK", estimated_bytes(files_df) * ROW_EXPANSION // num_tasks
    )


@with_and_without_broadcast
def test_partition_count_scales_with_input_size_not_core_count(
    spark, odd_dir, monkeypatch, threshold
):
    inputs = make_inputs(spark, odd_dir, threshold)
    for num_tasks in 6, 12:
        patch_line_task_size(monkeypatch, inputs.files, num_tasks)
        with loading.gated(inputs.files, inputs.products) as validated_df:
            assert validated_df.rdd.getNumPartitions() == num_tasks


def test_repartitioned_files_are_not_shuffled_twice(
    spark, odd_dir, monkeypatch, capsys
):
    inputs = make_inputs(spark, odd_dir)
    patch_line_task_size(monkeypatch, inputs.files, 12)
    with loading.gated(inputs.files, inputs.products) as validated_df:
        validated_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


@with_and_without_broadcast
def test_validation_of_null_empty_and_duplicate_files_is_independent_of_batch_size(
    spark, odd_dir, monkeypatch, threshold
):
    inputs = make_inputs(spark, odd_dir, threshold)
    landed_at = get_anchor_time(date(2023, 5, 5))
    # Synthetic downloads.
    rows = [
        *[(1, "lng", "TTFM2023.csv", landed_at, "2023-05-02,35\n2023-05-03,36\n")] * 2,
        (None, "lng", "TTFM2023.csv", landed_at, "2023-05-03,37\n2023-05-04,38\n"),
        (2, "lng", "TTFM2023.csv", None, "2023-05-04,39\n"),
        (3, "lng", "TTFM2023.csv", landed_at, None),
        (4, "lng", "TTFM2023.csv", landed_at, ""),
        (5, "lng", None, landed_at, "2023-05-02,40\n"),
    ]
    files_df = materialize(create_local_dataframe(inputs.spark, rows, PRICE_FILES.ddl))
    expected_df = materialize(downloads.judge_files(files_df, inputs.products))
    patch_line_task_size(monkeypatch, files_df, 12)
    with loading.gated(files_df, inputs.products) as validated_df:
        assert values(validated_df, "file_id", "verdict") == values(
            expected_df, "file_id", "verdict"
        )
        assert_frames_equal(
            downloads.refused_files(validated_df), downloads.refused_files(expected_df)
        )
        assert values(downloads.get_latest_prints(validated_df), "settle") == [
            35,
            36,
            38,
        ]
