"""Tests for helpers shared by several corpus operators."""

from __future__ import annotations

import subprocess
import sys
from functools import partial

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from keelmark.llm import batches, prefilter
from keelmark.llm.near_duplicates import shingle_set
from tests.compare import values


@pytest.mark.parametrize(
    ("words", "most"), [(prefilter.FILTER_WORDS, 1_010), (2, 20_000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", words)
    candidate_ids = values(
        prefilter.bloom_prefilter(
            spark.range(20_000), spark.range(0, 20_000, 20), "id"
        ),
        "id",
    )
    assert set(candidate_ids) >= set(range(0, 20_000, 20))
    assert len(candidate_ids) == len(set(candidate_ids)) <= most


def test_slices_are_bounded_and_never_split_a_text(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1_000)
    texts = [b"x" * size for size in (0, 400, 400, 400, 5_000, 1, *[0] * 100)]
    slices = list(
        batches.text_slices([pa.array([None, *texts]), pa.array([], pa.binary())])
    )
    assert [text for part in slices for text in part] == [b"", *texts]
    assert all(sum(map(len, part[:-1])) < 1_000 and len(part) < 20 for part in slices)


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['keelmark'] = None; print(pickle.load(sys.stdin.buffer)())"
    task = cloudpickle.dumps(partial(shingle_set, b"A b", 2))
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=task,
        capture_output=True,
        cwd=tmp_path,
        check=True,
    )
    assert result.stdout.strip() == b"{b'a b'}"
