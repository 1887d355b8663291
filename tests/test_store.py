from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from keelmark.errors import ConstraintViolationError
from keelmark.frames import create_local_dataframe, session_with
from keelmark.schemas import FX_RATES, Table
from keelmark.sources.scratch import new_scratch_path
from keelmark.sources.store import PARTITION_GRAINS, MAX_OPEN_PARTITIONS
from tests.compare import values

NOTES_TABLE = Table(
    "notes",
    "name string, day date, amount double, remark string",
    ("name", "day"),
    ("remark",),
    "day",
)
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
LEAP_DAY = date(2024, 2, 29)
INITIAL_ROWS = [
    ("a", JANUARY, 1.0),
    ("a", FEBRUARY, 2.0),
    ("a", LEAP_DAY, 3.0),
    ("b", LEAP_DAY, 4.0),
]


def make_notes_df(spark, rows):
    return create_local_dataframe(
        spark, [(*row, None) for row in rows], NOTES_TABLE.ddl
    )


def read_notes(snapshot):
    return values(snapshot.read(NOTES_TABLE), "name", "day", "amount")


def publish_initial_snapshot(store):
    txn = store.draft()
    txn.replace(NOTES_TABLE, make_notes_df(store.spark, INITIAL_ROWS))
    return txn.publish()


def test_transaction_is_isolated_until_published_and_preserves_old_snapshots(
    spark, store
):
    initial_snapshot = publish_initial_snapshot(store)
    txn = store.draft()
    txn.replace(NOTES_TABLE, make_notes_df(spark, INITIAL_ROWS[:1]))
    assert (read_notes(txn), read_notes(store.current())) == (
        INITIAL_ROWS[:1],
        INITIAL_ROWS,
    )
    txn.publish()
    assert (read_notes(store.current()), read_notes(initial_snapshot)) == (
        INITIAL_ROWS[:1],
        INITIAL_ROWS,
    )


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        (INITIAL_ROWS[0], "duplicate"),
        (("c", JANUARY, None), "null"),
        (("c", None, 1.0), "null"),
    ],
)
def test_rejects_constraint_violations(spark, store, extra, complaint):
    with pytest.raises(ConstraintViolationError, match=complaint):
        store.draft().replace(NOTES_TABLE, make_notes_df(spark, [*INITIAL_ROWS, extra]))
    assert read_notes(store.current()) == []


@pytest.mark.parametrize("grain", PARTITION_GRAINS)
def test_replace_overwrites_only_specified_dates(spark, store, grain):
    before = publish_initial_snapshot(replace(store, grain=grain))
    txn = store.draft()
    txn.replace(
        NOTES_TABLE,
        make_notes_df(spark, [("b", FEBRUARY, 6.0), ("b", LEAP_DAY, 7.0)]),
        {FEBRUARY, LEAP_DAY},
    )
    txn.replace(NOTES_TABLE, make_notes_df(spark, [("c", LEAP_DAY, 5.0)]), {LEAP_DAY})
    after = txn.publish()
    assert read_notes(after) == [
        INITIAL_ROWS[0],
        ("b", FEBRUARY, 6.0),
        ("c", LEAP_DAY, 5.0),
    ]
    assert values(before.read(NOTES_TABLE, {FEBRUARY}), "amount") == [2.0]
    assert [
        part.day
        for part in set(before.parts(NOTES_TABLE)) & set(after.parts(NOTES_TABLE))
    ] == [str(JANUARY)]
    assert after.row_counts() == {"notes": 3}


def test_partitioned_write_avoids_sort(spark, store, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []
    original_conf = spark.conf.getAll

    def write_and_capture_plan(writer, path):
        original_write(writer, path)
        session = writer._df.sparkSession
        session.read.parquet(path).createOrReplaceTempView("folders")
        plans.append(
            session.sql(
                "EXPLAIN INSERT INTO folders SELECT * FROM {rows}", rows=writer._df
            )
            .first()
            .plan
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    assert read_notes(publish_initial_snapshot(store)) == INITIAL_ROWS
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in plans] == [(True, False)]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("days", [0, 3, 2 * MAX_OPEN_PARTITIONS])
def test_writes_one_file_per_partition_for_interleaved_rows(spark, store, days):
    rows = [
        (name, JANUARY + timedelta(offset), float(offset))
        for name in "ab"
        for offset in range(days)
    ]
    txn = replace(store, grain="day").draft()
    txn.replace(NOTES_TABLE, make_notes_df(spark, rows))
    assert read_notes(txn) == rows
    assert len(txn.read(NOTES_TABLE).inputFiles()) == days


def test_upsert_replaces_by_key_and_append_keeps_existing_rows(spark, store):
    publish_initial_snapshot(store)
    txn = store.draft()
    txn.upsert(
        NOTES_TABLE,
        {LEAP_DAY},
        make_notes_df(spark, [("b", LEAP_DAY, 5.0), ("c", LEAP_DAY, 6.0)]),
    )
    txn.append(
        NOTES_TABLE, make_notes_df(spark, [("c", LEAP_DAY, 7.0), ("d", JANUARY, 8.0)])
    )
    assert read_notes(txn) == [
        *INITIAL_ROWS[:3],
        ("b", LEAP_DAY, 5.0),
        ("c", LEAP_DAY, 6.0),
        ("d", JANUARY, 8.0),
    ]


def test_upsert_rejects_rows_outside_specified_dates(spark, store):
    publish_initial_snapshot(store)
    with pytest.raises(ConstraintViolationError, match="outside"):
        store.draft().upsert(
            NOTES_TABLE, {LEAP_DAY}, make_notes_df(spark, INITIAL_ROWS[:1])
        )


def test_unused_folders_lists_paths_unreferenced_by_retained_versions(spark, store):
    initial_snapshot = publish_initial_snapshot(store)
    abandoned_txn, txn = store.draft(), store.draft()
    abandoned_txn.replace(NOTES_TABLE, make_notes_df(spark, INITIAL_ROWS[:1]))
    txn.replace(
        NOTES_TABLE, make_notes_df(spark, INITIAL_ROWS[2:]), {FEBRUARY, LEAP_DAY}
    )
    txn.publish()
    unpublished_path = (
        f"{store.root}/{abandoned_txn.parts(NOTES_TABLE)[0].path}".removesuffix(
            "/period=2024-01"
        )
    )
    superseded_path = (
        f"{store.root}/{initial_snapshot.parts(NOTES_TABLE, {LEAP_DAY})[0].path}"
    )
    assert store.unused_folders() == sorted([unpublished_path, superseded_path])
    assert store.unused_folders(keep_versions=2) == [unpublished_path]


def test_rejects_second_concurrent_writer(store):
    first_txn = store.draft()
    second_txn = store.draft()
    first_txn.publish()
    with pytest.raises(FileExistsError):
        second_txn.publish()


def test_extreme_values_round_trip_across_session_time_zones(spark, store):
    fx_rows = [
        (date(1678, 1, 1), datetime(1678, 1, 2, 21, 56, 2, tzinfo=UTC), 5e-324),
        (date(2261, 12, 31), datetime(2262, 1, 1, 22, 0, 0, 1, tzinfo=UTC), 0.1 + 0.2),
    ]
    txn = store.draft()
    txn.replace(FX_RATES, create_local_dataframe(spark, fx_rows, FX_RATES.ddl))
    txn.publish()
    pacific_time_store = replace(
        store,
        spark=session_with(
            spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
        ),
    )
    assert (
        values(pacific_time_store.current().read(FX_RATES), *FX_RATES.columns)
        == fx_rows
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/keelmark/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
