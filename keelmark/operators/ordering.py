"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from keelmark.frames import Materialize, create_local_dataframe


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    materialize: Materialize,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based row number, ordered by ``order_by``, as its first column, and the total row count.

    Triggers Spark jobs. ``materialize`` must write Parquet: sorted range partitions are written to numbered files,
    and each row number is the row's position in its file plus the row count of all preceding files. The files do
    not change when a task is retried, so the numbering is stable. ``num_partitions`` sets the number of range
    partitions; if omitted, Spark chooses it.
    """
    repartitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    sorted_df = materialize(repartitioned.sortWithinPartitions(*order_by))
    staged = sorted_df.selectExpr(
        "*", "_metadata.file_name AS staged_file", "_metadata.row_index AS staged_row"
    )
    file_row_counts = (
        staged.groupBy("staged_file")
        .count()
        .selectExpr(
            r"int(regexp_extract(staged_file, r'^part-(\d+)')) AS task",
            r"int(regexp_extract(staged_file, r'[-.]c(\d+)\.[a-z]')) AS piece",
            "staged_file",
            "count",
        )
    )
    file_offsets, total_rows = [], 0
    for _, _, file_name, row_count in sorted(file_row_counts.collect()):
        file_offsets.append((file_name, total_rows))
        total_rows += row_count
    offsets_df = create_local_dataframe(
        df.sparkSession, file_offsets, "staged_file string, rows_before bigint"
    )
    joined = staged.join(offsets_df, "staged_file")
    return (
        joined.selectExpr(
            f"rows_before + staged_row + 1 AS {output_column}", *df.columns
        ),
        total_rows,
    )
