"""Helpers to collect Spark results and compare them with each other or with DuckDB reference queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelmark import schemas
from keelmark.plans import sql

INPUT_TABLES = (
    schemas.PRICE_FILES,
    schemas.LNG_FUTURES,
    schemas.FREIGHT_FUTURES,
    schemas.FX_RATES,
    schemas.MARKET_PRODUCTS,
    schemas.ROUTES,
    schemas.ROUTE_PAIRS,
    schemas.SCENARIOS,
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(sql.build_statement(name), data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the session or system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_records(df.selectExpr(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``atol`` (0 means exact)."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=0, atol=atol, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
                ]
            )
        if not matches.all():
            actual_row, expected_row = (
                table.slice(matches.argmin(), 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs in {(~matches).sum()} rows, such as {actual_row} against {expected_row}"
            )
