"""Compare a DataFrame with the result of a DuckDB query over the same warehouse."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.specs import expand_subqueries


def query_duckdb(warehouse: str, statement: str) -> pa.Table:
    """Run a SQL statement over the warehouse's tables, each registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table_path in Path(warehouse).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(expand_subqueries(statement)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows in a deterministic order. Doubles are the last sort keys, as rounding may differ between engines."""
    sort_keys = sorted(
        table.column_names, key=lambda name: pa.types.is_float64(table[name].type)
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(result: DataFrame, warehouse: str, statement: str) -> None:
    """Assert that `result` matches DuckDB's column names, types and rows, including duplicates, in any order."""
    actual = result.toArrow()
    expected = query_duckdb(warehouse, statement)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected.select(actual.column_names))
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
