"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tillhouse import plain_sql
from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources.inputs import table_path


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's plain SQL statements in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return connection.sql(plain_sql.build_statement(query_name)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_column_indices]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
