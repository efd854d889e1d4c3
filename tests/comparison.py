"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-nested columns, with floats last so that rounding cannot change the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order (float rtol of 1e-9)."""
    with connect_duckdb(data_dir) as connection:
        expected = _sort_table(connection.sql(sql).to_arrow_table())
    actual = _sort_table(result_df.toArrow())
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, data_dir
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        message = f"{name} in {data_dir}"
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), message
            continue
        assert actual_col.type == expected_col.type, message
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), message
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=message
            )
        else:
            assert actual_col.equals(expected_col), message
