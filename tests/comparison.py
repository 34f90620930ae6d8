"""Helpers for comparing query results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_column.drop_null(),
                expected_column.drop_null(),
                rtol=1e-6 if field.type == pa.float32() else 1e-9,
                atol=1e-10,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert actual_column.equals(
                expected_column
            ), f"values differ in {field.name}"
