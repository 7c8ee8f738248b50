"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

import io
from contextlib import redirect_stdout
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill import schemas
from quotemill.queries.sql import COMMON_CTES


def run_duckdb_query(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a query with the datasets in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in schemas.DATASETS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    sortable = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields = sorted(sortable, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Only doubles are compared with a tolerance, to allow for differences in summation order.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if field.type == pa.float64():
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        elif field.type == pa.float32():
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=field.name)
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    assert_same_table(df.toArrow(), run_duckdb_query(data_dir, sql).to_arrow_table())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def by_pair(data_dir: str | Path, table: str, columns: str) -> dict[str, list[tuple]]:
    """Return the sorted rows of a `COMMON_CTES` table grouped by pair, for brute-force checks."""
    rows = run_duckdb_query(
        data_dir, f"{COMMON_CTES} SELECT pair, {columns} FROM {table} ORDER BY ALL"
    ).fetchall()
    return {
        pair: [row[1:] for row in group] for pair, group in groupby(rows, itemgetter(0))
    }
