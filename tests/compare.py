"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import csv
import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridpulse.sources.tables import SCHEMAS


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        return pa.table(conn.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that columns, types and rows match, comparing doubles within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} != {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name}: nulls differ"
        if name in exact_columns:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.diff(expected_col)[:500]}"
        else:
            actual_col, expected_col = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected.collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (0, 0) if value is None else (1, math.inf if value != value else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan, including runtime row counts."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_csv_rows(folder) -> list[dict]:
    """Read the rows of a CSV export in file order, without Spark."""
    parts = sorted(Path(folder).glob("*.csv"))
    assert parts, f"no export in {folder}"
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text("utf-8").splitlines(keepends=True))
    ]
