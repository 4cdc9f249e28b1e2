"""Helpers for comparing query results regardless of row order."""

import math
from pathlib import Path

import duckdb

from tallylake.sources.extracts import EXTRACT_SCHEMAS


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a directory of extracts and return an Arrow table."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in EXTRACT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(data, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with nulls last."""
    table = data.toArrow() if hasattr(data, "toArrow") else data
    rows = zip(
        *[table[name].to_pylist() for name in columns or table.column_names],
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        if not all(map(_same_value, actual_row, expected_row)):
            assert actual_row == expected_row


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
