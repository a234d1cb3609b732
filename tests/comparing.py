"""Helpers for comparing Spark results with the reference SQL and with expected rows."""

import math
from pathlib import Path

import duckdb

from skytally import plain_sql
from skytally.sources.tables import TABLE_SCHEMAS, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
}


def run_reference_sql(query_name, data_dir):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection.sql(plain_sql.build_statement(query_name))


def get_reference_rows(query_name, data_dir):
    """Return the rows of a reference SQL query as dictionaries."""
    result = run_reference_sql(query_name, data_dir)
    columns = result.columns
    return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_reference_sql(df, query_name, data_dir):
    """Assert that the schema and rows match the reference SQL query, and return the number of rows compared."""
    expected = run_reference_sql(query_name, data_dir)
    assert df.dtypes == [
        (column, SPARK_TYPES[str(dtype)])
        for column, dtype in zip(expected.columns, expected.types)
    ]
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def assert_same_rows(actual, expected):
    """Assert multiset equality, comparing doubles to nine significant digits and epoch-sized doubles to twelve."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df, *columns):
    """Collect the given SQL expressions, or all columns, as a sorted list of tuples with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(
            found, wanted, rel_tol=1e-12 if abs(wanted) > 1e8 else 1e-9, abs_tol=1e-12
        )
    return found == wanted
