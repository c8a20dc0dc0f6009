"""Helpers for comparing Spark results with expected rows."""

import math

import duckdb

from tests.support.build import SCHEMAS

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir):
    """Return an in-process DuckDB connection with a view for each export in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order. Doubles use a tolerance because summation order can vary."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"\n{got}\n!=\n{wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, statement, data_dir):
    """Assert that ``df`` has the same column names, types and rows as ``statement`` run in DuckDB on ``data_dir``."""
    connection = connect(data_dir)
    expected = connection.sql(statement)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(df.collect(), expected.fetchall())


def _sort_rows(rows):
    def sort_key(row):
        non_float_values = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            (is_not_null, type(value).__name__, value)
            for is_not_null, value in non_float_values
        ], repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
