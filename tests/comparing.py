"""Helpers for comparing DataFrames with DuckDB reference results computed from the same tables."""

from __future__ import annotations

import importlib
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def get_reference_sql(query: Callable) -> str | None:
    """Return the SQL constant named after ``query`` in its sibling ``*_sql`` module, or None if undefined."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and with a tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows > 0
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot misalign the compared rows."""
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
