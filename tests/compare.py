"""Helpers for comparing query results against DuckDB, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``folder`` registered as a view of the same name."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match. Floats may differ by ``tolerance``, but null and NaN are distinct."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_fields = [field for field in actual.schema if not pa.types.is_list(field.type)]
    order = [
        (field.name, "ascending")
        for field in sorted(
            sort_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths of {name}"
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
        return
    assert (
        actual.type == expected.type
    ), f"type of {name}: {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        values = [array.drop_null().to_numpy() for array in (actual, expected)]
        np.testing.assert_allclose(
            *values, rtol=tolerance, atol=tolerance, equal_nan=False, err_msg=name
        )
    else:
        assert actual.equals(expected), f"values of {name}"
