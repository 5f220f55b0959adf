"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual_table, expected_table = (
        _to_sorted_table(result) for result in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        actual_col = actual_table[name]
        expected_col = expected_table[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = pc.index(
                pc.not_equal(actual_col, expected_col), True
            ).as_py()
            assert (
                actual_table.slice(first_mismatch, 1).to_pylist()
                == expected_table.slice(first_mismatch, 1).to_pylist()
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(expected: Iterable[tuple], **tolerance: float) -> list[tuple]:
    """Wrap the floats in each row in ``pytest.approx``. Other values still compare exactly."""
    return [
        tuple(pytest.approx(v, **tolerance) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    exact_keys, float_keys = [], []
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                index, field.name, table[index].cast(pa.timestamp("us", "UTC"))
            )
        if pa.types.is_floating(field.type):
            # The arbitrary offset moves round values off bucket boundaries, where float error could change the sort order.
            float_keys.append(pc.floor(pc.add(pc.multiply(table[index], 1e5), 0.3183)))
        elif not pa.types.is_nested(field.type):
            exact_keys.append(table[index])
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(exact_keys + float_keys)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
