"""Assert that a query matches its reference SQL in column names, types and rows, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchcast.plans import sql


def run_sql(data_dir, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in data_dir.glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir) -> None:
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql.statement(query_name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table, tol: float = 1e-9) -> None:
    assert _schema_signature(actual) == _schema_signature(expected)
    assert len(actual) == len(expected)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(expected_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(expected_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tol,
                atol=tol,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by scalar columns, floats last, so rounding errors cannot reorder rows that have a key."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in scalar_fields])
