"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_by_all_columns(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so rounding cannot reorder keys."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, rel=1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _sort_by_all_columns(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls in {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rel, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )


def values(df: DataFrame, *columns: str, by: str | list[str]) -> list:
    """Collect one column as a list, or several as a list of tuples, sorted on ``by``."""
    rows = [tuple(row) for row in df.orderBy(by).select(*columns).collect()]
    return rows if len(columns) > 1 else [row[0] for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, which is the final adaptive plan if it has been run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
