"""Helpers for comparing a DataFrame with DuckDB results computed from the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.sources.tables import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    # Sort by floating-point columns last so that rounding errors do not misalign the rows.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_first_mismatch(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> int | None:
    expected = expected.cast(actual.type)
    if actual.equals(expected):
        return None
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=2e-9
        )
        matches = is_close | (
            actual.is_null().to_numpy() & expected.is_null().to_numpy()
        )
    else:
        matches = np.array([a == b for a, b in zip(actual, expected, strict=True)])
    return None if matches.all() else int(np.argmin(matches))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        mismatch_idx = _find_first_mismatch(actual[name], expected[name])
        assert mismatch_idx is None, (
            name,
            *(t.slice(mismatch_idx, 1).to_pylist() for t in (actual, expected)),
        )
