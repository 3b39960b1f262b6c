"""Query Parquet tables with DuckDB and compare results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def _connect() -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    return connection


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run ``query`` with the Parquet tables in ``data_dir`` registered as views."""
    with _connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table, float_columns: list[str]) -> pa.Table:
    sort_keys = [
        name for name in table.column_names if name not in float_columns
    ] + float_columns
    with _connect() as connection:
        relation = connection.from_arrow(table).order(
            ", ".join(f'"{name}"' for name in sort_keys)
        )
        return relation.to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and unordered rows match, with floats within ``tolerance``."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual, expected = _sort_table(actual, float_columns), _sort_table(
        expected, float_columns
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.equals(right):
            continue
        if name in float_columns:
            matches = np.isclose(
                left, right, rtol=tolerance, atol=tolerance, equal_nan=True
            )
            matches &= np.equal(left.is_null(), right.is_null())
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        diff_index = int(np.argmin(matches))
        assert matches.all(), (
            f"{(~matches).sum()} rows differ in {name}, first"
            f"\n  {actual.slice(diff_index, 1).to_pylist()}\n  {expected.slice(diff_index, 1).to_pylist()}"
        )
