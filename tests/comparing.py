"""DataFrame assertion helpers that ignore row order."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake import catalog


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def rows_of(df: DataFrame) -> list[dict]:
    """Collect the rows as plain dicts, converting nested structs as well."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``df`` matches the result of the query's reference SQL on a shop dataset."""
    assert_matches_table(df, run_sql(data_dir, catalog.get_expected_sql(query_name)))


def assert_matches_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, non-nested column types and rows match the Arrow table."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    for got, wanted in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(got.type) or got.type == wanted.type, (got, wanted)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    expected_rows = [dict(zip(df.columns, row, strict=True)) for row in expected]
    assert_same_rows(rows_of(df), expected_rows)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"\n     got {got}\nexpected {wanted}"


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value:.9e}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
