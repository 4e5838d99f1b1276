"""Order-insensitive row comparisons, with timestamps in UTC and a tolerance for doubles."""

import math
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame

from isotherm.plans import sql


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of session or system time zone."""
    return _to_tuples(df.toArrow())


def collect_records(df: DataFrame) -> list[SimpleNamespace]:
    """Collect rows like `collect_rows`, exposing the columns as attributes."""
    columns = df.columns
    return [SimpleNamespace(**dict(zip(columns, row))) for row in collect_rows(df)]


def run_reference_sql(query_name: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run one of the library's SQL queries on a dataset in DuckDB; return column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(sql.build_statement(query_name)).to_arrow_table()
    return result.column_names, _to_tuples(result)


def assert_rows(df: DataFrame, expected: list[tuple], tolerance: float = 1e-9) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(collect_rows(df), expected, tolerance)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that both lists contain the same rows, in any order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        equal = len(got) == len(wanted) and all(
            map(_is_close, got, wanted, [tolerance] * len(got))
        )
        assert equal, f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: Path) -> int:
    """Assert that the columns and rows match the reference query, and return the row count."""
    columns, expected = run_reference_sql(query_name, data_dir)
    assert df.columns == columns, f"got columns {df.columns}, expected {columns}"
    assert_rows(df, expected)
    return len(expected)


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(map(_to_utc, column.to_pylist()) for column in table.columns)))


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_key = [
        "" if isinstance(value, float) else repr(_to_utc(value)) for value in row
    ]
    return exact_key, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(got) is type(wanted) and got == wanted
