"""Compare query results against reference SQL."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(statement: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB over a folder of Parquet tables; return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(result: DataFrame, statement: str, tables_dir: str) -> None:
    """Assert that the result has the same columns (in order) and rows as the reference SQL."""
    columns, rows = run_sql(statement, tables_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
