"""Helpers for comparing Spark results with DuckDB and with each other."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meristem import crosscheck


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def select(sql: str, data_dir: str) -> list[dict]:
    """Return the rows of a query, which may reference the library's SQL statements by name."""
    statements = crosscheck.load_statements() | {"wanted": sql}
    return run_sql(crosscheck.statement("wanted", statements), data_dir).to_pylist()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL statement."""
    assert_same_table(result.toArrow(), run_sql(crosscheck.statement(name), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal within floating-point tolerance, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        rows(result, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def capture_explain(result: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain(mode)
    return stdout.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
