"""Helpers for querying the input tables with DuckDB and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lendmart.schemas import INPUT_SCHEMAS


def run_sql(statement: str, source: str) -> pa.Table:
    """Run a SQL statement against the input tables found in the ``source`` directory."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, preserving their order."""
    return list(
        zip(
            *(column.to_pylist() for column in _to_arrow_table(result).columns),
            strict=True,
        )
    )


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(rows_of(result), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, comparing floats with a small tolerance."""
    tables = _to_arrow_table(actual), _to_arrow_table(expected)
    assert _columns(tables[0]) == _columns(tables[1])
    actual_rows, expected_rows = map(rows_of if ordered else sorted_rows, tables)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"[{field.type.value_type}]"
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
