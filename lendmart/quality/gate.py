"""Blocking data quality checks that fail the run."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from lendmart.errors import EmptyTableError, QualityError, RowCountError
from lendmart.quality.rules import QualityRule, evaluate_rules, build_standard_rules
from lendmart.schemas import Entity
from lendmart.sources.tables import Tables


def require_non_empty(df: DataFrame, table: str) -> None:
    """Raise `EmptyTableError` if the table is empty."""
    if df.isEmpty():
        raise EmptyTableError(table)


def require_row_count(df: DataFrame, table: str, expected: int) -> None:
    """Raise `RowCountError` unless the table has exactly the expected number of rows."""
    actual = df.count()
    if actual != expected:
        raise RowCountError(table, expected, actual)


def require_quality(
    df: DataFrame, entity: Entity, extra_rules: Sequence[QualityRule] = ()
) -> int:
    """Validate the table against the standard rules and ``extra_rules``.

    Returns the row count, computed in the same pass, or raises `QualityError` listing every failed rule.
    """
    results = evaluate_rules(
        df, entity.name, [*build_standard_rules(df, entity), *extra_rules]
    ).collect()
    failures = [
        f"{result.rule} on {result.column_name}: {result.violations} violation(s)"
        for result in results
        if not result.passed
    ]
    if failures:
        raise QualityError(entity.name, failures, results[0].row_count)
    return results[0].row_count


def run_quality_gate(tables: Tables) -> Iterator[tuple[str, int]]:
    """Validate each table in order, yielding its name and row count. Raises on the first failure."""
    for entity, df in tables.items():
        yield entity.name, require_quality(df, entity)
