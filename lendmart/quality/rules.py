"""Data quality rules, evaluated in a single pass per table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lendmart.functions.dates import parse_timestamp
from lendmart.functions.text import is_digits
from lendmart.operators.frames import union_all
from lendmart.schemas import LOAN_STATUSES, Entity
from lendmart.sources.tables import Tables


@dataclass(frozen=True)
class QualityRule:
    """A named check on a column; ``violations`` is an aggregate expression for the violation count."""

    name: str
    column: str
    violations: Column


def not_null(column: str) -> QualityRule:
    """Require non-null values. Empty strings pass."""
    return QualityRule("not_null", column, F.expr(f"count_if({column} IS NULL)"))


def unique_key(column: str) -> QualityRule:
    """Require unique values. Multiple nulls count as duplicates."""
    distinct_count = f"count(DISTINCT {column}) + least(count_if({column} IS NULL), 1)"
    return QualityRule("unique_key", column, F.expr(f"count(*) - ({distinct_count})"))


def text_key(column: str, is_numeric_type: bool = False) -> QualityRule:
    """Require that ids are not all numeric, since schema inference would drop leading zeros."""
    is_numeric = F.lit(True) if is_numeric_type else is_digits(column)
    all_numeric = F.every(F.when(F.isnotnull(column), is_numeric))
    return QualityRule("text_key", column, F.when(all_numeric, 1).otherwise(0))


def non_negative(column: str) -> QualityRule:
    """Require non-negative values. Nulls pass."""
    return QualityRule("non_negative", column, F.expr(f"count_if({column} < 0)"))


def allowed_status(column: str, allowed: Sequence[str] = LOAN_STATUSES) -> QualityRule:
    """Require every value to exactly match one of ``allowed``. Nulls fail."""
    return QualityRule(
        "allowed_status",
        column,
        F.count("*") - F.count_if(F.col(column).isin(*allowed)),
    )


def valid_timestamp(column: str) -> QualityRule:
    """Require every non-null value to parse as a timestamp."""
    return QualityRule(
        "valid_timestamp", column, F.count(column) - F.count(parse_timestamp(column))
    )


def build_standard_rules(df: DataFrame, entity: Entity) -> list[QualityRule]:
    """Return the rules that a table must pass before it is loaded into the mart."""
    is_numeric_type = isinstance(df.schema[entity.key].dataType, NumericType)
    rules_by_column = {"total_copies": non_negative, "status": allowed_status}
    return [
        *map(not_null, entity.required),
        text_key(entity.key, is_numeric_type),
        unique_key(entity.key),
        *(
            rule(column)
            for column, rule in rules_by_column.items()
            if column in df.columns
        ),
    ]


def evaluate_rules(
    df: DataFrame, table: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Return one row per rule with its violation count, pass/fail flag and the table's row count."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*(rule.violations for rule in rules))
        .cast("array<bigint>")
        .alias("counts"),
    )
    result_structs = ", ".join(
        f"('{rule.name}' AS rule, '{rule.column}' AS column_name, counts[{index}] AS violations)"
        for index, rule in enumerate(rules)
    )
    return counts.selectExpr(
        f"inline(array({result_structs}))", "row_count"
    ).selectExpr(
        f"'{table}' AS table_name",
        "rule",
        "column_name",
        "violations",
        "violations = 0 AS passed",
        "row_count",
    )


def build_rule_report(tables: Tables) -> DataFrame:
    """Evaluate the standard rules on every table and union the results."""
    return union_all(
        evaluate_rules(df, entity.name, build_standard_rules(df, entity))
        for entity, df in tables.items()
    ).drop("row_count")
