"""Audits that identify invalid values, complementing the rules, which only count violations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.clock import calendar_end
from lendmart.functions.dates import date_literal
from lendmart.functions.labels import all_matching_labels
from lendmart.operators.frames import union_all
from lendmart.operators.joins import lookup_join
from lendmart.operators.sampling import stratified_hash_sample
from lendmart.schemas import LOANS, PATRONS, ROW_NO, Entity
from lendmart.sources.tables import Tables, parse_column, parse_temporal_columns

SAMPLE_ONE_IN = 100


def find_constraint_violations(extracts: Tables) -> DataFrame:
    """Return each value that violates a constraint, with its row count and first row number."""
    findings = []
    for entity, df in extracts.items():
        violations = [
            _not_null_violations(df, entity),
            _uniqueness_violations(df, entity.key, "primary_key"),
        ]
        violations += [
            _uniqueness_violations(df, column, "unique") for column in entity.unique
        ]
        violations += [
            _foreign_key_violations(df, extracts[parent], parent.key)
            for parent in entity.parents
        ]
        findings.append(
            union_all(violations).selectExpr(f"'{entity.name}' AS table_name", "*")
        )
    return union_all(findings)


def find_staging_fanout(
    books: DataFrame, patrons: DataFrame, loans: DataFrame
) -> DataFrame:
    """Find loans that duplicate join keys would fan out in staging, using only per-key counts."""
    loans_with_counts = loans
    for key, parent_df, count_column in (
        ("book_id", books, "book_matches"),
        ("patron_id", patrons, "patron_matches"),
    ):
        key_counts = parent_df.groupBy(key).agg(F.count("*").alias(count_column))
        loans_with_counts = lookup_join(
            loans_with_counts, key_counts, key, probe=loans
        ).fillna({count_column: 0})
    return loans_with_counts.selectExpr(
        ROW_NO,
        "loan_id",
        "book_matches",
        "patron_matches",
        "greatest(book_matches, 1) * greatest(patron_matches, 1) AS staged_rows",
    ).filter("staged_rows > 1")


def count_date_parse_failures(extracts: Tables) -> DataFrame:
    """Count null, valid and invalid values per date column and report the most common invalid value."""
    return union_all(
        _count_parse_failures(df, entity, column)
        for entity, df in extracts.items()
        for column in entity.time_columns
    )


def find_inconsistent_loans(
    books: DataFrame, patrons: DataFrame, loans: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one row per raw loan and finding, for inconsistencies the quality rules do not cover."""
    date_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in LOANS.time_columns
    )
    conditions = {
        "unknown_book": "book_known IS NULL",
        "unknown_patron": "patron_known IS NULL",
        "invalid_date": f"{date_count_expr} < dates_given",
        "due_before_loan": "due_date < loan_date",
        "return_before_loan": "return_date < loan_date",
        "loan_before_membership": "loan_date < membership_date",
        "beyond_calendar": "greatest(loan_date, due_date, return_date)"
        f" > {date_literal(calendar_end(run_time))}",
        "returned_without_date": "status = 'Returned' AND return_date IS NULL",
        "open_with_return_date": "status IN ('On Loan', 'Overdue') AND return_date IS NOT NULL",
        "stale_on_loan": "status = 'On Loan' AND return_date IS NULL"
        f" AND due_date <= {date_literal(run_time)}",
    }
    patron_lookup = patrons.selectExpr(
        "patron_id", "membership_date", "true AS patron_known"
    )
    df = parse_temporal_columns(
        loans.withColumn("dates_given", F.expr(date_count_expr)), LOANS
    )
    df = lookup_join(df, books.selectExpr("book_id", "true AS book_known"), "book_id")
    df = lookup_join(
        df, parse_temporal_columns(patron_lookup, PATRONS), "patron_id", probe=loans
    )
    return df.withColumn("loan_date", F.expr("date(loan_timestamp)")).select(
        "loan_id", F.explode(all_matching_labels(conditions)).alias("finding")
    )


def audit_sample(loans: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Return a weighted sample stratified by month and status, selected by loan id hash."""
    strata = parse_temporal_columns(loans, LOANS).selectExpr(
        "loan_id", "trunc(loan_timestamp, 'month') AS loan_month", "status"
    )
    sample = stratified_hash_sample(strata, ["loan_month", "status"], "loan_id", one_in)
    return sample.withColumn("loan_month", F.expr("left(string(loan_month), 7)"))


def _count_violations(
    df: DataFrame, constraint: str, column_expr: str, value_expr: str
) -> DataFrame:
    """Count rows grouped by the SQL expressions ``column_expr`` and ``value_expr``."""
    return (
        df.selectExpr(
            f"'{constraint}' AS constraint_type",
            f"{column_expr} AS column_name",
            f"string({value_expr}) AS bad_value",
            ROW_NO,
        )
        .groupBy("constraint_type", "column_name", "bad_value")
        .agg(F.expr("count(*) AS row_count"), F.expr(f"min({ROW_NO}) AS first_row_no"))
    )


def _not_null_violations(df: DataFrame, entity: Entity) -> DataFrame:
    null_columns = all_matching_labels(
        {column: f"{column} IS NULL" for column in entity.required}
    )
    return _count_violations(
        df.withColumn("missing", F.explode(null_columns)), "not_null", "missing", "NULL"
    )


def _uniqueness_violations(df: DataFrame, column: str, constraint: str) -> DataFrame:
    value_counts = _count_violations(
        df.filter(f"{column} IS NOT NULL"), constraint, f"'{column}'", column
    )
    return value_counts.filter("row_count > 1")


def _foreign_key_violations(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    value_counts = _count_violations(
        df.filter(f"{key} IS NOT NULL"), "foreign_key", f"'{key}'", key
    )
    parent_keys = parent_df.selectExpr(f"{key} AS bad_value").distinct()
    return value_counts.join(parent_keys, "bad_value", "left_anti")


def _count_parse_failures(df: DataFrame, entity: Entity, column: str) -> DataFrame:
    # Each task aggregates its valid and null values into one group, so only invalid strings are shuffled.
    grouped_df = (
        df.select(column, parse_column(entity, column).cast("date").alias("day"))
        .groupBy(F.expr(f"if(day IS NULL, {column}, NULL) AS invalid"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(day) AS valid"),
            F.expr("min(day) AS earliest"),
            F.expr("max(day) AS latest"),
        )
    )
    return grouped_df.selectExpr(
        f"'{entity.name}' AS table_name",
        f"'{column}' AS column_name",
        "coalesce(sum(row_count - valid) FILTER (WHERE invalid IS NULL), 0) AS null_count",
        "coalesce(sum(valid), 0) AS valid_count",
        "coalesce(sum(row_count) FILTER (WHERE invalid IS NOT NULL), 0) AS invalid_count",
        "min(earliest) AS earliest",
        "max(latest) AS latest",
        "min_by(invalid, (-row_count, invalid)) FILTER (WHERE invalid IS NOT NULL)"
        " AS commonest_invalid",
    )
