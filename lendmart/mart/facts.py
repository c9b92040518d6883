"""Build the loan fact table, and derive loan measures for analyses that need no surrogate keys."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import date_key, date_literal
from lendmart.functions.loans import days_loaned, is_overdue
from lendmart.mart.staging import KEY_COLUMNS, plan_join_salting
from lendmart.operators.frames import with_column_evaluated_once
from lendmart.operators.joins import Salting, lookup_join
from lendmart.schemas import BIGINT, INT, LOANS, TEXT, columns
from lendmart.sources.tables import parse_temporal_columns

FACT_SCHEMA = columns(
    loan_id=TEXT,
    book_key=BIGINT,
    patron_key=BIGINT,
    loan_date_key=INT,
    due_date_key=INT,
    return_date_key=INT,
    loan_count=INT,
    days_loaned=INT,
    is_overdue=INT,
    status=TEXT,
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)


def dated_loans(loans: DataFrame, through: date | None = None) -> DataFrame:
    """Parse the temporal columns and add ``loan_date``, ``year`` and ``month``.

    Loans with a null date or a date after ``through`` are dropped.
    """
    parsed = with_column_evaluated_once(
        parse_temporal_columns(loans, LOANS), "loan_timestamp", F.col("loan_timestamp")
    )
    with_date_parts = parsed.selectExpr(
        "*",
        "date(loan_timestamp) AS loan_date",
        "year(loan_timestamp) AS year",
        "month(loan_timestamp) AS month",
    )
    return with_date_parts.filter(f"loan_date <= {date_literal(through or date.max)}")


def with_loan_measures(loans: DataFrame, run_time: datetime) -> DataFrame:
    """Add the fact table's date keys and measures to raw, typed or staged loans."""
    return parse_temporal_columns(loans, LOANS).withColumns(
        {
            "loan_date_key": date_key("loan_timestamp"),
            "due_date_key": date_key("due_date"),
            "return_date_key": date_key("return_date"),
            "loan_count": F.lit(1),
            "days_loaned": days_loaned(run_time),
            "is_overdue": is_overdue(),
        }
    )


def with_surrogate_keys(
    loans: DataFrame,
    salting_plans: Mapping[str, Salting] | None = None,
    **dimensions: DataFrame,
) -> DataFrame:
    """Look up ``<name>_key`` in each named dimension with a null-safe join on ``<name>_id``."""
    lookups = {
        f"{name}_id": dim.select(f"{name}_id", f"{name}_key")
        for name, dim in dimensions.items()
    }
    salting_plans = salting_plans or plan_join_salting(loans, *lookups.values())
    for id_column, lookup in lookups.items():
        loans = salting_plans[id_column].join(
            loans, lookup, "left", null_safe=True, by=["loan_id"]
        )
    return loans


def build_fact_table(
    staging: DataFrame,
    dim_book: DataFrame,
    dim_patron: DataFrame,
    run_time: datetime,
    salting_plans: Mapping[str, Salting] | None = None,
) -> DataFrame:
    """Build one fact row per staged loan, with two surrogate keys, three date keys and the measures.

    The surrogate key lookups are skipped if ``staging`` already contains the `KEY_COLUMNS`.
    """
    facts = with_loan_measures(staging, run_time)
    if not set(KEY_COLUMNS) <= set(staging.columns):
        facts = with_surrogate_keys(
            facts, salting_plans, book=dim_book, patron=dim_patron
        )
    return facts.select(*FACT_COLUMNS)


def with_genre(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Add the book's genre, which is null for an unknown book."""
    # Derive the salt from only the join key and partition so other columns can be pruned downstream.
    return lookup_join(
        loans, books.select("book_id", "genre"), "book_id", by=["book_id"]
    )
