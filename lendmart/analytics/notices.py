"""Notices for patrons with past-due loans."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal
from lendmart.functions.text import single_line, strip
from lendmart.operators.joins import lookup_join
from lendmart.operators.ordering import OrderedGroups
from lendmart.schemas import LOANS
from lendmart.sources.scratch import materialize
from lendmart.sources.tables import parse_temporal_columns

LOANS_PER_PAGE = 20

_LOAN_SORT_COLUMNS = ("due_date", "loan_id")


def build_notices(patrons: DataFrame, loans: DataFrame, today: date) -> DataFrame:
    """Build one row per patron with past-due loans, listing contact details and loan ids.

    A patron's loans are collected into a single row, which must fit in one task's memory. Use
    `build_paginated_notices` if an account, such as an institution, may have millions of loans.
    """
    # Drop unknown patron ids first to avoid collecting a placeholder id shared by many loans.
    past_due_loans = lookup_join(
        _filter_past_due_loans(loans, today),
        patrons.select("patron_id"),
        "patron_id",
        "left_semi",
    )
    return _select_recipients(patrons).join(
        _listed(past_due_loans, "patron_id"), "patron_id"
    )


def build_paginated_notices(
    patrons: DataFrame, loans: DataFrame, today: date, page_size: int = LOANS_PER_PAGE
) -> DataFrame:
    """Build notices as numbered pages of at most ``page_size`` loans, oldest due date first."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one loan, not {page_size}")
    past_due_loans = materialize(_filter_past_due_loans(loans, today))
    ordering = OrderedGroups(["patron_id"], _LOAN_SORT_COLUMNS)
    numbered = ordering.running_total(
        ordering.split(past_due_loans), "position", F.lit(1)
    )
    paginated = numbered.withColumn(
        "page", F.expr(f"(position - 1) DIV {page_size} + 1")
    )
    pages = _listed(paginated, "patron_id", "page")
    recipients = _select_recipients(patrons)
    notices = lookup_join(pages, recipients, "patron_id", "inner", probe=past_due_loans)
    return notices.select(*recipients.columns, *pages.drop("patron_id").columns)


def _filter_past_due_loans(loans: DataFrame, today: date) -> DataFrame:
    past_due_loans = parse_temporal_columns(loans, LOANS).filter(
        f"return_date IS NULL AND due_date < {date_literal(today)}"
    )
    return past_due_loans.select("patron_id", *_LOAN_SORT_COLUMNS)


def _select_recipients(patrons: DataFrame) -> DataFrame:
    name = strip("name").alias("name")
    address = single_line("address").alias("address")
    return patrons.select("patron_id", name, address, "email")


def _listed(loans: DataFrame, *keys: str) -> DataFrame:
    sorted_loans = F.sort_array(F.collect_list(F.struct(*_LOAN_SORT_COLUMNS)))
    return (
        loans.groupBy(*keys)
        .agg(sorted_loans.alias("held"))
        .selectExpr(
            *keys,
            "bigint(size(held)) AS past_due_loans",
            "string(held[0].due_date) AS oldest_due",
            "held.loan_id AS loan_ids",
        )
    )
