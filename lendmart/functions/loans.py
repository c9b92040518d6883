"""Loan metrics shared by all jobs. They expect loan columns that are already typed."""

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.dates import elapsed_days, timestamp_literal


def duration_days(run_time: datetime) -> Column:
    """Return the whole days from the loan to its return date, or to ``run_time`` if still open."""
    return elapsed_days("loan_timestamp", _loan_end(run_time))


def days_loaned(run_time: datetime) -> Column:
    """Return `duration_days` with open loans measured to the start of the run date."""
    return duration_days(datetime.combine(run_time.date(), time.min))


def first_whole_day() -> Column:
    """Return the date of the first midnight at or after the loan timestamp.

    The whole days from the loan to any midnight equal the date difference from this date.
    """
    return F.expr("date(loan_timestamp + INTERVAL '23:59:59' HOUR TO SECOND)")


def is_late(run_time: datetime) -> Column:
    """Return whether the return date, or ``run_time`` for an open loan, is past the due date.

    Ignores the loan status and never returns null.
    """
    return F.expr(
        f"coalesce({_loan_end(run_time)} > cast(due_date AS TIMESTAMP_NTZ), false)"
    )


def is_overdue() -> Column:
    """Return 1 if the status is overdue or the book was returned after its due date, else 0."""
    return F.expr(
        "if(status = 'Overdue' OR status = 'Returned' AND return_date > due_date, 1, 0)"
    )


def _loan_end(default_end: datetime) -> str:
    return f"coalesce(cast(return_date AS TIMESTAMP_NTZ), {timestamp_literal(default_end)})"
