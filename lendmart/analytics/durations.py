"""Loan duration and lateness analytics."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.clock import calendar_end
from lendmart.functions.dates import date_literal
from lendmart.functions.loans import duration_days, is_late
from lendmart.mart.facts import dated_loans, with_loan_measures, with_genre
from lendmart.schemas import LOANS
from lendmart.sources.tables import parse_temporal_columns

PERCENTILES = (50, 90, 99)

AGE_BUCKETS = {
    "not_due": "age <= 0",
    "days_1_30": "age BETWEEN 1 AND 30",
    "days_31_90": "age BETWEEN 31 AND 90",
    "days_over_90": "age > 90",
    "due_unknown": "age IS NULL",
}


def compute_duration_percentiles(
    books: DataFrame, loans: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute exact nearest-rank percentiles of days on loan per genre and year.

    Uses a histogram with one row per distinct duration to avoid sorting individual loans.
    """
    facts = with_loan_measures(
        dated_loans(with_genre(loans, books), calendar_end(run_time)), run_time
    )
    genre_year_window = Window.partitionBy("genre", "year")
    return (
        facts.groupBy("genre", "year", "days_loaned")
        .count()
        .withColumn(
            "so_far", F.sum("count").over(genre_year_window.orderBy("days_loaned"))
        )
        .withColumn("total_loans", F.sum("count").over(genre_year_window))
        .groupBy("genre", "year", "total_loans")
        .agg(*map(_percentile, PERCENTILES), F.expr("max(days_loaned) AS max_days"))
    )


def compute_survival_curve(
    books: DataFrame, loans: DataFrame, today: date
) -> DataFrame:
    """Compute the Kaplan-Meier curve per genre: the share of loans still open at each age in days.

    Open loans are right-censored and stay in the risk set up to their current age.
    """
    today_sql = date_literal(today)
    counts_by_age = (
        dated_loans(with_genre(loans, books), today)
        .groupBy(
            "genre",
            F.expr(f"datediff(least(return_date, {today_sql}), loan_date) AS age_days"),
        )
        .agg(
            F.expr("count(*) AS loans"),
            F.expr(f"count_if(return_date <= {today_sql}) AS returned"),
        )
        .filter("age_days >= 0")
    )
    genre_window = Window.partitionBy("genre")
    survival_factor = F.expr("1 - returned / at_risk")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("loans").over(genre_window.orderBy(F.desc("age_days")))
        )
        .filter("returned > 0")
        .withColumn(
            "still_out",
            F.product(survival_factor).over(genre_window.orderBy("age_days")),
        )
        .select("genre", "age_days", "at_risk", "returned", "still_out")
    )


def bucket_open_loans_by_age(
    books: DataFrame, loans: DataFrame, today: date
) -> DataFrame:
    """Count open loans per genre, bucketed by days past due."""
    open_loans = parse_temporal_columns(loans, LOANS).filter("return_date IS NULL")
    return (
        with_genre(open_loans, books)
        .withColumn("age", F.expr(f"datediff({date_literal(today)}, due_date)"))
        .groupBy("genre")
        .agg(
            F.expr("count(*) AS open_loans"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in AGE_BUCKETS.items()
            ),
        )
    )


def compute_lateness_crosstab(loans: DataFrame, run_time: datetime) -> DataFrame:
    """Count loans by status, the staging table's late flag and the fact table's overdue flag.

    Also counts open loans and loans whose duration differs between the two tables.
    """
    return (
        with_loan_measures(loans, run_time)
        .withColumns(
            {"is_late": is_late(run_time), "duration_days": duration_days(run_time)}
        )
        .groupBy("status", "is_late", F.expr("is_overdue = 1 AS is_overdue"))
        .agg(
            F.expr("count(*) AS total_loans"),
            F.expr("count_if(return_date IS NULL) AS open_loans"),
            F.expr("count_if(duration_days <> days_loaned) AS duration_mismatches"),
        )
    )


def _percentile(percent: int) -> Column:
    rank_condition = f"so_far * 100 >= total_loans * {percent}"
    return F.expr(
        f"min(days_loaned) FILTER (WHERE {rank_condition}) AS p{percent}_days"
    )
