"""DataFrame implementations of the standard reports.

Reports join on the mart's surrogate keys by default; set ``join_key`` to use a natural key instead.
Loans are aggregated per book or patron before the join to avoid skew from hot keys.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal, is_weekend
from lendmart.operators.series import fill_missing_days

TOP_TITLES = 5
NEW_MEMBER_DAYS = 180


def top_titles(
    performance: DataFrame,
    dim_book: DataFrame,
    join_key: str = "book_key",
    count: int = TOP_TITLES,
) -> DataFrame:
    """Return the most borrowed titles, combining books with the same title. Ties are broken by title."""
    total_loans = F.sum("total_loans").alias("total_loans")
    return (
        performance.groupBy(join_key)
        .agg(total_loans)
        .join(dim_book, join_key, "left")
        .groupBy("book_title")
        .agg(total_loans)
        .orderBy(F.desc("total_loans"), F.asc_nulls_last("book_title"))
        .limit(count)
    )


def kpi_trend(kpis: DataFrame) -> DataFrame:
    """Return the monthly KPIs in chronological order, rounded for display."""
    return kpis.selectExpr(
        "year",
        "month",
        "monthly_loan_volume AS loan_volume",
        "round(overdue_rate_kpi * 100, 2) AS overdue_rate_pct",
        "round(avg_loan_duration_system, 1) AS avg_days_loaned",
    ).orderBy("year", "month")


def loans_by_tenure(
    facts: DataFrame,
    dim_patron: DataFrame,
    run_time: datetime,
    join_key: str = "patron_key",
    new_member_days: int = NEW_MEMBER_DAYS,
) -> DataFrame:
    """Return the loan count and average duration by tenure: new (under ``new_member_days``) or established."""
    member_group = F.expr(
        f"if(datediff({date_literal(run_time)}, membership_date) < {new_member_days},"
        " 'new', 'established') AS member_group"
    )
    return _aggregate_loans_by(facts, dim_patron, join_key, member_group)


def loans_by_genre(
    facts: DataFrame, dim_book: DataFrame, join_key: str = "book_key"
) -> DataFrame:
    """Return the loan count and average duration per genre (including null), sorted by count descending."""
    genre_stats = _aggregate_loans_by(facts, dim_book, join_key, F.col("genre"))
    return genre_stats.orderBy(F.desc("total_loans"), F.asc_nulls_last("genre"))


def monthly_volume_by_day_type(kpis: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return weekend and weekday volume, attributing each month's total to every day in it.

    This intentionally overcounts and ignores the day of each loan; `loans_by_day_type` uses it.
    """
    # The size of both join inputs is bounded by the date dimension.
    daily_kpis = dim_date.filter("is_weekend IS NOT NULL").join(
        kpis, ["year", "month"], "left"
    )
    return _aggregate_by_day_type(daily_kpis, "monthly_loan_volume").drop("day_count")


def loans_by_day_type(loans: DataFrame) -> DataFrame:
    """Return weekend and weekday volume of dated loans, over all days from the first loan to the last."""
    daily_counts = fill_missing_days(
        loans.groupBy("loan_date").agg(F.count("*").alias("loans")), "loan_date"
    )
    return _aggregate_by_day_type(
        daily_counts.withColumn("is_weekend", is_weekend("loan_date")), "loans"
    )


def _aggregate_loans_by(
    facts: DataFrame, dimension: DataFrame, join_key: str, group_col: Column
) -> DataFrame:
    totals_by_key = facts.groupBy(join_key).agg(
        F.sum("loan_count").alias("loans"),
        F.sum("days_loaned").alias("days"),
        F.count("days_loaned").alias("dated_loans"),
    )
    return (
        totals_by_key.join(dimension, join_key, "left")
        .groupBy(group_col)
        .agg(
            F.sum("loans").alias("total_loans"),
            F.expr(
                "round(try_divide(sum(days), sum(dated_loans)), 1) AS avg_days_loaned"
            ),
        )
    )


def _aggregate_by_day_type(daily_volumes: DataFrame, volume_col: str) -> DataFrame:
    return (
        daily_volumes.groupBy("is_weekend")
        .agg(F.sum(volume_col).alias("total_volume"), F.count("*").alias("day_count"))
        .filter("total_volume > 0")
        .orderBy(F.desc("is_weekend"))
        .selectExpr(
            "if(is_weekend = 1, 'weekend', 'weekday') AS day_type",
            "total_volume",
            "day_count",
            "round(total_volume / day_count) AS avg_daily_loans",
        )
    )
