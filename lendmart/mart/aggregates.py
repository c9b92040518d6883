"""Aggregations over the fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lendmart.clock import calendar_end
from lendmart.functions.dates import date_literal
from lendmart.functions.loans import first_whole_day, is_overdue
from lendmart.functions.numbers import ratio
from lendmart.operators.key_sets import build_key_bitmaps

_KPI_NAMES = {
    "total_loans": "monthly_loan_volume",
    "avg_days_loaned": "avg_loan_duration_system",
    "total_overdue": "total_overdue_volume",
    "monthly_overdue_rate": "overdue_rate_kpi",
}


def with_loan_month(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add each loan's year and month, dropping loans whose date is unknown or not in ``dim_date``."""
    known_dates = dim_date.filter("year IS NOT NULL")
    month_lookup = known_dates.selectExpr("date_key AS loan_date_key", "year", "month")
    # Safe to broadcast: the date dimension grows with the date range, not with loan volume.
    return facts.join(F.broadcast(month_lookup), "loan_date_key")


def loan_performance(facts: DataFrame, book_column: str = "book_key") -> DataFrame:
    """Compute loan count, average duration, overdue count and overdue rate per book, year and month."""
    return _aggregate_monthly_measures(facts, book_column)


def monthly_kpis(facts: DataFrame) -> DataFrame:
    """Compute the `loan_performance` measures per year and month across all books."""
    return _aggregate_monthly_measures(facts).withColumnsRenamed(_KPI_NAMES)


def performance_to_facts(performance: DataFrame) -> DataFrame:
    """Convert `loan_performance` output to pre-aggregated facts for further rollups.

    Every dated loan has an integer duration, so the sum can be recovered exactly from the average.
    """
    return performance.selectExpr(
        "year",
        "month",
        "total_loans AS loan_count",
        "bigint(rint(avg_days_loaned * total_loans)) AS days_loaned",
        "total_overdue AS is_overdue",
    )


def additive_measures() -> dict[str, Column]:
    """Return the additive measure expressions for a dated loan.

    They are independent of the run date, so their sums can be stored and updated incrementally.
    ``days`` is the return date minus the loan's start, using the Unix epoch as an open loan's return.
    """
    return {
        "loans": F.lit(1),
        "open_loans": F.isnull("return_date").cast("int"),
        "overdue_loans": is_overdue(),
        "days": F.coalesce(F.unix_date("return_date"), F.lit(0))
        - F.unix_date(first_whole_day()),
    }


def measures_as_of(
    daily_totals: DataFrame, run_time: datetime, *group_keys: str
) -> DataFrame:
    """Compute monthly measures as of the run date from `additive_measures` summed per ``loan_date``."""
    days_sql = f"days + open_loans * unix_date({date_literal(run_time)})"
    return (
        daily_totals.filter(f"loan_date <= {date_literal(calendar_end(run_time))}")
        .groupBy(
            *group_keys,
            F.year("loan_date").alias("year"),
            F.month("loan_date").alias("month"),
        )
        .agg(
            F.expr("sum(loans) AS total_loans"),
            F.expr(f"sum({days_sql}) / sum(loans) AS avg_days_loaned"),
            F.expr("sum(overdue_loans) AS total_overdue"),
        )
        .withColumn("monthly_overdue_rate", ratio("total_overdue", "total_loans"))
    )


def kpis_as_of(daily_totals: DataFrame, run_time: datetime) -> DataFrame:
    """Compute `monthly_kpis` as of the run date from `additive_measures` summed per ``loan_date``."""
    return measures_as_of(daily_totals, run_time).withColumnsRenamed(_KPI_NAMES)


def summarize_facts(
    facts: DataFrame, book_column: str = "book_key", patron_column: str = "patron_key"
) -> DataFrame:
    """Return one row with the loan, distinct book, distinct patron and overdue counts and mean duration."""
    loans = facts.selectExpr(
        f"{book_column} AS book",
        f"{patron_column} AS patron",
        "days_loaned",
        "is_overdue",
    )
    if all(
        isinstance(loans.schema[column].dataType, IntegralType)
        for column in ("book", "patron")
    ):
        return _summarize_with_bitmaps(loans)
    return loans.selectExpr(
        "count(*) AS total_records_fact",
        "count(DISTINCT book) AS unique_books",
        "count(DISTINCT patron) AS unique_patrons",
        "avg(days_loaned) AS avg_loan_duration",
        "coalesce(sum(is_overdue), 0) AS total_overdue",
    )


def _summarize_with_bitmaps(loans: DataFrame) -> DataFrame:
    """Count distinct integer book and patron keys with bitmaps, aggregating loans in the same scan."""
    bitmaps = build_key_bitmaps(
        loans.unpivot(
            ["days_loaned", "is_overdue"], ["book", "patron"], "member", "key"
        ),
        "key",
        "member",
        days=F.expr("sum(days_loaned) FILTER (WHERE member = 'book')"),
        dated=F.expr("count(days_loaned) FILTER (WHERE member = 'book')"),
        overdue=F.expr("sum(is_overdue) FILTER (WHERE member = 'book')"),
    )
    return bitmaps.selectExpr(
        "coalesce(sum(count) FILTER (WHERE member = 'book'), 0) AS total_records_fact",
        "coalesce(sum(bit_count(bits)) FILTER (WHERE member = 'book'), 0) AS unique_books",
        "coalesce(sum(bit_count(bits)) FILTER (WHERE member = 'patron'), 0) AS unique_patrons",
        "try_divide(sum(days), sum(dated)) AS avg_loan_duration",
        "coalesce(sum(overdue), 0) AS total_overdue",
    )


def _aggregate_monthly_measures(facts: DataFrame, *group_keys: str) -> DataFrame:
    loans_with_duration = F.sum(F.when(F.isnotnull("days_loaned"), F.col("loan_count")))
    return (
        facts.groupBy(*group_keys, "year", "month")
        .agg(
            F.sum("loan_count").alias("total_loans"),
            (F.sum("days_loaned") / loans_with_duration).alias("avg_days_loaned"),
            F.sum("is_overdue").alias("total_overdue"),
        )
        .withColumn("monthly_overdue_rate", ratio("total_overdue", "total_loans"))
    )
