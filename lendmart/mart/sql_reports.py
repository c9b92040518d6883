"""SQL implementations of the standard reports, and a runner for named queries on a stored mart."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from lendmart.mart.reports import NEW_MEMBER_DAYS, TOP_TITLES
from lendmart.mart.store import MART_TABLES, Mart
from lendmart.operators.frames import union_all

STANDARD_REPORTS = {
    "top_books": f"""
        WITH per_book AS (
            SELECT book_key, sum(total_loans) AS loans FROM loan_performance_mart GROUP BY book_key
        )
        SELECT book_title, sum(loans) AS total_loans
        FROM per_book JOIN dim_book USING (book_key)
        GROUP BY book_title
        ORDER BY total_loans DESC, book_title NULLS LAST
        LIMIT {TOP_TITLES}
    """,
    "monthly_trend": """
        SELECT year, month, monthly_loan_volume AS loan_volume,
               round(overdue_rate_kpi * 100, 2) AS overdue_rate_pct,
               round(avg_loan_duration_system, 1) AS avg_days_loaned
        FROM monthly_kpi_summary
        ORDER BY year, month
    """,
    "member_tenure": f"""
        WITH per_patron AS (
            SELECT patron_key, sum(loan_count) AS loans,
                   sum(days_loaned) AS days, count(days_loaned) AS dated_loans
            FROM fact_loans
            GROUP BY patron_key
        )
        SELECT if(datediff(:run_date, membership_date) < {NEW_MEMBER_DAYS}, 'new', 'established')
                   AS member_group,
               sum(loans) AS total_loans,
               round(try_divide(sum(days), sum(dated_loans)), 1) AS avg_days_loaned
        FROM per_patron JOIN dim_patron USING (patron_key)
        GROUP BY member_group
    """,
    "genre_distribution": """
        WITH per_book AS (
            SELECT book_key, sum(loan_count) AS loans,
                   sum(days_loaned) AS days, count(days_loaned) AS dated_loans
            FROM fact_loans
            GROUP BY book_key
        )
        SELECT genre, sum(loans) AS total_loans,
               round(try_divide(sum(days), sum(dated_loans)), 1) AS avg_days_loaned
        FROM per_book JOIN dim_book USING (book_key)
        GROUP BY genre
        ORDER BY total_loans DESC, genre NULLS LAST
    """,
    "weekend_usage": """
        SELECT if(is_weekend = 1, 'weekend', 'weekday') AS day_type,
               sum(monthly_loan_volume) AS total_volume,
               round(sum(monthly_loan_volume) / count(*)) AS avg_daily_loans
        FROM dim_date LEFT JOIN monthly_kpi_summary USING (year, month)
        WHERE is_weekend IS NOT NULL
        GROUP BY day_type
        HAVING total_volume > 0
        ORDER BY day_type DESC
    """,
}

# Columns of the combined report, and the expressions that populate them from each standard report.
_COMBINED_REPORT_SCHEMA = {
    "label": "STRING",
    "total": "BIGINT",
    "average": "DOUBLE",
    "overdue_rate_pct": "DOUBLE",
}
_COMBINED_REPORT_EXPRESSIONS = {
    "top_books": ("book_title", "total_loans", "NULL", "NULL"),
    "monthly_trend": (
        "format_string('%04d-%02d', year, month)",
        "loan_volume",
        "avg_days_loaned",
        "overdue_rate_pct",
    ),
    "member_tenure": ("member_group", "total_loans", "avg_days_loaned", "NULL"),
    "genre_distribution": ("genre", "total_loans", "avg_days_loaned", "NULL"),
    "weekend_usage": ("day_type", "total_volume", "avg_daily_loans", "NULL"),
}


def run_reports(
    mart: Mart, run_time: datetime, queries: Mapping[str, str] = STANDARD_REPORTS
) -> dict[str, DataFrame]:
    """Run named SQL queries against a stored mart, raising if any table is missing or stale.

    Each table is registered as a temporary view of the same name. Queries may use ``:run_date``.
    """
    mart.require_one_build(*MART_TABLES)
    for name in MART_TABLES:
        mart.read(name).createOrReplaceTempView(name)
    params = {"run_date": run_time.date()}
    return {name: mart.spark.sql(query, params) for name, query in queries.items()}


def digest(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the standard reports into one DataFrame with a common schema."""
    return union_all(
        df.selectExpr(
            f"'{report_name}' AS report",
            *(
                f"cast({expr} AS {sql_type}) AS {col_name}"
                for expr, (col_name, sql_type) in zip(
                    _COMBINED_REPORT_EXPRESSIONS[report_name],
                    _COMBINED_REPORT_SCHEMA.items(),
                )
            ),
        )
        for report_name, df in reports.items()
    )
