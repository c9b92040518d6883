"""Circulation time series. Loans are aggregated by day or month before window functions run."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.clock import calendar_end
from lendmart.functions.dates import date_literal, month_starts
from lendmart.functions.labels import first_matching_label
from lendmart.mart.facts import dated_loans, with_loan_measures, with_genre
from lendmart.operators.series import fill_missing_days
from lendmart.schemas import LOANS, PATRONS
from lendmart.sources.scratch import checkpoint
from lendmart.sources.tables import parse_temporal_columns

BASELINE_WINDOW_WEEKS = 8

ROLLUP_LEVELS = {
    "genre_month": ("genre", "year", "month"),
    "genre_year": ("genre", "year"),
    "genre": ("genre",),
    "month": ("year", "month"),
    "year": ("year",),
    "all": (),
}


def compute_daily_activity(patrons: DataFrame, loans: DataFrame) -> DataFrame:
    """Count loans made, due and returned, and new members, for each day with activity."""
    metric_names = ("loans_made", "loans_due", "loans_returned", "new_members")
    loan_events = parse_temporal_columns(loans, LOANS).selectExpr(
        "posexplode(array(date(loan_timestamp), due_date, return_date)) AS (role, activity_date)"
    )
    membership_events = parse_temporal_columns(patrons, PATRONS).selectExpr(
        f"{metric_names.index('new_members')} AS role",
        "membership_date AS activity_date",
    )
    return (
        loan_events.unionByName(membership_events)
        .filter("activity_date IS NOT NULL")
        .groupBy("activity_date")
        .agg(
            *(
                F.expr(f"count_if(role = {i}) AS {name}")
                for i, name in enumerate(metric_names)
            )
        )
    )


def compute_daily_backlog(loans: DataFrame, today: date) -> DataFrame:
    """Count open and past-due loans at the end of each day, starting from the first loan.

    To avoid exploding loans into one row per day, each interval emits +1 at its start and -1 at its
    end. The daily counts are running totals of these deltas.
    """
    tomorrow_sql = date_literal(today + timedelta(days=1))
    intervals = dated_loans(loans, today).selectExpr(
        "loan_date",
        f"greatest(loan_date, least(return_date, {tomorrow_sql})) AS back",
        "least(greatest(loan_date, coalesce(due_date + 1, back)), back) AS past_due",
    )
    deltas = intervals.selectExpr(
        "stack(3, loan_date, 1, 0, past_due, 0, 1, back, -1, -1) AS (snapshot_date, out, late)"
    )
    daily_deltas = (
        deltas.groupBy("snapshot_date").sum("out", "late").toDF(*deltas.columns)
    )
    running_window = Window.orderBy("snapshot_date")
    return fill_missing_days(daily_deltas, "snapshot_date", through=today).select(
        "snapshot_date",
        F.sum("out").over(running_window).alias("open_loans"),
        F.sum("late").over(running_window).alias("past_due_loans"),
    )


def compare_volume_to_baseline(loans: DataFrame, today: date) -> DataFrame:
    """Compare each complete day's loan count to the median for that weekday in preceding weeks.

    A day is labelled ``high`` above twice the baseline and ``low`` below half of it.
    """
    daily_counts = (
        dated_loans(loans, today)
        .groupBy("loan_date")
        .agg(F.expr("count(*) AS total_loans"))
    )
    baseline_window = (
        Window.partitionBy(F.weekday("loan_date"))
        .orderBy("loan_date")
        .rowsBetween(-BASELINE_WINDOW_WEEKS, -1)
    )
    volume_label = first_matching_label(
        {"high": "total_loans > 2 * baseline", "low": "2 * total_loans < baseline"},
        "normal",
    )
    middle_sum_sql = f"earlier[{(BASELINE_WINDOW_WEEKS - 1) // 2}] + earlier[{BASELINE_WINDOW_WEEKS // 2}]"
    return (
        fill_missing_days(daily_counts, "loan_date", through=today - timedelta(days=1))
        .withColumn(
            "earlier", F.sort_array(F.collect_list("total_loans").over(baseline_window))
        )
        .filter(f"size(earlier) = {BASELINE_WINDOW_WEEKS}")
        .selectExpr("loan_date", "total_loans", f"({middle_sum_sql}) / 2 AS baseline")
        .withColumn("verdict", volume_label)
    )


def compute_genre_rollup(
    books: DataFrame, loans: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate loans, distinct patrons, mean duration and overdue loans at all `ROLLUP_LEVELS`."""
    dimensions = ROLLUP_LEVELS["genre_month"]
    facts = with_loan_measures(
        dated_loans(with_genre(loans, books), calendar_end(run_time)), run_time
    )
    level = first_matching_label(
        {
            name: " AND ".join(
                f"grouping({key}) = {int(key not in keys)}" for key in dimensions
            )
            for name, keys in ROLLUP_LEVELS.items()
        }
    )
    # Pre-aggregate by patron because grouping sets replicate every row for each level.
    return (
        facts.groupBy(*dimensions, "patron_id")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("sum(days_loaned) AS days"),
            F.expr("sum(is_overdue) AS overdue"),
        )
        .groupingSets([list(keys) for keys in ROLLUP_LEVELS.values()], *dimensions)
        .agg(
            level.alias("level"),
            F.expr("sum(loans) AS total_loans"),
            F.expr("count(DISTINCT patron_id) AS unique_patrons"),
            F.expr("sum(days) / sum(loans) AS avg_days_loaned"),
            F.expr("sum(overdue) AS total_overdue"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def compute_genre_growth(books: DataFrame, loans: DataFrame, today: date) -> DataFrame:
    """Compute monthly loan counts per genre, with MoM change, YoY growth and YTD totals."""
    monthly_counts = checkpoint(
        dated_loans(with_genre(loans, books), today)
        .groupBy("genre", F.expr("trunc(loan_date, 'month') AS busy_month"))
        .count()
    )
    active_month_window = Window.partitionBy("genre").orderBy("busy_month")
    # Fill gaps: each active month generates the empty months that follow it. A genre's first active
    # month also generates the preceding ones, back to the earliest month in the data.
    first_month = monthly_counts.agg(F.min("busy_month")).scalar()
    range_start = F.when(
        F.row_number().over(active_month_window) == 1, first_month
    ).otherwise(F.col("busy_month"))
    range_end = F.coalesce(
        F.lead("busy_month").over(active_month_window) - 1, F.expr(date_literal(today))
    )
    filled_counts = (
        monthly_counts.withColumns({"since": range_start, "until": range_end})
        .withColumn("month_start", F.explode(month_starts("since", "until")))
        .selectExpr(
            "genre",
            "month_start",
            "if(month_start = busy_month, count, 0) AS total_loans",
        )
    )
    genre_window = Window.partitionBy("genre").orderBy("month_start")
    ytd_window = Window.partitionBy("genre", F.year("month_start")).orderBy(
        "month_start"
    )
    total = F.col("total_loans")
    return filled_counts.withColumns(
        {
            "change_on_month": total - F.lag(total).over(genre_window),
            "growth_on_year": F.try_divide(total, F.lag(total, 12).over(genre_window))
            - 1,
            "year_to_date": F.sum(total).over(ytd_window),
        }
    )
