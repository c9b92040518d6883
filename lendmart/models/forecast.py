"""Daily loan forecast per genre: recent baseline * weekday factor * seasonal factor.

Daily counts for a single genre are too noisy, so both factors are estimated across all genres.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal
from lendmart.mart.facts import dated_loans, with_genre
from lendmart.sources.scratch import checkpoint

FORECAST_WEEKS = 4
BASELINE_WEEKS = 8
SEASON_YEARS = 3

# Exactly 52 weeks, so that weekdays align from year to year.
_YEAR_DAYS = 364
# Pseudo-count that shrinks each factor towards 1, stabilizing estimates for small libraries.
_PRIOR_LOANS = 20


def forecast_genres(books: DataFrame, loans: DataFrame, start_date: date) -> DataFrame:
    """Return forecast and actual loans per genre and day, trained on loans before ``start_date``."""
    horizon_days = 7 * FORECAST_WEEKS
    baseline_days = 7 * BASELINE_WEEKS
    start_sql = date_literal(start_date)
    daily_counts = checkpoint(
        dated_loans(
            with_genre(loans, books), start_date + timedelta(days=horizon_days - 1)
        )
        .groupBy("genre", F.expr(f"datediff(loan_date, {start_sql}) AS day"))
        .agg(F.expr("count(*) AS loans"))
    )
    history = daily_counts.filter("day < 0")
    baselines = (
        daily_counts.groupBy("genre")
        .agg(
            F.expr("min(day) AS first_loan"),
            F.expr(
                f"sum(if(day BETWEEN -{baseline_days} AND -1, loans, 0)) / {baseline_days} AS level"
            ),
            F.expr(
                "map_from_entries(collect_list(if(day >= 0, (day, loans), NULL))) AS actual"
            ),
        )
        .filter("first_loan < 0")
        .selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS day")
    )
    factor = _weekday_factors(history)[F.expr("day % 7")] * _season_factor(
        history, baseline_days, horizon_days
    )
    return baselines.select(
        "genre",
        F.expr(f"{start_sql} + day AS forecast_date"),
        (F.col("level") * factor).alias("forecast_loans"),
        F.expr("coalesce(actual[day], 0) AS actual_loans"),
    )


def _weekday_factors(history: DataFrame) -> Column:
    """Return an array of each weekday's loan count in the past year relative to the mean of all seven."""
    smoothed_mean = f"(coalesce(sum(loans), 0) / 7 + {_PRIOR_LOANS})"
    factors = (
        f"(coalesce(sum(if(pmod(day, 7) = {weekday}, loans, 0)), 0) + {_PRIOR_LOANS}) / {smoothed_mean}"
        for weekday in range(7)
    )
    return (
        history.filter(f"day >= -{_YEAR_DAYS}")
        .selectExpr(f"array({', '.join(factors)})")
        .scalar()
    )


def _season_factor(history: DataFrame, baseline_days: int, horizon_days: int) -> Column:
    """Return the ratio of actual to baseline-predicted loans for the same weeks in previous years."""
    yearly_totals = (
        history.selectExpr("*", f"round(-day / {_YEAR_DAYS}) AS years_ago")
        .selectExpr("years_ago", "loans", f"day + years_ago * {_YEAR_DAYS} AS day")
        .filter(f"years_ago BETWEEN 1 AND {SEASON_YEARS}")
        .groupBy("years_ago")
        .agg(
            F.expr("min(day) AS first_loan"),
            F.expr(f"sum(if(day BETWEEN -{baseline_days} AND -1, loans, 0)) AS before"),
            F.expr(f"sum(if(day BETWEEN 0 AND {horizon_days - 1}, loans, 0)) AS after"),
        )
        # Exclude years with an incomplete baseline window, where missing history would look like growth.
        .filter(f"first_loan <= -{baseline_days}")
    )
    expected_loans = f"sum(before) * {horizon_days} / {baseline_days}"
    return yearly_totals.selectExpr(
        f"coalesce((sum(after) + {_PRIOR_LOANS}) / ({expected_loans} + {_PRIOR_LOANS}), 1)"
    ).scalar()
