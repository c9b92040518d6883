"""Collection demand analytics. Loans are aggregated per book before joining to the catalogue."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.clock import calendar_end, shift_years
from lendmart.functions.dates import date_literal
from lendmart.functions.labels import first_matching_label
from lendmart.functions.numbers import ratio
from lendmart.functions.text import clean_title
from lendmart.mart.facts import dated_loans
from lendmart.operators.edit_distance import find_similar_text_pairs
from lendmart.operators.joins import join_null_safe
from lendmart.operators.ordering import OrderedGroups, top_per_group
from lendmart.sources.scratch import checkpoint, materialize

TOP_BOOKS = 5

# A book qualifies for a class if higher-ranked books have less than this percentage of all loans.
DEMAND_CLASS_THRESHOLDS = {"A": 80, "B": 95}

MAX_TITLE_EDIT_DISTANCE = 2


def compute_availability(books: DataFrame, loans: DataFrame, today: date) -> DataFrame:
    """Return each book's checked-out, past-due and available copy counts and its next due date."""
    today_sql = date_literal(today)
    open_loan_stats = (
        dated_loans(loans, today)
        .filter(f"coalesce(return_date > {today_sql}, true)")
        .groupBy("book_id")
        .agg(
            F.expr("count(*) AS copies_out"),
            F.expr(f"count_if(due_date < {today_sql}) AS past_due"),
            F.expr(f"min(due_date) FILTER (WHERE due_date >= {today_sql}) AS next_due"),
        )
    )
    return (
        books.join(open_loan_stats, "book_id", "left")
        .fillna(0, ["copies_out", "past_due"])
        .selectExpr(
            "book_id",
            "total_copies",
            "copies_out",
            "past_due",
            "greatest(total_copies - copies_out, 0) AS available",
            "next_due",
        )
    )


def compute_peak_demand(books: DataFrame, loans: DataFrame, today: date) -> DataFrame:
    """Compute each book's peak concurrent loans, peak date and days with no copies available.

    Books that were never on loan are omitted, and a copy counts as available on its return date.
    Each book's window partition has at most one row per day.
    """
    tomorrow_sql = date_literal(today + timedelta(days=1))
    book_window = Window.partitionBy("book_id").orderBy("day")
    concurrent_loans = (
        dated_loans(loans, today)
        .withColumn(
            "back", F.expr(f"greatest(loan_date, least(return_date, {tomorrow_sql}))")
        )
        .selectExpr("book_id", "stack(2, loan_date, 1, back, -1) AS (day, step)")
        .groupBy("book_id", "day")
        .agg(F.expr("sum(step) AS step"))
        .withColumns(
            {
                "out": F.sum("step").over(book_window),
                "days": F.datediff(F.lead("day").over(book_window), "day"),
            }
        )
        .filter("out > 0")
    )
    return (
        concurrent_loans.join(books, "book_id")
        .groupBy("book_id", "total_copies")
        .agg(
            F.expr("max(out) AS peak_out"),
            F.expr("min_by(day, (-out, day)) AS peak_date"),
            F.expr("sum(if(out >= total_copies, days, 0)) AS days_all_out"),
        )
    )


def find_idle_books(books: DataFrame, loans: DataFrame, today: date) -> DataFrame:
    """Return books with no loans in the past year, with their lifetime loan count and idle days."""
    loan_stats = (
        dated_loans(loans, today)
        .groupBy("book_id")
        .agg(F.expr("count(*) AS loans"), F.expr("max(loan_date) AS last_loan_date"))
    )
    return (
        books.join(loan_stats, "book_id", "left")
        .filter(
            f"coalesce(last_loan_date <= {date_literal(shift_years(today, -1))}, true)"
        )
        .selectExpr(
            "book_id",
            "title",
            "genre",
            "total_copies",
            "coalesce(loans, 0) AS lifetime_loans",
            "last_loan_date",
            f"datediff({date_literal(today)}, last_loan_date) AS idle_days",
        )
    )


def classify_demand(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Rank every book by loan count and add its cumulative share of loans and ABC class."""
    demand = (
        books.select("book_id")
        .join(loans.groupBy("book_id").count(), "book_id", "left")
        .selectExpr(
            "book_id", "coalesce(count, 0) AS total_loans", "-total_loans AS most_first"
        )
    )
    ordering = OrderedGroups(keys=[], order=["most_first", "book_id"])
    demand = ordering.split(demand)
    ranked = ordering.running_total(demand, "demand_rank", F.lit(1))
    ranked = ordering.running_total(ranked, "so_far", F.col("total_loans"))
    class_rules = {
        name: f"(so_far - total_loans) * 100 < all_loans * {percent}"
        for name, percent in DEMAND_CLASS_THRESHOLDS.items()
    }
    return ranked.withColumn(
        "all_loans", demand.agg(F.sum("total_loans")).scalar()
    ).select(
        "book_id",
        "total_loans",
        "demand_rank",
        ratio("so_far", "all_loans").alias("cumulative_share"),
        first_matching_label({"unused": "total_loans = 0", **class_rules}, "C").alias(
            "demand_class"
        ),
    )


def rank_monthly_top_books(
    books: DataFrame, loans: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the most borrowed books per genre and month, with their share of the group's loans."""
    group_keys = ["genre", "year", "month"]
    book_counts = checkpoint(
        dated_loans(loans, calendar_end(run_time))
        .groupBy("book_id", "year", "month")
        .agg(F.expr("count(*) AS total_loans"))
        .join(books.select("book_id", "genre"), "book_id", "left")
    )
    genre_totals = book_counts.groupBy(*group_keys).agg(
        F.expr("sum(total_loans) AS genre_loans")
    )
    top_books = top_per_group(
        book_counts, group_keys, [F.desc("total_loans"), "book_id"], TOP_BOOKS
    )
    return (
        join_null_safe(top_books, genre_totals, group_keys)
        .join(books.select("book_id", "title"), "book_id", "left")
        .selectExpr(
            *group_keys,
            "place",
            "book_id",
            "title AS book_title",
            "total_loans",
            "total_loans / genre_loans AS genre_share",
        )
    )


def find_similar_titles(books: DataFrame) -> DataFrame:
    """Find pairs of books by the same author whose titles are within the maximum edit distance.

    Case and whitespace are normalized before comparison.
    """
    normalized = books.select(
        F.col("book_id").alias("id"),
        clean_title(F.lower("author")).alias("block"),
        clean_title(F.lower("title")).alias("text"),
    )
    pairs = find_similar_text_pairs(
        materialize(normalized).filter("block <> '' AND text <> ''"),
        MAX_TITLE_EDIT_DISTANCE,
    )
    return pairs.toDF("book_id_a", "book_id_b", "distance")
