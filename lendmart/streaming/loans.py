"""Transformations that the streaming jobs apply to incoming loans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal, elapsed_seconds
from lendmart.functions.labels import all_matching_labels
from lendmart.mart.facts import dated_loans
from lendmart.operators.frames import create_local_df
from lendmart.operators.intervals import merge_intervals
from lendmart.operators.joins import flag_known_keys
from lendmart.operators.ordering import top_per_group
from lendmart.schemas import (
    BIGINT,
    DATE,
    INT,
    LOAN_STATUSES,
    LOANS,
    TEXT,
    TIMESTAMP,
    columns,
)
from lendmart.sources.tables import has_invalid_time
from lendmart.streaming.runner import BATCH_ID

VISIT_GAP_SECONDS = 30 * 60
VISIT_KEYS = ("patron_id", "month_start")
VISIT_SCHEMA = columns(
    patron_id=TEXT,
    month_start=DATE,
    visit_start=TIMESTAMP,
    visit_end=TIMESTAMP,
    total_loans=BIGINT,
    batch_id=BIGINT,
)

TRENDING_TOP_N = 5
_WINDOW_WEEKS = 4
TOP_BOOKS_SCHEMA = columns(
    window_start=DATE, place=INT, book_id=TEXT, total_loans=BIGINT
)

_VISIT_GAP = f"INTERVAL {VISIT_GAP_SECONDS} SECONDS"


def with_validation_errors(
    loans: DataFrame, books: DataFrame, patrons: DataFrame
) -> DataFrame:
    """Add a ``problems`` column listing the row-level validation errors of each raw loan."""
    validation_errors = all_matching_labels(
        {
            "missing_value": " OR ".join(f"{name} IS NULL" for name in LOANS.required),
            "invalid_date": "has_invalid_time",
            "invalid_status": "has_valid_status IS NOT TRUE",
            "unknown_book": "book_id IS NOT NULL AND NOT known_book_id",
            "unknown_patron": "patron_id IS NOT NULL AND NOT known_patron_id",
        }
    )
    return (
        flag_known_keys(loans, {"book_id": books, "patron_id": patrons})
        .withColumn("has_invalid_time", has_invalid_time(LOANS))
        .withColumn("has_valid_status", F.col("status").isin(*LOAN_STATUSES))
        .select(*loans.columns, validation_errors.alias("problems"))
    )


def sessionize_visits_by_month(loans: DataFrame) -> DataFrame:
    """Sessionize each patron's dated loans into visits with no gap longer than 30 minutes.

    Visits are split at month boundaries, so a new loan only affects visits in its own month.
    """
    intervals = dated_loans(loans).selectExpr(
        "patron_id",
        "trunc(loan_date, 'month') AS month_start",
        "loan_timestamp AS visit_start",
        "loan_timestamp AS visit_end",
        "1L AS total_loans",
    )
    return _merge_visits(intervals, VISIT_KEYS)


def add_visits(stored: DataFrame, arrived: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch's visits into the stored visits, extending or combining them as needed.

    Loan counts are additive, so the result is tagged with the batch ID. Incoming visits whose key
    is already stored with that ID are skipped to avoid double counting when a batch is replayed.
    """
    processed_keys = stored.filter(f"{BATCH_ID} = {batch_id}").select(*VISIT_KEYS)
    intervals = stored.drop(BATCH_ID).unionByName(
        arrived.join(processed_keys, processed_keys.columns, "left_anti")
    )
    return _merge_visits(intervals, VISIT_KEYS).withColumn(
        BATCH_ID, F.lit(batch_id).cast("bigint")
    )


def merge_cross_month_visits(monthly_visits: DataFrame) -> DataFrame:
    """Merge visits that were split at a month boundary. Only visits near a boundary are shuffled."""
    near_boundary = F.expr(
        f"month(visit_start - {_VISIT_GAP}) <> month(visit_end + {_VISIT_GAP})"
    )
    visits = monthly_visits.drop("month_start", BATCH_ID)
    merged_visits = _merge_visits(visits.filter(near_boundary), ["patron_id"])
    return visits.filter(~near_boundary).unionByName(merged_visits)


def count_daily_loans(loans: DataFrame) -> DataFrame:
    """Count dated loans per day and book, sorting each partition by date to enable data skipping."""
    counts = (
        dated_loans(loans)
        .groupBy("loan_date", "book_id")
        .agg(F.expr("count(*) total_loans"))
    )
    return counts.sortWithinPartitions("loan_date")


def count_loans_by_window(
    daily_counts: DataFrame, loan_dates: DataFrame, end_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the windows containing any of ``loan_dates`` and their loan counts per book.

    A four-week sliding window starts every Monday. Loans after ``end_date`` are excluded. The
    windows (at most one per calendar week) are collected to the driver so that only their date
    range is read from ``daily_counts``.
    """
    week_start = "date_sub(loan_date, weekday(loan_date))"
    window_starts = F.expr(
        f"explode(array({', '.join(f'{week_start} - {7 * n}' for n in range(_WINDOW_WEEKS))}))"
    )
    affected_windows = (
        loan_dates.select("loan_date").distinct().select(window_starts).distinct()
    )
    mondays = sorted(
        monday for (monday,) in affected_windows.select(F.unix_date("col")).collect()
    )
    first_day, last_day = (
        (mondays[0], mondays[-1] + 7 * _WINDOW_WEEKS - 1) if mondays else (1, 0)
    )
    windows = create_local_df(
        daily_counts.sparkSession, zip(mondays), "monday int"
    ).select(F.date_from_unix_date("monday").alias("window_start"))
    counts = (
        daily_counts.filter(
            f"loan_date BETWEEN date_from_unix_date({first_day}) AND date_from_unix_date({last_day})"
        )
        .filter(f"loan_date <= {date_literal(end_date)}")
        .withColumn("window_start", window_starts)
        .join(F.broadcast(windows), "window_start", "left_semi")
        .groupBy("window_start", "book_id")
        .agg(F.expr("sum(total_loans) AS total_loans"))
    )
    return windows, counts


def rank_top_books(counts: DataFrame) -> DataFrame:
    """Rank the most borrowed books in each window, breaking ties by ascending book ID."""
    order_by = [F.desc("total_loans"), "book_id"]
    return top_per_group(counts, ["window_start"], order_by, TRENDING_TOP_N)


def _merge_visits(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    epoch_seconds = elapsed_seconds("TIMESTAMP_NTZ '1970-01-01'", "visit_start")
    return merge_intervals(
        intervals,
        keys,
        start="visit_start",
        end="visit_end",
        weight="total_loans",
        slot=F.floor(epoch_seconds / VISIT_GAP_SECONDS),
        gap=_VISIT_GAP,
    )
