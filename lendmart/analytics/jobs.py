"""Jobs that analyse the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendmart.analytics import (
    circulation,
    collection,
    durations,
    estimates,
    networks,
    patrons,
)
from lendmart.analytics.notices import (
    LOANS_PER_PAGE,
    build_paginated_notices,
    build_notices,
)
from lendmart.clock import DEFAULT_RUN_TIME
from lendmart.operators.communities import MIN_MODULARITY_GAIN
from lendmart.sources.tables import read_table, read_tables
from lendmart.sources.warehouse import Warehouse

PATRON_MART = "patron_mart"
MONTHLY_SKETCHES = "monthly_sketches"


def daily_circulation(spark: SparkSession, source: str) -> DataFrame:
    """Count loans made, due and returned, and new members, per day."""
    tables = read_tables(spark, source, "patrons", "loans")
    return circulation.compute_daily_activity(*tables)


def daily_loan_backlog(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count open and past-due loans at the end of each day through the run date."""
    return circulation.compute_daily_backlog(
        read_table(spark, source, "loans"), run_time.date()
    )


def unusual_volume_days(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare daily loan volume to preceding weeks to detect broken extracts and special events."""
    return circulation.compare_volume_to_baseline(
        read_table(spark, source, "loans"), run_time.date()
    )


def genre_month_rollup(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build a dashboard rollup by genre, year and month, with subtotals and a grand total."""
    tables = read_tables(spark, source, "books", "loans")
    return circulation.compute_genre_rollup(*tables, run_time)


def monthly_genre_growth(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute month-over-month and year-over-year changes in loan volume per genre."""
    tables = read_tables(spark, source, "books", "loans")
    return circulation.compute_genre_growth(*tables, run_time.date())


def book_availability(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count each book's checked-out, past-due and available copies as of the run date."""
    tables = read_tables(spark, source, "books", "loans")
    return collection.compute_availability(*tables, run_time.date())


def book_peak_demand(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute each book's peak concurrent loans and stockout days to guide purchasing."""
    tables = read_tables(spark, source, "books", "loans")
    return collection.compute_peak_demand(*tables, run_time.date())


def idle_books(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find books with no loans in the past year as candidates for removal from the collection."""
    tables = read_tables(spark, source, "books", "loans")
    return collection.find_idle_books(*tables, run_time.date())


def collection_demand_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank all books by demand and assign ABC classes by cumulative share of loans."""
    tables = read_tables(spark, source, "books", "loans")
    return collection.classify_demand(*tables)


def top_books_per_genre_month(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the five most borrowed books per genre and month."""
    tables = read_tables(spark, source, "books", "loans")
    return collection.rank_monthly_top_books(*tables, run_time)


def near_duplicate_titles(spark: SparkSession, source: str) -> DataFrame:
    """Find likely duplicate catalogue records, which split a work's loans in the title report."""
    return collection.find_similar_titles(read_table(spark, source, "books"))


def loan_duration_percentiles(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute median and tail percentiles of loan duration per genre and year.

    Percentiles are robust to outliers caused by lost books.
    """
    tables = read_tables(spark, source, "books", "loans")
    return durations.compute_duration_percentiles(*tables, run_time)


def return_curve(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute the share of loans still open by genre and days since checkout."""
    tables = read_tables(spark, source, "books", "loans")
    return durations.compute_survival_curve(*tables, run_time.date())


def overdue_aging(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count open loans per genre, bucketed by days past due."""
    tables = read_tables(spark, source, "books", "loans")
    return durations.bucket_open_loans_by_age(*tables, run_time.date())


def late_versus_overdue(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Reconcile staging's time-based late flag with the fact table's status-based overdue flag."""
    return durations.compute_lateness_crosstab(
        read_table(spark, source, "loans"), run_time
    )


def patron_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write each patron's loan count, distinct books, recency, lateness and favourite genre."""
    tables = read_tables(spark, source, "books", "patrons", "loans")
    return Warehouse(spark, target).write(
        PATRON_MART, patrons.build_patron_profiles(*tables, run_time)
    )


def overdue_notices(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build one notice for each patron with past-due loans."""
    tables = read_tables(spark, source, "patrons", "loans")
    return build_notices(*tables, run_time.date())


def overdue_notice_pages(
    spark: SparkSession,
    source: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    page_size: int = LOANS_PER_PAGE,
) -> DataFrame:
    """Build paginated overdue notices, for printing and for accounts with many loans."""
    tables = read_tables(spark, source, "patrons", "loans")
    return build_paginated_notices(*tables, run_time.date(), page_size)


def cohort_retention(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute the share of each monthly signup cohort that borrows in subsequent months."""
    tables = read_tables(spark, source, "patrons", "loans")
    return patrons.compute_cohort_retention(*tables, run_time.date())


def borrowing_spells(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find the continuous periods in which each patron had at least one open loan."""
    return patrons.merge_loan_intervals(
        read_table(spark, source, "loans"), run_time.date()
    )


def renewal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Find consecutive loans of a book to the same patron, which mask the true loan duration."""
    return patrons.find_renewal_chains(read_table(spark, source, "loans"))


def duplicate_patron_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group patron records linked by a shared email or phone number as deduplication candidates."""
    return patrons.link_patron_records(read_table(spark, source, "patrons"))


def co_borrowed_books(spark: SparkSession, source: str) -> DataFrame:
    """For each book, find the five books with the most similar sets of borrowers."""
    return networks.find_co_borrowed_books(read_table(spark, source, "loans"))


def book_influence_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score books by PageRank over patrons' borrowing sequences rather than by loan count."""
    return networks.compute_book_pagerank(read_table(spark, source, "loans"))


def reading_communities(
    spark: SparkSession, source: str, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Detect communities of co-borrowed books, for planning shelves and reading lists.

    A higher ``min_gain`` stops the search earlier and produces more, smaller communities.
    """
    return networks.detect_book_communities(
        read_table(spark, source, "loans"), min_gain
    )


def approx_similar_readers(spark: SparkSession, source: str) -> DataFrame:
    """Find patron pairs who borrow mostly the same books, e.g. reading clubs or shared accounts."""
    return networks.find_similar_readers(read_table(spark, source, "loans"))


def approx_active_patrons(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write monthly HyperLogLog sketches and use them to estimate active patron and book counts."""
    sketches = estimates.monthly_sketches(read_table(spark, source, "loans"), run_time)
    return estimates.estimate_active_counts(
        Warehouse(spark, target).write(MONTHLY_SKETCHES, sketches)
    )


def approx_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly quantiles of the duration of returned loans, in hours."""
    return estimates.hours_kept(read_table(spark, source, "loans"))


def approx_popular_books(spark: SparkSession, source: str) -> DataFrame:
    """Find books that each account for at least 0.1% of all loans."""
    return estimates.find_popular_books(read_table(spark, source, "loans"))
