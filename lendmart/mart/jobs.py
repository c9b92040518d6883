"""Jobs that build a single mart table or report directly from the source tables.

Each job computes only what its output requires. See `lendmart.plans` for a full mart refresh.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendmart.clock import DEFAULT_RUN_TIME, calendar_end
from lendmart.mart import reports, sql_reports, store
from lendmart.mart.aggregates import (
    summarize_facts,
    loan_performance,
    monthly_kpis,
    with_loan_month,
)
from lendmart.mart.dimensions import (
    build_book_dimension_from_source,
    build_patron_dimension_from_source,
    build_date_dimension,
    assign_surrogate_keys,
)
from lendmart.mart.facts import dated_loans, build_fact_table, with_loan_measures
from lendmart.mart.staging import (
    select_book_attributes,
    select_patron_attributes,
    require_valid_timestamps,
    stage_loans,
)
from lendmart.mart.store import Mart
from lendmart.quality.gate import require_non_empty
from lendmart.schemas import BOOKS, LOANS, PATRONS, TEXT, columns
from lendmart.session import run_together
from lendmart.sources.csv import read_csv, write_csv
from lendmart.sources.scratch import materialize
from lendmart.sources.tables import read_sources, read_table, parse_temporal_columns


def staging_loans(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the staging table: loans with book and patron attributes, duration and late flag.

    An invalid loan timestamp fails the job before the existing table is modified.
    """
    tables = read_sources(spark, source)
    require_valid_timestamps(tables[LOANS])
    return Mart(spark, target).store_staging(tables, run_time)


def staging_csv_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export staging as CSV with ISO dates, and return the exported columns as strings."""
    tables = read_sources(spark, source)
    require_valid_timestamps(tables[LOANS])
    staging = stage_loans(tables[BOOKS], tables[PATRONS], tables[LOANS], run_time)
    path = Mart(spark, target).path(f"export/{store.STAGING}")
    write_csv(staging, path)
    return read_csv(spark, path, columns(**dict.fromkeys(staging.columns, TEXT)))


def dim_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the date dimension, from the earliest loan or borrower date to one year ahead."""
    dates = _build_date_dimension_from_source(
        read_table(spark, source, "patrons"),
        _read_loans_for_staging(spark, source),
        run_time,
    )
    return Mart(spark, target).write(store.DIM_DATE, dates)


def dim_book(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the dimension of borrowed books, with surrogate keys ordered by first loan."""
    books = build_book_dimension_from_source(
        read_table(spark, source, "books"), _read_loans_for_staging(spark, source)
    )
    return Mart(spark, target).write(store.DIM_BOOK, books)


def dim_patron(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the dimension of patrons who have loans, with surrogate keys ordered by first loan."""
    patrons = build_patron_dimension_from_source(
        read_table(spark, source, "patrons"), _read_loans_for_staging(spark, source)
    )
    return Mart(spark, target).write(store.DIM_PATRON, patrons)


def fact_loans(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the fact table: one row per loan, with book and patron surrogate keys.

    If a dimension exists at ``target``, its keys are reused and unmatched ids get a null key.
    """
    mart = Mart(spark, target)
    loans = read_table(spark, source, "loans")
    book_keys, patron_keys = run_together(
        spark,
        lambda: _keys(mart, store.DIM_BOOK, loans, "book"),
        lambda: _keys(mart, store.DIM_PATRON, loans, "patron"),
    )
    return mart.write_fact(build_fact_table(loans, book_keys, patron_keys, run_time))


def loan_performance_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the loan count, average duration and overdue rate per book and month."""
    facts = with_loan_measures(read_table(spark, source, "loans"), run_time)
    dates = build_date_dimension(facts.select("loan_timestamp"), run_time)
    # Aggregate first so that only the aggregated rows are joined to the surrogate keys.
    performance = loan_performance(with_loan_month(facts, dates), "book_id")
    mart = Mart(spark, target)
    book_keys = _keys(mart, store.DIM_BOOK, facts, "book")
    return mart.write(
        store.PERFORMANCE, book_keys.join(performance, "book_id").drop("book_id")
    )


def monthly_kpi_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the library-wide loan volume, average duration and overdue rate per month."""
    facts = with_loan_measures(read_table(spark, source, "loans"), run_time)
    dates = build_date_dimension(facts.select("loan_timestamp"), run_time)
    return Mart(spark, target).write(
        store.KPIS, monthly_kpis(with_loan_month(facts, dates))
    )


def mart_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the star schema, reconcile its row counts against staging and write the results."""
    mart = Mart(spark, target)
    mart.build_star(read_sources(spark, source), run_time)
    return mart.store_validation(run_time)


def fact_key_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Count the fact rows that a join to each dimension would drop or duplicate.

    Row count checks miss these: a loan dated beyond the date dimension reconciles, but is dropped
    from every monthly report. The star schema at ``target`` is audited as is, or built if missing.
    """
    mart = Mart(spark, target)
    if not mart.has(store.FACT):
        mart.build_star(read_sources(spark, source), run_time)
    return mart.key_audit()


def summary_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the daily summary: loan, book, patron and overdue counts, and average duration."""
    facts = with_loan_measures(read_table(spark, source, "loans"), run_time)
    return Mart(spark, target).store_summary(
        run_time, summarize_facts(facts, "book_id", "patron_id")
    )


def mart_sql_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the mart, run the five standard SQL reports and return them as one DataFrame."""
    mart = Mart(spark, target)
    mart.build(read_sources(spark, source), run_time)
    return sql_reports.digest(sql_reports.run_reports(mart, run_time))


def top_books(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the five most borrowed titles."""
    loans = _read_loans_in_calendar(spark, source, run_time)
    counts = loans.selectExpr("book_id", "loan_count AS total_loans")
    return reports.top_titles(
        counts, select_book_attributes(read_table(spark, source, "books")), "book_id"
    )


def monthly_trend(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the loan volume, overdue percentage and average duration per month."""
    return reports.kpi_trend(
        monthly_kpis(_read_loans_in_calendar(spark, source, run_time))
    )


def member_tenure(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the loan count and average duration for new and established members."""
    facts = with_loan_measures(read_table(spark, source, "loans"), run_time)
    patrons = select_patron_attributes(read_table(spark, source, "patrons"))
    return reports.loans_by_tenure(facts, patrons, run_time, "patron_id")


def genre_distribution(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the loan count and average duration per genre, sorted by count descending."""
    facts = with_loan_measures(read_table(spark, source, "loans"), run_time)
    return reports.loans_by_genre(facts, read_table(spark, source, "books"), "book_id")


def weekend_usage(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare weekend and weekday volume, attributing each month's total to every day in it."""
    patrons = read_table(spark, source, "patrons")
    loans = read_table(spark, source, "loans")
    kpis = monthly_kpis(_read_loans_in_calendar(spark, source, run_time))
    return reports.monthly_volume_by_day_type(
        kpis, _build_date_dimension_from_source(patrons, loans, run_time)
    )


def weekend_usage_by_loan_date(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare weekend and weekday volume by actual loan date."""
    return reports.loans_by_day_type(_read_loans_in_calendar(spark, source, run_time))


def _keys(mart: Mart, dimension: str, loans: DataFrame, entity: str) -> DataFrame:
    """Read a dimension's surrogate keys, or generate them if the dimension does not exist."""
    if mart.has(dimension):
        return mart.read(dimension).select(f"{entity}_key", f"{entity}_id")
    return materialize(assign_surrogate_keys(loans, f"{entity}_id", f"{entity}_key"))


def _read_loans_for_staging(spark: SparkSession, source: str) -> DataFrame:
    # Staging has one row per loan, so the non-empty check can run on the loans instead.
    loans = read_table(spark, source, "loans")
    require_non_empty(loans, store.STAGING)
    return loans


def _read_loans_in_calendar(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    loans = dated_loans(
        read_table(spark, source, "loans"), through=calendar_end(run_time)
    )
    return with_loan_measures(loans, run_time)


def _build_date_dimension_from_source(
    patrons: DataFrame, loans: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the date dimension that staging would produce, without enriching every loan."""
    borrowers = select_patron_attributes(patrons).join(
        loans.select("patron_id").distinct(), "patron_id"
    )
    return build_date_dimension(
        parse_temporal_columns(loans, LOANS).unionByName(
            borrowers, allowMissingColumns=True
        ),
        run_time,
    )
