"""Streaming jobs. Each stores its checkpoint under ``target`` and resumes from it on restart."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.changes.current import CurrentTable, IncrementalAggregate
from lendmart.clock import DEFAULT_RUN_TIME
from lendmart.functions.dates import date_key, date_literal, parse_timestamp
from lendmart.mart.aggregates import kpis_as_of, additive_measures
from lendmart.mart.facts import dated_loans
from lendmart.mart.staging import stage_loans
from lendmart.operators.frames import cached
from lendmart.schemas import ROW_NO
from lendmart.sources import files
from lendmart.sources.bucketed import BucketedTable, estimate_num_buckets
from lendmart.sources.tables import read_table
from lendmart.sources.warehouse import Warehouse
from lendmart.streaming import feed, loans
from lendmart.streaming.runner import (
    BATCH_ID,
    DEFAULT_TRIGGER_CONFIG,
    TriggerConfig,
    append_batch,
    read_stream,
    run_stream,
)

STAGING = "live/staging_loans"
UNDATED_LOANS = "live/undated_loans"
DAILY_SUMS = "live/daily_loan_sums"
KPIS = "live/monthly_kpi_summary"
ACCEPTED_LOANS = "live/accepted_loans"
QUARANTINED_LOANS = "live/quarantined_loans"
VISITS = "live/patron_visits"
DAILY_BOOK_LOANS = "live/daily_book_loans"
TRENDING = "live/trending_books"
TRACKED_LOANS = "live/tracked_loans"
OPEN_LOANS = "live/open_loans"
HOURLY_CHANGES = "live/hourly_changes"
DESK_EVENTS = "live/desk_events"


def stream_staging_loans(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    trigger: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Append incoming loans to staging, and quarantine those with an invalid timestamp."""
    warehouse = Warehouse(spark, target)
    books_df = read_table(spark, source, "books")
    patrons_df = read_table(spark, source, "patrons")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage_loans(books_df, patrons_df, dated_loans(batch_df), run_time)
        undated_df = batch_df.filter(parse_timestamp("loan_timestamp").isNull())
        append_batch(
            warehouse, batch_id, {STAGING: staged_df, UNDATED_LOANS: undated_df}
        )

    stream_df = read_stream(spark, source, "loans", trigger)
    run_stream(
        stream_df, process_batch, warehouse, STAGING, trigger.within_day(run_time)
    )
    return warehouse.read_partitions(STAGING).drop(BATCH_ID)


def stream_loan_validation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Accept valid landed loans, quarantine the rest, and return each row's validation result."""
    warehouse = Warehouse(spark, target)
    books_df = read_table(spark, source, "landed_books")
    patrons_df = read_table(spark, source, "landed_patrons")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            loans.with_validation_errors(batch_df, books_df, patrons_df)
        ) as validated_df:
            outputs = {
                ACCEPTED_LOANS: validated_df.filter("size(problems) = 0").drop(
                    "problems"
                ),
                QUARANTINED_LOANS: validated_df.filter("size(problems) > 0"),
            }
            append_batch(warehouse, batch_id, outputs)

    stream_df = read_stream(spark, source, "landed_loans", trigger)
    run_stream(stream_df, process_batch, warehouse, ACCEPTED_LOANS, trigger)
    accepted_df, quarantined_df = map(
        warehouse.read_partitions, (ACCEPTED_LOANS, QUARANTINED_LOANS)
    )
    return quarantined_df.selectExpr(
        ROW_NO, "loan_id", "false AS accepted", "problems"
    ).unionByName(
        accepted_df.selectExpr(
            ROW_NO, "loan_id", "true AS accepted", "array() AS problems"
        )
    )


def stream_monthly_kpi(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    trigger: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Keep the monthly KPIs up to date, regardless of how late a loan arrives.

    The streaming state is one row of sums per day, independent of the run date. Each run computes
    KPIs as of its own date, so open loans age and future-dated loans count once their date is reached.
    """
    warehouse = Warehouse(spark, target)

    def publish_kpis() -> DataFrame:
        return warehouse.write(KPIS, kpis_as_of(warehouse.read(DAILY_SUMS), run_time))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.write(DAILY_SUMS, batch_df)
        publish_kpis()

    stream_df = dated_loans(read_stream(spark, source, "loans", trigger))
    sum_exprs = [
        F.sum(measure).alias(name) for name, measure in additive_measures().items()
    ]
    daily_sums_df = stream_df.groupBy("loan_date").agg(*sum_exprs)
    run_stream(
        daily_sums_df,
        process_batch,
        warehouse,
        DAILY_SUMS,
        trigger.within_day(run_time),
        "complete",
    )
    return publish_kpis()


def stream_patron_visits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Sessionize incoming loans into visits; a late-arriving loan may extend a visit or merge two."""
    warehouse = Warehouse(spark, target)
    visits = BucketedTable(
        warehouse, VISITS, loans.VISIT_KEYS, period=date_key("month_start")
    )
    if not visits.exists():
        visits.declare(loans.VISIT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits.merge(
            loans.sessionize_visits_by_month(batch_df),
            partial(loans.add_visits, batch_id=batch_id),
        )

    run_stream(
        read_stream(spark, source, "loans", trigger),
        process_batch,
        warehouse,
        VISITS,
        trigger,
    )
    return loans.merge_cross_month_visits(visits.read())


def stream_trending_books(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    trigger: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain the five most borrowed books per four-week window, including late-arriving loans.

    Each batch writes its loan counts per day and book, including loans dated after the run date.
    Only the windows affected by a batch or by a change of run date are re-ranked.
    """
    warehouse = Warehouse(spark, target)
    run_date = run_time.date()
    top_books = BucketedTable(warehouse, TRENDING, ["window_start"])
    if not top_books.exists():
        top_books.declare(loans.TOP_BOOKS_SCHEMA, through=str(run_date))

    def rerank_windows(dates_df: DataFrame) -> None:
        windows_df, counts_df = loans.count_loans_by_window(
            warehouse.read_partitions(DAILY_BOOK_LOANS), dates_df, run_date
        )
        top_books.replace(windows_df, loans.rank_top_books(counts_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            warehouse, batch_id, {DAILY_BOOK_LOANS: loans.count_daily_loans(batch_df)}
        )
        rerank_windows(
            warehouse.read_partitions(DAILY_BOOK_LOANS).filter(
                f"{BATCH_ID} = {batch_id}"
            )
        )

    last_run_date = date.fromisoformat(top_books.notes.get("through", str(date.min)))
    if last_run_date != run_date:
        if files.exists(spark, warehouse.path(DAILY_BOOK_LOANS)):
            cutoff_date = date_literal(min(last_run_date, run_date))
            rerank_windows(
                warehouse.read_partitions(DAILY_BOOK_LOANS).filter(
                    f"loan_date > {cutoff_date}"
                )
            )
        top_books.declare(loans.TOP_BOOKS_SCHEMA, through=str(run_date))
    stream_df = read_stream(spark, source, "loans", trigger)
    run_stream(
        stream_df,
        process_batch,
        warehouse,
        DAILY_BOOK_LOANS,
        trigger.within_day(run_time),
    )
    return top_books.read()


def stream_open_loans(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Incrementally update each book's open and overdue loan counts from the change feed."""
    warehouse = Warehouse(spark, target)
    # Each change contains the full row, so already returned loans can be left out of the snapshot.
    snapshot_df = feed.open_loans(read_table(spark, source, "loans"))
    snapshot_df = snapshot_df.select("loan_id", "book_id", "return_date", "status")
    counts = BucketedTable(
        warehouse, OPEN_LOANS, ["book_id"], estimate_num_buckets(snapshot_df)
    )
    aggregate = IncrementalAggregate(
        counts, feed.open_loans, feed.build_open_loan_count_exprs()
    )
    tracked_loans = CurrentTable(
        warehouse, TRACKED_LOANS, "loan_id", snapshot_df, aggregate
    )
    changes_df = read_stream(spark, source, "loan_changes", trigger)
    run_stream(
        changes_df,
        lambda batch_df, _: tracked_loans.merge(batch_df),
        warehouse,
        OPEN_LOANS,
        trigger,
    )
    return counts.read()


def stream_hourly_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Monitor the hourly volume and arrival delay of the loan change feed."""
    warehouse = Warehouse(spark, target)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.write(HOURLY_CHANGES, batch_df)

    hourly_df = feed.aggregate_hourly_changes(
        read_stream(spark, source, "loan_changes", trigger)
    )
    run_stream(hourly_df, process_batch, warehouse, HOURLY_CHANGES, trigger, "complete")
    return warehouse.read(HOURLY_CHANGES)


def stream_checkout_returns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Match each checkout in the feed to its return within 30 days, regardless of arrival order."""
    warehouse = Warehouse(spark, target)
    events = BucketedTable(
        warehouse, DESK_EVENTS, feed.EVENT_KEYS, period=date_key("month_start")
    )
    if not events.exists():
        events.declare(feed.EVENT_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        events.merge(feed.desk_events(batch_df), feed.paired_events)

    run_stream(
        read_stream(spark, source, "loan_changes", trigger),
        process_batch,
        warehouse,
        DESK_EVENTS,
        trigger,
    )
    checkouts_df = (
        events.read()
        .filter("is_checkout")
        .withColumnRenamed("changed_at", "checked_out_at")
    )
    return checkouts_df.select("change_id", "loan_id", "checked_out_at", "returned_at")
