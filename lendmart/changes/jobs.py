"""Jobs that apply the loan and patron change feeds and the catalogue deliveries.

If a job's tables already exist at ``target``, it updates them incrementally. It accepts either the
full feed or only the latest increment, and writes nothing if there are no new changes.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.changes import erasure
from lendmart.changes.audits import audit_changes, restate_monthly_kpis
from lendmart.changes.books import LAST_LINE, build_book_upserts, init_book_dimension
from lendmart.changes.current import BATCH_START, CurrentTable, IncrementalAggregate
from lendmart.changes.facts import StoredDimension, days_loaned_as_of, build_fact_rows
from lendmart.changes.feed import CHANGE_ORDER, IS_DELETE, apply_changes
from lendmart.changes.patrons import (
    get_patron_dimension_view,
    build_patron_upserts,
    init_patron_dimension,
    build_version_history,
    with_patron_as_of,
)
from lendmart.clock import DEFAULT_FEED_RUN_TIME, DEFAULT_RUN_TIME
from lendmart.ingest.deliveries import validate_lines
from lendmart.mart import jobs as mart_jobs
from lendmart.mart.aggregates import additive_measures, measures_as_of
from lendmart.mart.dimensions import (
    BOOK_ATTRIBUTES,
    build_book_dimension_from_source,
    build_patron_dimension_from_source,
)
from lendmart.mart.facts import FACT_COLUMNS, dated_loans
from lendmart.mart.staging import select_book_attributes, select_patron_attributes
from lendmart.mart.store import STAGING
from lendmart.operators.joins import lookup_join
from lendmart.operators.snapshots import compare_snapshots
from lendmart.session import run_together
from lendmart.sources import files
from lendmart.sources.bucketed import BucketedTable, estimate_num_buckets
from lendmart.sources.scratch import materialize
from lendmart.sources.tables import read_table, read_tables
from lendmart.sources.warehouse import Warehouse

CURRENT_LOANS = "current_loans"
CURRENT_FACTS = "current_fact_loans"
CURRENT_BOOKS = "current_dim_book"
CURRENT_PATRONS = "current_dim_patron"
PATRONS = "patrons"
PATRON_HISTORY = "patron_history"
CURRENT_PERFORMANCE = "current_performance/sums"
PERFORMANCE_LOANS = "current_performance/loans"
ERASURE_LOG = "erasure_log"


def merge_loan_changes(
    spark: SparkSession, source: str, target: str | None = None, period: str = "month"
) -> DataFrame:
    """Merge the loan change feed into the current loans table, batched by arrival period."""
    snapshot = read_table(spark, source, "loans")
    loans = CurrentTable(
        Warehouse(spark, target), CURRENT_LOANS, "loan_id", snapshot, settled_buckets=1
    )
    loans.merge_in_batches(read_table(spark, source, "loan_changes"), period)
    return loans.rows().withColumnRenamed("change_id", "last_change_id")


def loan_feed_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit loan changes against prior state for missing inserts, no-op updates and late arrivals."""
    return audit_changes(*read_tables(spark, source, "loans", "loan_changes"))


def loan_performance_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_FEED_RUN_TIME,
    period: str = "month",
) -> DataFrame:
    """Incrementally update loan metrics per book and month from the loan change feed.

    The stored sums per book and day are independent of the run date, so a new day needs no rewrite.
    """
    warehouse = Warehouse(spark, target)
    month = F.expr("year(loan_date) * 100 + month(loan_date)")
    sums_table = BucketedTable(
        warehouse, CURRENT_PERFORMANCE, ["book_id", "loan_date"], period=month
    )
    snapshot = read_table(spark, source, "loans").drop("patron_id")
    summary = IncrementalAggregate(sums_table, dated_loans, additive_measures())
    loans = CurrentTable(warehouse, PERFORMANCE_LOANS, "loan_id", snapshot, summary)
    loans.merge_new(read_table(spark, source, "loan_changes"), period)
    return measures_as_of(sums_table.read(), run_time, "book_id")


def fact_loans_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_FEED_RUN_TIME,
    snapshot_time: datetime = DEFAULT_RUN_TIME,
    period: str = "month",
) -> DataFrame:
    """Merge the loan change feed into the fact table, using the upserted dimensions' stable keys.

    The table is initialized from the source loans as of ``snapshot_time``. Unknown books and patrons are
    added to the dimensions before any batch is merged. Finally, open loans are aged to the run date.
    """
    warehouse = Warehouse(spark, target)
    books, patrons, loans = read_tables(spark, source, "books", "patrons", "loans")
    book_table, patron_table = run_together(
        spark,
        lambda: _upsert_books(warehouse, source),
        lambda: _upsert_patrons(warehouse, source),
    )
    dimensions = [
        StoredDimension(
            "book",
            book_table,
            select_book_attributes(books).select("book_id", *BOOK_ATTRIBUTES),
        ),
        StoredDimension("patron", patron_table, select_patron_attributes(patrons)),
    ]

    def convert_to_facts(changes: DataFrame) -> DataFrame:
        for dimension in dimensions:
            dimension.admit(changes.filter(f"NOT {IS_DELETE}"), BATCH_START)
        return build_fact_rows(
            changes, dimensions, run_time, "change_type", *CHANGE_ORDER, BATCH_START
        )

    snapshot = build_fact_rows(loans, dimensions, snapshot_time)
    facts = CurrentTable(
        warehouse,
        CURRENT_FACTS,
        "loan_id",
        snapshot,
        buckets=estimate_num_buckets(loans),
        settled_buckets=1,
    )
    facts.merge_in_batches(
        read_table(spark, source, "loan_changes"), period, convert_to_facts
    )
    facts.revise("days_loaned", days_loaned_as_of(run_time))

    enriched, probe = facts.rows(), facts.probe()
    for dimension in dimensions:
        enriched = lookup_join(
            enriched,
            dimension.keys(),
            f"{dimension.name}_key",
            probe=probe,
            by=["loan_id"],
        )
    return enriched.select(*FACT_COLUMNS[:3], "book_id", "patron_id", *FACT_COLUMNS[3:])


def kpi_restatement(
    spark: SparkSession,
    source: str,
    run_time: datetime = DEFAULT_FEED_RUN_TIME,
    snapshot_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Attribute monthly KPI changes since ``snapshot_time`` to the change feed and to loan ageing."""
    loans, changes = read_tables(spark, source, "loans", "loan_changes")
    return restate_monthly_kpis(
        loans, apply_changes(loans, changes, "loan_id"), snapshot_time, run_time
    )


def loan_snapshot_diff(
    spark: SparkSession, source: str, newer_source: str
) -> DataFrame:
    """Return the loans added, removed or changed between two source snapshots."""
    old = read_table(spark, source, "loans")
    new = read_table(spark, newer_source, "loans")
    return compare_snapshots(old, new, "loan_id")


def dim_book_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert catalogue deliveries into the book dimension (SCD Type 1), preserving surrogate keys."""
    return _upsert_books(Warehouse(spark, target), source).read().drop(LAST_LINE)


def dim_patron_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert patron changes into the patron dimension (SCD Type 1), preserving surrogate keys."""
    return get_patron_dimension_view(
        _upsert_patrons(Warehouse(spark, target), source).read()
    )


def patron_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each patron's name, address and membership date."""
    history = build_version_history(
        read_table(spark, source, "patrons"),
        read_table(spark, source, "patron_changes"),
    )
    return Warehouse(spark, target).write(PATRON_HISTORY, history)


def new_loans_patron_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each new loan to its patron as of the insert time, flagging closed and unknown accounts."""
    inserts = read_table(spark, source, "loan_changes").filter("change_type = 'insert'")
    return with_patron_as_of(
        inserts.select("change_id", "changed_at", "loan_id", "patron_id").distinct(),
        read_table(spark, source, "patrons"),
        read_table(spark, source, "patron_changes"),
    ).drop("changed_at")


def patron_erasure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Erase closed accounts' PII from the patrons, staging, dimension and history tables.

    IDs, keys and loans are retained. Any of the four tables missing from ``target`` is built first.
    Logs the number of rows erased per table and returns a report of each patron's remaining data.
    """
    warehouse = Warehouse(spark, target)
    builders = {
        STAGING: lambda: mart_jobs.staging_loans(
            spark, source, warehouse.root, run_time
        ),
        PATRONS: lambda: warehouse.write(PATRONS, read_table(spark, source, "patrons")),
        PATRON_HISTORY: lambda: patron_history(spark, source, warehouse.root),
    }
    for name, build in builders.items():
        erasure.finish_erasure(warehouse, name)
        if not warehouse.has(name):
            build()
    dimension = _upsert_patrons(warehouse, source)

    closed_accounts = materialize(
        erasure.find_closed_accounts(read_table(spark, source, "patron_changes"))
    )
    erased_counts = {
        name: erasure.erase_table(warehouse, name, closed_accounts) for name in builders
    }
    erased_counts["dim_patron"] = erasure.erase_bucketed(dimension, closed_accounts)
    log_dir = warehouse.path(ERASURE_LOG)
    files.write_records(
        spark,
        f"{log_dir}/{len(files.list_names(spark, log_dir)):06d}.json",
        (
            {"table_name": name, "rows_erased": count}
            for name, count in erased_counts.items()
        ),
    )
    tables = {name: warehouse.read(name) for name in builders}
    return erasure.build_erasure_report(
        tables | {"dim_patron": get_patron_dimension_view(dimension.read())},
        closed_accounts,
    )


def _upsert_books(warehouse: Warehouse, source: str) -> BucketedTable:
    books, loans, lines = read_tables(
        warehouse.spark, source, "books", "loans", "book_csv_lines"
    )
    dimension = BucketedTable(
        warehouse, CURRENT_BOOKS, ["book_id"], estimate_num_buckets(books)
    )
    if not dimension.exists():
        dimension.create(
            init_book_dimension(build_book_dimension_from_source(books, loans))
        )
    dimension.upsert(
        build_book_upserts(
            dimension.read(), validate_lines(lines).filter("problem IS NULL")
        )
    )
    return dimension


def _upsert_patrons(warehouse: Warehouse, source: str) -> BucketedTable:
    patrons, loans, changes = read_tables(
        warehouse.spark, source, "patrons", "loans", "patron_changes"
    )
    dimension = BucketedTable(
        warehouse, CURRENT_PATRONS, ["patron_id"], estimate_num_buckets(patrons)
    )
    if not dimension.exists():
        dimension.create(
            init_patron_dimension(build_patron_dimension_from_source(patrons, loans))
        )
    dimension.upsert(build_patron_upserts(dimension.read(), changes))
    return dimension
