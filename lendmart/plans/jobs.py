"""Jobs that run a full refresh of the mart."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendmart.clock import DEFAULT_RUN_TIME
from lendmart.mart import store
from lendmart.mart.aggregates import summarize_facts
from lendmart.mart.facts import with_loan_measures
from lendmart.mart.store import Mart
from lendmart.operators.joins import lookup_join
from lendmart.plans.daily import DailyRefresh, control_totals, fact_totals
from lendmart.quality.cleaned_store import store_clean_tables
from lendmart.quality.rules import build_rule_report
from lendmart.schemas import BOOKS, ENTITIES, LOANS
from lendmart.session import run_together
from lendmart.sources.csv import Dialect
from lendmart.sources.tables import Tables, read_csv_table, read_extracts, read_sources

FAILED_RULES = "failed_rules"


def daily_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Land and validate the sources, rebuild the mart, write reports and return control totals."""
    refresh = DailyRefresh(spark, source, target, run_time)
    refresh.run()
    return control_totals(refresh.mart)


def daily_refresh_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Resume an interrupted daily refresh for the given run time and return fact table totals."""
    refresh = DailyRefresh(spark, source, target, run_time)
    refresh.resume()
    return fact_totals(refresh.mart)


def cleaned_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Clean the landed extracts, build the mart from them and return monthly metrics per book.

    Cleaning cannot fix every violation, so rules that still fail are recorded without failing the run.
    """
    mart = Mart(spark, target)
    _clean_and_build(mart, read_extracts(spark, source), run_time)
    performance = mart.read(store.PERFORMANCE).join(
        mart.read(store.DIM_BOOK), "book_key"
    )
    return performance.select(
        "book_id",
        "book_title",
        "year",
        "month",
        "total_loans",
        "avg_days_loaned",
        "total_overdue",
    )


def csv_delivery_refresh(
    spark: SparkSession,
    source: str,
    dialect: Dialect = Dialect(),
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Clean an external system's CSV extracts, written in ``dialect``, and build the mart.

    ``source`` is the directory containing the three ``landed_<table>.csv`` files. Returns each cleaned
    loan with its values from the staging, fact and cleaned books tables.
    """
    mart = Mart(spark, target)
    source_dir = source.removeprefix("csv:")
    extracts = {
        entity: read_csv_table(spark, source_dir, f"landed_{entity.name}", dialect)
        for entity in ENTITIES
    }
    book_copies = _clean_and_build(mart, extracts, run_time)[BOOKS].select(
        "book_id", "total_copies"
    )
    measures = mart.read(store.FACT).select("loan_id", "days_loaned", "is_overdue")
    loans = lookup_join(
        mart.read(store.STAGING), book_copies, "book_id", by=["loan_id"]
    )
    return loans.join(measures, "loan_id").select(
        "loan_id",
        "book_title",
        "genre",
        "total_copies",
        "membership_date",
        *LOANS.time_columns,
        "status",
        "days_loaned",
        "is_overdue",
    )


def report_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    days_after: Sequence[int] = (0, 1, 2, 1),
) -> DataFrame:
    """Build the star schema once, write reports for several run dates and return the history.

    ``days_after`` lists day offsets from the run time, processed in order. Reprocessing a date, as
    the default does, overwrites only that date's reports.
    """
    mart = Mart(spark, target)
    mart.build_star(read_sources(spark, source), run_time)
    # Count surrogate keys instead of ids. A null id also has a key, which must be excluded.
    key_exprs = [
        f"if({name}_id IS NULL, NULL, {name}_key)" for name in ("book", "patron")
    ]
    for days in days_after:
        report_time = run_time + timedelta(days=days)
        facts = with_loan_measures(mart.staging_with_keys(), report_time)
        run_together(
            spark,
            partial(
                mart.store_summary, report_time, summarize_facts(facts, *key_exprs)
            ),
            partial(mart.store_validation, report_time),
        )
    return mart.summaries().selectExpr(
        "run_date", "* EXCEPT (run_date, execution_time_sec)"
    )


def _clean_and_build(mart: Mart, extracts: Tables, run_time: datetime) -> Tables:
    tables = store_clean_tables(extracts, mart)
    run_together(
        mart.spark,
        lambda: mart.write(
            FAILED_RULES, build_rule_report(tables).filter("NOT passed")
        ),
        lambda: mart.build_star(tables, run_time),
    )
    run_together(
        mart.spark, mart.store_aggregates, lambda: mart.store_validation(run_time)
    )
    return tables
