"""Jobs that validate, audit and clean the input tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendmart.clock import DEFAULT_RUN_TIME
from lendmart.errors import QualityError
from lendmart.operators.frames import create_local_df
from lendmart.quality import audits, cleaning
from lendmart.quality.cleaned_store import store_clean_loans, store_rejected_loans
from lendmart.quality.gate import run_quality_gate
from lendmart.quality.rules import build_rule_report
from lendmart.schemas import BOOKS, LOANS, PATRONS, ROW_NO
from lendmart.session import run_together
from lendmart.sources.tables import Tables, read_extracts, read_sources, read_table
from lendmart.sources.warehouse import Warehouse

GATE_VERDICTS = "gate_verdicts"

_VERDICT_SCHEMA = (
    "data_set string, table_name string, verdict string, failed_rules int, row_count bigint,"
    " failures array<string>"
)

log = logging.getLogger(__name__)


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the violations of each quality rule in the landed extracts."""
    return build_rule_report(read_extracts(spark, source))


def quality_gate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the quality gate on the source tables and landed extracts and record a verdict per table.

    The persisted verdicts also list the failed rules. No mart table is written.
    """
    source_verdicts, landed_verdicts = run_together(
        spark,
        lambda: _get_gate_verdicts("source", read_sources(spark, source)),
        lambda: _get_gate_verdicts("landed", read_extracts(spark, source)),
    )
    verdicts = create_local_df(
        spark, source_verdicts + landed_verdicts, _VERDICT_SCHEMA
    )
    return Warehouse(spark, target).write(GATE_VERDICTS, verdicts).drop("failures")


def constraint_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find values in the landed extracts that would violate database constraints."""
    return audits.find_constraint_violations(read_extracts(spark, source))


def staging_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find landed loans that would fan out into multiple staging rows without cleaning."""
    extracts = read_extracts(spark, source)
    return audits.find_staging_fanout(
        extracts[BOOKS], extracts[PATRONS], extracts[LOANS]
    )


def date_parse_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the values in each landed date column that fail to parse and become null."""
    return audits.count_date_parse_failures(read_extracts(spark, source))


def loan_consistency_audit(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find loans with inconsistent ids, dates or status that the quality gate does not catch."""
    tables = read_sources(spark, source)
    return audits.find_inconsistent_loans(
        tables[BOOKS], tables[PATRONS], tables[LOANS], run_time
    )


def loan_audit_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a reproducible 1-in-100 audit sample of loans, stratified by month and status."""
    return audits.audit_sample(read_table(spark, source, "loans"))


def clean_books(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the landed books, parse dates and trim titles."""
    return cleaning.cleaned_books(read_table(spark, source, "landed_books"))


def clean_patrons(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the landed patrons, parse dates and trim names."""
    return cleaning.cleaned_patrons(read_table(spark, source, "landed_patrons"))


def clean_loans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the landed loans without duplicate, incomplete or orphan rows, and record the orphan count."""
    return store_clean_loans(read_extracts(spark, source), Warehouse(spark, target))


def rejected_loans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the landed loans rejected during cleaning and return each with its reason."""
    rejected = store_rejected_loans(
        read_extracts(spark, source), Warehouse(spark, target)
    )
    return rejected.select(ROW_NO, "loan_id", "book_id", "patron_id", "reason")


def standardize_catalogue(spark: SparkSession, source: str) -> DataFrame:
    """Normalize the id, title and ISBN of each landed book, and validate the ISBN."""
    books = cleaning.standard_catalogue(read_table(spark, source, "landed_books"))
    return books.select(ROW_NO, "book_id", "title", "isbn", "isbn_valid")


def _get_gate_verdicts(data_set: str, tables: Tables) -> list[tuple]:
    verdicts = {entity.name: ("not_run", None, None, None) for entity in tables}
    try:
        for table, row_count in run_quality_gate(tables):
            verdicts[table] = ("passed", 0, row_count, [])
    except QualityError as error:
        log.warning("The gate stopped the %s data: %s", data_set, error)
        verdicts[error.table] = (
            "failed",
            len(error.failures),
            error.row_count,
            error.failures,
        )
    return [(data_set, table, *verdict) for table, verdict in verdicts.items()]
