"""Daily refresh pipeline: extract and validate the sources, rebuild the mart and write reports."""

import logging
import time
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import dropwhile, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.errors import EmptyTableError, LendmartError
from lendmart.ingest.landing import land_as_csv, read_landed
from lendmart.mart import store
from lendmart.mart.store import Mart
from lendmart.operators.frames import union_all
from lendmart.plans.run_log import (
    COMPLETED,
    FAILED,
    STARTED,
    SUCCEEDED,
    RUN_STAGE,
    RunLog,
)
from lendmart.quality.gate import require_quality
from lendmart.quality.rules import valid_timestamp
from lendmart.schemas import LOANS, Entity
from lendmart.session import run_together
from lendmart.sources.files import Record
from lendmart.sources.tables import read_sources

# Each stage is a method of `DailyRefresh`.
STAGES = ("extract", "check", "staging", "dimensions", "fact", "aggregates", "reports")

ATTEMPTS = 2
RETRY_DELAY_SECONDS = 30.0

# The column summed to compute each table's control total.
CONTROL_COLUMNS = {
    store.STAGING: "duration_days",
    store.DIM_DATE: "is_weekend",
    store.DIM_BOOK: "book_key",
    store.DIM_PATRON: "patron_key",
    store.FACT: "days_loaned",
    store.PERFORMANCE: "total_loans",
    store.KPIS: "total_overdue_volume",
}

log = logging.getLogger(__name__)


class DailyRefresh:
    """A daily refresh of the mart at ``target`` from the tables at ``source``.

    Stages share data only through persisted tables and fully overwrite their output, so each can be
    rerun or run on its own. A stage may return metrics for the run log.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        run_time: datetime,
        retry_delay: float = RETRY_DELAY_SECONDS,
    ):
        self.spark = spark
        self.source = source
        self.mart = Mart(spark, target)
        self.run_time = run_time
        self.retry_delay = retry_delay

    def run(self, first: str = STAGES[0], last: str = STAGES[-1]) -> None:
        """Run the stages from ``first`` through ``last``, inclusive. Defaults to all stages."""
        stages = STAGES[STAGES.index(first) : STAGES.index(last) + 1]
        self._run(RunLog(self.mart, self.run_time), stages)

    def resume(self) -> None:
        """Resume from the first stage that the previous run did not complete for this run time."""
        run_log = RunLog(self.mart, self.run_time)
        completed_stages = run_log.finished_before()
        self._run(run_log, list(dropwhile(completed_stages.__contains__, STAGES)))

    def extract(self) -> None:
        """Land the three source tables as CSV."""
        land_as_csv(read_sources(self.spark, self.source), self.mart)

    def check(self) -> Record:
        """Fail on an empty or invalid extract before any mart table is modified."""
        landed = read_landed(self.mart)
        counts = run_together(
            self.spark,
            *(partial(_validate_extract, *table) for table in landed.items()),
        )
        return {
            "row_counts": {entity.name: count for entity, count in zip(landed, counts)}
        }

    def staging(self) -> None:
        """Rebuild the staging table from the landed files."""
        self.mart.store_staging(read_landed(self.mart), self.run_time, keyed=True)

    def dimensions(self) -> None:
        """Rebuild the three dimension tables from the staging table."""
        self.mart.require_staging()
        self.mart.store_dimensions(self.run_time)

    def fact(self) -> None:
        """Rebuild the fact table from the staging and dimension tables."""
        self.mart.require_staging()
        self.mart.store_fact(self.run_time)

    def aggregates(self) -> None:
        """Rebuild the performance mart and the monthly KPIs."""
        self.mart.store_aggregates()

    def reports(self) -> Record:
        """Write the daily validation and summary reports using a single scan of the fact table."""
        [summary] = self.mart.store_summary(self.run_time).collect()
        results = self.mart.store_validation(
            self.run_time, summary.total_records_fact
        ).collect()
        return {
            "validation": [row.asDict() for row in results],
            "summary": summary.asDict(),
        }

    def _run(self, run_log: RunLog, stages: Sequence[str]) -> None:
        # Running a stage invalidates the output of all downstream stages.
        completed_stages = run_log.finished_before() - set(stages)
        for stage in takewhile(completed_stages.__contains__, STAGES):
            run_log.keep(stage)
        run_log.record(RUN_STAGE, STARTED, stages=list(stages))
        try:
            for stage in stages:
                self._attempt(run_log, stage)
        except BaseException as error:
            run_log.record(RUN_STAGE, FAILED, reason=_format_error(error))
            raise
        run_log.record(RUN_STAGE, COMPLETED)

    def _attempt(self, run_log: RunLog, stage: str) -> None:
        for attempt in range(1, ATTEMPTS + 1):
            try:
                metrics = getattr(self, stage)() or {}
            except Exception as error:
                run_log.record(
                    stage, FAILED, attempt=attempt, reason=_format_error(error)
                )
                if attempt == ATTEMPTS or isinstance(error, LendmartError):
                    raise
                log.warning(
                    "Stage %s failed and will be retried: %s",
                    stage,
                    _format_error(error),
                )
                time.sleep(self.retry_delay)
            else:
                run_log.record(stage, SUCCEEDED, attempt=attempt, figures=metrics)
                log.info("Stage %s succeeded", stage)
                return


def control_totals(mart: Mart) -> DataFrame:
    """Return each mart table's row count and control total, for reconciliation between runs."""
    return union_all(
        mart.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({column}), 0) AS control_total",
        )
        for table, column in CONTROL_COLUMNS.items()
    )


def fact_totals(mart: Mart) -> DataFrame:
    """Aggregate the fact table's row count, days loaned and overdue loans by genre and status.

    Joining to the book dimension reveals whether both tables were written by the same run.
    """
    book_totals = (
        mart.read(store.FACT)
        .groupBy("book_key", "status")
        .agg(
            F.count("*").alias("fact_rows"),
            F.expr("coalesce(sum(days_loaned), 0) AS total_days"),
            F.sum("is_overdue").alias("total_overdue"),
        )
    )
    return (
        book_totals.join(mart.read(store.DIM_BOOK), "book_key", "left")
        .groupBy("genre", "status")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("fact_rows", "total_days", "total_overdue")
            )
        )
    )


def _validate_extract(entity: Entity, rows: DataFrame) -> int:
    extra_rules = [valid_timestamp("loan_timestamp")] if entity is LOANS else []
    row_count = require_quality(rows, entity, extra_rules)
    if row_count == 0:
        raise EmptyTableError(entity.name)
    return row_count


def _format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"
