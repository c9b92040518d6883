"""Mart storage. Each step reads the persisted output of earlier steps, so it can run on its own."""

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendmart.errors import MixedMartError
from lendmart.mart.aggregates import (
    summarize_facts,
    loan_performance,
    monthly_kpis,
    performance_to_facts,
    with_loan_month,
)
from lendmart.mart.dimensions import (
    build_book_dimension,
    build_date_dimension,
    surrogate_keys_with_loan_stats,
    build_patron_dimension,
)
from lendmart.mart.facts import FACT_SCHEMA, build_fact_table
from lendmart.mart.reconciliation import audit_foreign_keys, reconcile_row_counts
from lendmart.mart.staging import KEY_COLUMNS, plan_join_salting, stage_loans
from lendmart.operators.joins import Salting
from lendmart.quality.gate import require_non_empty
from lendmart.schemas import BIGINT, BOOKS, DATE, DOUBLE, INT, LOANS, PATRONS, columns
from lendmart.session import run_together
from lendmart.sources.csv import read_csv, write_csv
from lendmart.sources.scratch import checkpoint, materialize
from lendmart.sources.tables import Tables
from lendmart.sources.warehouse import Warehouse

STAGING = "staging_loans"
DIM_DATE = "dim_date"
DIM_BOOK = "dim_book"
DIM_PATRON = "dim_patron"
FACT = "fact_loans"
PERFORMANCE = "loan_performance_mart"
KPIS = "monthly_kpi_summary"
MART_TABLES = (STAGING, DIM_DATE, DIM_BOOK, DIM_PATRON, FACT, PERFORMANCE, KPIS)

# The fact table is partitioned by loan month (yyyyMM); undated loans go to partition 0.
LOAN_MONTH = "loan_month"
_STORED_FACT_SCHEMA = StructType([*FACT_SCHEMA, StructField(LOAN_MONTH, INT)])

# Maps each foreign key in the fact table to the dimension and key column it references.
FOREIGN_KEYS = {
    "book_key": (DIM_BOOK, "book_key"),
    "patron_key": (DIM_PATRON, "patron_key"),
    "loan_date_key": (DIM_DATE, "date_key"),
    "due_date_key": (DIM_DATE, "date_key"),
    "return_date_key": (DIM_DATE, "date_key"),
}

# History tables, partitioned by run date.
VALIDATIONS = "validation_summary"
SUMMARIES = "summary_report"
RUN_DATE = "run_date"

_SUMMARY_SCHEMA = columns(
    total_records_fact=BIGINT,
    unique_books=BIGINT,
    unique_patrons=BIGINT,
    avg_loan_duration=DOUBLE,
    total_overdue=BIGINT,
    execution_time_sec=DOUBLE,
    run_date=DATE,
)


class Mart(Warehouse):
    """A warehouse that holds staging, the star schema, the aggregates and the daily reports.

    Surrogate keys are regenerated for every staging table. Each staging write therefore gets a new
    build id, which downstream tables inherit so that tables from different builds are never mixed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        # Hot keys detected during staging are reused when building the fact table.
        self._saltings: dict[str, Salting] | None = None

    def require_one_build(self, *names: str) -> str:
        """Return the tables' shared build id. Raise if a table is missing or from a different build."""
        build_ids = {}
        for name in names:
            self.require(name)
            build_ids[name] = self.notes(name).get("build")
        if stale_tables := [
            name
            for name in names
            if not build_ids[name] or build_ids[name] != build_ids[names[0]]
        ]:
            raise MixedMartError(
                f"{', '.join(stale_tables)} in {self.root} did not come from the same refresh as the"
                " other tables; resume the refresh or run it again"
            )
        return build_ids[names[0]]

    def build(self, tables: Tables, run_time: datetime) -> None:
        """Rebuild all seven mart tables."""
        self.build_star(tables, run_time)
        self.store_aggregates()

    def build_star(self, tables: Tables, run_time: datetime) -> None:
        """Rebuild staging, the three dimensions and the fact table."""
        self.store_staging(tables, run_time, keyed=True)
        self.store_dimensions(run_time)
        self.store_fact(run_time)

    def store_staging(
        self, tables: Tables, run_time: datetime, keyed: bool = False
    ) -> DataFrame:
        """Overwrite the staging table.

        If ``keyed`` is true, the files also include the surrogate keys, which `read` omits. This
        avoids reshuffling the loans by book and patron when building the dimensions and fact table.
        """
        books = tables[BOOKS]
        patrons = tables[PATRONS]
        loans = tables[LOANS]
        keys = {}
        if keyed:
            keys["book_id"], keys["patron_id"] = run_together(
                self.spark,
                lambda: materialize(
                    surrogate_keys_with_loan_stats(loans, "book_id", "book_key")
                ),
                lambda: materialize(
                    surrogate_keys_with_loan_stats(loans, "patron_id", "patron_key")
                ),
            )
        self._saltings = plan_join_salting(loans, books, patrons, *keys.values())
        staging = stage_loans(books, patrons, loans, run_time, self._saltings, keys)
        return self._write_stamped(STAGING, staging, uuid.uuid4().hex)

    def staging_with_keys(self) -> DataFrame:
        """Read the staging table, including `KEY_COLUMNS` if present."""
        return super()._scan(STAGING)

    def require_staging(self) -> None:
        """Raise if the staging table is missing or empty."""
        require_non_empty(self.read(STAGING), STAGING)

    def store_dimensions(self, run_time: datetime) -> None:
        """Rebuild the three dimensions from the stored staging table."""
        build_id = self.require_one_build(STAGING)
        staging = self.staging_with_keys()
        run_together(
            self.spark,
            lambda: self._write_stamped(
                DIM_DATE, build_date_dimension(staging, run_time), build_id
            ),
            lambda: self._write_stamped(
                DIM_BOOK, build_book_dimension(staging), build_id
            ),
            lambda: self._write_stamped(
                DIM_PATRON, build_patron_dimension(staging), build_id
            ),
        )

    def store_fact(self, run_time: datetime) -> DataFrame:
        """Rebuild the fact table from the stored staging and dimension tables."""
        dimensions = (DIM_BOOK, DIM_PATRON)
        build_id = self.require_one_build(STAGING, *dimensions)
        facts = build_fact_table(
            self.staging_with_keys(),
            *map(self.read, dimensions),
            run_time,
            self._saltings,
        )
        return self._write_stamped(FACT, facts, build_id)

    def write_fact(self, facts: DataFrame) -> DataFrame:
        """Overwrite the fact table, partitioned by month and sorted by date so range queries can skip data.

        Each task writes its own file per month, so no shuffle is needed.
        """
        facts_with_month = facts.withColumn(
            LOAN_MONTH, F.expr("int(loan_date_key div 100)")
        )
        sorted_facts = facts_with_month.sortWithinPartitions(
            LOAN_MONTH, "loan_date_key"
        )
        return self.write(FACT, sorted_facts, partition_by=LOAN_MONTH).drop(LOAN_MONTH)

    def store_aggregates(self) -> None:
        """Rebuild the performance mart from the stored fact and date tables, and roll it up into the KPIs."""
        build_id = self.require_one_build(FACT, DIM_DATE)
        facts = with_loan_month(self.read(FACT), self.read(DIM_DATE))
        performance = self._write_stamped(
            PERFORMANCE, loan_performance(facts), build_id
        )
        self._write_stamped(
            KPIS, monthly_kpis(performance_to_facts(performance)), build_id
        )

    def store_validation(
        self, run_time: datetime, fact_row_count: int | None = None
    ) -> DataFrame:
        """Reconcile the stored tables' row counts and write the four results to the run date partition.

        Pass ``fact_row_count`` if the stored fact table was just counted, to avoid another scan.
        """
        dimensions = {
            name: self.read(name) for name in (DIM_BOOK, DIM_PATRON, DIM_DATE)
        }
        facts = {FACT: self.read(FACT) if fact_row_count is None else fact_row_count}
        results = checkpoint(
            reconcile_row_counts(self.read(STAGING), dimensions, facts)
        )
        self.write_partition(VALIDATIONS, results, RUN_DATE, run_time.date())
        return results

    def key_audit(self) -> DataFrame:
        """Check that each foreign key in the stored fact table matches exactly one dimension row."""
        dimension_keys = {
            foreign_key: self.read(dimension).select(primary_key)
            for foreign_key, (dimension, primary_key) in FOREIGN_KEYS.items()
        }
        return audit_foreign_keys(self.read(FACT), dimension_keys)

    def store_summary(
        self, run_time: datetime, summary: DataFrame | None = None
    ) -> DataFrame:
        """Write a one-row summary as CSV to the run date partition.

        Summarizes the stored fact table by default. The file also records the compute time in seconds.
        """
        start_time = time.monotonic()
        summary = checkpoint(
            summarize_facts(self.read(FACT)) if summary is None else summary
        )
        elapsed_seconds = round(time.monotonic() - start_time, 2)
        write_csv(
            summary.withColumn("execution_time_sec", F.lit(elapsed_seconds)),
            f"{self.path(SUMMARIES)}/{RUN_DATE}={run_time.date()}",
        )
        return summary

    def summaries(self) -> DataFrame:
        """Read the summary reports for all run dates."""
        return read_csv(self.spark, self.path(SUMMARIES), _SUMMARY_SCHEMA)

    def _scan(self, name: str) -> DataFrame:
        # An empty fact table has no data files to infer the schema from.
        if name == FACT:
            return self.spark.read.schema(_STORED_FACT_SCHEMA).parquet(self.path(name))
        if name == STAGING:
            return self.staging_with_keys().drop(*KEY_COLUMNS)
        return super()._scan(name)

    def _write_stamped(self, name: str, df: DataFrame, build: str) -> DataFrame:
        stored_df = self.write_fact(df) if name == FACT else self.write(name, df)
        self.annotate(name, {"build": build})
        return stored_df
