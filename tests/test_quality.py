"""Test the quality gate and the persisted output of the cleaning and loading jobs."""

import json
import random
from pathlib import Path

import pytest

from lendmart.definitions import load_definition
from lendmart.errors import QualityError, RowCountError
from lendmart.ingest.conform import validate_rows
from lendmart.mart import store
from lendmart.operators.frames import create_local_df
from lendmart.plans.jobs import FAILED_RULES, cleaned_refresh
from lendmart.quality import cleaned_store, jobs
from lendmart.quality.audits import find_constraint_violations
from lendmart.quality.cleaning import standard_catalogue
from lendmart.quality.gate import require_quality, require_row_count
from lendmart.schemas import BOOKS, INPUT_SCHEMAS
from lendmart.sources.tables import read_table
from lendmart.sources.warehouse import Warehouse
from tests.compare import assert_results_equal, rows_of, run_sql


@pytest.mark.parametrize(("id_type", "book_id"), [("string", "007"), ("double", 7.5)])
def test_quality_gate_reports_all_failed_rules(spark, id_type, book_id):
    rows = [(book_id, "t", None, -1), (None, "t", None, -1), (None, "t", "a", 0)]
    schema = f"book_id {id_type}, title string, author string, total_copies int"
    with pytest.raises(QualityError, match="books fails 5") as exc_info:
        require_quality(create_local_df(spark, rows, schema), BOOKS)
    assert exc_info.value.failures == [
        "not_null on book_id: 2 violation(s)",
        "not_null on author: 2 violation(s)",
        "text_key on book_id: 1 violation(s)",
        "unique_key on book_id: 1 violation(s)",
        "non_negative on total_copies: 2 violation(s)",
    ]


def test_row_counts_must_match(spark):
    require_row_count(spark.range(2), "pair", 2)
    with pytest.raises(RowCountError, match="pair has 3 rows where 2"):
        require_row_count(spark.range(3), "pair", 2)


def test_total_copies_defaults_to_one_when_column_is_missing(spark):
    schema = "row_no long, book_id string, title string, author string"
    validated_df = validate_rows(
        create_local_df(spark, [(1, "B1", "t", "a")], schema), BOOKS, {}
    )
    assert rows_of(validated_df.select("total_copies", "isbn", "outcome")) == [
        (1, None, "loaded")
    ]


def test_rejected_loans_are_stored_with_all_columns(spark, awkward, target):
    rejected_df = jobs.rejected_loans(spark, awkward, target)
    stored_df = Warehouse(spark, target).read(cleaned_store.REJECTED_LOANS)
    assert stored_df.columns == [*INPUT_SCHEMAS["landed_loans"].names, "reason"]
    valid_df = jobs.clean_loans(spark, awkward)
    assert (
        rejected_df.count() + valid_df.count()
        == read_table(spark, awkward, "landed_loans").count()
    )


def test_cleaned_refresh_records_unresolved_violations(spark, awkward, target):
    cleaned_refresh(spark, awkward, target)
    reasons = run_sql(load_definition("rejected_loans"), awkward)["reason"].to_pylist()
    report = json.loads(Path(target, cleaned_store.CLEANING_REPORT).read_text())
    assert (
        report["orphan_loans_removed"]
        == sum(reason.startswith("unknown") for reason in reasons)
        > 0
    )
    warehouse = Warehouse(spark, target)
    failed_rules = {
        rule for (rule,) in rows_of(warehouse.read(FAILED_RULES).select("rule"))
    }
    assert failed_rules == {"not_null", "non_negative", "allowed_status"}
    assert (
        rows_of(warehouse.read_partitions(store.VALIDATIONS).select("passed"))
        == [(True,)] * 4
    )


def test_catalogue_standardization_is_idempotent(spark, awkward):
    standardized_df = standard_catalogue(read_table(spark, awkward, "landed_books"))
    assert_results_equal(standard_catalogue(standardized_df), standardized_df)
