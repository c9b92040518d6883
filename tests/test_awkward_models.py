"""Test that models cover every row of the edge-case tables and get deterministic columns right."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from lendmart.models.outcomes import build_checkout_dataset
from lendmart.registry import get_all_jobs
from lendmart.sources.tables import read_tables
from tests.small_library import loan
from tests.tables import add_files

EXACT_COLUMNS = {
    "overdue_risk_model": "SELECT loan_id, split, is_overdue FROM loan_outcomes",
    "loan_duration_model": "SELECT loan_id, split, actual_days FROM loan_outcomes",
    "missing_genre_model": "SELECT * FROM book_splits",
    "patron_segments": "SELECT * FROM borrower_habits",
    "genre_demand_forecast": "SELECT * FROM actual_genre_demand",
    "reading_communities": "SELECT DISTINCT book_id, readers FROM readings",
}


@pytest.fixture(scope="module")
def results(harsh, awkward):
    def run_job(name):
        return get_all_jobs()[name](harsh, awkward).toArrow()

    with ThreadPoolExecutor(max_workers=7) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in [*EXACT_COLUMNS, "book_recommendations"]
        }


def test_long_loan_period_is_not_capped(spark, tmp_path):
    input_dir = add_files(
        tmp_path, books=[], loans=[loan("L1", lent="2024-10-04 10:00:00")]
    )
    assert (
        build_checkout_dataset(*read_tables(spark, input_dir, "books", "loans"))
        .first()
        .period
        == 120
    )
