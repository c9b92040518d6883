"""Test the distinct book and patron counts in the summary report."""

from lendmart.mart.aggregates import summarize_facts
from lendmart.operators.frames import create_local_df
from lendmart.plans.jobs import report_history
from tests.compare import rows_of
from tests.plans import count_shuffled_rows
from tests.small_library import LOANS, loan, write_small_library


def test_distinct_counts_are_exact_without_shuffling_every_key(harsh):
    edge_cases_df = create_local_df(
        harsh, [(None,), (0,), (2**63 - 1,), (-(2**63),)], "id long"
    )
    facts_df = (
        harsh.range(-5000, 5000)
        .union(edge_cases_df)
        .selectExpr(
            "id AS book_key",
            "int(pmod(id, 700)) AS patron_key",
            "2 AS days_loaned",
            "1 AS is_overdue",
        )
    )
    summary_df = summarize_facts(facts_df)
    assert count_shuffled_rows(summary_df) < 1000
    assert rows_of(summary_df) == [(10_004, 10_002, 700, 2.0, 10_004)]
    assert rows_of(summarize_facts(facts_df.limit(0))) == [(0, 0, 0, None, 0)]


def test_report_history_counts_unknown_ids_and_ignores_nulls(spark, tmp_path):
    loans = [
        *LOANS,
        loan("L1", book=None, patron=None),
        loan("L2", book="unknown", patron="unknown"),
    ]
    history_df = report_history(
        spark, write_small_library(tmp_path, loans=loans), days_after=[0]
    )
    assert rows_of(
        history_df.select("total_records_fact", "unique_books", "unique_patrons")
    ) == [(7, 4, 3)]
