"""Staging and the foreign key audit when no table is small enough to broadcast."""

import pytest

from lendmart.mart import staging
from lendmart.mart.dimensions import surrogate_keys_with_loan_stats
from lendmart.mart.reconciliation import audit_foreign_keys
from lendmart.operators.frames import create_local_df
from lendmart.sources.scratch import materialize
from lendmart.sources.tables import read_sources
from tests.compare import assert_results_equal, sorted_rows
from tests.plans import count_shuffled_rows
from tests.small_library import BOOKS, LOANS, RUN_TIME, loan, write_small_library


def stage_loans_with_keys(spark, source):
    books_df, patrons_df, loans_df = read_sources(spark, source).values()
    surrogate_keys = {
        f"{name}_id": materialize(
            surrogate_keys_with_loan_stats(loans_df, f"{name}_id", f"{name}_key")
        )
        for name in ("book", "patron")
    }
    return staging.stage_loans(
        books_df, patrons_df, loans_df, RUN_TIME, keys=surrogate_keys
    )


def test_loans_of_popular_books_are_not_shuffled_by_book_id(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    books = [(f"B{n}", f"Title {n**5}", *BOOKS[0][2:]) for n in range(3000)]
    loans = [loan(f"L{n}", f"B{n if n < 100 else n % 50}") for n in range(10_000)]
    staging_df = stage_loans_with_keys(
        session, write_small_library(tmp_path, books=books, loans=loans)
    )
    assert len(books) <= count_shuffled_rows(staging_df) < len(loans)


@pytest.mark.parametrize("popular", [0, 1, 100])
def test_popular_books_limit_does_not_affect_results(
    spark, harsh, tmp_path, monkeypatch, popular
):
    monkeypatch.setattr(staging, "POPULAR_BOOKS", popular)
    loans = [
        *LOANS,
        LOANS[0],
        *[loan("L2", book=None, patron=None), loan(None, book="unknown")] * 2,
    ]
    books = [
        *BOOKS,
        (BOOKS[0][0], "Another title", *BOOKS[0][2:]),
        (None, *BOOKS[0][1:]),
    ]
    source = write_small_library(tmp_path, loans=loans, books=books)
    assert_results_equal(
        stage_loans_with_keys(harsh, source), stage_loans_with_keys(spark, source)
    )


def test_audit_counts_per_key_only_in_ranges_with_invalid_keys(harsh):
    invalid_keys_df = create_local_df(
        harsh, [(None,), (-200,), (2**40,), (63,)], "key long"
    )
    fact_df = (
        harsh.range(0, 40_000, numPartitions=10)
        .selectExpr("id % 4000 - 70 AS key")
        .union(invalid_keys_df)
    )
    dim_df = harsh.range(-70, 3930).union(harsh.range(63, 64))
    audit_df = audit_foreign_keys(fact_df, {"key": dim_df})
    assert count_shuffled_rows(audit_df) < 15_000
    assert sorted_rows(audit_df) == [("key", 40_004, 3, -200, 3, 11, False)]
