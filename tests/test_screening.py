"""Test row validation on a large loans extract."""

from lendmart.operators.frames import create_local_df
from lendmart.quality.cleaning import with_rejection_reason
from lendmart.schemas import INPUT_SCHEMAS
from tests.compare import assert_results_equal, sorted_rows
from tests.plans import count_shuffled_rows
from tests.small_library import loan

# Synthetic invalid rows.
INVALID_LOANS = [
    (-1, *loan("L0", book="unknown")),
    (-2, *loan("twice")),
    (-2, *loan("twice")),
    (-3, *loan("no patron", patron="unknown")),
    (-4, *loan("neither", book="unknown", patron="unknown")),
    (-5, *loan("no book", book=None)),
    (-6, *loan(None)),
    (None, *loan("no number")),
]


def run_screening(session):
    rows = [*((row_no, *loan(f"L{row_no}")) for row_no in range(3000)), *INVALID_LOANS]
    return with_rejection_reason(
        create_local_df(session, [("B1",), ("B1",), (None,)], "book_id string"),
        create_local_df(session, [("P1",)], "patron_id string"),
        create_local_df(session, rows, INPUT_SCHEMAS["landed_loans"]),
    )


def test_shuffles_full_rows_only_for_potentially_invalid_loans(spark, harsh):
    validated_df = run_screening(harsh)
    assert count_shuffled_rows(validated_df) < 300
    assert_results_equal(validated_df, run_screening(spark))
    assert sorted_rows(
        validated_df.filter("reason IS NOT NULL").select("loan_id", "reason")
    ) == [
        (None, "incomplete"),
        ("L0", "repeated_key"),
        ("L0", "unknown_book"),
        ("neither", "unknown_both"),
        ("no book", "incomplete"),
        ("no number", "repeated_key"),
        ("no patron", "unknown_patron"),
    ]
