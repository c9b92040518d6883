"""Test the change history and analytics jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from lendmart.analytics import jobs as analytics
from lendmart.changes import jobs as changes
from tests.compare import sorted_rows
from tests.small_library import change, loan, patron
from tests.tables import add_files


@pytest.fixture
def moving_patron(tmp_path):
    """Write a patron and a change feed with address updates, a phone-only update, a delete and a re-insert."""
    feed = [
        change(1, "update", "2025-11-01", patron("P1", "Ann", "Oak Lane")),
        change(2, "update", "2025-11-01", patron("P1", "Ann", "Elm Road")),
        change(3, "update", "2025-11-05", patron("P1", "Ann", "Elm Road", phone="555")),
        change(4, "delete", "2025-11-10", ("P1", *[None] * 5)),
        change(
            5, "insert", "2025-11-20", patron("P1", "Anna", "Elm Road"), "2025-11-02"
        ),
    ]
    return add_files(
        tmp_path, patrons=[patron("P1", "Ann", "Ash Way")], patron_changes=feed
    )


def test_patron_history(spark, moving_patron):
    updated_at, deleted_at, reinserted_at = (
        datetime(2025, 11, day) for day in (1, 10, 20)
    )
    assert sorted_rows(
        changes.patron_history(spark, moving_patron).drop("membership_date")
    ) == [
        ("P1", 1, "Ann", "Ash Way", None, updated_at, False),
        ("P1", 2, "Ann", "Elm Road", updated_at, deleted_at, False),
        ("P1", 3, "Anna", "Elm Road", reinserted_at, None, True),
    ]


def test_new_loans_join_patron_version_as_of_event_time(spark, moving_patron):
    events = [
        ("2025-10-31", "P1"),
        ("2025-11-01", "P1"),
        ("2025-11-19", "P1"),
        ("2025-11-19", "P2"),
    ]
    inserts = [
        change(n, "insert", day, loan(f"L{n}", patron=patron_id))
        for n, (day, patron_id) in enumerate(events)
    ]
    source = add_files(moving_patron, loan_changes=inserts + inserts[:1])
    assert sorted_rows(changes.new_loans_patron_as_of(spark, source)) == [
        (0, "L0", "P1", "active", "Ann", "Ash Way"),
        (1, "L1", "P1", "active", "Ann", "Elm Road"),
        (2, "L2", "P1", "closed", None, None),
        (3, "L3", "P2", "unknown", None, None),
    ]


def test_renewal_chains_and_borrowing_spells(spark, tmp_path):
    intervals = [
        ("01-01", "2025-01-08"),
        ("01-08", "2025-01-15"),
        ("01-16", "2025-01-20"),
        ("01-22", None),
    ]
    loans = [
        loan(f"L{n}", lent=f"2025-{start} 09:00:00", back=end)
        for n, (start, end) in enumerate(intervals)
    ]
    source = add_files(tmp_path, loans=loans)
    assert sorted_rows(analytics.renewal_chains(spark, source)) == [
        ("L0", "P1", "B1", 3, date(2025, 1, 1), date(2025, 1, 20))
    ]
    assert sorted_rows(analytics.borrowing_spells(spark, source)) == [
        ("P1", date(2025, 1, 1), date(2025, 1, 15), 2),
        ("P1", date(2025, 1, 16), date(2025, 1, 20), 1),
        ("P1", date(2025, 1, 22), date(2025, 3, 23), 1),
    ]


def test_return_curve_right_censors_open_loans(spark, tmp_path):
    returned_loans = [
        loan(f"L{n}", back=f"2025-01-{day}") for n, day in enumerate(["08", "11", "11"])
    ]
    open_loans = [loan("L3", lent="2025-10-17 10:00:00"), loan("L4")]
    curve_df = analytics.return_curve(
        spark, add_files(tmp_path, books=[], loans=returned_loans + open_loans)
    )
    assert sorted_rows(curve_df) == [
        (None, 2, 5, 1, pytest.approx(4 / 5)),
        (None, 5, 3, 2, pytest.approx(4 / 5 * 1 / 3)),
    ]


def test_book_influence_rank_on_single_edge_graph(spark, tmp_path):
    source = add_files(tmp_path, loans=[loan("L1", "B1"), loan("L2", "B2")])
    # Each PageRank iteration updates B1's score s to 0.075 + 0.425 * (1 - s).
    fixed_point = 0.5 / 1.425
    b1_score = fixed_point + (0.5 - fixed_point) * 0.425**10
    assert sorted_rows(analytics.book_influence_rank(spark, source)) == [
        ("B1", pytest.approx(b1_score, rel=1e-12)),
        ("B2", pytest.approx(1 - b1_score, rel=1e-12)),
    ]


def test_feed_audit_and_restatement(spark, tmp_path):
    redated_loan = loan("L2", lent="2025-02-01 00:00:00", back="2025-02-03")
    feed = [
        *[change(1, "update", "2025-11-01", loan("L1"))] * 2,
        change(2, "delete", "2025-11-01", ("L2", *[None] * 6), "2025-11-09"),
        change(3, "update", "2025-11-02", redated_loan),
        change(4, "delete", "2025-11-02", ("L9", *[None] * 6)),
    ]
    source = add_files(tmp_path, loans=[loan("L1"), loan("L2")], loan_changes=feed)
    assert sorted_rows(changes.loan_feed_audit(spark, source)) == [
        (1, "L1", 2, "unchanged", "On Loan", False),
        (2, "L2", 1, "deleted", "On Loan", True),
        (3, "L2", 1, "missing_insert", None, False),
        (4, "L9", 1, "delete_of_missing", None, False),
    ]
    assert sorted_rows(changes.kpi_restatement(spark, source)) == [
        (2025, 1, 2, 0, 0, 0, 1, 1, 0, 0, 286.0, 328.0, 1),
        (2025, 2, 0, 0, 1, 0, 0, 1, 0, 1, None, 2.0, 0),
    ]
