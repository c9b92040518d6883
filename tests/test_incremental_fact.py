"""Multi-batch incremental fact loads: shared scans and handling of null and duplicate keys."""

import re

import pytest

from lendmart.changes import current, jobs
from lendmart.operators import joins, skew
from tests.compare import sorted_rows
from tests.plans import get_explain_output, written_plans
from tests.small_library import change, loan
from tests.tables import add_files

# Synthetic loans and changes with null and duplicate IDs. Each monthly batch references unknown books.
LOANS = [
    loan("L1"),
    loan("L2"),
    loan("L2"),
    loan("L3"),
    loan("L7"),
    loan(None, back="2025-01-09"),
]
FEED = [
    *[change(5, "update", "2025-10-25", loan("L1", book="B9"))] * 2,
    change(6, "update", "2025-11-02", loan("L2", book="B8")),
    change(7, "insert", "2025-11-03", loan("L4", book=None, patron=None)),
    change(8, "delete", "2025-11-04", loan("L3", book="B0")),
    change(1, "update", "2025-10-21", loan("L1", book="B5"), "2025-12-01"),
    change(9, "insert", "2025-12-01", loan("L5", book="B9")),
    change(10, "insert", "2025-12-01", loan("L6", book="B6")),
]


def settled_scans(plan):
    return len(set(re.findall(r"FileScan parquet (\[\S+\]).*/settled\]", plan)))


@pytest.fixture(scope="module")
def merged(harsh, tmp_path_factory):
    """Load three batches and return the fact table, write plans and hot-key detection input plans."""
    empty_tables = dict.fromkeys(
        ["books", "patrons", "patron_changes", "book_csv_lines"], []
    )
    source = add_files(
        tmp_path_factory.mktemp("feed"), loans=LOANS, loan_changes=FEED, **empty_tables
    )
    hot_key_plans = []
    find_hot_keys = skew.hot_keys_of_each

    def find_hot_keys_spy(df, key_sets):
        hot_key_plans.append(get_explain_output(df))
        return find_hot_keys(df, key_sets)

    harsh.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with pytest.MonkeyPatch.context() as patch, written_plans() as write_plans:
        patch.setattr(
            jobs, "run_together", lambda _, *tasks: [task() for task in tasks]
        )
        for module in (joins, skew):
            patch.setattr(module, "hot_keys_of_each", find_hot_keys_spy)
        fact_df = jobs.fact_loans_incremental(harsh, source)
    harsh.conf.unset("spark.sql.maxMetadataStringLength")
    return fact_df, write_plans, hot_key_plans


def test_assigns_surrogate_keys_in_batch_order_and_preserves_null_and_duplicate_ids(
    merged,
):
    fact_df, _, _ = merged
    actual_df = fact_df.selectExpr(
        "coalesce(loan_id, '')", "book_id", "book_key", "patron_key", "days_loaned"
    )
    assert sorted_rows(actual_df) == [
        ("", "B1", 1, 1, 2),
        ("L1", "B9", 2, 1, 328),
        ("L2", "B8", 4, 1, 328),
        ("L2", "B8", 4, 1, 328),
        ("L4", None, 3, 2, 328),
        ("L5", "B9", 2, 1, 328),
        ("L6", "B6", 6, 1, 328),
        ("L7", "B1", 1, 1, 328),
    ]


def test_stored_fact_is_scanned_once_for_all_batches_and_once_for_loan_aging(merged):
    _, write_plans, _ = merged
    assert sum(map(settled_scans, write_plans)) == 2


def test_hot_key_detection_is_shared_across_batches_and_scans_fact_once_per_key(merged):
    _, _, hot_key_plans = merged
    # Hot-key detection runs on the snapshot, the feed, then the stored fact for each of its two keys.
    assert list(map(settled_scans, hot_key_plans)) == [0, 0, 1, 1]


def test_batch_reads_rows_compacted_by_earlier_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "_SETTLE_BYTES", 0)
    loans_df = jobs.merge_loan_changes(
        spark, add_files(tmp_path, loans=LOANS, loan_changes=FEED)
    )
    assert sorted_rows(
        loans_df.filter("loan_id = 'L1'").select("book_id", "last_change_id")
    ) == [("B9", 5)]
