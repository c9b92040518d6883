"""Incremental CDC merges: late-arriving changes, reruns and recovery from failures."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendmart.changes import current, jobs
from lendmart.changes.current import CurrentTable
from lendmart.changes.feed import apply_changes
from lendmart.definitions import load_definition
from lendmart.operators import key_filters, skew
from lendmart.sources import bucketed
from lendmart.sources.bucketed import BucketedTable
from lendmart.sources.tables import read_tables
from lendmart.sources.warehouse import Warehouse
from tests.compare import assert_results_equal, rows_of, run_sql, sorted_rows
from tests.faults import failing
from tests.plans import get_explain_output, count_shuffled_rows, written_plans
from tests.small_library import change, loan, patron
from tests.tables import add_files, get_file_mtimes


@pytest.fixture
def settling_at_once(monkeypatch):
    monkeypatch.setattr(current, "_SETTLE_BYTES", 0)


@pytest.mark.usefixtures("settling_at_once")
def test_late_arriving_changes_do_not_revert_newer_updates_or_deletes(
    spark, tmp_path, target
):
    newer_changes = [
        change(8, "update", "2025-11-02", loan("L1", book="newer")),
        change(9, "delete", "2025-11-02", ("L2", *[None] * 6)),
    ]
    source = add_files(
        tmp_path, loans=[loan("L1"), loan("L2"), loan("L3")], loan_changes=newer_changes
    )
    jobs.merge_loan_changes(spark, source, target)
    late_changes = [
        change(
            change_id,
            "update",
            "2025-11-01",
            loan(f"L{change_id}", book="older"),
            arrival_date,
        )
        for change_id, arrival_date in [
            (1, "2025-12-09"),
            (2, "2025-12-09"),
            (4, "2025-11-30"),
        ]
    ]
    merged_df = jobs.merge_loan_changes(
        spark, add_files(source, loan_changes=late_changes), target
    )
    assert sorted_rows(merged_df.select("loan_id", "book_id", "last_change_id")) == [
        ("L1", "newer", 8),
        ("L3", "B1", None),
        ("L4", "older", 4),
    ]
    assert all("/settled/" in file for file in merged_df.inputFiles())


def test_interrupted_merge_resumes_and_skips_committed_batches(
    spark, awkward, target, monkeypatch
):
    monkeypatch.setattr(bucketed, "_BYTES_PER_BUCKET", 50_000)
    with failing(CurrentTable, "merge", after_call=2):
        jobs.merge_loan_changes(spark, awkward, target)
    merged_df = jobs.merge_loan_changes(spark, awkward, target)
    assert_results_equal(
        merged_df, run_sql(load_definition("merge_loan_changes"), awkward)
    )
    assert len(list(Path(target, jobs.CURRENT_LOANS).glob("recent/bucket=*"))) > 1
    rerun_df = jobs.merge_loan_changes(spark, awkward, target)
    assert set(rerun_df.inputFiles()) == set(merged_df.inputFiles())


def test_distinct_batches_of_equal_size_are_both_applied(spark, tmp_path, target):
    for change_id in (1, 2):
        batch = [change(change_id, "insert", "2025-11-02", loan(f"L{change_id}"))]
        source = add_files(tmp_path / str(change_id), loans=[], loan_changes=batch)
        merged_df = jobs.merge_loan_changes(spark, source, target)
    assert sorted_rows(merged_df.select("loan_id", "last_change_id")) == [
        ("L1", 1),
        ("L2", 2),
    ]


def test_applying_full_feed_matches_batched_merge(spark, awkward):
    actual_df = apply_changes(
        *read_tables(spark, awkward, "loans", "loan_changes"), "loan_id"
    )
    expected = run_sql(load_definition("merge_loan_changes"), awkward)
    assert_results_equal(actual_df, expected.drop_columns("last_change_id"))


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_updated_loan_is_removed_from_old_aggregate_after_interrupted_run(
    spark, tmp_path, target, writes_before_stop
):
    updated_loan = loan("L1", book="B2", lent="2025-11-30 00:00:00")
    source = add_files(
        tmp_path,
        loans=[loan("L1")],
        loan_changes=[change(1, "update", "2025-11-30", updated_loan)],
    )
    with failing(BucketedTable, "replace", after_call=writes_before_stop):
        jobs.loan_performance_incremental(spark, source, target)
    performance_df = jobs.loan_performance_incremental(spark, source, target)
    assert sorted_rows(performance_df) == [("B2", 2025, 11, 1, 1.0, 0, 0.0)]
    later_df = jobs.loan_performance_incremental(
        spark, source, target, datetime(2025, 12, 5)
    )
    assert sorted_rows(later_df) == [("B2", 2025, 11, 1, 5.0, 0, 0.0)]


def test_rerun_with_new_run_date_does_not_rewrite_performance_aggregates(
    spark, tmp_path, target
):
    future_loan_insert = change(
        1, "insert", "2025-11-30", loan("L2", lent="2026-12-03 00:00:00")
    )
    source = add_files(tmp_path, loans=[loan("L1")], loan_changes=[future_loan_insert])
    assert jobs.loan_performance_incremental(spark, source, target).count() == 1
    mtimes_before = get_file_mtimes(target)
    later_df = jobs.loan_performance_incremental(
        spark, source, target, datetime(2025, 12, 3)
    )
    assert sorted_rows(later_df) == [
        ("B1", 2025, 1, 1, 330.0, 0, 0.0),
        ("B1", 2026, 12, 1, -365.0, 0, 0.0),
    ]
    assert get_file_mtimes(target) == mtimes_before


def test_patron_upsert_is_idempotent(spark, awkward, target):
    expected = jobs.dim_patron_upsert(spark, awkward, target).toArrow()
    mtimes_before = get_file_mtimes(target)
    assert_results_equal(jobs.dim_patron_upsert(spark, awkward, target), expected)
    assert get_file_mtimes(target) == mtimes_before


def test_late_arriving_patron_changes_do_not_revert_newer_changes(
    spark, tmp_path, target
):
    newer_changes = [
        change(8, "update", "2025-11-09", patron("P1", "Newer")),
        change(9, "delete", "2025-11-09", ("P2", *[None] * 5)),
    ]
    late_changes = [
        change(n, "update", "2025-11-01", patron(f"P{n}", "Older"), "2025-11-20")
        for n in (1, 2)
    ]
    for name, batch in {"first": newer_changes, "second": late_changes}.items():
        source = add_files(
            tmp_path / name, patrons=[], loans=[loan("L1")], patron_changes=batch
        )
        patrons_df = jobs.dim_patron_upsert(spark, source, target).drop(
            "membership_date"
        )
    assert sorted_rows(patrons_df) == [
        (1, "P1", "Newer", False),
        (2, "P2", "Older", True),
    ]


def test_incremental_fact_matches_full_rebuild_with_stable_surrogate_keys(
    spark, awkward, target
):
    with failing(CurrentTable, "merge", after_call=1):
        jobs.fact_loans_incremental(spark, awkward, target)
    facts = jobs.fact_loans_incremental(spark, awkward, target).toArrow()
    expected = run_sql(load_definition("changed_facts"), awkward)
    assert_results_equal(facts.drop_columns(["book_key", "patron_key"]), expected)
    for name in ("book", "patron"):
        key_cols = [f"{name}_id", f"{name}_key"]
        fact_keys = set(rows_of(facts.select(key_cols)))
        dim_keys = dict(
            rows_of(
                run_sql(load_definition(f"dim_{name}_upsert"), awkward).select(key_cols)
            )
        )
        assert (
            len(fact_keys) == len(dict(fact_keys)) == len(set(dict(fact_keys).values()))
        )
        assert all(
            key == dim_keys[id] if id in dim_keys else key > len(dim_keys)
            for id, key in fact_keys
        )

    mtimes_before = get_file_mtimes(target)
    assert_results_equal(jobs.fact_loans_incremental(spark, awkward, target), facts)
    assert get_file_mtimes(target) == mtimes_before


def test_interrupted_erasure_resumes_and_removes_pii_from_all_files(
    spark, tmp_path, target
):
    feed = [
        change(1, "update", "2025-11-01", patron("P1", "Gone Too", "Gone Street")),
        change(2, "delete", "2025-11-02", ("P1", *[None] * 5)),
    ]
    patrons = [patron("P1", "Gone"), patron("P2", "Stays")]
    source = add_files(
        tmp_path, books=[], patrons=patrons, loans=[loan("L1")], patron_changes=feed
    )
    with failing(Warehouse, "annotate", after_call=2):
        jobs.patron_erasure(spark, source, target)
    for _ in range(2):
        assert sorted_rows(jobs.patron_erasure(spark, source, target)) == [
            ("dim_patron", "P1", True, 1, 0),
            ("patron_history", "P1", True, 2, 0),
            ("patron_history", "P2", False, 1, 2),
            ("patrons", "P1", True, 1, 0),
            ("patrons", "P2", False, 1, 2),
            ("staging_loans", "P1", True, 1, 0),
        ]
    file_contents = str(
        [pq.read_table(file).to_pylist() for file in Path(target).rglob("*.parquet")]
    )
    assert "Stays" in file_contents and "Gone" not in file_contents


def test_book_surrogate_keys_are_stable_across_upserts(spark, tmp_path, target):
    lines = [(1, "f", "B9,Ninth,a,,Art,,1"), (2, "f", "B1,First,a,,Art,,1")]
    source = add_files(
        tmp_path, books=[], loans=[loan("L1", book="B1")], book_csv_lines=lines
    )
    jobs.dim_book_upsert(spark, source, target)
    new_lines = [
        (3, "g", "B2,Second,a,,Art,,1"),
        (4, "g", "B9,Renamed,a,,,,1"),
        (5, "g", "B1,,a,,,,1"),
    ]
    books_df = jobs.dim_book_upsert(
        spark, add_files(source, book_csv_lines=new_lines), target
    )
    assert sorted_rows(books_df) == [
        (1, "B1", "First", "Art"),
        (2, "B9", "Renamed", None),
        (3, "B2", "Second", "Art"),
    ]


def test_snapshot_diff_uses_exact_null_safe_comparison(spark, tmp_path):
    old_source = add_files(tmp_path / "old", loans=[loan("L1"), loan("L2"), loan("L3")])
    updated_loan = loan("L2", book=None, back="")
    new_source = add_files(
        tmp_path / "new", loans=[loan("L1"), updated_loan, loan("L4")]
    )
    assert sorted_rows(jobs.loan_snapshot_diff(spark, old_source, new_source)) == [
        ("L2", "changed", ["book_id", "return_date"]),
        ("L3", "removed", []),
        ("L4", "added", []),
    ]


@pytest.mark.parametrize("words", [1, 16, 2**20])
def test_key_filters_are_exact_regardless_of_bitset_saturation(
    harsh, monkeypatch, words
):
    monkeypatch.setattr(key_filters, "_WORDS", words)
    df = harsh.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    keys_df = harsh.range(0, 1000, 5).selectExpr("nullif(id, 0) AS key")
    assert sorted_rows(key_filters.semi_join_keys(df, keys_df)) == sorted_rows(
        df.filter("id % 5 = 0")
    )
    assert sorted_rows(key_filters.anti_join_keys(df, keys_df)) == sorted_rows(
        df.filter("id % 5 > 0")
    )


def test_initial_fact_load_is_not_rebalanced(harsh, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr(
        jobs, "run_together", lambda _, *tasks: [task() for task in tasks]
    )
    empty_tables = dict.fromkeys(
        ["books", "patrons", "loan_changes", "patron_changes", "book_csv_lines"], []
    )
    with written_plans() as plans:
        jobs.fact_loans_incremental(
            harsh, add_files(tmp_path, loans=[loan("L1")], **empty_tables)
        )
    initial_load_plan = next(plan for plan in plans if "AS open_since" in plan)
    assert "REBALANCE" not in initial_load_plan


def test_unchanged_rows_are_not_shuffled_on_read(harsh, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "_BYTES_PER_BUCKET", 10_000)
    feed = [change(1, "update", "2025-11-02", loan("L1", book="newer"))]
    source = add_files(
        tmp_path, loans=[loan(f"L{n}") for n in range(5000)], loan_changes=feed
    )
    with written_plans() as plans:
        merged_df = jobs.merge_loan_changes(harsh, source)
    assert "Exchange" not in plans[0]
    assert 0 < count_shuffled_rows(merged_df) < 50 and merged_df.count() == 5000


def test_restatement_partition_count_scales_with_loan_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 10)
    source = add_files(
        tmp_path, loans=[loan(f"L{n}") for n in range(100)], loan_changes=[]
    )
    restated_df = jobs.kpi_restatement(spark, source)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(loan_id#\d+, 20\)", get_explain_output(restated_df)
            )
        )
        == 2
    )
    assert rows_of(restated_df.select("volume_before", "volume_after", "added")) == [
        (100, 100, 0)
    ]
