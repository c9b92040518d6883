"""Test the daily refresh: outputs, run log, failure handling and resuming."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from lendmart.errors import (
    EmptyTableError,
    MissingTableError,
    MixedMartError,
    QualityError,
)
from lendmart.mart import jobs as mart_jobs
from lendmart.mart import store
from lendmart.mart.sql_reports import run_reports
from lendmart.plans.daily import STAGES, DailyRefresh
from lendmart.plans.jobs import csv_delivery_refresh
from lendmart.plans.status import get_refresh_status
from lendmart.sources.csv import Dialect
from lendmart.sources.tables import read_sources, read_table
from tests.compare import assert_results_equal, rows_of, sorted_rows
from tests.plans import written_plans
from tests.small_library import BOOKS, LOANS, RUN_TIME, loan, write_small_library


class Rehearsal(DailyRefresh):
    """A refresh with stub stages that record each call and fail once per occurrence in ``faults``."""

    def __init__(self, spark, target, faults=(), run_time=RUN_TIME):
        super().__init__(spark, "unused", target, run_time, retry_delay=0)
        self.ran = []
        for stage in STAGES:
            setattr(self, stage, lambda stage=stage: self._note(stage, faults))

    def _note(self, stage, faults):
        self.ran.append(stage)
        if self.ran.count(stage) <= faults.count(stage):
            raise OSError("made-up outage")


def read_latest_log(target):
    *_, latest_path = sorted(Path(target, "run_log").glob("*.json"))
    return [json.loads(line) for line in latest_path.read_text().splitlines()]


def list_mart_files(target):
    return {
        path for table in store.MART_TABLES for path in Path(target, table).iterdir()
    }


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refresh")
    refresh = DailyRefresh(
        spark, write_small_library(base_dir), str(base_dir / "mart"), RUN_TIME
    )
    refresh.run()
    return refresh, read_latest_log(refresh.mart.root)


def test_run_writes_reports_and_logs_completion(unbroken):
    refresh, events = unbroken
    assert [
        event["stage"] for event in events if event["outcome"] == "succeeded"
    ] == list(STAGES)
    assert events[-1]["outcome"] == "completed"
    assert events[-2]["figures"]["summary"]["total_records_fact"] == 5
    validations_df = refresh.mart.read_partitions(store.VALIDATIONS).select(
        "passed", "run_date"
    )
    assert rows_of(validations_df) == [(True, RUN_TIME.date())] * 4
    [landing_file] = Path(refresh.mart.path("landing/books")).glob("*.csv")
    assert landing_file.read_text().startswith("book_id,title,author,")


@pytest.mark.parametrize(
    ("tables", "error", "reason"),
    [
        ({"patrons": []}, EmptyTableError, "patrons is empty"),
        (
            {"books": [("B1", "", *BOOKS[0][2:])]},
            QualityError,
            "books .* not_null on title",
        ),
        ({"loans": [*LOANS, loan("L1", lent="noon")]}, QualityError, "valid_timestamp"),
        ({"books": BOOKS * 2, "loans": LOANS * 2}, QualityError, "books fails 1"),
    ],
)
def test_invalid_extracts_leave_mart_unchanged(
    spark, unbroken, tmp_path, tables, error, reason
):
    target = unbroken[0].mart.root
    files_before = list_mart_files(target)
    with pytest.raises(error, match=reason):
        DailyRefresh(
            spark, write_small_library(tmp_path, **tables), target, RUN_TIME
        ).run()
    assert list_mart_files(target) == files_before
    last_event = read_latest_log(target)[-1]
    assert last_event["outcome"] == "failed" and last_event["reason"].startswith(
        error.__name__
    )


def test_resumed_run_matches_uninterrupted_run(spark, unbroken, target):
    baseline = unbroken[0]
    DailyRefresh(spark, baseline.source, target, RUN_TIME).run(last="dimensions")
    # Simulate a partial write with a corrupt Parquet file.
    Path(target, store.FACT).mkdir()
    Path(target, store.FACT, "part-torn.parquet").write_text("torn")

    resumed = DailyRefresh(spark, "a source that has gone away", target, RUN_TIME)
    resumed.resume()
    for table in store.MART_TABLES:
        assert_results_equal(resumed.mart.read(table), baseline.mart.read(table))


def test_stage_is_retried_after_transient_failure(spark, target):
    stub = Rehearsal(spark, target, faults=["fact"])
    stub.run()
    attempts = [
        (e["outcome"], e.get("reason"))
        for e in read_latest_log(target)
        if e["stage"] == "fact"
    ]
    assert attempts == [("failed", "OSError: made-up outage"), ("succeeded", None)]
    assert stub.ran[-4:] == ["fact", "fact", "aggregates", "reports"]


def test_resume_starts_at_first_unfinished_stage_after_repeated_failures(spark, target):
    for entry_point in (Rehearsal.run, Rehearsal.resume):
        with pytest.raises(OSError):
            entry_point(Rehearsal(spark, target, faults=["fact", "fact"]))
    for expected in (["fact", "aggregates", "reports"], []):
        stub = Rehearsal(spark, target)
        stub.resume()
        assert stub.ran == expected


def test_status_reports_failed_and_unfinished_stages(spark, target):
    stub = Rehearsal(spark, target, faults=["fact", "fact"])
    with pytest.raises(MissingTableError, match="No refresh"):
        get_refresh_status(stub.mart)
    with pytest.raises(OSError):
        stub.run()
    status = get_refresh_status(stub.mart)
    assert not status.is_sound
    assert status.notice.startswith("Refresh 1 for 2024-03-20 12:00:00: failed")
    assert "stage fact: failed (OSError: made-up outage)" in status.notice
    assert "stage reports: unfinished" in status.notice
    stub.resume()
    assert get_refresh_status(stub.mart).is_sound


def test_completed_run_with_failed_row_count_check_is_unhealthy(spark, target):
    stub = Rehearsal(spark, target)
    failed_validation = {"table_name": store.FACT, "row_count": 4, "passed": False}
    stub.reports = lambda: {"validation": [failed_validation]}
    for entry_point in (stub.run, stub.resume):
        entry_point()
        status = get_refresh_status(stub.mart)
        assert not status.is_sound and "fact_loans: 4 rows, not passed" in status.notice


def test_rerunning_stage_invalidates_downstream_stages(spark, target):
    Rehearsal(spark, target).run()
    stub = Rehearsal(spark, target)
    stub.run("dimensions", "dimensions")
    stub.resume()
    assert stub.ran == ["dimensions", "fact", "aggregates", "reports"]


def test_resume_ignores_progress_from_different_run_date(spark, target):
    Rehearsal(spark, target).run(last="fact")
    stub = Rehearsal(spark, target, run_time=RUN_TIME + timedelta(days=1))
    stub.resume()
    assert stub.ran == list(STAGES)


def test_downstream_stages_require_staging_table(spark, target):
    with pytest.raises(MissingTableError, match="staging"):
        DailyRefresh(spark, "unused", target, RUN_TIME).run(first="fact")


def test_reports_reject_partially_refreshed_mart(spark, tmp_path, target):
    DailyRefresh(spark, write_small_library(tmp_path / "old"), target, RUN_TIME).run()
    source = write_small_library(tmp_path / "new", loans=LOANS[2:])
    refresh = DailyRefresh(spark, source, target, RUN_TIME)
    refresh.run(last="dimensions")
    with pytest.raises(MixedMartError, match=store.FACT):
        run_reports(refresh.mart, RUN_TIME)
    with pytest.raises(MixedMartError):
        refresh.mart.store_aggregates()
    refresh.resume()
    genres_df = run_reports(refresh.mart, RUN_TIME)["genre_distribution"]
    assert_results_equal(
        genres_df, mart_jobs.genre_distribution(spark, source, RUN_TIME)
    )


def test_fact_job_uses_surrogate_keys_from_stored_dimensions(spark, tmp_path, target):
    mart_jobs.dim_book(spark, write_small_library(tmp_path / "old"), target)
    facts_df = mart_jobs.fact_loans(
        spark, write_small_library(tmp_path / "new", loans=LOANS[3:]), target
    )
    assert sorted_rows(facts_df.select("loan_id", "book_key")) == [
        ("L1000001", 3),
        ("L1000002", 1),
    ]


def test_fact_table_is_partitioned_by_month(unbroken):
    refresh, _ = unbroken
    partitions = {
        path.name for path in Path(refresh.mart.path(store.FACT)).glob("loan_month=*")
    }
    assert partitions == {"loan_month=202402", "loan_month=202403"}


def test_staging_and_fact_share_one_hot_key_sample(
    harsh, awkward_but_dated, monkeypatch
):
    df_class = type(harsh.range(0))
    sample_calls = []
    original_sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda *args: sample_calls.append(1) or original_sample(*args),
    )
    store.Mart(harsh).build_star(read_sources(harsh, awkward_but_dated), RUN_TIME)
    assert len(sample_calls) == 1


@pytest.fixture
def foreign_files(tmp_path):
    tables = {
        "books": "book_id,title,author,isbn,genre,publication_date,total_copies\r\n"
        'B1,"Odd, ""but"" true",Ann,NA,"NULL",17/08/2020,2\r\n',
        "patrons": "patron_id,name,address,email,phone,membership_date\nP1,Eve,NA,NA,NA,01/02/2023\n",
        "loans": "loan_id,book_id,patron_id,loan_timestamp,due_date,return_date,status\n"
        "L1,B1,P1,2024-03-10T02:30:00,2024-03-17,NA,On Loan\n",
    }
    for name, text in tables.items():
        (tmp_path / f"{name}.csv").write_text(text, newline="")
        (tmp_path / f"landed_{name}.csv").write_text(
            text.replace(",2\r", ",NA\r"), newline=""
        )
    return tmp_path


def test_csv_source_supports_custom_date_formats_and_null_tokens(
    harsh, foreign_files, target
):
    options = "null_words=NA,NULL&date_format=dd/MM/yyyy&timestamp_format=yyyy-MM-dd'T'HH:mm:ss"
    expected = (
        "L1",
        'Odd, "but" true',
        None,
        date(2023, 2, 1),
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
    )
    columns = ["loan_id", "book_title", "genre", "membership_date", "loan_timestamp"]
    columns += ["due_date", "return_date"]

    refresh = DailyRefresh(harsh, f"csv:{foreign_files}?{options}", target, RUN_TIME)
    refresh.run()
    assert rows_of(refresh.mart.read(store.STAGING).select(columns)) == [expected]
    cleaned_df = csv_delivery_refresh(
        harsh, str(foreign_files), Dialect.parse(options), None, RUN_TIME
    )
    assert rows_of(cleaned_df.select(*columns, "total_copies", "days_loaned")) == [
        (*expected, None, 9)
    ]


def test_splittable_file_is_read_in_parallel_preserving_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    lines = ["patron_id,name,address,email,phone,membership_date"]
    lines += (f"P{number},Eve,,,,2023-01-01" for number in range(1, 1001))
    for name in ("patrons", "landed_patrons"):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    source = f"csv:{tmp_path}?splittable=true"
    assert (
        read_table(session, source, "patrons")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 3
    )
    numbered_df = read_table(session, source, "landed_patrons").select(
        "row_no", "patron_id"
    )
    assert sorted_rows(numbered_df) == [
        (number, f"P{number}") for number in range(1, 1001)
    ]


def test_keyed_staging_builds_same_star_schema_without_rejoining_loans(harsh, tmp_path):
    loans = [
        *LOANS,
        LOANS[0],
        loan("L2", book=None, patron=None),
        loan(None, book="unknown"),
    ]
    books = [
        *BOOKS,
        (BOOKS[0][0], "Another title", *BOOKS[0][2:]),
        (None, *BOOKS[0][1:]),
    ]
    tables = read_sources(
        harsh, write_small_library(tmp_path, loans=loans, books=books)
    )
    keyed_mart = store.Mart(harsh)
    baseline_mart = store.Mart(harsh)
    keyed_mart.build_star(tables, RUN_TIME)
    baseline_mart.store_staging(tables, RUN_TIME)
    baseline_mart.store_dimensions(RUN_TIME)
    baseline_mart.store_fact(RUN_TIME)
    for table in (store.STAGING, store.DIM_BOOK, store.DIM_PATRON, store.FACT):
        assert_results_equal(keyed_mart.read(table), baseline_mart.read(table))
    with written_plans() as plans:
        keyed_mart.store_fact(RUN_TIME)
    assert len(plans) == 1 and "Join" not in plans[0]


def test_standalone_fact_stage_does_not_rejoin_loans(spark, unbroken, target):
    DailyRefresh(spark, unbroken[0].source, target, RUN_TIME).run(last="dimensions")
    with written_plans() as plans:
        DailyRefresh(spark, "unused", target, RUN_TIME).run("fact", "fact")
    assert len(plans) == 1 and "Join" not in plans[0]
