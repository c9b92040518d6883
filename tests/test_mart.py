"""Exact-value checks of the data mart built from the small library dataset."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lendmart.errors import EmptyTableError, InvalidTimestampError, MissingTableError
from lendmart.mart import jobs, reports, store
from lendmart.mart.dimensions import (
    build_book_dimension,
    build_date_dimension,
    build_patron_dimension,
)
from lendmart.mart.facts import build_fact_table
from lendmart.mart.reconciliation import audit_foreign_keys, reconcile_row_counts
from lendmart.mart.sql_reports import STANDARD_REPORTS, run_reports
from lendmart.mart.staging import stage_loans
from lendmart.mart.store import Mart
from lendmart.operators.frames import create_local_df
from lendmart.sources.tables import read_sources
from tests.compare import assert_results_equal, rows_of, sorted_rows
from tests.small_library import LOANS, RUN_TIME, loan, write_small_library

EXPECTED_REPORTS = {
    "top_books": [("Alpha", 4), ("Gamma", 1)],
    "monthly_trend": [(2024, 2, 3, 66.67, 11.7), (2024, 3, 2, 0.0, 2.5)],
    "member_tenure": [("established", 3, 5.0), ("new", 2, 12.5)],
    "genre_distribution": [("Fiction", 2, 14.5), ("Science", 2, 6.0), (None, 1, -1.0)],
    "weekend_usage": [("weekend", 44, 0.0), ("weekday", 105, 0.0)],
}


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("small")
    built_mart = Mart(spark, str(base_dir / "mart"))
    built_mart.build(read_sources(spark, write_small_library(base_dir)), RUN_TIME)
    return Mart(spark, built_mart.root)


def sort_by_numeric_id(df):
    return [row[1:] for row in sorted(rows_of(df), key=lambda row: int(row[0][1:]))]


def test_staging_computes_open_loan_duration_as_of_run_time(mart):
    staging_df = mart.read(store.STAGING).select("loan_id", "duration_days", "is_late")
    assert sort_by_numeric_id(staging_df) == [
        (6, False),
        (10, True),
        (20, True),
        (-1, False),
        (6, True),
    ]


def test_fact_computes_open_loan_duration_as_of_midnight_and_assigns_keys_by_first_loan(
    mart,
):
    assert sort_by_numeric_id(mart.read(store.FACT).drop(store.LOAN_MONTH)) == [
        (1, 1, 20240203, 20240210, 20240210, 1, 6, 0, "Returned"),
        (2, 2, 20240205, 20240212, 20240215, 1, 10, 1, "Returned"),
        (2, 1, 20240229, 20240307, -1, 1, 19, 1, "Overdue"),
        (3, 2, 20240310, 20240317, 20240310, 1, -1, 0, "Returned"),
        (1, 2, 20240313, 20240320, -1, 1, 6, 0, "On Loan"),
    ]


def test_date_dimension_range_ignores_patrons_without_loans(mart):
    dates_df = mart.read(store.DIM_DATE)
    assert sorted_rows(dates_df.groupBy("is_weekend").count()) == [
        (None, 1),
        (0, 390),
        (1, 156),
    ]
    assert sorted_rows(dates_df)[:2] == [
        (-1, None, None, None, "Unknown", None, None),
        (20230922, date(2023, 9, 22), 2023, 9, "Friday", 0, datetime(2023, 9, 22)),
    ]


def test_aggregates(mart):
    assert sorted_rows(mart.read(store.PERFORMANCE)) == [
        (1, 2024, 2, 1, 6.0, 0, 0.0),
        (1, 2024, 3, 1, 6.0, 0, 0.0),
        (2, 2024, 2, 2, 14.5, 2, 1.0),
        (3, 2024, 3, 1, -1.0, 0, 0.0),
    ]
    expected_kpis = [(2024, 2, 3, 35 / 3, 2, 2 / 3), (2024, 3, 2, 2.5, 0, 0.0)]
    assert sorted_rows(mart.read(store.KPIS)) == expected_kpis


def test_only_persisted_summary_includes_elapsed_time(mart):
    assert rows_of(mart.store_summary(RUN_TIME)) == [(5, 3, 2, 8.0, 2)]
    [(*metrics, elapsed_seconds, run_date)] = rows_of(mart.summaries())
    assert (metrics, run_date) == ([5, 3, 2, 8.0, 2], RUN_TIME.date())
    assert 0 < elapsed_seconds == round(elapsed_seconds, 2)


def test_sql_and_dataframe_reports_match_expected_results(mart):
    _, dates_df, books_df, patrons_df, fact_df, performance_df, kpis_df = map(
        mart.read, store.MART_TABLES
    )
    dataframe_reports = {
        "top_books": reports.top_titles(performance_df, books_df),
        "monthly_trend": reports.kpi_trend(kpis_df),
        "member_tenure": reports.loans_by_tenure(fact_df, patrons_df, RUN_TIME),
        "genre_distribution": reports.loans_by_genre(fact_df, books_df),
        "weekend_usage": reports.monthly_volume_by_day_type(kpis_df, dates_df),
    }
    for name, report_df in run_reports(mart, RUN_TIME).items():
        collect_rows = sorted_rows if name == "member_tenure" else rows_of
        assert (
            collect_rows(report_df)
            == collect_rows(dataframe_reports[name])
            == EXPECTED_REPORTS[name]
        )


def test_unknown_date_member_is_not_counted_as_weekday(spark, mart):
    # Use a large volume so that rounding the mean cannot hide an off-by-one day count.
    run_reports(mart, RUN_TIME)
    high_volume_df = mart.read(store.KPIS).withColumn(
        "monthly_loan_volume", F.lit(39_000)
    )
    high_volume_df.createOrReplaceTempView(store.KPIS)
    expected = [("weekend", 702_000, 4500.0), ("weekday", 1_638_000, 4200.0)]
    assert rows_of(spark.sql(STANDARD_REPORTS["weekend_usage"])) == expected
    assert (
        rows_of(
            reports.monthly_volume_by_day_type(
                high_volume_df, mart.read(store.DIM_DATE)
            )
        )
        == expected
    )


def test_custom_sql_can_reference_mart_tables_and_run_date(mart):
    statement = (
        "SELECT count(*), :run_date FROM fact_loans JOIN dim_patron USING (patron_key)"
    )
    assert rows_of(run_reports(mart, RUN_TIME, {"own": statement})["own"]) == [
        (5, RUN_TIME.date())
    ]


def test_reports_raise_when_mart_is_missing(spark, target):
    with pytest.raises(MissingTableError, match=target):
        run_reports(Mart(spark, target), RUN_TIME)


@pytest.mark.parametrize(
    ("earliest", "run_time", "days"),
    [
        (None, datetime(2024, 1, 3), [(20250101, "Wednesday"), (20250103, "Friday")]),
        (None, datetime(2023, 1, 1), []),
        (date(1, 1, 1), datetime(1, 1, 1), [(10101, "Monday"), (20101, "Tuesday")]),
        (
            date(2011, 12, 30),
            datetime(2011, 1, 1),
            [(20111230, "Friday"), (20120101, "Sunday")],
        ),
    ],
)
def test_date_dimension_boundaries(spark, earliest, run_time, days):
    session = spark.newSession()
    # This time zone skipped 30 December 2011.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    dates_df = build_date_dimension(
        create_local_df(session, [(earliest,)], "due_date date"), run_time
    )
    unknown_row, *date_rows = sorted_rows(dates_df.select("date_key", "day_name"))
    assert unknown_row == (-1, "Unknown")
    assert date_rows[:1] + date_rows[-1:] == days


def test_null_id_is_assigned_surrogate_key(spark, tmp_path):
    source = write_small_library(
        tmp_path, loans=[loan("L1"), loan("L2", book=None, patron=None)]
    )
    staging_df = stage_loans(*read_sources(spark, source).values(), RUN_TIME)
    fact_df = build_fact_table(
        staging_df,
        build_book_dimension(staging_df),
        build_patron_dimension(staging_df),
        RUN_TIME,
    )
    assert [row[:3] for row in sorted_rows(fact_df)] == [("L1", 1, 1), ("L2", 2, 2)]


def test_row_count_reconciliation_statuses(spark):
    fact_tables = {f"fact of {size}": spark.range(size) for size in range(4)}
    assert sorted_rows(
        reconcile_row_counts(spark.range(2), {"dim": spark.range(0)}, fact_tables)
    ) == [
        ("dim", 0, 2, "TABLE EMPTY", False),
        ("fact of 0", 0, 2, "Row count is valid", False),
        ("fact of 1", 1, 2, "Row count is valid", False),
        ("fact of 2", 2, 2, "Row count is valid", True),
        ("fact of 3", 3, 2, "Unexpectedly larger than staging", False),
    ]


def test_foreign_key_audit_detects_orphans_and_join_fan_out(spark):
    fact_df = create_local_df(
        spark, [(1, 1), (2, 1), (2, 1), (9, 1), (None, 1)], "bad long, good long"
    )
    dimensions = {
        "bad": create_local_df(spark, [(1,), (2,), (2,)], "id long"),
        "good": spark.range(3),
    }
    assert sorted_rows(audit_foreign_keys(fact_df, dimensions)) == [
        ("bad", 5, 2, 9, 2, 2, False),
        ("good", 5, 0, None, 0, 0, True),
    ]


def test_stored_mart_can_be_audited_without_source(spark, mart):
    audit_df = jobs.fact_key_audit(spark, "a source that has gone away", mart.root)
    assert rows_of(audit_df.select("fact_rows", "passed")) == [(5, True)] * 5


@pytest.mark.parametrize("job", [jobs.staging_loans, jobs.staging_csv_export])
def test_invalid_timestamp_fails_staging_and_preserves_existing_output(
    spark, tmp_path, target, job
):
    stored_df = job(spark, write_small_library(tmp_path / "good"), target)
    expected = stored_df.toArrow()
    invalid_loan = loan("L7", lent="2024-02-30 10:00:00")
    invalid_source = write_small_library(tmp_path / "bad", loans=[*LOANS, invalid_loan])
    with pytest.raises(InvalidTimestampError, match="L7"):
        job(spark, invalid_source, target)
    assert_results_equal(stored_df.select("*"), expected)


@pytest.mark.parametrize("job", [jobs.dim_date, jobs.dim_book, jobs.dim_patron])
def test_dimension_jobs_raise_on_empty_staging(spark, tmp_path, job):
    with pytest.raises(EmptyTableError, match="staging"):
        job(spark, write_small_library(tmp_path, loans=[]))
