"""Test fact table scan counts and edge-case handling in the aggregate and report stages."""

import re

import pytest
from pyspark.sql import functions as F

from lendmart.mart import store
from lendmart.mart.aggregates import (
    loan_performance,
    monthly_kpis,
    performance_to_facts,
    with_loan_month,
)
from lendmart.plans.daily import DailyRefresh
from lendmart.sources.tables import read_sources
from tests.compare import assert_results_equal, rows_of, sorted_rows
from tests.plans import get_explain_output, written_plans
from tests.small_library import LOANS, RUN_TIME, loan, write_small_library

# Synthetic loans with duplicate, null and unknown ids, an invalid timestamp and a date beyond the date dimension.
EDGE_CASE_LOANS = [
    *LOANS,
    LOANS[1],
    loan("L2", book=None, patron=None),
    loan(None, book="unknown"),
    loan("L3", lent="noon"),
    loan("L4", lent="2031-01-01 00:00:00"),
]


def count_fact_scans(plans):
    return sum(
        len(re.findall(rf"FileScan parquet .*/{store.FACT}\]", plan)) for plan in plans
    )


def reference_kpis(facts_df):
    aggregations = (
        F.count("*"),
        F.avg("days_loaned"),
        F.sum("is_overdue"),
        F.avg("is_overdue"),
    )
    return sorted_rows(facts_df.groupBy("year", "month").agg(*aggregations))


@pytest.fixture(scope="module", params=[EDGE_CASE_LOANS, []], ids=["odd", "empty"])
def refresh(spark, tmp_path_factory, request):
    source = write_small_library(tmp_path_factory.mktemp("scans"), loans=request.param)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    refresh = DailyRefresh(session, source, None, RUN_TIME)
    refresh.mart.build_star(read_sources(session, source), RUN_TIME)
    return refresh


def test_reports_share_one_fact_table_scan(refresh, monkeypatch):
    plans = []
    checkpoint = store.checkpoint
    mart = refresh.mart
    monkeypatch.setattr(
        store,
        "checkpoint",
        lambda df: plans.append(get_explain_output(df)) or checkpoint(df),
    )
    summary = refresh.reports()["summary"]
    assert count_fact_scans(plans) == 1

    expected_df = mart.read(store.FACT).selectExpr(
        "count(*) AS loans",
        "count(DISTINCT book_key) AS books",
        "count(DISTINCT patron_key) AS patrons",
        "avg(days_loaned) AS days",
        "count_if(is_overdue = 1) AS overdue",
    )
    assert [tuple(summary.values())] == rows_of(expected_df)
    stored_validations = (
        mart.read_partitions(store.VALIDATIONS).drop(store.RUN_DATE).toArrow()
    )
    assert_results_equal(mart.store_validation(RUN_TIME), stored_validations)


def test_aggregates_share_one_fact_table_scan(refresh, monkeypatch):
    monkeypatch.setattr(
        store, "run_together", lambda _, *tasks: [task() for task in tasks]
    )
    mart = refresh.mart
    with written_plans() as plans:
        refresh.aggregates()
    assert count_fact_scans(plans) == 1
    facts_df = with_loan_month(mart.read(store.FACT), mart.read(store.DIM_DATE))
    assert sorted_rows(mart.read(store.KPIS)) == reference_kpis(facts_df)


def test_rolled_up_averages_exactly_match_loan_level_averages(spark):
    facts_df = spark.range(50_000).selectExpr(
        "nullif(pmod(hash(id), 600), 0) AS book_key",
        "2024 AS year",
        "id % 12 + 1 AS month",
        "1 AS loan_count",
        "hash(id, 1) % 3000000 AS days_loaned",
        "int(id % 7 = 0) AS is_overdue",
    )
    assert sorted_rows(
        monthly_kpis(performance_to_facts(loan_performance(facts_df)))
    ) == reference_kpis(facts_df)
