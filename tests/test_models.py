"""Model quality on held-out data, data leakage checks and accuracy of approximate aggregates."""

import json
import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lendmart.analytics.jobs import (
    approx_active_patrons,
    approx_duration_quantiles,
    reading_communities,
)
from lendmart.definitions import build_standalone_sql
from lendmart.errors import MissingTableError
from lendmart.models import jobs
from lendmart.models.genres import GenreModel
from lendmart.operators.frames import create_local_df
from lendmart.schemas import GENRES
from lendmart.session import run_together
from lendmart.sources.warehouse import Warehouse
from tests.compare import run_sql
from tests.small_library import loan, write_small_library


@pytest.fixture(scope="module")
def source(samples):
    return str(samples / "sf0.01")


def query(statement, source):
    return run_sql(build_standalone_sql(statement), source).to_pandas()


def write_modified_source(source, output_dir, table, transform):
    """Copy books and loans to ``output_dir``, apply ``transform`` to ``table`` and return the path."""
    for name in ("books", "loans"):
        shutil.copyfile(f"{source}/{name}.parquet", output_dir / f"{name}.parquet")
    transform(pd.read_parquet(f"{source}/{table}.parquet")).to_parquet(
        output_dir / f"{table}.parquet"
    )
    return str(output_dir)


def run_on_both_sources(spark, job, source, control_source, *job_args):
    """Return the job's results for both sources, sorted by the same columns.

    ``job_args`` are passed only to the run on ``source``.
    """
    results = run_together(
        spark,
        lambda: job(spark, source, *job_args).toArrow(),
        lambda: job(spark, control_source).toArrow(),
    )
    sort_cols = results[0].column_names[:2]
    return [
        result.to_pandas().sort_values(sort_cols, ignore_index=True)
        for result in results
    ]


def make_loan_cutoff_filter(cutoff_date):
    return lambda loans: loans[loans.loan_timestamp < cutoff_date]


def without_later_outcomes(loans):
    loans.loc[loans.loan_timestamp >= "2025-04-01", ["return_date", "status"]] = [
        None,
        "Overdue",
    ]
    return loans


def test_overdue_risk(spark, source, tmp_path, target):
    control_source = write_modified_source(
        source, tmp_path, "loans", without_later_outcomes
    )
    scored, control = run_on_both_sources(
        spark, jobs.overdue_risk_model, source, control_source, target
    )
    assert scored.risk.between(0, 1).all()
    np.testing.assert_allclose(scored.risk, control.risk, atol=2e-6)
    expected = query("SELECT * FROM typed_loans ORDER BY loan_id", source)
    assert scored.is_overdue.equals(expected.is_overdue)
    is_held_out = expected.loan_date.between(date(2025, 4, 1), date(2025, 8, 31))
    assert (scored.split == "test").equals(is_held_out)

    test_set = scored[scored.split == "test"]
    num_positive = test_set.is_overdue.sum()
    num_negative = (1 - test_set.is_overdue).sum()
    rank_sum = test_set.risk.rank()[test_set.is_overdue == 1].sum()
    roc_auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert roc_auc >= 0.8
    assert test_set.risk.mean() == pytest.approx(test_set.is_overdue.mean(), abs=0.03)
    reported_metrics = json.loads(
        Path(target, jobs.RISK_MODEL, "quality.json").read_text()
    )
    assert reported_metrics["roc_auc"] == pytest.approx(roc_auc, abs=1e-3)

    new_source = write_small_library(
        tmp_path / "later", loans=[loan("L1", lent="2026-01-05 10:00:00")]
    )
    assert (
        0
        < jobs.overdue_risk_model(spark, new_source, target, reuse_model=True)
        .first()
        .risk
        < 1
    )
    rescored_df = jobs.overdue_risk_model(
        spark, source, target, reuse_model=True
    ).orderBy("loan_id")
    pd.testing.assert_frame_equal(rescored_df.toArrow().to_pandas(), scored)


@pytest.mark.parametrize(
    "job", [jobs.overdue_risk_model, jobs.loan_duration_model, jobs.missing_genre_model]
)
def test_reuse_model_raises_without_saved_model(spark, source, target, job):
    with pytest.raises(MissingTableError, match="no fitted model"):
        job(spark, source, target, reuse_model=True)


def test_loan_duration(spark, source, tmp_path):
    control_source = write_modified_source(
        source, tmp_path, "loans", without_later_outcomes
    )
    scored, control = run_on_both_sources(
        spark, jobs.loan_duration_model, source, control_source
    )
    assert np.isfinite(scored.predicted_days).all()
    np.testing.assert_allclose(scored.predicted_days, control.predicted_days, atol=2e-6)
    days_expr = "if(return_date >= loan_date, days_loaned, NULL) AS days"
    expected = query(f"SELECT {days_expr} FROM typed_loans ORDER BY loan_id", source)
    np.testing.assert_array_equal(scored.actual_days, expected.days)
    test_set = scored[scored.split == "test"]
    train_median = scored.actual_days[scored.split == "train"].median()
    mae = (test_set.predicted_days - test_set.actual_days).abs().mean()
    assert mae <= 0.75 * (train_median - test_set.actual_days).abs().mean()


def test_genre_classification(spark, source, tmp_path, target):
    def relabel(books):
        books.loc[books.book_id.str[-1].isin(["0", "5"]), "genre"] = "Art"
        return books

    control_source = write_modified_source(source, tmp_path, "books", relabel)
    books, control = run_on_both_sources(
        spark, jobs.missing_genre_model, source, control_source, target
    )
    assert len(books) == len(pd.read_parquet(f"{source}/books.parquet"))
    assert books.predicted_genre.isin(GENRES).all()
    assert books.predicted_genre.equals(control.predicted_genre)
    test_set = books[books.split == "test"]
    assert (test_set.genre == test_set.predicted_genre).mean() >= 0.7

    unseen_books = [("N1", "", ""), ("N2", "📘 " * 3000, "Nobody")]
    unseen_df = create_local_df(
        spark, unseen_books, "book_id string, title string, author string"
    )
    predictions_df = GenreModel(Warehouse(spark, target), jobs.GENRE_MODEL).predict(
        unseen_df
    )
    assert [book.predicted_genre for book in predictions_df.collect()] == [
        books.genre.mode()[0]
    ] * 2


def test_genre_demand_forecast(spark, samples, tmp_path):
    source = str(samples / "sf0.1")
    control_source = write_modified_source(
        source, tmp_path, "loans", make_loan_cutoff_filter("2025-09-22")
    )
    forecast, control = run_on_both_sources(
        spark, jobs.genre_demand_forecast, source, control_source
    )
    assert (
        forecast.forecast_loans.equals(control.forecast_loans)
        and (forecast.forecast_loans >= 0).all()
    )
    genre_stats = query(
        """
        SELECT genre, count(*) FILTER (DATE '2025-09-22' - loan_date BETWEEN 1 AND 56) / 56 AS mean,
               count(*) FILTER (loan_date - DATE '2025-09-22' BETWEEN 0 AND 27) AS actual
        FROM typed_loans LEFT JOIN books USING (book_id) GROUP BY ALL
        """,
        source,
    )
    assert (len(forecast), forecast.actual_loans.sum()) == (
        28 * len(genre_stats),
        genre_stats.actual.sum(),
    )
    forecast = forecast.merge(genre_stats, on="genre")
    total_abs_error = (forecast.forecast_loans - forecast.actual_loans).abs().sum()
    assert (
        total_abs_error < 0.8 * (forecast["mean"] - forecast.actual_loans).abs().sum()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_patron_segments(spark, samples, scale):
    patrons = jobs.patron_segments(spark, str(samples / scale)).toArrow().to_pandas()
    features = [
        np.log1p(patrons.total_loans),
        patrons.overdue_rate,
        np.log1p(patrons.idle_days),
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    assert set(patrons.segment) == set(range(5))
    centroids = np.array(
        [points[patrons.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == patrons.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), patrons.segment].sum()
        <= 0.45 * (points**2).sum()
    )


def test_recommendations(spark, source, tmp_path):
    control_source = write_modified_source(
        source, tmp_path, "loans", make_loan_cutoff_filter("2025-07-01")
    )
    recs, control = run_on_both_sources(
        spark, jobs.book_recommendations, source, control_source
    )
    pd.testing.assert_frame_equal(recs, control)

    loans = pd.read_parquet(f"{source}/loans.parquet")
    history = loans[loans.loan_timestamp < "2025-07-01"]
    held_out_books = loans.drop(history.index).groupby("patron_id").book_id.agg(set)
    seen_books = history.groupby("patron_id").book_id.agg(set)
    popular_books = (
        (-history.groupby("book_id").patron_id.nunique())
        .sort_values(kind="stable")
        .index
    )
    assert set(recs.patron_id) == set(seen_books.index)
    hits = baseline_hits = 0
    for patron_id, patron_recs in recs.groupby("patron_id"):
        assert (
            list(patron_recs.place) == list(range(1, 11))
            and patron_recs.score.is_monotonic_decreasing
        )
        assert len(set(patron_recs.book_id) - seen_books[patron_id]) == 10
        relevant_books = held_out_books.get(patron_id, set())
        hits += len(relevant_books & set(patron_recs.book_id))
        baseline_hits += len(
            relevant_books
            & set(popular_books[~popular_books.isin(seen_books[patron_id])][:10])
        )
    assert hits > 1.3 * baseline_hits


def test_recommends_all_unread_books_when_fewer_than_top_k(spark, tmp_path):
    loans = [loan(f"L{n}", f"B{n}", "avid") for n in range(14)] + [
        loan("L", "new", "P1")
    ]
    recs = jobs.book_recommendations(
        spark, write_small_library(tmp_path, loans=loans)
    ).collect()
    assert [rec.book_id for rec in recs if rec.patron_id == "avid"] == ["new"]
    assert sum(rec.patron_id == "P1" for rec in recs) == 10


def test_communities_have_higher_modularity_than_genres(spark, source):
    books = reading_communities(spark, source).toArrow().to_pandas()
    readings = query("SELECT * FROM readings LEFT JOIN books USING (book_id)", source)
    assert sorted(books.book_id) == sorted(set(readings.book_id))
    community_stats = books.groupby(["community_id", "community_size"]).book_id.agg(
        ["min", "size"]
    )
    assert list(community_stats.index) == list(community_stats.itertuples(index=False))

    labeled_readings = (
        readings[readings.books_read > 1]
        .merge(books, on="book_id")
        .fillna({"genre": ""})
    )

    def compute_modularity(label_col):
        same_label_neighbors = (
            labeled_readings.groupby(["patron_id", label_col]).book_id.transform("size")
            - 1
        )
        expected_fraction = (
            labeled_readings[label_col].value_counts(normalize=True) ** 2
        ).sum()
        return (
            same_label_neighbors / (labeled_readings.books_read - 1)
        ).mean() - expected_fraction

    assert compute_modularity("community_id") > compute_modularity("genre") > 0.2


def test_approx_distinct_counts_are_within_five_percent(spark, source, awkward):
    exact_sql = "SELECT * FROM exact_active_patrons ORDER BY year, month"
    for source_dir in (source, awkward):
        monthly_df = approx_active_patrons(spark, source_dir).orderBy("year", "month")
        estimated = monthly_df.toArrow().to_pandas()
        expected = query(exact_sql, source_dir)
        pd.testing.assert_frame_equal(estimated.iloc[:, :3], expected.iloc[:, :3])
        assert ((estimated - expected).abs() <= np.maximum(2, 0.05 * expected)).all(
            axis=None
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, source, awkward):
    exact_sql = "SELECT * FROM hours_kept"
    for source_dir in (source, awkward):
        hours_by_month = dict(
            iter(query(exact_sql, source_dir).groupby(["year", "month"]).kept)
        )
        for year, month, count, *quantiles in approx_duration_quantiles(
            spark, source_dir
        ).collect():
            hours = hours_by_month.pop((year, month))
            assert count == len(hours)
            for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
                assert (hours < quantile).mean() <= probability + 0.005
                assert (hours <= quantile).mean() >= probability - 0.005
        assert not hours_by_month
