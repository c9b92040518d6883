"""Jobs that train a model on historical data and score current data.

With ``reuse_model``, a job skips training and uses the model an earlier run saved at ``target``.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendmart.clock import DEFAULT_RUN_TIME
from lendmart.models import genres, outcomes, segments
from lendmart.models.forecast import forecast_genres
from lendmart.models.outcomes import DEFAULT_PERIODS, OutcomeModel, SplitPeriods
from lendmart.models.recommendations import recommend_books
from lendmart.sources import files
from lendmart.sources.tables import read_table, read_tables
from lendmart.sources.warehouse import Warehouse

RISK_MODEL = "models/overdue_risk"
DURATION_MODEL = "models/loan_duration"
GENRE_MODEL = "models/genre"

DEFAULT_FORECAST_START = date(2025, 9, 22)
DEFAULT_HISTORY_END = date(2025, 7, 1)

log = logging.getLogger(__name__)


def overdue_risk_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    periods: SplitPeriods = DEFAULT_PERIODS,
    reuse_model: bool = False,
) -> DataFrame:
    """Train and save an overdue risk model for targeting reminders, and score every loan."""
    warehouse = Warehouse(spark, target)
    loans = outcomes.build_checkout_dataset(
        *read_tables(spark, source, "books", "loans"), periods
    )
    model = OutcomeModel(outcomes.OVERDUE_RISK, warehouse, RISK_MODEL)
    if reuse_model:
        predictions = model.predict(loans)
    else:
        predictions = model.fit_and_predict(loans)
        _report_metrics(outcomes.evaluate_risk(predictions), warehouse, RISK_MODEL)
    return predictions.select("loan_id", "split", "is_overdue", "risk")


def loan_duration_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    periods: SplitPeriods = DEFAULT_PERIODS,
    reuse_model: bool = False,
) -> DataFrame:
    """Train and save a loan duration model for estimating wait times, and score every loan."""
    warehouse = Warehouse(spark, target)
    loans = outcomes.build_checkout_dataset(
        *read_tables(spark, source, "books", "loans"), periods
    )
    model = OutcomeModel(outcomes.LOAN_DURATION, warehouse, DURATION_MODEL)
    if reuse_model:
        predictions = model.predict(loans)
    else:
        predictions = model.fit_and_predict(loans)
        _report_metrics(
            outcomes.evaluate_duration(predictions), warehouse, DURATION_MODEL
        )
    return predictions.select("loan_id", "split", "actual_days", "predicted_days")


def missing_genre_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Train and save a classifier for imputing missing genres, and classify every book."""
    warehouse = Warehouse(spark, target)
    books = genres.with_split(read_table(spark, source, "books"))
    model = genres.GenreModel(warehouse, GENRE_MODEL)
    output_columns = ["book_id", "genre", "split", "predicted_genre"]
    if reuse_model:
        return model.predict(books).select(output_columns)
    model.fit(books.filter("split = 'train'"))
    predictions = warehouse.write(
        f"{GENRE_MODEL}/predictions", model.predict(books).select(output_columns)
    )
    _report_metrics(genres.evaluate_accuracy(predictions), warehouse, GENRE_MODEL)
    return predictions


def genre_demand_forecast(
    spark: SparkSession, source: str, first_day: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Return a four-week forecast of daily loans per genre, alongside the actual counts."""
    return forecast_genres(*read_tables(spark, source, "books", "loans"), first_day)


def patron_segments(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Cluster borrowers into five segments by loan volume, overdue rate and recency."""
    borrower_features = segments.borrower_habits(
        read_table(spark, source, "loans"), run_time.date()
    )
    return segments.with_segment(borrower_features)


def book_recommendations(
    spark: SparkSession, source: str, learn_before: date = DEFAULT_HISTORY_END
) -> DataFrame:
    """Recommend ten unread books to each patron, based on loans made before ``learn_before``."""
    return recommend_books(read_table(spark, source, "loans"), learn_before)


def _report_metrics(
    metrics_df: DataFrame, warehouse: Warehouse, model_dir: str
) -> None:
    """Log a model's single row of test metrics and save it in the model directory."""
    metrics = metrics_df.first().asDict()
    log.info("Test figures of %s: %s", model_dir, metrics)
    files.write_records(
        warehouse.spark, warehouse.path(f"{model_dir}/quality.json"), [metrics]
    )
