"""Models that predict loan outcomes at checkout.

Both models are linear in the loan period and in history features (target encodings) for the patron
and the genre. To prevent target leakage, history covers only training loans from earlier months.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.errors import MissingTableError
from lendmart.functions.dates import date_literal, elapsed_days
from lendmart.functions.labels import first_matching_label
from lendmart.functions.loans import is_overdue
from lendmart.mart.facts import dated_loans, with_genre
from lendmart.operators.joins import lookup_join
from lendmart.session import run_together
from lendmart.sources import files
from lendmart.sources.scratch import checkpoint, materialize
from lendmart.sources.warehouse import Warehouse

# Imputed when the loan period is missing or negative; each case has its own indicator feature.
DEFAULT_LOAN_PERIOD_DAYS = 21

# History keys and their prior weights, in loans, for smoothing towards the global mean.
HISTORY_PRIOR_WEIGHTS = {"patron_id": 2, "genre": 20}

_PERIOD_FEATURES = {
    "period": "period",
    "log_period": "ln(period + 2)",
    "due_unknown": "int(due_date IS NULL)",
    "due_before_loan": "if(due_date < loan_date, 1, 0)",
}
_FEATURES = (*_PERIOD_FEATURES, *(f"{key}_record" for key in HISTORY_PRIOR_WEIGHTS))
_OUTPUT_COLUMNS = ("loan_id", "split", "is_overdue", "actual_days")
_IS_TRAINING = "split = 'train'"

# Sentinel month that joins loans after the training period to the full training history.
_POST_TRAINING_MONTH = 10_000 * 12 + 1

# History features are rounded to two decimal places to bound their cardinality.
_HISTORY_RESOLUTION = 100

_REGULARIZATION = 1e-4
_TOLERANCE = 1e-5
_RISK_BINS = 10_000


@dataclass(frozen=True)
class SplitPeriods:
    """Date boundaries of the splits: train before ``test_from``, then test until ``score_from``."""

    test_from: date = date(2025, 4, 1)
    score_from: date = date(2025, 9, 1)


DEFAULT_PERIODS = SplitPeriods()


@dataclass(frozen=True)
class OutcomeSpec:
    """A prediction target, defined as SQL over the output of `build_checkout_dataset`."""

    name: str
    # The training label; loans with a null label are excluded from the fit.
    label: str
    # The expression averaged to compute the history features.
    tendency: str
    # The expression that converts the linear ``score`` to a prediction.
    prediction: str
    estimator: Callable[..., Estimator]


OVERDUE_RISK = OutcomeSpec(
    name="risk",
    label="is_overdue",
    tendency="is_overdue",
    prediction="1 / (1 + exp(-score))",
    estimator=LogisticRegression,
)

# Durations are long-tailed. Fitting their log targets the median, which minimizes absolute error.
LOAN_DURATION = OutcomeSpec(
    name="predicted_days",
    label="ln(actual_days + 2)",
    tendency="ln(actual_days + 2) - ln(period + 2)",
    prediction="exp(score) - 2",
    estimator=LinearRegression,
)


def build_checkout_dataset(
    books: DataFrame, loans: DataFrame, periods: SplitPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each dated loan with its ``split``, attributes known at checkout, and outcomes."""
    split = first_matching_label(
        {
            "train": f"loan_date < {date_literal(periods.test_from)}",
            "test": f"loan_date < {date_literal(periods.score_from)}",
        },
        otherwise="score",
    )
    duration_days = elapsed_days("loan_timestamp", "cast(return_date AS TIMESTAMP_NTZ)")
    period = F.datediff("due_date", "loan_date")
    return dated_loans(with_genre(loans, books)).select(
        "loan_id",
        *HISTORY_PRIOR_WEIGHTS,
        "loan_date",
        "due_date",
        F.when(period >= 0, period).otherwise(DEFAULT_LOAN_PERIOD_DAYS).alias("period"),
        split.alias("split"),
        F.expr(
            f"if({_IS_TRAINING}, year * 12 + month, {_POST_TRAINING_MONTH}) AS record_month"
        ),
        is_overdue().alias("is_overdue"),
        F.when(F.expr("return_date >= loan_date"), duration_days).alias("actual_days"),
    )


class OutcomeModel:
    """A linear model persisted in a warehouse directory as history tables and coefficients."""

    def __init__(self, outcome: OutcomeSpec, warehouse: Warehouse, model_dir: str):
        self._outcome = outcome
        self._store = Warehouse(warehouse.spark, warehouse.path(model_dir))
        self._parameters_path = self._store.path("parameters.json")

    def fit_and_predict(self, loans: DataFrame) -> DataFrame:
        """Fit on the training split, overwrite the saved model, and `predict` all loans.

        Combining the two steps avoids joining the loans to the history tables twice.
        """
        loans = materialize(loans)
        train_df = loans.filter(_IS_TRAINING).withColumn(
            "tendency", F.expr(self._outcome.tendency)
        )
        (global_mean,), *_ = run_together(
            loans.sparkSession,
            train_df.agg(F.avg("tendency")).first,
            *(
                partial(self._store.write, key, _build_loan_history(train_df, key))
                for key in HISTORY_PRIOR_WEIGHTS
            ),
        )
        features_df = materialize(self._with_features(loans, global_mean or 0.0))
        intercept, weights = 0.0, [0.0] * len(_FEATURES)
        if global_mean is not None:
            intercept, weights = self._coefficients(features_df.filter(_IS_TRAINING))
        parameters = {
            "usual_tendency": global_mean or 0.0,
            "intercept": intercept,
            "weights": dict(zip(_FEATURES, weights, strict=True)),
        }
        files.write_records(loans.sparkSession, self._parameters_path, [parameters])
        return self._scored(features_df, parameters)

    def predict(self, loans: DataFrame) -> DataFrame:
        """Score the output of `build_checkout_dataset` with the saved model.

        Handles unseen patrons and genres. Each row includes the loan ID, split and actual outcomes.
        """
        parameters = files.read_record(loans.sparkSession, self._parameters_path)
        if not parameters:
            raise MissingTableError(f"There is no fitted model at {self._store.root}")
        return self._scored(
            self._with_features(loans, parameters["usual_tendency"]), parameters
        )

    def _coefficients(self, features_df: DataFrame) -> tuple[float, list[float]]:
        labelled_df = features_df.withColumn(
            "label", F.expr(self._outcome.label)
        ).dropna(subset="label")
        estimator_params = {
            "weightCol": "loans",
            "regParam": _REGULARIZATION,
            "tol": _TOLERANCE,
        }
        model = self._outcome.estimator(**estimator_params).fit(
            checkpoint(_to_weighted_examples(labelled_df))
        )
        return model.intercept, model.coefficients.toArray().tolist()

    def _scored(self, features_df: DataFrame, parameters: files.Record) -> DataFrame:
        terms = (
            f"{weight!r}D * {feature}"
            for feature, weight in parameters["weights"].items()
        )
        score = F.lit(parameters["intercept"]) + F.expr(" + ".join(terms))
        # Round off the last digits, which depend on the summation order across tasks.
        prediction = (
            f"rint(({self._outcome.prediction}) * 1e6) / 1e6 AS {self._outcome.name}"
        )
        return features_df.withColumn("score", score).selectExpr(
            *_OUTPUT_COLUMNS, prediction
        )

    def _with_features(self, loans: DataFrame, global_mean: float) -> DataFrame:
        df = loans.withColumns(
            {name: F.expr(sql) for name, sql in _PERIOD_FEATURES.items()}
        )
        for key, prior_weight in HISTORY_PRIOR_WEIGHTS.items():
            history = self._store.read(key)
            smoothed_mean = f"(coalesce(total, 0) + {prior_weight * global_mean!r}D) / (coalesce(loans, 0) + {prior_weight})"
            df = (
                lookup_join(
                    df, history, [key, "record_month"], null_safe=True, probe=loans
                )
                .withColumn(
                    f"{key}_record",
                    F.rint(F.expr(smoothed_mean) * _HISTORY_RESOLUTION)
                    / _HISTORY_RESOLUTION,
                )
                .drop("total", "loans")
            )
        return df.select(*_OUTPUT_COLUMNS, *_FEATURES)


def evaluate_risk(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted risk and the actual overdue rate on the test split."""
    risk_bins = (
        predictions.filter("split = 'test'")
        .groupBy(F.expr(f"rint(risk * {_RISK_BINS}) AS step"))
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("double(sum(is_overdue)) AS overdue"),
            F.expr("sum(1 - is_overdue) AS punctual"),
            F.expr("sum(risk) AS risk"),
        )
    )
    return risk_bins.withColumn(
        "beaten", F.sum("punctual").over(Window.orderBy("step"))
    ).selectExpr(
        "coalesce(sum(loans), 0) AS test_loans",
        "try_divide(sum(overdue * (beaten - punctual / 2)), sum(overdue) * sum(punctual))"
        " AS roc_auc",
        "sum(risk) / sum(loans) AS mean_risk",
        "sum(overdue) / sum(loans) AS overdue_share",
    )


def evaluate_duration(predictions: DataFrame) -> DataFrame:
    """Compute MAE on returned test loans for the model and a training-median baseline."""
    median = (
        predictions.filter(_IS_TRAINING)
        .agg(F.percentile_approx("actual_days", 0.5))
        .scalar()
    )
    return (
        predictions.filter("split = 'test'")
        .withColumn("median_days", median)
        .selectExpr(
            "count(actual_days) AS test_loans",
            "avg(abs(predicted_days - actual_days)) AS mean_absolute_error",
            "avg(abs(median_days - actual_days)) AS baseline_error",
        )
    )


def _to_weighted_examples(labelled_df: DataFrame) -> DataFrame:
    """Aggregate loans with identical features into weighted examples, so the fit scans fewer rows.

    Using the mean label gives the same least-squares solution. Zero labels are grouped separately
    so that the two classes are not mixed in logistic regression.
    """
    return (
        labelled_df.groupBy(*_FEATURES, F.col("label") == 0)
        .agg(F.avg("label").alias("label"), F.count("*").alias("loans"))
        .select(
            "label", "loans", array_to_vector(F.array(*_FEATURES)).alias("features")
        )
    )


def _build_loan_history(train_df: DataFrame, key: str) -> DataFrame:
    """Compute running totals of prior loans per key, as of each active month and after training."""
    monthly_totals = train_df.groupBy(key, "record_month").agg(
        F.expr("sum(tendency) AS total"), F.expr("count(tendency) AS loans")
    )
    window = Window.partitionBy(key).orderBy("record_month")
    # Shift each running total to the key's next active month. Its first month has no history row.
    return monthly_totals.select(
        key,
        F.lead("record_month", default=_POST_TRAINING_MONTH)
        .over(window)
        .alias("record_month"),
        F.sum("total").over(window).alias("total"),
        F.sum("loans").over(window).alias("loans"),
    )
