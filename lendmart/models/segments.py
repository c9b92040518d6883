"""Borrower segmentation using k-means on loan volume, overdue rate and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal
from lendmart.functions.loans import is_overdue
from lendmart.mart.facts import dated_loans
from lendmart.sources.scratch import checkpoint

NUM_SEGMENTS = 5

_FEATURES = ("ln(1 + total_loans)", "overdue_rate", "ln(1 + idle_days)")
_SEED = 11
# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def borrower_habits(loans: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each borrower's loan count, overdue rate and days since their last loan."""
    return (
        dated_loans(loans, as_of_date)
        .groupBy("patron_id")
        .agg(
            F.expr("count(*) AS total_loans"),
            F.avg(is_overdue()).alias("overdue_rate"),
            F.expr(
                f"datediff({date_literal(as_of_date)}, max(loan_date)) AS idle_days"
            ),
        )
    )


def with_segment(
    borrower_features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each borrower's ``segment``, numbered from 0 in ascending order of loan volume."""
    borrower_features = checkpoint(borrower_features)
    scaling_stats = borrower_features.selectExpr(
        *map(_mean_and_scale, _FEATURES)
    ).first()
    if not any(scale for _, scale in scaling_stats):
        return borrower_features.withColumn("segment", F.lit(0))
    scaled_exprs = [
        f"({axis} - {mean!r}D) * {scale!r}D"
        for axis, (mean, scale) in zip(_FEATURES, scaling_stats)
    ]
    vectors = borrower_features.select(
        array_to_vector(F.array(*map(F.expr, scaled_exprs))).alias("features")
    )
    model = KMeans(
        k=num_segments, seed=_SEED, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
    ).fit(vectors)
    distances = ", ".join(
        " + ".join(
            f"pow({axis} - {coordinate!r}D, 2)"
            for axis, coordinate in zip(scaled_exprs, centroid)
        )
        for centroid in sorted(centroid.tolist() for centroid in model.clusterCenters())
    )
    return borrower_features.withColumn(
        "distances", F.expr(f"array({distances})")
    ).selectExpr(
        *borrower_features.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )


def _mean_and_scale(axis: str) -> str:
    return f"(avg({axis}), if(min({axis}) < max({axis}), 1 / stddev_pop({axis}), 0))"
