"""A mergeable quantile sketch stored as rows of logarithmic bin counts (DDSketch; Masson et al., 2019).

Every estimate is within `RELATIVE_ERROR` of the true quantile. Sketches merge by summing their counts,
so the result is independent of partitioning and merge order. Covering values from 1e-6 to 1e6
takes fewer than 1,400 bins.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative ``value_col`` per group: ``bin`` (null for zero) and ``count``."""
    bin_index = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BIN_GROWTH_FACTOR))
    )
    return (
        df.filter(F.isnotnull(value_col)).groupBy(*keys, bin_index.alias("bin")).count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bin counts."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and, per named probability, the lowest value whose CDF reaches it."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    bin_value = F.coalesce(
        F.pow(F.lit(_BIN_GROWTH_FACTOR), "bin") * 2 / (1 + _BIN_GROWTH_FACTOR),
        F.lit(0.0),
    )
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= probability, bin_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_exprs)
