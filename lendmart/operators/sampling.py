"""Deterministic stratified sampling, reproducible from the keys alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.joins import lookup_join
from lendmart.sources.scratch import materialize

_DIGEST_PREFIX_LENGTH = 4


def stratified_hash_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int
) -> DataFrame:
    """Sample one in ``one_in`` rows per stratum, taking the keys with the lowest SHA-256 digests.

    The sample size is rounded up. Adds ``stratum_size`` and ``weight``, the number of rows each
    sampled row represents. To avoid sorting a whole stratum, rows are bucketed by digest prefix. The
    bucket counts determine which buckets are needed, and rows are ranked only within those.
    """
    # Digests beyond 1.5 times the sampling fraction are rarely needed, so they share one bucket.
    overflow_bucket = int(1.5 * 16**_DIGEST_PREFIX_LENGTH / one_in)
    bucketed = df.withColumn("_digest", F.sha2(key, 256)).withColumn(
        "_cell",
        F.expr(
            f"least(int(conv(left(_digest, {_DIGEST_PREFIX_LENGTH}), 16, 10)), {overflow_bucket})"
        ),
    )
    stratum_window = Window.partitionBy(*strata)
    selected_buckets = (
        bucketed.groupBy(*strata, "_cell")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "_before",
            F.sum("count").over(stratum_window.orderBy("_cell")) - F.col("count"),
        )
        .withColumn("_quota", F.expr(f"(stratum_size + {one_in - 1}) DIV {one_in}"))
        .filter("_before < _quota")
    )
    bucket_window = Window.partitionBy(*strata, "_cell").orderBy("_digest")
    return (
        lookup_join(
            bucketed,
            materialize(selected_buckets),
            [*strata, "_cell"],
            "inner",
            null_safe=True,
        )
        .withColumn("_rank", F.row_number().over(bucket_window))
        .filter("_before + _rank <= _quota")
        .selectExpr(*df.columns, "stratum_size", "stratum_size / _quota AS weight")
    )
