"""Approximate aggregations that use bounded-size sketches to avoid the shuffles of exact ones."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.clock import calendar_end
from lendmart.mart.facts import dated_loans

# 2^14 registers give a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14

QUANTILE_PERCENTS = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A book is popular if it accounts for at least 1 / POPULAR_SHARE_DENOMINATOR of all loans.
POPULAR_SHARE_DENOMINATOR = 1000


def monthly_sketches(loans: DataFrame, run_time: datetime) -> DataFrame:
    """Compute monthly loan counts and HyperLogLog sketches of patron and book ids."""
    # Hash the ids first because sketches ignore empty strings.
    return (
        dated_loans(loans, calendar_end(run_time))
        .groupBy("year", "month")
        .agg(
            F.expr("count(*) AS total_loans"),
            F.expr(
                f"hll_sketch_agg(xxhash64(patron_id), {SKETCH_LG_CONFIG_K}) AS patrons"
            ),
            F.expr(f"hll_sketch_agg(xxhash64(book_id), {SKETCH_LG_CONFIG_K}) AS books"),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly distinct patrons and books, and trailing 12-month patrons, from sketches."""
    trailing_year_window = Window.orderBy(F.expr("year * 12 + month")).rangeBetween(
        -11, 0
    )
    return sketches.withColumn(
        "yearly", F.hll_union_agg("patrons").over(trailing_year_window)
    ).selectExpr(
        "year",
        "month",
        "total_loans",
        "hll_sketch_estimate(patrons) AS approx_patrons",
        "hll_sketch_estimate(books) AS approx_books",
        "hll_sketch_estimate(yearly) AS approx_patrons_12m",
    )


def hours_kept(loans: DataFrame) -> DataFrame:
    """Compute monthly returned loan counts and approximate quantiles of loan duration in hours."""
    hours_sql = "bigint(cast(return_date AS TIMESTAMP_NTZ) - loan_timestamp) / 3600"
    quantiles = F.percentile_approx(
        F.expr(hours_sql),
        [percent / 100 for percent in QUANTILE_PERCENTS],
        QUANTILE_ACCURACY,
    )
    return (
        dated_loans(loans)
        .groupBy("year", "month")
        .agg(F.expr("count(return_date) AS returned_loans"), quantiles.alias("hours"))
        .filter("returned_loans > 0")
        .selectExpr(
            "* EXCEPT (hours)",
            *(
                f"hours[{i}] AS p{percent}_hours"
                for i, percent in enumerate(QUANTILE_PERCENTS)
            ),
        )
    )


def find_popular_books(loans: DataFrame) -> DataFrame:
    """Return popular books with their loan counts and the overall loan count.

    The first pass uses a fixed-size frequent-items sketch to find candidates, with no false
    negatives. The second counts only those candidates, so the long tail is never shuffled and the
    counts are exact.
    """
    frequent_items = loans.freqItems(
        ["book_id"], support=1 / (2 * POPULAR_SHARE_DENOMINATOR)
    )
    candidates = frequent_items.selectExpr("explode(book_id_freqItems) AS candidate")
    counts = (
        loans.join(F.broadcast(candidates), F.expr("book_id = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    return (
        counts.withColumn("all_loans", F.sum("count").over(Window.partitionBy()))
        .filter(
            f"candidate IS NOT NULL AND count * {POPULAR_SHARE_DENOMINATOR} >= all_loans"
        )
        .toDF("book_id", "approx_loans", "all_loans")
    )
