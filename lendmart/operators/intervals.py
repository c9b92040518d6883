"""Merging of overlapping time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    weight: str,
    slot: Column,
    gap: str = "INTERVAL 0 DAYS",
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart, summing their weights.

    ``slot`` buckets the start time and must be fine enough that intervals starting in the same slot
    always merge. These are pre-aggregated before the shuffle, so the window processes at most one
    row per key and slot, regardless of how many intervals the key has.
    """
    aggregates = [
        F.expr(f"min({start}) AS {start}"),
        F.expr(f"max({end}) AS {end}"),
        F.expr(f"sum({weight}) AS {weight}"),
    ]
    window = Window.partitionBy(*keys).orderBy(start)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.groupBy(*keys, slot.alias("_slot"))
        .agg(*aggregates)
        .withColumn("_reach", F.max(end).over(preceding_window))
        .withColumn(
            "_run",
            F.expr(f"count_if({start} > _reach + {gap})").over(cumulative_window),
        )
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )
