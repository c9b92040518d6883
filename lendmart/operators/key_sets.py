"""Exact sets of integer keys, stored as bitmaps of 64 consecutive keys per row.

Surrogate keys are dense, so a task shuffles up to 64 times fewer rows than it has distinct keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_index(key: str) -> Column:
    """Return the index of the bitmap ``word`` that holds a key, or null for a null key."""
    return F.expr(f"shiftright(bigint({key}), 6) AS word")


def build_key_bitmaps(
    df: DataFrame, key: str, *group_columns: str, **aggregates: Column
) -> DataFrame:
    """Aggregate a key bitmap (``bits``) and a row ``count`` per group and ``word``.

    ``aggregates`` are additional named aggregates over the same rows.
    """
    aliased = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.groupBy(*group_columns, word_index(key)).agg(
        F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS bits"),
        F.expr("count(*) AS count"),
        *aliased,
    )
