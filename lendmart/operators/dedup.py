"""Deduplication by key, using an explicit sort order.

These operators use aggregations, so each task reduces a hot key to one row before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row for each key. Null is a valid key, and nulls sort first.

    ``aggregates`` are additional columns aggregated over all rows for the key.
    """
    return _deduplicate(df, keys, order, F.min_by, **aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key. Null is a valid key, and nulls sort first."""
    return _deduplicate(df, keys, order, F.max_by)


def first_positions(
    df: DataFrame, key_col: str, position_col: str, flag_col: str
) -> DataFrame:
    """Return the minimum ``position_col`` per value of ``key_col``, with ``flag_col`` set to true.

    Joining the result back on the unique position identifies duplicates without shuffling all rows
    for a key to one partition.
    """
    min_positions = df.groupBy(key_col).agg(
        F.expr(f"min({position_col}) AS {position_col}")
    )
    return min_positions.selectExpr(position_col, f"true AS {flag_col}")


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
    **aggregates: Column,
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    deduped_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("_row"), *agg_columns
    )
    return deduped_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *aggregates
    )
