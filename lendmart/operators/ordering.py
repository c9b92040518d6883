"""Row numbering, ranking and window functions that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendmart.operators.joins import join_null_safe
from lendmart.operators.skew import find_hot_keys
from lendmart.sources.scratch import checkpoint

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"
_POSITION_COLUMN = "_position"


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order``, which must have no ties.

    Rows are range-partitioned and sorted, then each partition is offset by the row counts of the
    preceding partitions. Only one summary row per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds are resampled on every evaluation, so checkpoint before counting.
    position_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    indexed = checkpoint(sorted_df.withColumns(position_columns))
    partition_stats = sorted(
        indexed.groupBy(_SLICE_COLUMN)
        .agg(F.min(_POSITION_COLUMN), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][_SLICE_COLUMN] + 1 if partition_stats else 1)
    for partition_id, min_position, row_count in partition_stats:
        offsets[partition_id] = first - min_position
        first += row_count
    offset = f"array({', '.join(f'{value}L' for value in offsets)})[{_SLICE_COLUMN}]"
    return indexed.withColumn(
        output_column, F.expr(f"{_POSITION_COLUMN} + {offset}")
    ).drop(_SLICE_COLUMN, _POSITION_COLUMN)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    Spark applies the limit within each task before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(f"{rank_column} <= {count}")


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups that may be too large for one task.

    Call `split` once before any of the window methods. Groups without skew use a regular window. A
    skewed group is range-partitioned into slices that are processed in parallel, with one aggregate
    per slice carried across slice boundaries. ``order`` is ascending and must have no ties within a
    group. If ``keys`` is empty, the whole table is one group.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Split skewed groups into slices, adding a helper column if any are found.

        If given, ``probe`` is a cheaper DataFrame with roughly the same keys, used to detect hot keys.
        """
        if not self.keys:
            return self._cut(df)
        hot_keys = find_hot_keys(df if probe is None else probe, self.keys)
        if hot_keys is None:
            return df
        skewed = join_null_safe(df, F.broadcast(hot_keys), self.keys, "left_semi")
        unskewed = join_null_safe(df, F.broadcast(hot_keys), self.keys, "left_anti")
        return unskewed.unionByName(self._cut(skewed), allowMissingColumns=True)

    def previous(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` among the group's preceding rows."""
        return self._nearest(df, output_column, value, backward=False)

    def following(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the first non-null ``value`` among the group's following rows."""
        return self._nearest(df, output_column, value, backward=True)

    def lowest_following(
        self, df: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Add the minimum ``value`` among the group's following rows."""
        window = self._window(df, backward=True).rowsBetween(
            Window.unboundedPreceding, -1
        )
        windowed = df.withColumn(output_column, F.min(value).over(window))
        if _SLICE_COLUMN not in df.columns:
            return windowed
        with_carry = self._carry(
            windowed, df, F.min(value), F.min(_CARRY_COLUMN), backward=True
        )
        return with_carry.withColumn(
            output_column, F.least(output_column, _CARRY_COLUMN)
        ).drop(_CARRY_COLUMN)

    def running_total(
        self, df: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Add the group's cumulative sum of a non-null ``value``, including the current row."""
        window = self._window(df).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed = df.withColumn(output_column, F.sum(value).over(window))
        if _SLICE_COLUMN not in df.columns:
            return windowed
        with_carry = self._carry(windowed, df, F.sum(value), F.sum(_CARRY_COLUMN))
        return with_carry.withColumn(
            output_column, F.expr(f"{output_column} + coalesce({_CARRY_COLUMN}, 0)")
        ).drop(_CARRY_COLUMN)

    def _cut(self, df: DataFrame) -> DataFrame:
        repartitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint(
            repartitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def _nearest(
        self, df: DataFrame, output_column: str, value: Column, backward: bool
    ) -> DataFrame:
        window = self._window(df, backward).rowsBetween(Window.unboundedPreceding, -1)
        windowed = df.withColumn(
            output_column, F.last(value, ignorenulls=True).over(window)
        )
        if _SLICE_COLUMN not in df.columns:
            return windowed
        boundary_agg = F.min_by if backward else F.max_by
        boundary_value = boundary_agg(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        with_carry = self._carry(
            windowed,
            df,
            boundary_value,
            F.last(_CARRY_COLUMN, ignorenulls=True),
            backward,
        )
        return with_carry.withColumn(
            output_column, F.coalesce(output_column, _CARRY_COLUMN)
        ).drop(_CARRY_COLUMN)

    def _window(self, df: DataFrame, backward: bool = False) -> WindowSpec:
        partition_keys = (
            [*self.keys, _SLICE_COLUMN] if _SLICE_COLUMN in df.columns else self.keys
        )
        return Window.partitionBy(*partition_keys).orderBy(
            *map(F.desc if backward else F.asc, self.order)
        )

    def _carry(
        self,
        windowed: DataFrame,
        df: DataFrame,
        slice_agg: Column,
        cross_slice_agg: Column,
        backward: bool = False,
    ) -> DataFrame:
        """Add the aggregate carried over from preceding slices (following slices if ``backward``).

        There are at most three slices per shuffle partition, so the aggregates are safe to broadcast.
        """
        slice_keys = [*self.keys, _SLICE_COLUMN]
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(_SLICE_COLUMN) if backward else F.asc(_SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_values = (
            df.filter(f"{_SLICE_COLUMN} IS NOT NULL")
            .groupBy(*slice_keys)
            .agg(slice_agg.alias(_CARRY_COLUMN))
            .withColumn(_CARRY_COLUMN, cross_slice_agg.over(preceding_slices))
        )
        return join_null_safe(windowed, F.broadcast(carry_values), slice_keys, "left")
