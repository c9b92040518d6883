"""Equi-joins between a large table with potentially skewed join keys and a table without skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.skew import (
    SALT_COUNT_COLUMN,
    find_hot_keys,
    hot_keys_of_each,
    is_small,
)

_SALT_COLUMN = f"_salt{SALT_COUNT_COLUMN}"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class Salting:
    """Salt join keys so that each hot key in ``probe`` is distributed across several tasks.

    Detecting hot keys requires a scan, so reuse one instance across loop iterations. If there are
    no hot keys, no salt is added.
    """

    def __init__(self, probe: DataFrame | None, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot = (
            None if probe is None or is_small(probe) else find_hot_keys(probe, keys)
        )

    @classmethod
    def by_column(
        cls, probe: DataFrame | None, columns: Sequence[str]
    ) -> dict[str, "Salting"]:
        """Build a `Salting` for each key column from a single scan of ``probe``."""
        saltings = {name: cls(None, [name]) for name in columns}
        if probe is not None and not is_small(probe):
            for name, hot_keys in zip(
                columns, hot_keys_of_each(probe, [[name] for name in columns])
            ):
                saltings[name]._hot = hot_keys
        return saltings

    @property
    def join_keys(self) -> list[str]:
        """The columns for joining the outputs of `spread` and `copied`, including any salt."""
        return self._keys if self._hot is None else [*self._keys, _SALT_COLUMN]

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        how: str = "inner",
        null_safe: bool = False,
        by: Sequence[str] = (),
        strategy: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to ``table`` on the salted keys, using ``strategy`` as a join hint if given."""
        left = self.spread(df, by)
        right = self.copied(table)
        on = self.join_keys
        right = right.hint(strategy) if strategy else right
        joined = (
            join_null_safe(left, right, on, how)
            if null_safe
            else left.join(right, on, how)
        )
        return joined if self._hot is None else joined.drop(_SALT_COLUMN)

    def spread(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign a salt to each hot-key row by hashing the ``by`` columns.

        By default all non-map columns are hashed, which prevents Spark from pruning them. The hash
        includes the partition ID so that duplicate rows are distributed too. A recomputed partition
        holds the same rows, so the salt is stable after an executor failure.
        """
        hash_columns = by or [
            name.replace("`", "``") for name, dtype in df.dtypes if "map<" not in dtype
        ]
        row_hash = f"xxhash64(spark_partition_id(), `{'`, `'.join(hash_columns)}`)"
        return self._salted(
            df,
            f"if({SALT_COUNT_COLUMN} IS NULL, 0, int(pmod({row_hash}, {SALT_COUNT_COLUMN})))",
        )

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        return self._salted(
            table, f"explode(sequence(0, coalesce({SALT_COUNT_COLUMN}, 1) - 1))"
        )

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self._hot is None:
            return df
        with_salt_counts = join_null_safe(
            df, F.broadcast(self._hot), self._keys, "left"
        )
        return with_salt_counts.withColumn(_SALT_COLUMN, F.expr(salt_expr)).drop(
            SALT_COUNT_COLUMN
        )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    probe: DataFrame | None = None,
    by: Sequence[str] = (),
    shuffled: bool = False,
) -> DataFrame:
    """Join ``df`` to ``table`` with a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

    If ``table`` is within the broadcast threshold, Spark picks the join strategy. Otherwise hot keys
    are salted. If ``df`` is expensive to compute, pass a cheaper DataFrame with the same keys as
    ``probe`` for hot key detection. For ``by``, see `Salting.spread`.

    Set ``shuffled`` when ``table`` grows with ``df``, so that it is never broadcast. The threshold
    applies to compressed file size, and the rows take several times as much space in memory.
    """
    keys = [keys] if isinstance(keys, str) else keys
    probe = df if probe is None else probe
    if shuffled:
        return Salting(probe, keys).join(df, table, how, null_safe, by, "merge")
    return Salting(None if is_small(table) else probe, keys).join(
        df, table, how, null_safe, by
    )


def flag_known_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``known_<key>`` flag per parent table, true if the row's foreign key exists in it.

    Null keys never match, and duplicate keys in a parent table do not duplicate rows.
    """
    flagged = df
    for key, parent in parents.items():
        flag = f"known_{key}"
        parent_keys = parent.select(key).distinct().withColumn(flag, F.lit(True))
        flagged = lookup_join(flagged, parent_keys, key, probe=df).withColumn(
            flag, F.isnotnull(flag)
        )
    return flagged
