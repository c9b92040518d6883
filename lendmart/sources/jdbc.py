"""Parallel JDBC reads and writes for relational databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lendmart.sources.warehouse import SAVE_MODES, WriteMode

# Session configs with this prefix are passed as JDBC options, which keeps passwords out of the URL.
OPTION_PREFIX = "spark.lendmart.jdbc."

# This option caps the number of concurrent connections.
_NUM_PARTITIONS_OPTION = "numPartitions"

_DEFAULT_OPTIONS = {
    _NUM_PARTITIONS_OPTION: "8",
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# Clauses that fetch one row at offset `skip`, in standard SQL and in dialects that use LIMIT.
_STANDARD_PAGING = "OFFSET {skip} ROWS FETCH NEXT 1 ROWS ONLY"
_LIMIT_PAGING = "LIMIT 1 OFFSET {skip}"
_LIMIT_URL_PREFIXES = ("jdbc:mariadb:", "jdbc:mysql:", "jdbc:sqlite:")
_BACKSLASH_ESCAPE_URL_PREFIXES = ("jdbc:mariadb:", "jdbc:mysql:")


@dataclass(frozen=True)
class Database:
    """A JDBC connection. Table and key names are interpolated into SQL without escaping.

    ``properties`` are JDBC options that override those in the session config.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(self._value(f"SELECT COUNT(*) AS row_count FROM {table}"))

    def read(self, table: str, key: str, slices: int | None = None) -> DataFrame:
        """Read a whole table in parallel, range-partitioned on a string or numeric ``key``.

        ``slices`` is the maximum number of partitions and defaults to the connection limit.
        """
        predicates = self._ranges(
            table, key, slices or int(self._options[_NUM_PARTITIONS_OPTION])
        )
        return self._reader().jdbc(self.url, table, predicates=predicates)

    def write(self, table: str, df: DataFrame, mode: WriteMode = "replace") -> None:
        """Write a table. If it exists, ``mode`` selects whether to replace, append or fail."""
        df.write.options(**self._options).jdbc(self.url, table, mode=SAVE_MODES[mode])

    @cached_property
    def _options(self) -> dict[str, str]:
        session_options = {
            name.removeprefix(OPTION_PREFIX): value
            for name, value in self.spark.conf.getAll.items()
            if name.startswith(OPTION_PREFIX)
        }
        return {**_DEFAULT_OPTIONS, **session_options, **self.properties}

    def _ranges(self, table: str, key: str, slices: int) -> list[str]:
        """Build partition predicates such that every row matches exactly one."""
        bounds = self._bounds(table, key, slices)
        if not bounds:
            return ["1 = 1"]
        return [
            f"{key} <= {bounds[0]} OR {key} IS NULL",
            *(
                f"{key} > {lower} AND {key} <= {upper}"
                for lower, upper in pairwise(bounds)
            ),
            f"{key} > {bounds[-1]}",
        ]

    def _bounds(self, table: str, key: str, slices: int) -> list[str]:
        """Return boundary keys, as SQL literals, that split the table into equal partitions.

        The database finds each boundary by scanning its index from the previous one, so boundaries
        ascend in the database's own collation and no other keys are transferred.
        """
        paging_template = (
            _LIMIT_PAGING
            if self.url.startswith(_LIMIT_URL_PREFIXES)
            else _STANDARD_PAGING
        )
        paging_clause = paging_template.format(skip=self.count(table) // slices)
        bounds: list[str] = []
        while len(bounds) < slices - 1:
            predicate = f"{key} > {bounds[-1]}" if bounds else f"{key} IS NOT NULL"
            bound = self._value(
                f"SELECT {key} FROM {table} WHERE {predicate} ORDER BY {key} {paging_clause}"
            )
            if bound is None:
                break
            bounds.append(self._literal(bound))
        return bounds

    def _literal(self, value: object) -> str:
        if not isinstance(value, str):
            return str(value)
        if self.url.startswith(_BACKSLASH_ESCAPE_URL_PREFIXES):
            value = value.replace("\\", "\\\\")
        return "'" + value.replace("'", "''") + "'"

    def _value(self, query: str) -> object:
        rows = (
            self._reader()
            .format("jdbc")
            .options(url=self.url, query=query)
            .load()
            .collect()
        )
        return rows[0][0] if rows else None

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**self._options)
