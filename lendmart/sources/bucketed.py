"""A Parquet table that supports updates by key using Spark's dynamic partition overwrite."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.errors import MissingTableError
from lendmart.operators.frames import cached
from lendmart.operators.key_filters import semi_join_keys, anti_join_keys
from lendmart.operators.skew import estimated_bytes
from lendmart.sources import files
from lendmart.sources.warehouse import COMPRESSION, Warehouse

_BUCKET = "bucket"
_BYTES_PER_BUCKET = 256 * 2**20
_MAX_BUCKETS = 4096


def estimate_num_buckets(source: DataFrame) -> int:
    """Estimate a suitable bucket count from the size of the files backing ``source``."""
    return max(
        1, min(_MAX_BUCKETS, math.ceil(estimated_bytes(source) / _BYTES_PER_BUCKET))
    )


class BucketedTable:
    """A partitioned table whose updates rewrite only the affected buckets.

    Rows are bucketed by a hash of ``keys``. ``buckets`` sets the bucket count of a new table; an
    existing table keeps its own. If the keys include a date or timestamp, pass its month as an
    integer ``period`` instead. Each period is then a bucket, so updates do not rewrite historical
    rows as the table grows.

    Updated buckets are fully written to a staging directory before they replace the old ones. An
    update interrupted during staging leaves the table unchanged; one interrupted later is completed
    by the next job that opens the table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        buckets: int = 1,
        period: Column | None = None,
    ):
        self.keys = list(keys)
        self._spark = warehouse.spark
        self._path = warehouse.path(name)
        self._notes_path = f"{self._path}/_table.json"
        self._update_path = f"{self._path}_update"
        self._pending_path = f"{self._update_path}/_pending.json"
        # The schema, bucket count and any custom metadata; empty if the table does not exist.
        self.notes = files.read_record(self._spark, self._notes_path)
        self._buckets = self.notes.get("buckets", buckets)
        self._has_one_bucket = period is None and self._buckets == 1
        hash_bucket = (
            F.lit(0)
            if self._has_one_bucket
            else F.pmod(F.xxhash64(*keys), F.lit(self._buckets))
        )
        self._bucket = (hash_bucket if period is None else period).cast("int")
        self._finish_update()

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        return bool(self.notes)

    def create(self, rows: DataFrame, **metadata: str) -> None:
        """Create the table from ``rows``, overwriting any existing table."""
        _overwrite(self._clustered(rows), self._path, "static")
        self.declare(rows.schema, **metadata)

    def declare(self, schema: StructType, **metadata: str) -> None:
        """Write the table's schema and metadata. If the table is new, this creates it empty."""
        self.notes = {
            "schema": schema.jsonValue(),
            "buckets": self._buckets,
            **metadata,
        }
        files.write_records(self._spark, self._notes_path, [self.notes])

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or the rows matching ``keys`` by scanning only their buckets."""
        if keys is None:
            return self._scan(self._path).drop(_BUCKET)
        return semi_join_keys(
            self._read_buckets(self._touched(keys)), keys.select(*self.keys)
        )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert ``rows``, whose keys must be in ``keys``."""
        self._update(
            keys,
            lambda df: anti_join_keys(df, keys.select(*self.keys)).unionByName(rows),
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key. Nothing is written if ``rows`` is empty."""
        with cached(rows):
            if not rows.isEmpty():
                self.replace(rows, rows)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the buckets affected by ``rows`` with ``merge_fn(existing_df, rows)``."""
        with cached(rows):
            self._update(rows, lambda existing_df: merge_fn(existing_df, rows))

    def _touched(self, keys: DataFrame) -> list[int]:
        return (
            [0]
            if self._has_one_bucket
            else keys.agg(F.collect_set(self._bucket)).first()[0]
        )

    def _read_buckets(self, buckets: list[int]) -> DataFrame:
        return self._scan(self._path).filter(F.col(_BUCKET).isin(buckets)).drop(_BUCKET)

    def _update(
        self, keys: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        affected_buckets = self._touched(keys)
        if not affected_buckets:
            return
        existing_df = self._read_buckets(affected_buckets)
        updated_df = update_fn(existing_df).select(*existing_df.columns)
        _overwrite(self._clustered(updated_df), self._update_path, "static")
        files.write_records(
            self._spark, self._pending_path, [{"touched": affected_buckets}]
        )
        self._finish_update()

    def _finish_update(self) -> None:
        """Commit a fully staged update to the table, if one is pending. This is idempotent."""
        pending = files.read_record(self._spark, self._pending_path)
        if not pending:
            return
        staged_df = self._scan(self._update_path)
        _overwrite(staged_df, self._path, "dynamic")
        # Dynamic overwrite skips partitions with no remaining rows, so clear those explicitly.
        affected_partitions = {f"{_BUCKET}={bucket}" for bucket in pending["touched"]}
        for partition in affected_partitions.difference(
            files.list_names(self._spark, self._update_path)
        ):
            staged_df.drop(_BUCKET).limit(0).write.parquet(
                f"{self._path}/{partition}", "overwrite"
            )
        files.write_records(self._spark, self._pending_path, [])

    def _scan(self, path: str) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"There is no finished table at {self._path}")
        schema = StructType.fromJson(self.notes["schema"]).add(_BUCKET, "integer")
        return self._spark.read.schema(schema).parquet(path)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by bucket to avoid every task writing a file to every bucket.

        Unlike a repartition, a rebalance splits a large bucket across several tasks.
        """
        bucketed_df = rows.withColumn(_BUCKET, self._bucket)
        return (
            bucketed_df
            if self._has_one_bucket
            else bucketed_df.hint("rebalance", _BUCKET)
        )


def _overwrite(rows: DataFrame, path: str, mode: str) -> None:
    rows.write.option("partitionOverwriteMode", mode).parquet(
        path, "overwrite", _BUCKET, COMPRESSION
    )
