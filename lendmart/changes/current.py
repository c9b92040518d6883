"""Current-state tables maintained from a change feed, with incrementally updated aggregates."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.changes.feed import (
    CHANGE_ORDER,
    changes_to_versions,
    snapshot_to_versions,
)
from lendmart.functions.dates import date_literal
from lendmart.operators.dedup import keep_last
from lendmart.operators.frames import cached
from lendmart.operators.key_filters import semi_join_keys, anti_join_keys
from lendmart.operators.skew import estimated_bytes
from lendmart.session import run_together
from lendmart.sources import files
from lendmart.sources.bucketed import BucketedTable, estimate_num_buckets
from lendmart.sources.scratch import materialize
from lendmart.sources.warehouse import Warehouse

BATCH_PERIODS = ("week", "month", "quarter", "year")

# The first day of the period in which a change arrived.
BATCH_START = "batch_start"

# Compact the delta table once it exceeds both this fraction of the base table and this size in bytes.
_COMPACTION_THRESHOLD = 0.25
_SETTLE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class IncrementalAggregate:
    """Materialized sums over a `CurrentTable`, with one row per non-empty group of ``table``'s keys.

    ``prepare`` filters the input rows and adds the grouping keys. ``terms`` maps each sum to an
    integer expression for one row's contribution; the first term must be the row count.
    """

    table: BucketedTable
    prepare: Callable[[DataFrame], DataFrame]
    terms: Mapping[str, Column]

    def contributions(self, df: DataFrame, sign: Column | int = 1) -> DataFrame:
        """Return the contribution of ``df`` to each key's sums. A negative ``sign`` retracts it."""
        signed_terms = [(term * sign).alias(name) for name, term in self.terms.items()]
        return self.total(self.prepare(df).select(*self.table.keys, *signed_terms))

    def total(self, partial_sums: DataFrame) -> DataFrame:
        """Combine partial sums by key."""
        return partial_sums.groupBy(*self.table.keys).agg(
            *(F.sum(name).alias(name) for name in self.terms)
        )


class _Batch(NamedTuple):
    """A batch of changes matching ``condition``, with the commit ``record`` that marks it as merged."""

    start: date
    condition: str
    path: str
    record: files.Record


def _filter_batch_changes(batches: Sequence[_Batch], changes: DataFrame) -> DataFrame:
    return changes.filter(" OR ".join(batch.condition for batch in batches))


class CurrentTable:
    """A merge-on-read table holding the latest version of every row.

    Updates can affect any key, so merging each batch into the full table would rewrite nearly every
    file. Batches are instead merged into a small delta table (``recent``), whose rows take precedence
    over the large base table (``settled``). The base table is rewritten only on compaction.

    Each row records the change that produced it, and deleted rows are kept as tombstones, so
    merges are idempotent and order-independent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        snapshot: DataFrame,
        summary: IncrementalAggregate | None = None,
        buckets: int | None = None,
        settled_buckets: int | None = None,
    ):
        """Open the named table and its ``summary``, initializing them from ``snapshot`` if missing.

        Set ``settled_buckets`` to 1 when batches are large enough to touch every bucket.
        The snapshot is then written without a shuffle, but still as multiple files.
        """
        self._warehouse = warehouse
        self._name = name
        self._key = key
        self._summary = summary
        self._columns = snapshot.columns
        self._step_marker = warehouse.path(f"{name}/step/_pending.json")
        buckets = buckets or estimate_num_buckets(snapshot)
        self._settled = BucketedTable(
            warehouse, f"{name}/settled", [key], settled_buckets or buckets
        )
        self._recent = BucketedTable(warehouse, f"{name}/recent", [key], buckets)
        versions = snapshot_to_versions(snapshot)
        if not self._settled.exists():
            self._settled.create(versions)
        if not self._recent.exists():
            self._recent.declare(versions.schema)
        if summary and not summary.table.exists():
            summary.table.create(summary.contributions(self.rows()))
        if files.read_record(warehouse.spark, self._step_marker):
            self._finish_step()

    def rows(self) -> DataFrame:
        """Return the non-deleted rows, each with the ``change_id`` that produced it, if any."""
        return (
            self._versions().filter("NOT deleted").select(*self._columns, "change_id")
        )

    def probe(self) -> DataFrame:
        """Approximate `rows` for single-scan hot key detection. Superseded rows are included."""
        return (
            self._settled.read().unionByName(self._recent.read()).filter("NOT deleted")
        )

    def merge(self, changes: DataFrame, touched: DataFrame | None = None) -> bool:
        """Merge changes into the table and its summary. Nothing is written if no change is new.

        If given, ``touched`` is read instead of the base table and must contain every base row whose
        key is in ``changes``. Returns whether compaction ran, which invalidates ``touched``.
        """
        latest = keep_last(
            changes_to_versions(changes, self._columns), [self._key], CHANGE_ORDER
        )
        store_fn = (
            self._store_versions
            if self._summary is None
            else self._store_versions_and_sums
        )
        with cached(latest):
            if not store_fn(self._replacements(latest, touched)):
                return False
        base_bytes = estimated_bytes(self._settled.read())
        needs_compaction = estimated_bytes(self._recent.read()) > max(
            _COMPACTION_THRESHOLD * base_bytes, _SETTLE_BYTES
        )
        if needs_compaction:
            self.settle()
        return needs_compaction

    def merge_in_batches(
        self,
        changes: DataFrame,
        period: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge a change feed in batches, one per calendar ``period`` of arrival time.

        ``transform`` is applied once to the changes of all pending batches and must preserve `BATCH_START`.
        The base rows affected by those batches are also prefetched in a single scan.

        Each merged batch is recorded under a digest of its changes, and identical batches are skipped
        on later runs. The feed can therefore be cumulative or contain only the next increment.
        """
        spark = changes.sparkSession
        batches = self._new_batches(changes, period)
        if not batches:
            return
        pending = _filter_batch_changes(batches, changes).withColumn(
            BATCH_START, F.trunc("received_at", period)
        )
        if transform:
            pending = Warehouse(spark).write(
                "converted", transform(pending), partition_by=BATCH_START
            )
        touched = None
        for batch in batches:
            start = date_literal(batch.start)
            if touched is None and batch is not batches[-1]:
                touched = materialize(
                    self._settled.read(pending.filter(f"{BATCH_START} >= {start}"))
                )
            batch_changes = (
                pending.filter(f"{BATCH_START} = {start}")
                if transform
                else changes.filter(batch.condition)
            )
            was_compacted = self.merge(batch_changes, touched)
            files.write_records(spark, batch.path, [batch.record])
            if was_compacted:
                touched = None

    def merge_new(self, changes: DataFrame, period: str) -> None:
        """Like `merge_in_batches`, but apply all pending batches in a single merge."""
        batches = self._new_batches(changes, period)
        if batches:
            self.merge(_filter_batch_changes(batches, changes))
        for batch in batches:
            files.write_records(changes.sparkSession, batch.path, [batch.record])

    def revise(self, column: str, value: Column) -> None:
        """Update a derived column to ``value`` where it differs, without recording a new change."""
        # Spark pushes the filter below the join, so only the stale rows of the base table are shuffled.
        versions = self._overruled(self._settled.read(), self._recent.read())
        stale = versions.filter(~F.col("deleted") & ~value.eqNullSafe(F.col(column)))
        self._recent.upsert(stale.withColumn(column, value))

    def settle(self) -> None:
        """Compact the delta table into the base table. An interruption leaves row values unchanged."""
        delta = self._recent.read()
        self._settled.replace(delta, delta)
        self._recent.create(delta.limit(0))

    def _new_batches(self, changes: DataFrame, period: str) -> list[_Batch]:
        if period not in BATCH_PERIODS:
            raise ValueError(f"A batch spans one of {BATCH_PERIODS}, not {period!r}")
        period_stats = changes.groupBy(F.trunc("received_at", period)).agg(
            F.expr("date(max(received_at))"),
            F.expr("count(DISTINCT xxhash64(change_id))"),
            F.expr("hex(bit_xor(DISTINCT xxhash64(change_id)))"),
        )
        batches = [
            _Batch(
                start_date,
                f"received_at >= {date_literal(start_date)} AND received_at < {date_literal(end_date)} + 1",
                self._warehouse.path(
                    f"{self._name}/batches/{start_date}-{digest}.json"
                ),
                {
                    "batch": start_date.isoformat(),
                    "changes": change_count,
                    "digest": digest,
                },
            )
            for start_date, end_date, change_count, digest in sorted(
                period_stats.collect()
            )
        ]
        spark = changes.sparkSession
        return [
            batch
            for batch in batches
            if files.read_record(spark, batch.path) != batch.record
        ]

    def _versions(
        self, keys: DataFrame | None = None, touched: DataFrame | None = None
    ) -> DataFrame:
        delta = self._recent.read(keys)
        if keys is None:
            return anti_join_keys(
                self._settled.read(), delta.select(self._key).dropna()
            ).unionByName(delta)
        base = (
            self._settled.read(keys)
            if touched is None
            else semi_join_keys(touched, keys.select(self._key))
        )
        return self._overruled(base, delta)

    def _overruled(self, base: DataFrame, delta: DataFrame) -> DataFrame:
        return base.join(delta, self._key, "left_anti").unionByName(delta)

    def _replacements(self, latest: DataFrame, touched: DataFrame | None) -> DataFrame:
        """Return versions newer than the stored ones (``sign`` 1) and the versions they supersede (-1)."""
        row_struct = F.struct(*latest.columns)
        existing = self._versions(latest, touched).select(
            self._key, row_struct.alias("old")
        )
        new_order, old_order = (
            F.struct(*(F.col(side)[name].alias(name) for name in CHANGE_ORDER))
            for side in ("new", "old")
        )
        return (
            latest.select(self._key, row_struct.alias("new"))
            .join(existing, self._key, "left")
            .filter(new_order > old_order)
            .selectExpr("stack(2, new, 1, old, -1) AS (version, sign)")
            .filter("version IS NOT NULL")
            .select("version.*", "sign")
        )

    def _store_versions(self, replacements: DataFrame) -> bool:
        """Upsert the new versions and return whether there were any."""
        # Materialize because the upsert reuses this DataFrame, and caching would not truncate its lineage.
        versions = materialize(replacements.filter("sign > 0").drop("sign"))
        if versions.isEmpty():
            return False
        self._recent.upsert(versions)
        return True

    def _store_versions_and_sums(self, replacements: DataFrame) -> bool:
        """Like `_store_versions`, but update the summary in the same commit."""
        with cached(replacements):
            if replacements.isEmpty():
                return False
            self._prepare_step(replacements)
            self._finish_step()
        return True

    def _prepare_step(self, replacements: DataFrame) -> None:
        """Stage the new versions and updated sums so that a retry cannot apply an increment twice."""
        summary = self._summary
        spark = self._warehouse.spark
        increments = summary.contributions(
            replacements.filter("NOT deleted"), F.col("sign")
        )
        sums = summary.total(summary.table.read(increments).unionByName(increments))
        versions = replacements.filter("sign > 0").drop("sign")
        run_together(
            spark,
            lambda: self._warehouse.write(f"{self._name}/step/sums", sums),
            lambda: self._warehouse.write(f"{self._name}/step/versions", versions),
        )
        files.write_records(spark, self._step_marker, [{"pending": True}])

    def _finish_step(self) -> None:
        """Commit the staged data. Idempotent, so the next run can retry it after an interruption."""
        sums = self._warehouse.read(f"{self._name}/step/sums")
        count_col = next(iter(self._summary.terms))
        self._summary.table.replace(sums, sums.filter(f"{count_col} > 0"))
        self._recent.upsert(self._warehouse.read(f"{self._name}/step/versions"))
        files.write_records(self._warehouse.spark, self._step_marker, [])
