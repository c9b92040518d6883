"""Read an input table as a stream and write its micro-batches to warehouse tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, time
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lendmart.errors import LendmartError
from lendmart.schemas import INPUT_SCHEMAS
from lendmart.session import run_together
from lendmart.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size, polling interval and timeout for a streaming query.

    Without ``poll_seconds``, the job processes the available files and stops. A batch interrupted
    by ``stop_after_seconds`` is replayed on the next run.
    """

    files_per_batch: int = 10_000
    poll_seconds: int | None = None
    stop_after_seconds: int | None = None

    def within_day(self, run_time: datetime) -> Self:
        """Return a config that stops polling no later than the end of the run date.

        Otherwise, a job that reports as of that date would keep publishing stale results.
        """
        if self.poll_seconds is None:
            return self
        day_end = datetime.combine(run_time.date(), time.max, run_time.tzinfo)
        remaining_seconds = int((day_end - run_time).total_seconds()) + 1
        return replace(
            self,
            stop_after_seconds=min(
                remaining_seconds, self.stop_after_seconds or remaining_seconds
            ),
        )


DEFAULT_TRIGGER_CONFIG = TriggerConfig()


def read_stream(
    spark: SparkSession, source: str, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using its declared schema."""
    if source.startswith(("csv:", "jdbc:")):
        raise LendmartError("The source of a stream must be a folder of Parquet tables")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.option("maxFilesPerTrigger", trigger_config.files_per_batch).parquet(
        f"{source}/{{{name}.parquet}}"
    )


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Run a streaming query until it finishes or times out, resuming from the named checkpoint.

    Spark replays an unfinished batch on restart, so ``write_batch`` must be idempotent.
    """
    if trigger_config.poll_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{trigger_config.poll_seconds} seconds"}
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{checkpoint_name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination(trigger_config.stop_after_seconds)
    finally:
        query.stop()


def append_batch(
    warehouse: Warehouse, batch_id: int, tables: Mapping[str, DataFrame]
) -> None:
    """Append a batch's rows to several tables. A replayed batch overwrites its own partition."""
    run_together(
        warehouse.spark,
        *(
            partial(warehouse.write_partition, name, df, BATCH_ID, batch_id)
            for name, df in tables.items()
        ),
    )
