"""Intermediate results, written to the cluster's shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendmart.errors import LendmartError
from lendmart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each checkpoint directory to the temporary subdirectory this process created in it.
_temp_folders: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It may be left unconfigured only in local mode, which falls back to a new temporary directory
    that is deleted on process exit.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise LendmartError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lendmart-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory that is deleted on application exit."""
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _temp_folders:
        _temp_folders[checkpoint_dir] = files.make_temporary_folder(
            spark, checkpoint_dir
        )
    return f"{_temp_folders[checkpoint_dir]}/{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table has size statistics for join planning and supports column
    pruning.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
