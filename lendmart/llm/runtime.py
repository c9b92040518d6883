"""Helpers for running Python on executors in bounded batches and limiting disk usage between steps."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendmart.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` when running in local mode.

    On a cluster, the package must be installed or shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def to_valid_text(column: str) -> Column:
    """Sanitize a text column for Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def make_row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that converts and processes one row at a time."""
    add_package_to_worker_path(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, data_type)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``sizes`` sum to at most ``limit`` plus one item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)
