"""A directory of named Parquet tables."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.errors import MissingTableError, TableExistsError
from lendmart.sources import files
from lendmart.sources.scratch import new_scratch_path

WriteMode = Literal["replace", "append", "fail"]

# Maps each write mode to its Spark save mode.
SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# Tables are large and often rewritten, so compression ratio matters more than codec speed.
COMPRESSION = "zstd"

# The success marker distinguishes complete from partial writes, so enable it on every cluster.
_SUCCESS_MARKER = "_SUCCESS"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "compression": COMPRESSION,
}

_METADATA_FILE = "_notes.json"


class Warehouse:
    """Parquet tables stored under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        # Cache the schemas of written tables to avoid a schema inference job on read.
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table exists and its last write completed."""
        return files.exists(self.spark, f"{self.path(name)}/{_SUCCESS_MARKER}")

    def require(self, name: str) -> None:
        """Raise `MissingTableError` unless the table exists and its last write completed."""
        if not self.has(name):
            raise MissingTableError(f"There is no finished table {name} in {self.root}")

    def read(self, name: str) -> DataFrame:
        """Read a table written by `write`."""
        self.require(name)
        return self._scan(name)

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: WriteMode = "replace",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write a table and read it back. If it exists, ``mode`` selects replace, append or fail."""
        if mode == "fail" and files.exists(self.spark, self.path(name)):
            raise TableExistsError(f"Table {name} already exists in {self.root}")
        df.write.options(**_WRITE_OPTIONS).parquet(
            self.path(name), SAVE_MODES[mode], partition_by
        )
        self._schemas[name] = df.schema
        return self._scan(name)

    def annotate(self, name: str, metadata: files.Record) -> None:
        """Store metadata in the table's directory. It persists until the table is replaced."""
        files.write_records(
            self.spark, f"{self.path(name)}/{_METADATA_FILE}", [metadata]
        )

    def notes(self, name: str) -> files.Record:
        """Return the metadata written by `annotate`, or an empty dict if there is none."""
        return files.read_record(self.spark, f"{self.path(name)}/{_METADATA_FILE}")

    def write_partition(
        self, name: str, df: DataFrame, column: str, value: object
    ) -> None:
        """Overwrite the table's ``column=value`` partition, where ``value`` is a date or number."""
        df.write.parquet(f"{self.path(name)}/{column}={value}", mode="overwrite")
        self._schemas[name] = df.withColumn(column, F.lit(value)).schema

    def read_partitions(self, name: str) -> DataFrame:
        """Read all partitions written by `write_partition`, with the partition column last."""
        if not files.exists(self.spark, self.path(name)):
            raise MissingTableError(f"There is no table {name} in {self.root}")
        return self._scan(name)

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", self._schemas.get(name))
