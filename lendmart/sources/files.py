"""Helpers for small metadata files, using the Hadoop file system that Spark resolves for a path."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Record = dict[str, Any]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a subdirectory of ``parent`` that is deleted on application exit; ``parent`` is kept."""
    path = f"{parent.rstrip('/')}/lendmart-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_records(spark: SparkSession, path: str, records: Iterable[Record]) -> None:
    """Write a small set of records to one JSON Lines file, also readable by ``spark.read.json``."""
    text = "".join(json.dumps(record, default=str) + "\n" for record in records)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_records(spark: SparkSession, path: str) -> list[Record]:
    """Read a file written by `write_records`, ignoring a partially written last line.

    Return an empty list if the file does not exist.
    """
    if not exists(spark, path):
        return []
    *lines, _partial_line = read_bytes(spark, path).decode().split("\n")
    return [json.loads(line) for line in lines]


def read_record(spark: SparkSession, path: str) -> Record:
    """Return the first record written by `write_records`, or an empty dict if there is none."""
    return next(iter(read_records(spark, path)), {})


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
