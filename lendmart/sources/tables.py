"""Read input tables with their declared schemas and parse their date and timestamp columns."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.functions.dates import (
    ISO_DATE,
    ISO_TIMESTAMP,
    parse_date,
    parse_timestamp,
    reformat_datetime,
)
from lendmart.operators.ordering import number_rows
from lendmart.schemas import DATE, ENTITIES, INPUT_SCHEMAS, ROW_NO, TEXT, Entity
from lendmart.sources.csv import Dialect, read_csv
from lendmart.sources.jdbc import Database

Tables = dict[Entity, DataFrame]

# For CSV sources, this table is built from the raw lines of the files in the delivery directory.
_CSV_LINES_TABLE = "book_csv_lines"
_DELIVERY_FOLDER = "deliveries"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    ``source`` is a directory containing ``<name>.parquet``, ``csv:`` followed by a directory
    containing ``<name>.csv``, or a JDBC URL. Lines of delivery files, and rows of a landed CSV
    extract without ``row_no``, are numbered by file name and then line order. A CSV source may set
    `Dialect` options in a query string after ``?``; dates are normalized to ISO format.
    """
    schema = INPUT_SCHEMAS[name]
    if source.startswith("jdbc:"):
        return Database(spark, source).read(name, key=schema.names[0]).to(schema)
    if source.startswith("csv:"):
        directory, _, query_string = source.removeprefix("csv:").partition("?")
        if name == _CSV_LINES_TABLE:
            return _read_lines(spark, f"{directory}/{_DELIVERY_FOLDER}").select(
                *schema.names
            )
        return read_csv_table(spark, directory, name, Dialect.parse(query_string))
    return spark.read.schema(schema).parquet(f"{source}/{name}.parquet")


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, source, name) for name in names]


def read_sources(spark: SparkSession, source: str) -> Tables:
    """Read the lending system's books, patrons and loans, in that order."""
    return {entity: read_table(spark, source, entity.name) for entity in ENTITIES}


def read_extracts(spark: SparkSession, source: str) -> Tables:
    """Read the landed extracts of books, patrons and loans, which have no enforced constraints."""
    return {
        entity: read_table(spark, source, f"landed_{entity.name}")
        for entity in ENTITIES
    }


def parse_column(entity: Entity, name: str) -> Column:
    """Parse a string column as the date or timestamp that ``entity`` declares; null if invalid."""
    return (
        parse_date(name)
        if entity.schema[name].dataType == DATE
        else parse_timestamp(name)
    )


def parse_temporal_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's date and timestamp columns that are still strings in ``df``."""
    string_columns = {field.name for field in df.schema if field.dataType == TEXT}
    return df.withColumns(
        {
            name: parse_column(entity, name)
            for name in entity.time_columns
            if name in string_columns
        }
    )


def has_invalid_time(entity: Entity) -> Column:
    """Return a predicate matching raw rows with a non-null, unparseable date or timestamp."""
    names = entity.time_columns
    return reduce(
        or_,
        (F.isnotnull(name) & F.isnull(parse_column(entity, name)) for name in names),
    )


def read_csv_table(
    spark: SparkSession, directory: str, name: str, dialect: Dialect
) -> DataFrame:
    """Read the input table ``<name>.csv``, a file or a directory, with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    path = f"{directory}/{name}.csv"
    skip_numbering = ROW_NO not in schema.names or _has_row_number_column(spark, path)
    df = read_csv(
        spark,
        path,
        StructType(
            [field for field in schema if skip_numbering or field.name != ROW_NO]
        ),
        null_words=dialect.null_words,
        multiline=not dialect.splittable,
        line_end=None,
    )
    date_formats = (dialect.date_format, ISO_DATE)
    ts_formats = (dialect.timestamp_format, ISO_TIMESTAMP)
    df = df.withColumns(
        {
            column: reformat_datetime(
                column,
                *date_formats if entity.schema[column].dataType == DATE else ts_formats,
            )
            for entity in ENTITIES
            for column in entity.time_columns
            if column in schema.names
        }
    )
    if skip_numbering:
        return df
    # Each file block is read by a single task, so IDs within a block increase in line order.
    sort_keys = {
        "_file": F.input_file_name(),
        "_block": F.input_file_block_start(),
        "_line": F.monotonically_increasing_id(),
    }
    return number_rows(df.withColumns(sort_keys), list(sort_keys), ROW_NO).select(
        *schema.names
    )


def _has_row_number_column(spark: SparkSession, path: str) -> bool:
    header = spark.read.text(path).filter("_metadata.file_block_start = 0").first()
    return header is not None and header.value.split(",")[0].strip('\ufeff"') == ROW_NO


def _read_lines(spark: SparkSession, directory: str) -> DataFrame:
    lines_df = spark.read.text(directory).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    return number_rows(
        lines_df, ["file_name", "file_block_start", "position"], "line_id"
    )
