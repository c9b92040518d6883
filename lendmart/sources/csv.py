"""CSV I/O with a header and quotes escaped by doubling. All values but empty strings round-trip."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Self
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from lendmart.errors import LendmartError
from lendmart.functions.dates import ISO_DATE, ISO_TIMESTAMP

# By default, Spark escapes with a backslash and trims values on write.
_FILE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Tokens that other tools use to represent null.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "None", "NaN")

# An explicit line separator preserves carriage returns inside values.
_LINE_END = "\n"

# A multiline CSV file is read by a single task, so cap the file size on write.
_RECORDS_PER_FILE = 1_000_000

# Multiline files are not splittable anyway, so gzip does not reduce parallelism.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class Dialect:
    """Format options for CSV files written by an external system.

    Enable ``splittable`` if no record spans lines, so that a large file can be read in parallel.
    """

    date_format: str = ISO_DATE
    timestamp_format: str = ISO_TIMESTAMP
    null_words: Sequence[str] = ()
    splittable: bool = False

    @classmethod
    def parse(cls, query_string: str) -> Self:
        """Parse a dialect from a query string such as ``null_words=NA,NULL&splittable=true``."""
        options = dict(parse_qsl(query_string, keep_blank_values=True))
        if unknown := options.keys() - {field.name for field in fields(cls)}:
            raise LendmartError(
                f"A CSV source has no option {', '.join(sorted(unknown))}"
            )
        null_words = tuple(filter(None, options.pop("null_words", "").split(",")))
        splittable = options.pop("splittable", "false") != "false"
        return cls(**options, null_words=null_words, splittable=splittable)


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Create or overwrite the CSV directory at ``path``. Nulls are written as empty fields.

    ``compressed`` files end in ``.csv.gz``, and `read_csv` decompresses them transparently.
    """
    string_df = df.selectExpr(*map(_cast_to_string_expr, df.schema))
    writer = string_df.write.options(
        **_FILE_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    if compressed:
        writer = writer.options(**_GZIP_OPTIONS)
    writer.csv(path, mode="overwrite", emptyValue="", lineSep=_LINE_END)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    *,
    null_words: Sequence[str] = (),
    multiline: bool = True,
    line_end: str | None = _LINE_END,
) -> DataFrame:
    """Read CSV files, failing on a header or record that does not match ``schema``.

    If ``schema`` is None it is inferred, which costs a second scan. Only empty fields and
    ``null_words`` are read as null. Disable ``multiline`` for large files whose records never span
    lines, so that Spark can split them. If ``line_end`` is None it is detected per file.
    """
    reader = spark.read.options(**_FILE_OPTIONS, mode="FAILFAST", enforceSchema=False)
    # Null tokens can appear in numeric columns, so if any are set, read all fields as strings first.
    string_schema = schema and StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    df = reader.csv(
        path,
        string_schema if null_words else schema,
        inferSchema=schema is None,
        multiLine=multiline,
        lineSep=line_end,
    )
    if not null_words:
        return df
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    target_fields = [
        field for field in schema or df.schema if field.name in string_columns
    ]
    return df.withColumns(
        {field.name: _cast_from_string(field, null_words) for field in target_fields}
    )


def nullify_tokens(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace empty strings and the given null tokens with null."""
    return F.when(~value.isin("", *tokens), value)


def _cast_from_string(column: StructField, null_words: Sequence[str]) -> Column:
    value = nullify_tokens(F.col(column.name), null_words)
    if isinstance(column.dataType, StringType):
        return value
    cast_error = F.raise_error(F.concat(F.lit(f"Malformed {column.name}: "), value))
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(column.dataType), cast_error)
    )


def _cast_to_string_expr(column: StructField) -> str:
    # A cast produces ISO dates and, unlike a format pattern, ignores the session time zone.
    name = f"`{column.name}`"
    if isinstance(column.dataType, BooleanType):
        return (
            f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END AS {name}"
        )
    return f"string({name}) AS {name}"
