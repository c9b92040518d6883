"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"://([^/?#]*)([^?#]*)"


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace, returning an empty array for null."""
    normalized = F.coalesce(text, F.lit(""))
    # Replacing and then splitting on one character is several times faster than a character class.
    for char in "\t\n\x0b\x0c\r":
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a compact, non-null key for a row whose ID may be null or duplicated.

    Keys sort by ID, nulls last, then by a hash of ``content_columns``. Duplicate rows share a key.
    """
    hash_inputs = [
        expr for name in content_columns for expr in (F.isnull(name), F.col(name))
    ]
    return F.struct(
        F.isnull(id_column).alias("unnumbered"),
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(*hash_inputs).alias("variant"),
    )


def deterministic_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), so that task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = unused_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_name)[name] for name in fields}
    ).drop(temp_name)
