"""SCD Type 1 book dimension, upserted from catalogue deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.mart.dimensions import assign_new_member_keys

# ID of the delivery line that last updated the row; null for rows from the initial catalogue load.
LAST_LINE = "last_line"


def init_book_dimension(books: DataFrame) -> DataFrame:
    """Add a null `LAST_LINE` column for the initial load of the book dimension."""
    return books.withColumn(LAST_LINE, F.lit(None).cast("bigint"))


def build_book_upserts(dimension: DataFrame, valid_records: DataFrame) -> DataFrame:
    """Build the rows to upsert into the book dimension from valid catalogue records.

    Title and genre come from each book's latest record, unless the stored row is at least as recent.
    Existing books keep their surrogate key; new books get sequential keys ordered by first record.
    """
    incoming = valid_records.groupBy("book_id").agg(
        F.max_by("title", "line_id").alias("book_title"),
        F.max_by("genre", "line_id").alias("genre"),
        F.min("line_id").alias("first_line"),
        F.max("line_id").alias(LAST_LINE),
    )
    existing = dimension.selectExpr(
        "book_id", "book_key", f"{LAST_LINE} AS stored_line"
    )
    updates = incoming.join(existing, "book_id").filter(
        f"({LAST_LINE} <= stored_line) IS NOT TRUE"
    )
    inserts = assign_new_member_keys(
        dimension, incoming, "book_id", "book_key", order="first_line"
    )
    return updates.select(*dimension.columns).unionByName(
        inserts.select(*dimension.columns)
    )
