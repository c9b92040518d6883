"""Validate and parse catalogue CSV deliveries, and merge them into the books table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.errors import DeliveryError
from lendmart.functions.labels import first_matching_label
from lendmart.functions.text import is_digits
from lendmart.operators.dedup import keep_last
from lendmart.operators.frames import with_column_evaluated_once
from lendmart.schemas import BOOKS
from lendmart.sources.csv import nullify_tokens
from lendmart.sources.scratch import materialize
from lendmart.sources.tables import parse_temporal_columns

FAILED_STATUSES = ("missing", "empty", "count_mismatch")

_IS_RECORD = "line_text <> '' AND NOT startswith(line_text, 'book_id,')"

# A field must be fully quoted or contain no quotes. Spark's CSV parser is more permissive.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def check_files(lines_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return declared and actual row counts and a status for each declared or delivered file."""
    delivered_df = lines_df.groupBy("file_name").agg(
        F.expr(f"count_if({_IS_RECORD}) AS records")
    )
    declared_df = manifest_df.groupBy("file_name").agg(
        F.max("declared_rows").alias("declared_rows")
    )
    status = first_matching_label(
        {
            "missing": "records IS NULL",
            "empty": "records = 0",
            "undeclared": "declared_rows IS NULL",
            "count_mismatch": "records <> declared_rows",
        },
        otherwise="ok",
    )
    return delivered_df.join(declared_df, "file_name", "full").select(
        "file_name",
        "declared_rows",
        F.expr("coalesce(records, 0) AS actual_rows"),
        status.alias("verdict"),
    )


def require_valid_files(file_checks_df: DataFrame) -> None:
    """Raise `DeliveryError`, naming one example, if any file failed `check_files`.

    A file fails if it is missing, is empty or has a row count mismatch.
    """
    failed_df = file_checks_df.filter(F.col("verdict").isin(*FAILED_STATUSES))
    count, example = failed_df.agg(
        F.count("*"), F.min(F.struct("file_name", "verdict"))
    ).first()
    if count:
        raise DeliveryError(
            f"{count} file(s) failed, the first being {example.file_name}: {example.verdict}"
        )


def detect_key_types(lines_df: DataFrame) -> DataFrame:
    """Report whether each file's IDs are all numeric, as schema inference would corrupt them."""
    ids_df = lines_df.selectExpr(
        "file_name",
        f"if({_IS_RECORD}, nullif(substring_index(line_text, ',', 1), ''), NULL) AS id",
    )
    key_type = first_matching_label(
        {"none": "id_count = 0", "numeric": "numeric_ids = id_count"}, "text"
    )
    return (
        ids_df.groupBy("file_name")
        .agg(
            F.count("id").alias("id_count"),
            F.count_if(is_digits("id")).alias("numeric_ids"),
        )
        .withColumn("key_type", key_type)
        .withColumn("passed", F.expr("key_type <> 'numeric'"))
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into typed book columns and an ``accepted`` flag.

    A line is accepted if it is well-formed CSV and has every field. The last field,
    ``total_copies``, may be omitted and then takes its default. Rejected lines get null book columns.
    """
    columns = BOOKS.schema.names
    fields = F.regexp_extract_all(F.expr("line_text || ','"), F.lit(rf"\G({_FIELD}),"))
    # The regex stops at the first malformed field, so the rejoined fields will not match the line.
    has_valid_field_count = f"size(fields) IN ({len(columns) - 1}, {len(columns)})"
    records_df = with_column_evaluated_once(
        lines_df.filter(_IS_RECORD), "fields", fields
    ).selectExpr(
        *lines_df.columns,
        f"{has_valid_field_count} AND array_join(fields, ',') = line_text AS accepted",
        f"if(accepted, array_append(fields, '{BOOKS.defaults['total_copies']}'), NULL) AS record",
    )
    values = {
        name: nullify_tokens(_unquote(f"record[{i}]")) for i, name in enumerate(columns)
    }
    total_copies = F.expr(
        r"if(total_copies RLIKE r'\A-?[0-9]{1,9}\z', int(total_copies), NULL)"
    )
    books_df = records_df.withColumns(values).withColumn("total_copies", total_copies)
    return parse_temporal_columns(books_df.drop("record"), BOOKS)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the lines and add a ``problem`` column with the rejection reason, or null if valid."""
    # Materialize, or every filter on `problem` would re-parse each line many times.
    records_df = materialize(parse_records(lines_df))
    rejection_reason = first_matching_label(
        {
            "malformed": "NOT accepted",
            "missing_value": " OR ".join(f"{name} IS NULL" for name in BOOKS.required),
            "negative_copies": "total_copies < 0",
        }
    )
    numeric_id_reason = F.when(is_digits("book_id"), "numeric_id")
    return records_df.withColumn(
        "problem", F.coalesce(rejection_reason, numeric_id_reason)
    )


def get_latest_valid_records(
    records_df: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Return each book's latest valid record, unless the catalogue already has it or a newer one.

    Both ``catalogue_df`` and the result have the book columns plus ``line_id``.
    """
    valid_df = records_df.filter("problem IS NULL").select(
        *BOOKS.schema.names, "line_id"
    )
    stored_df = catalogue_df.filter("line_id IS NOT NULL").selectExpr(
        BOOKS.key, "line_id AS stored_line"
    )
    latest_df = keep_last(valid_df, [BOOKS.key], ["line_id"]).join(
        stored_df, BOOKS.key, "left"
    )
    return latest_df.filter("(line_id <= stored_line) IS NOT TRUE").drop("stored_line")


def with_merge_action(catalogue_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Label each book ``inserted``, ``updated`` or ``unchanged`` relative to ``previous_df``."""
    row_struct = f"struct({', '.join(BOOKS.schema.names)})"
    action = first_matching_label(
        {"inserted": "_before IS NULL", "unchanged": f"_before <=> {row_struct}"},
        otherwise="updated",
    )
    joined_df = catalogue_df.join(
        previous_df.selectExpr(BOOKS.key, f"{row_struct} AS _before"), BOOKS.key, "left"
    )
    return joined_df.select(*BOOKS.schema.names, action.alias("action"))


def _unquote(field: str) -> Column:
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""if(startswith({field}, '"'), {unescaped}, {field})""")
