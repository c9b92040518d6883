"""Build the date, book and patron dimensions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.clock import calendar_end
from lendmart.functions.dates import date_key, date_literal, day_name, is_weekend
from lendmart.mart.staging import (
    FIRST_LOAN_FLAGS,
    select_book_attributes,
    select_patron_attributes,
)
from lendmart.operators.dedup import keep_first
from lendmart.operators.joins import join_null_safe
from lendmart.operators.ordering import number_rows

# Start of the date dimension when the data contains no dates.
FALLBACK_START = date(2025, 1, 1)

_DATE_ROLES = ("loan_timestamp", "due_date", "return_date", "membership_date")
BOOK_ATTRIBUTES = ("book_title", "genre")
_PATRON_ATTRIBUTES = ("patron_name", "membership_date")


def build_date_dimension(staging: DataFrame, run_time: datetime) -> DataFrame:
    """Build one row per day from the earliest staged date to a year after the run, plus an unknown row.

    ``staging`` may contain a subset of the date columns. Even if it starts in year 1, the dimension
    has under a million rows, regardless of loan volume.
    """
    min_dates_sql = ", ".join(
        f"date(min({role}))" for role in _DATE_ROLES if role in staging.columns
    )
    end = date_literal(calendar_end(run_time))
    date_spine = staging.selectExpr(
        f"coalesce(array_min(array({min_dates_sql})), {date_literal(FALLBACK_START)}) AS first_day"
    ).selectExpr(
        f"explode(array_prepend(if(first_day <= {end}, sequence(first_day, {end}), array()), NULL))"
        " AS full_date"
    )
    return date_spine.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.coalesce(day_name("full_date"), F.lit("Unknown")).alias("day_name"),
        is_weekend("full_date").alias("is_weekend"),
        F.expr("cast(full_date AS TIMESTAMP_NTZ) AS date"),
    )


def assign_surrogate_keys(
    loans: DataFrame, id_column: str, key_column: str
) -> DataFrame:
    """Assign surrogate keys 1 to N to the distinct ids, ordered by their first loan.

    Loan ids are sorted by length, then lexicographically, which matches the order they are issued in.
    """
    return surrogate_keys_with_loan_stats(loans, id_column, key_column).drop(
        "first_loan", "loans"
    )


def surrogate_keys_with_loan_stats(
    loans: DataFrame, id_column: str, key_column: str
) -> DataFrame:
    """Assign keys as in `assign_surrogate_keys`, adding the ``first_loan`` id and ``loans`` count."""
    issue_order = [F.length("loan_id"), F.col("loan_id")]
    first_loans = keep_first(
        loans.select(id_column, "loan_id"), [id_column], issue_order, loans=F.count("*")
    )
    numbered = number_rows(first_loans, [*issue_order, id_column], key_column)
    return numbered.select(
        key_column, id_column, F.col("loan_id").alias("first_loan"), "loans"
    )


def assign_new_member_keys(
    dimension: DataFrame,
    incoming: DataFrame,
    id_column: str,
    key_column: str,
    order: str,
) -> DataFrame:
    """Return ``incoming`` rows whose id is not in the dimension, assigning the next keys by ``order``.

    Null is treated as a valid id. Only the ids are numbered, to avoid checkpointing the attributes.
    """
    max_key = dimension.agg(F.max(key_column)).first()[0] or 0
    ids = incoming.select(id_column, F.col(order).alias("_turn"))
    new_ids = join_null_safe(ids, dimension, [id_column], "left_anti")
    keys = number_rows(new_ids, ["_turn"], key_column, first=max_key + 1).drop("_turn")
    return join_null_safe(incoming, keys, [id_column])


def build_book_dimension(staging: DataFrame) -> DataFrame:
    """Build one row per borrowed book, including books missing from the catalogue."""
    return _build_dimension_from_staging(
        staging, "book_id", "book_key", BOOK_ATTRIBUTES
    )


def build_patron_dimension(staging: DataFrame) -> DataFrame:
    """Build one row per borrower, including unregistered patrons."""
    return _build_dimension_from_staging(
        staging, "patron_id", "patron_key", _PATRON_ATTRIBUTES
    )


def build_book_dimension_from_source(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Build the book dimension from the source tables without joining attributes to every loan."""
    keys = assign_surrogate_keys(loans, "book_id", "book_key")
    dim_book = keys.join(select_book_attributes(books), "book_id", "left")
    return dim_book.select("book_key", "book_id", *BOOK_ATTRIBUTES)


def build_patron_dimension_from_source(
    patrons: DataFrame, loans: DataFrame
) -> DataFrame:
    """Build the patron dimension from the source tables without joining attributes to every loan."""
    keys = assign_surrogate_keys(loans, "patron_id", "patron_key")
    dim_patron = keys.join(select_patron_attributes(patrons), "patron_id", "left")
    return dim_patron.select("patron_key", "patron_id", *_PATRON_ATTRIBUTES)


def _build_dimension_from_staging(
    staging: DataFrame, id_column: str, key_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Build a dimension from staged loans.

    Attributes are deduplicated by hash aggregation and joined last to avoid sorting wide loan rows.
    """
    if FIRST_LOAN_FLAGS[id_column] in staging.columns:
        first_loans = staging.filter(FIRST_LOAN_FLAGS[id_column]).select(
            key_column, id_column, *attributes
        )
        return keep_first(first_loans, [key_column, id_column], attributes)
    attribute_lookup = keep_first(
        staging.select(id_column, *attributes).distinct(), [id_column], attributes
    )
    return join_null_safe(
        assign_surrogate_keys(staging, id_column, key_column),
        attribute_lookup,
        [id_column],
    )
