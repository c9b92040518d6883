"""Clean the extracts: deduplicate by id, parse dates, trim strings and remove orphan records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.labels import first_matching_label
from lendmart.functions.text import (
    normalize_isbn,
    is_valid_isbn,
    null_if_empty,
    normalize_id,
    strip,
    clean_title,
)
from lendmart.operators.dedup import first_positions, keep_first
from lendmart.operators.joins import flag_known_keys
from lendmart.operators.key_filters import split_by_keys
from lendmart.operators.skew import is_small
from lendmart.schemas import BOOKS, LOANS, PATRONS, ROW_NO, Entity
from lendmart.session import run_together
from lendmart.sources.scratch import materialize
from lendmart.sources.tables import parse_temporal_columns

# A loan with a null in any of these columns is unusable. A null status is allowed.
REQUIRED_LOAN_COLUMNS = (
    "loan_id",
    "book_id",
    "patron_id",
    "loan_timestamp",
    "due_date",
)

ORPHAN_REASONS = ("unknown_both", "unknown_book", "unknown_patron")


def cleaned_books(books: DataFrame) -> DataFrame:
    """Keep the first row per book id, parse the publication date and trim the title."""
    return _select_typed_columns(books, BOOKS).withColumn("title", strip("title"))


def cleaned_patrons(patrons: DataFrame) -> DataFrame:
    """Keep the first row per patron id, parse the membership date and trim the name."""
    return _select_typed_columns(patrons, PATRONS).withColumn("name", strip("name"))


def with_rejection_reason(
    books: DataFrame, patrons: DataFrame, loans: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with each loan's first matching rejection reason, or null if valid.

    Duplicates are checked first, so a complete duplicate never replaces an incomplete first row.
    Completeness is checked on the raw strings, so an unparseable date does not cause a rejection.
    """
    add_flags = _flag_loans if is_small(loans) else _flag_loans_with_prefilter
    flagged_loans = add_flags(loans, {"book_id": books, "patron_id": patrons})
    reason = first_matching_label(
        {
            "repeated_key": "is_first IS NULL",
            "incomplete": " OR ".join(
                f"{name} IS NULL" for name in REQUIRED_LOAN_COLUMNS
            ),
            "unknown_both": "NOT known_book_id AND NOT known_patron_id",
            "unknown_book": "NOT known_book_id",
            "unknown_patron": "NOT known_patron_id",
        }
    )
    return flagged_loans.select(*loans.columns, reason.alias("reason"))


def get_valid_loans(flagged_loans: DataFrame) -> DataFrame:
    """Return the loans that `with_rejection_reason` did not reject, with dates parsed."""
    return parse_temporal_columns(
        flagged_loans.filter("reason IS NULL").select(*LOANS.schema.names), LOANS
    )


def get_rejected_loans(flagged_loans: DataFrame) -> DataFrame:
    """Return the loans that `with_rejection_reason` rejected, with all raw columns."""
    return flagged_loans.filter("reason IS NOT NULL")


def count_orphans(flagged_loans: DataFrame) -> int:
    """Count the loans rejected for an unknown book or patron. Each loan is counted once."""
    return flagged_loans.filter(F.col("reason").isin(*ORPHAN_REASONS)).count()


def standard_catalogue(books: DataFrame) -> DataFrame:
    """Normalize each book's id, title and ISBN, and add ``isbn_valid``."""
    return books.withColumns(
        {
            "book_id": normalize_id("book_id", prefix="B", width=5),
            "title": null_if_empty(clean_title("title")),
            "isbn": normalize_isbn("isbn"),
        }
    ).withColumn("isbn_valid", is_valid_isbn("isbn"))


def _flag_loans(loans: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add the `flag_known_keys` columns and ``is_first``, which is null for duplicates."""
    first_occurrences = first_positions(loans, "loan_id", ROW_NO, "is_first")
    return flag_known_keys(loans, parents).join(first_occurrences, ROW_NO, "left")


def _flag_loans_with_prefilter(
    loans: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Like `_flag_loans`, but find unmatched and duplicate keys first and shuffle full rows only for those."""
    unmatched_keys = [
        loans.select(key)
        .distinct()
        .join(parent_df.select(key).distinct(), key, "left_anti")
        for key, parent_df in parents.items()
    ]
    duplicate_keys = [
        loans.groupBy(key).count().filter("count > 1").select(key)
        for key in ("loan_id", ROW_NO)
    ]
    invalid_keys = run_together(
        loans.sparkSession,
        *(partial(materialize, keys) for keys in unmatched_keys + duplicate_keys),
    )
    suspect_loans, unaffected_loans = split_by_keys(loans, *invalid_keys)
    flags = {f"known_{key}": F.lit(True) for key in parents} | {
        "is_first": F.when(F.isnotnull(ROW_NO), True)
    }
    return unaffected_loans.withColumns(flags).unionByName(
        _flag_loans(materialize(suspect_loans), parents)
    )


def _select_typed_columns(df: DataFrame, entity: Entity) -> DataFrame:
    deduplicated_df = keep_first(df, [entity.key], [ROW_NO])
    return parse_temporal_columns(deduplicated_df.select(*entity.schema.names), entity)
