"""The staging table: typed loan records enriched with book and patron attributes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.errors import InvalidTimestampError
from lendmart.functions.dates import parse_timestamp
from lendmart.functions.loans import duration_days, is_late
from lendmart.operators.frames import with_column_evaluated_once
from lendmart.operators.joins import Salting, join_null_safe
from lendmart.operators.skew import is_small
from lendmart.schemas import LOANS, PATRONS
from lendmart.sources.tables import parse_temporal_columns

STAGING_COLUMNS = (
    "loan_id",
    "book_id",
    "patron_id",
    "patron_name",
    "membership_date",
    "book_title",
    "genre",
    "author",
    "loan_timestamp",
    "due_date",
    "return_date",
    "status",
    "duration_days",
    "is_late",
)

# When staging feeds a star schema, it also includes surrogate keys and flags each id's first loan.
FIRST_LOAN_FLAGS = {"book_id": "is_first_of_book", "patron_id": "is_first_of_patron"}
KEY_COLUMNS = ("book_key", "patron_key", *FIRST_LOAN_FLAGS.values())

# Maximum number of books to broadcast from a large catalogue. Affects performance, not results.
POPULAR_BOOKS = 150_000


def select_book_attributes(books: DataFrame) -> DataFrame:
    """Select the book columns used by the mart."""
    return books.selectExpr("book_id", "title AS book_title", "genre", "author")


def select_patron_attributes(patrons: DataFrame) -> DataFrame:
    """Select the patron columns used by the mart and parse the membership date."""
    return parse_temporal_columns(
        patrons.selectExpr("patron_id", "name AS patron_name", "membership_date"),
        PATRONS,
    )


def plan_join_salting(loans: DataFrame, *tables: DataFrame) -> dict[str, Salting]:
    """Plan salting for the book and patron joins. Scans ``loans`` once, unless all ``tables`` are small."""
    loans_to_profile = None if all(map(is_small, tables)) else loans
    return Salting.by_column(loans_to_profile, ["book_id", "patron_id"])


def stage_loans(
    books: DataFrame,
    patrons: DataFrame,
    loans: DataFrame,
    run_time: datetime,
    saltings: Mapping[str, Salting] | None = None,
    keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Build one staging row per loan from raw or typed tables. Unmatched ids and invalid dates yield nulls.

    Call `require_valid_timestamps` first if an invalid loan timestamp should fail the job. If ``keys``
    maps each id column to its `surrogate_keys_with_loan_stats`, the same two joins also add `KEY_COLUMNS`.
    """
    lookups = {
        "patron_id": select_patron_attributes(patrons),
        "book_id": select_book_attributes(books),
    }
    saltings = saltings or plan_join_salting(loans, *lookups.values())
    staged = parse_temporal_columns(loans, LOANS)
    for join_key, attributes in lookups.items():
        if keys:
            staged = _join_attributes_and_keys(
                staged, attributes, keys[join_key], join_key, saltings[join_key]
            )
        else:
            staged = saltings[join_key].join(staged, attributes, "left", by=["loan_id"])
    measures = {"duration_days": duration_days(run_time), "is_late": is_late(run_time)}
    return staged.withColumns(measures).select(
        *STAGING_COLUMNS, *(KEY_COLUMNS if keys else ())
    )


def require_valid_timestamps(loans: DataFrame) -> None:
    """Raise `InvalidTimestampError` with an example if any raw loan timestamp cannot be parsed."""
    invalid_loans = loans.filter(parse_timestamp("loan_timestamp").isNull())
    count, example = invalid_loans.selectExpr(
        "count(*)", "min((loan_id, loan_timestamp))"
    ).first()
    if count:
        raise InvalidTimestampError(
            f"{count} loan(s) have an invalid timestamp,"
            f" the first being {example.loan_id}: {example.loan_timestamp!r}"
        )


def _join_attributes_and_keys(
    loans: DataFrame,
    attributes: DataFrame,
    keys: DataFrame,
    join_key: str,
    salting: Salting,
) -> DataFrame:
    """Add attributes, surrogate key and first-loan flag in one join. Null ids get a key but no attributes."""
    can_broadcast = is_small(keys) and is_small(attributes)
    if join_key == "book_id" and not can_broadcast:
        joined = _join_books(loans, attributes, keys)
    else:
        # Both strategies are hash joins, which avoid sorting the loans.
        lookup = _with_attributes(keys, attributes, join_key)
        strategy = "broadcast" if can_broadcast else "shuffle_hash"
        joined = salting.join(
            loans, lookup, "left", null_safe=True, by=["loan_id"], strategy=strategy
        )
    return joined.withColumn(
        FIRST_LOAN_FLAGS[join_key], F.expr("loan_id <=> first_loan")
    ).drop("first_loan")


def _join_books(loans: DataFrame, attributes: DataFrame, keys: DataFrame) -> DataFrame:
    """Broadcast the most borrowed books and shuffle only the remaining loans, which have no hot keys."""
    is_popular = F.col("loans") > _popular_book_threshold(keys)
    popular_ids = keys.filter(is_popular).selectExpr("book_id", "true AS popular")
    popular_attributes = attributes.join(
        F.broadcast(popular_ids), "book_id", "left_semi"
    )
    popular_books = _with_attributes(
        keys.filter(is_popular), popular_attributes, "book_id"
    )

    # The generator blocks filter pushdown below any upstream shuffle, so both branches reuse that shuffle.
    flagged = join_null_safe(loans, F.broadcast(popular_ids), ["book_id"], "left")
    flagged = with_column_evaluated_once(flagged, "popular", F.isnotnull("popular"))
    broadcast_joined = join_null_safe(
        flagged.filter("popular"), F.broadcast(popular_books), ["book_id"], "left"
    )
    remaining_books = _with_attributes(keys.filter(~is_popular), attributes, "book_id")
    merge_joined = join_null_safe(
        flagged.filter("NOT popular"),
        remaining_books.hint("merge"),
        ["book_id"],
        "left",
    )
    # Sort by book for better compression: each title is then stored once per file.
    return (
        broadcast_joined.sortWithinPartitions("book_key")
        .unionByName(merge_joined)
        .drop("popular")
    )


def _popular_book_threshold(keys: DataFrame) -> int:
    """Return a loan count threshold (at least 1) exceeded by at most `POPULAR_BOOKS` books.

    Collects one row per distinct loan count, which is fewer than sqrt(2n) rows for n loans.
    """
    cumulative_books = 0
    for loan_count, book_count in sorted(
        keys.groupBy("loans").count().collect(), reverse=True
    ):
        cumulative_books += book_count
        if cumulative_books > POPULAR_BOOKS:
            return loan_count
    return 1


def _with_attributes(
    keys: DataFrame, attributes: DataFrame, join_key: str
) -> DataFrame:
    # Use the same null-safe key as the downstream join to loans to avoid a second shuffle.
    return join_null_safe(
        keys.drop("loans"), attributes.filter(F.isnotnull(join_key)), [join_key], "left"
    )
