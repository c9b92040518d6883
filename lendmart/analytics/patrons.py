"""Patron borrowing behaviour analytics."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal, month_number
from lendmart.functions.numbers import ratio
from lendmart.functions.text import strip
from lendmart.mart.facts import dated_loans, with_loan_measures, with_genre
from lendmart.operators.components import connected_components
from lendmart.operators.intervals import merge_intervals
from lendmart.operators.joins import lookup_join
from lendmart.operators.ordering import OrderedGroups
from lendmart.schemas import PATRONS
from lendmart.sources.tables import parse_temporal_columns

# Assumed duration of a loan with no return date.
OPEN_LOAN_DAYS = 60

# Phone numbers with fewer digits are treated as placeholders.
MIN_PHONE_DIGITS = 7


def build_patron_profiles(
    books: DataFrame, patrons: DataFrame, loans: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one profile per patron.

    Includes loan count, distinct books, lateness, mean duration, last loan and favourite genre.
    """
    genre_stats = (
        with_loan_measures(with_genre(loans, books), run_time)
        .groupBy("patron_id", "genre")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("count(DISTINCT book_id) AS books"),
            F.expr("sum(is_overdue) AS overdue"),
            F.expr("sum(days_loaned) AS days"),
            F.expr("count(days_loaned) AS dated_loans"),
            F.expr("max(loan_timestamp) AS last_loan"),
        )
    )
    patron_stats = genre_stats.groupBy("patron_id").agg(
        F.expr("sum(loans) AS total_loans"),
        F.expr("sum(books) AS unique_books"),
        F.expr("sum(overdue) AS total_overdue"),
        F.expr("sum(overdue) / sum(loans) AS overdue_rate"),
        F.expr("try_divide(sum(days), sum(dated_loans)) AS avg_days_loaned"),
        F.expr("max(last_loan) AS last_loan"),
        F.expr("min_by(genre, (genre IS NULL, -loans, genre)) AS favourite_genre"),
    )
    profiles = patrons.select("patron_id").join(patron_stats, "patron_id", "left")
    return profiles.fillna(
        0, ["total_loans", "unique_books", "total_overdue", "overdue_rate"]
    )


def compute_cohort_retention(
    patrons: DataFrame, loans: DataFrame, today: date
) -> DataFrame:
    """Compute the share of each monthly signup cohort that borrows in each month from signup on."""
    patron_cohorts = parse_temporal_columns(patrons, PATRONS).select(
        "patron_id", F.trunc("membership_date", "month").alias("cohort_month")
    )
    cohort_sizes = patron_cohorts.groupBy("cohort_month").agg(
        F.expr("count(*) AS cohort_size")
    )
    active_months = dated_loans(loans, today).select(
        "patron_id", month_number("loan_date").alias("month")
    )
    months_since = F.col("month") - month_number("cohort_month")
    return (
        active_months.distinct()
        .join(patron_cohorts, "patron_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.expr("count(*) AS active_patrons"))
        .filter("months_since >= 0")
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_patrons")
        .withColumn("retention", ratio("active_patrons", "cohort_size"))
    )


def merge_loan_intervals(loans: DataFrame, today: date) -> DataFrame:
    """Merge each patron's loans that overlap by at least one day into continuous intervals."""
    end_date_sql = f"least(coalesce(return_date, loan_date + {OPEN_LOAN_DAYS}), {date_literal(today)})"
    intervals = dated_loans(loans, today).selectExpr(
        "patron_id",
        "loan_date AS spell_start",
        f"greatest(loan_date, {end_date_sql}) AS spell_end",
        "1 AS total_loans",
    )
    return merge_intervals(
        intervals,
        ["patron_id"],
        "spell_start",
        "spell_end",
        "total_loans",
        slot=F.col("spell_start"),
    )


def find_renewal_chains(loans: DataFrame) -> DataFrame:
    """Find chains of loans in which a patron borrows a book again within a day of returning it."""
    ordering = OrderedGroups(["patron_id", "book_id"], ["loan_timestamp", "loan_id"])
    history = dated_loans(loans).select(
        *ordering.keys, *ordering.order, "loan_date", "return_date"
    )
    # Wrap return_date in a struct so that null values are not skipped.
    history = ordering.previous(
        ordering.split(history, probe=loans), "before", F.struct("return_date")
    )
    is_chain_start = F.expr(
        "if(datediff(loan_date, before.return_date) IN (0, 1), 0, 1)"
    )
    return (
        ordering.running_total(history, "chain", is_chain_start)
        .groupBy("patron_id", "book_id", "chain")
        .agg(
            F.expr("min_by(loan_id, (loan_timestamp, loan_id)) AS first_loan_id"),
            F.expr("count(*) AS chain_loans"),
            F.expr("min(loan_date) AS started"),
            F.expr("max_by(return_date, (loan_timestamp, loan_id)) AS ended"),
        )
        .filter("chain_loans > 1")
        .select(
            "first_loan_id", "patron_id", "book_id", "chain_loans", "started", "ended"
        )
    )


def link_patron_records(patrons: DataFrame) -> DataFrame:
    """Group patrons into connected components by shared email or phone number.

    Returns every patron with its group id (the lowest patron id in the group) and group size.
    """
    email = F.lower(strip("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contact_map = F.create_map(F.lit("email"), email, F.lit("phone"), phone)
    contacts = patrons.select(
        "patron_id", F.explode(contact_map).alias("kind", "contact")
    ).filter(f"length(contact) >= if(kind = 'phone', {MIN_PHONE_DIGITS}, 1)")
    # Link each patron to the lowest patron id with the same contact to avoid generating all pairs.
    min_patron_ids = contacts.groupBy("kind", "contact").agg(
        F.expr("min(patron_id) AS first_holder")
    )
    edges = lookup_join(contacts, min_patron_ids, ["kind", "contact"]).select(
        "patron_id", "first_holder"
    )
    components = connected_components(edges).toDF("patron_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    linked_patrons = lookup_join(components, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("patron_id", F.col("group_id"))
    )
    return patrons.join(linked_patrons, "patron_id", "left").selectExpr(
        "patron_id",
        "coalesce(group_id, patron_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
