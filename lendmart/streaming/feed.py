"""Transformations that the streaming jobs apply to the loan change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.changes.feed import CHANGE_ORDER
from lendmart.functions.dates import elapsed_seconds, month_starts, parse_date
from lendmart.operators.as_of import as_of_join
from lendmart.schemas import BIGINT, BOOLEAN, DATE, TEXT, TIMESTAMP, columns

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
RETURN_WINDOW = "INTERVAL 30 DAYS"

EVENT_KEYS = ("loan_id", "month_start")
EVENT_SCHEMA = columns(
    loan_id=TEXT,
    month_start=DATE,
    changed_at=TIMESTAMP,
    change_id=BIGINT,
    is_checkout=BOOLEAN,
    returned_at=TIMESTAMP,
)


def open_loans(loans: DataFrame) -> DataFrame:
    """Filter raw loans to those without a valid return date."""
    return loans.filter(parse_date("return_date").isNull())


def build_open_loan_count_exprs() -> dict[str, Column]:
    """Build expressions for an open loan's contribution to its book's open and overdue counts."""
    return {
        "open_loans": F.lit(1),
        "overdue_loans": F.expr("int(status <=> 'Overdue')"),
    }


def aggregate_hourly_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate changes, then compute the count, late count and max delay per hour and type."""
    return (
        changes_df.select("change_id", "change_type", "changed_at", "received_at")
        .dropDuplicates(["change_id"])
        .groupBy(F.window("changed_at", "1 hour"), "change_type")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr(
                f"count_if(received_at - changed_at > {LATE_ARRIVAL_THRESHOLD}) AS late_changes"
            ),
            F.max(elapsed_seconds("changed_at", "received_at")).alias(
                "max_delay_seconds"
            ),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )


def desk_events(changes_df: DataFrame) -> DataFrame:
    """Extract checkout and return events from the changes and assign them to months.

    A checkout is assigned to its own month. A return is replicated to every month that could hold a
    checkout within `RETURN_WINDOW` before it, so each month can be matched independently.
    """
    is_checkout = "change_type = 'insert'"
    events_df = changes_df.filter(
        f"{is_checkout} OR change_type = 'update' AND status = 'Returned'"
    )
    earliest_checkout = f"if({is_checkout}, changed_at, changed_at - {RETURN_WINDOW})"
    return events_df.select(
        "loan_id",
        F.explode(month_starts(earliest_checkout, "changed_at")).alias("month_start"),
        *CHANGE_ORDER,
        F.expr(is_checkout).alias("is_checkout"),
    )


def paired_events(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Union and deduplicate events, matching each checkout to its first return in `RETURN_WINDOW`.

    Return events are kept in the result because their checkouts may arrive later.
    """
    events_df = stored.drop("returned_at").unionByName(arrived).distinct()
    returns_df = events_df.filter("NOT is_checkout").withColumn(
        "returned_at", F.col("changed_at")
    )
    checkouts_df = as_of_join(
        events_df.filter("is_checkout"),
        returns_df,
        EVENT_KEYS,
        *CHANGE_ORDER,
        "returned_at",
        forward=True,
    )
    returned_at = F.expr(
        f"if(returned_at - changed_at <= {RETURN_WINDOW}, returned_at, NULL)"
    )
    return checkouts_df.withColumn("returned_at", returned_at).unionByName(returns_df)
