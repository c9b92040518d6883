"""Audits of the loan change feed: per-change outcomes and the impact on published monthly KPIs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.changes.feed import CHANGE_ORDER, IS_DELETE
from lendmart.clock import calendar_end
from lendmart.functions.labels import first_matching_label
from lendmart.mart.facts import dated_loans, with_loan_measures
from lendmart.operators.ordering import OrderedGroups
from lendmart.operators.skew import estimate_task_count


def audit_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate changes and label each with an ``outcome`` based on the loan's preceding state.

    A change is flagged as ``overtaken`` (out of order) if a later change to the same loan was
    received strictly earlier.
    """
    row_sql = (
        f"struct({', '.join(name for name in loans.columns if name != 'loan_id')})"
    )
    deduplicated = (
        changes.groupBy(*changes.columns)
        .agg(F.expr("count(*) AS deliveries"))
        .selectExpr(
            "loan_id",
            *CHANGE_ORDER,
            "change_type",
            "received_at",
            "deliveries",
            f"struct(if({IS_DELETE}, NULL, {row_sql}) AS loan) AS after",
        )
    )
    affected_loans = loans.join(
        changes.select("loan_id").distinct(), "loan_id", "left_semi"
    )
    initial_states = affected_loans.selectExpr(
        "loan_id", f"struct({row_sql} AS loan) AS after"
    )

    ordering = OrderedGroups(["loan_id"], CHANGE_ORDER)
    history = ordering.split(
        deduplicated.unionByName(initial_states, allowMissingColumns=True),
        probe=changes,
    )
    history = ordering.previous(history, "before", F.col("after"))
    history = ordering.lowest_following(history, "next_arrival", F.col("received_at"))
    outcome = first_matching_label(
        {
            "inserted": "before.loan IS NULL AND change_type = 'insert'",
            "delete_of_missing": f"before.loan IS NULL AND {IS_DELETE}",
            "missing_insert": "before.loan IS NULL",
            "insert_of_existing": "change_type = 'insert'",
            "deleted": IS_DELETE,
            "unchanged": "before = after",
        },
        otherwise="updated",
    )
    return history.filter("change_id IS NOT NULL").select(
        "change_id",
        "loan_id",
        "deliveries",
        outcome.alias("outcome"),
        F.col("before.loan.status").alias("previous_status"),
        F.expr("coalesce(next_arrival < received_at, false) AS overtaken"),
    )


def restate_monthly_kpis(
    old_loans: DataFrame,
    new_loans: DataFrame,
    old_run_time: datetime,
    new_run_time: datetime,
) -> DataFrame:
    """Compare monthly KPIs between two loan snapshots and count added, removed and moved loans."""
    # These rows are highly compressible, so partitions sized by shuffle bytes would be costly to sort.
    num_partitions = estimate_task_count(
        old_loans, old_loans.count() + new_loans.count()
    )
    old_facts = _counted(old_loans, old_run_time, "old").repartition(
        num_partitions, "loan_id"
    )
    new_facts = _counted(new_loans, new_run_time, "new").repartition(
        num_partitions, "loan_id"
    )
    joined = old_facts.join(new_facts, "loan_id", "full")
    unpivoted = joined.selectExpr(
        "stack(2, false, old, new, true, new, old) AS (is_after, own, other)"
    )
    metrics = {
        "volume_before": "count_if(NOT is_after)",
        "added": "count_if(is_after AND other IS NULL)",
        "moved_in": "count_if(is_after AND other.month_start <> own.month_start)",
        "removed": "count_if(NOT is_after AND other IS NULL)",
        "moved_out": "count_if(NOT is_after AND other.month_start <> own.month_start)",
        "volume_after": "count_if(is_after)",
        "overdue_before": "count_if(NOT is_after AND own.is_overdue = 1)",
        "overdue_after": "count_if(is_after AND own.is_overdue = 1)",
        "avg_days_before": "avg(own.days_loaned) FILTER (WHERE NOT is_after)",
        "avg_days_after": "avg(own.days_loaned) FILTER (WHERE is_after)",
        "aged_loans": "count_if(is_after AND other.month_start = own.month_start"
        " AND own.is_open AND other.is_open)",
    }
    return (
        unpivoted.filter("own IS NOT NULL")
        .groupBy(
            F.year("own.month_start").alias("year"),
            F.month("own.month_start").alias("month"),
        )
        .agg(*(F.expr(metric_sql).alias(name) for name, metric_sql in metrics.items()))
    )


def _counted(loans: DataFrame, run_time: datetime, alias: str) -> DataFrame:
    return with_loan_measures(
        dated_loans(loans, calendar_end(run_time)), run_time
    ).selectExpr(
        "loan_id",
        "struct(trunc(loan_date, 'month') AS month_start, days_loaned, is_overdue,"
        f" return_date IS NULL AS is_open) AS {alias}",
    )
