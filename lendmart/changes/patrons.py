"""Patron change tracking: SCD Type 1 dimension, SCD Type 2 history and as-of lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.changes.feed import (
    CHANGE_ORDER,
    IS_DELETE,
    changes_to_versions,
    snapshot_to_versions,
)
from lendmart.functions.dates import parse_date
from lendmart.functions.labels import first_matching_label
from lendmart.mart.dimensions import assign_new_member_keys
from lendmart.operators.as_of import as_of_join
from lendmart.operators.dedup import keep_last
from lendmart.operators.ordering import OrderedGroups

# Attributes tracked in the version history.
TRACKED_COLUMNS = ("name", "address", "membership_date")


def init_patron_dimension(patrons: DataFrame) -> DataFrame:
    """Add null change-tracking columns for the initial load of the patron dimension.

    ``last_edit`` and ``last_delete`` identify the latest edit and delete applied to each row.
    """
    null_change = F.lit(None).cast(
        "struct<changed_at: timestamp_ntz, change_id: bigint>"
    )
    return patrons.withColumns({"last_edit": null_change, "last_delete": null_change})


def build_patron_upserts(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the rows to upsert into the patron dimension from any subset of the change feed.

    An edit applies only if it is newer than the stored one. Existing members keep their surrogate
    key; new members get sequential keys ordered by first edit. A delete for an unknown patron is
    stored as a tombstone without a key, in case an older edit arrives late.
    """
    order_expr = f"struct({', '.join(CHANGE_ORDER)})"
    edit_filter = f"FILTER (WHERE NOT {IS_DELETE})"
    incoming = (
        changes.withColumn("membership_date", parse_date("membership_date"))
        .groupBy("patron_id")
        .agg(
            F.expr(
                f"max_by(struct(name, membership_date), {order_expr}) {edit_filter} AS edit"
            ),
            F.expr(f"min({order_expr}) {edit_filter} AS first_edit"),
            F.expr(f"max({order_expr}) {edit_filter} AS new_edit"),
            F.expr(f"max({order_expr}) FILTER (WHERE {IS_DELETE}) AS new_delete"),
        )
    )
    edited = incoming.filter("edit IS NOT NULL").select("patron_id", "first_edit")
    new_members = assign_new_member_keys(
        get_patron_dimension_view(dimension),
        edited,
        "patron_id",
        "patron_key",
        order="first_edit",
    )
    return (
        incoming.join(dimension, "patron_id", "left")
        .join(
            new_members.selectExpr("patron_id", "patron_key AS new_key"),
            "patron_id",
            "left",
        )
        .withColumn(
            "is_edited", F.expr("NOT greatest(new_edit, last_edit) <=> last_edit")
        )
        .filter("is_edited OR NOT greatest(new_delete, last_delete) <=> last_delete")
        .selectExpr(
            "coalesce(patron_key, new_key) AS patron_key",
            "patron_id",
            "if(is_edited, edit.name, patron_name) AS patron_name",
            "if(is_edited, edit.membership_date, membership_date) AS membership_date",
            "greatest(new_edit, last_edit) AS last_edit",
            "greatest(new_delete, last_delete) AS last_delete",
        )
    )


def get_patron_dimension_view(dimension: DataFrame) -> DataFrame:
    """Return the patron dimension for joining to facts. Closed accounts are soft-deleted."""
    return dimension.filter("patron_key IS NOT NULL").selectExpr(
        "* EXCEPT (last_edit, last_delete)",
        "NOT greatest(last_edit, last_delete) <=> last_edit AS is_deleted",
    )


def build_version_history(patrons: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each patron's tracked attributes, with validity intervals.

    Changes that alter no tracked attribute are ignored. A delete only closes the current version.
    """
    timeline = OrderedGroups(["patron_id"], ["changed_at"])
    states = timeline.split(_build_patron_states(patrons, changes))
    transitions = timeline.previous(states, "before", F.col("state")).filter(
        "NOT state.details <=> before.details"
    )
    transitions = timeline.running_total(
        transitions, "version_no", F.expr("int(state.details IS NOT NULL)")
    )
    transitions = timeline.following(transitions, "valid_to", F.col("changed_at"))
    return transitions.filter("state.details IS NOT NULL").selectExpr(
        "patron_id",
        "int(version_no) AS version_no",
        "state.details.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def with_patron_as_of(
    events: DataFrame, patrons: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the patron's state, name and address as of each event's ``changed_at``.

    ``events`` must be deduplicated changes from another feed. The state is ``active``, ``closed`` or
    ``unknown``; name and address are null unless the patron is active.
    """
    states = _build_patron_states(patrons, changes)
    state_label = first_matching_label(
        {"unknown": "state IS NULL", "closed": "state.details IS NULL"}, "active"
    )
    return as_of_join(events, states, ["patron_id"], *CHANGE_ORDER, "state").select(
        *events.columns,
        state_label.alias("patron_state"),
        F.col("state.details.name").alias("patron_name"),
        "state.details.address",
    )


def _build_patron_states(patrons: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each patron's ``state`` initially and at each change timestamp, with null details if closed."""
    columns = ["patron_id", *TRACKED_COLUMNS]
    latest_per_timestamp = keep_last(
        changes_to_versions(changes, columns),
        ["patron_id", "changed_at"],
        ["change_id"],
    )
    versions = snapshot_to_versions(patrons.select(*columns)).unionByName(
        latest_per_timestamp
    )
    details_expr = f"if(deleted, NULL, struct({', '.join(TRACKED_COLUMNS)}))"
    return versions.selectExpr(
        "patron_id", *CHANGE_ORDER, f"struct({details_expr} AS details) AS state"
    )
