"""Change data capture (CDC) feed semantics.

Each change holds the full after-image of the row, or only the key for a ``delete``. Changes can be
late or duplicated, so the latest change per key is chosen by event time rather than arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendmart.operators.dedup import keep_last
from lendmart.operators.key_filters import anti_join_keys

# Columns that order changes by event time, with the change ID as a tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")

IS_DELETE = "change_type = 'delete'"


def changes_to_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert changes to row versions with ``columns``, the ordering columns and a ``deleted`` flag."""
    return changes.selectExpr(*columns, *CHANGE_ORDER, f"{IS_DELETE} AS deleted")


def snapshot_to_versions(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to initial versions that sort before any change."""
    return snapshot.selectExpr(
        "*",
        "cast(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "cast(NULL AS BIGINT) AS change_id",
        "false AS deleted",
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key_col: str) -> DataFrame:
    """Return the snapshot with the latest change for each key applied."""
    latest = keep_last(
        changes_to_versions(changes, snapshot.columns), [key_col], CHANGE_ORDER
    )
    unchanged = anti_join_keys(snapshot, changes.select(key_col).dropna())
    return unchanged.unionByName(latest.filter("NOT deleted").select(*snapshot.columns))
