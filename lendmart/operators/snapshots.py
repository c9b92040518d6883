"""Change detection between two full snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.labels import first_matching_label, all_matching_labels


def compare_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` key, listing the changed columns.

    ``key`` must be unique and non-null in both snapshots. Other columns use null-safe equality.
    """
    value_columns = [name for name in old_df.columns if name != key]
    joined = old_df.select(key, F.struct(*value_columns).alias("_old")).join(
        new_df.select(key, F.struct(*value_columns).alias("_new")), key, "full"
    )
    change_type = first_matching_label(
        {"added": "_old IS NULL", "removed": "_new IS NULL"}, "changed"
    )
    change_conditions = {
        name: f"difference = 'changed' AND NOT _old.{name} <=> _new.{name}"
        for name in value_columns
    }
    return (
        joined.filter("NOT _old <=> _new")
        .withColumn("difference", change_type)
        .select(
            key,
            "difference",
            all_matching_labels(change_conditions).alias("changed_columns"),
        )
    )
