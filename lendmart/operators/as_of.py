"""As-of joins that match each row to the nearest preceding or following event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.ordering import OrderedGroups


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    value_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add ``value_col`` from the key's latest event at or before each row, or null if none exists.

    With ``forward``, use the first event at or after the row. Both inputs must have ``keys``,
    ``time_col`` and ``sequence_col``, which breaks timestamp ties. The inputs are unioned into one
    timeline and scanned, which avoids joining each row to every event with the same key.
    """
    event_side = 1 if forward else -1
    timeline = df.withColumn("_side", F.lit(0)).unionByName(
        events.dropna(subset=list(keys)).selectExpr(
            *keys,
            time_col,
            sequence_col,
            f"{event_side} AS _side",
            f"{value_col} AS _event",
        ),
        allowMissingColumns=True,
    )
    groups = OrderedGroups(keys, [time_col, "_side", sequence_col])
    scan = groups.following if forward else groups.previous
    matched_df = scan(groups.split(timeline), value_col, F.col("_event"))
    return matched_df.filter("_side = 0").select(*df.columns, value_col)
