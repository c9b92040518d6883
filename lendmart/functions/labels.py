"""Label rows using a mapping of labels to SQL conditions. Null conditions are treated as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none matches."""
    branches = " ".join(
        f"WHEN {cond} THEN '{label}'" for label, cond in conditions.items()
    )
    return F.coalesce(F.expr(f"CASE {branches} END"), F.lit(otherwise))


def all_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of all labels whose condition is true, in the order given."""
    labels = ", ".join(
        f"if({cond}, '{label}', '')" for label, cond in conditions.items()
    )
    return F.expr(f"array_remove(array({labels}), '')")
