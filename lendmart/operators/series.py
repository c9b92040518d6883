"""Daily time series. Their size depends only on the date range, so each fits in a single task."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal


def fill_missing_days(
    daily_counts: DataFrame, date_column: str, through: date | None = None
) -> DataFrame:
    """Add a zero-filled row for every date missing from a table of daily counts.

    The series runs from the table's first date to its last, or to ``through`` if given.
    """
    count_columns = [name for name in daily_counts.columns if name != date_column]
    end_date = date_column if through is None else date_literal(through)
    return (
        daily_counts.filter(f"{date_column} <= {end_date}")
        .withColumn("_next", F.lead(date_column).over(Window.orderBy(date_column)))
        .withColumn(
            "_day",
            F.expr(
                f"explode(sequence({date_column}, coalesce(_next - 1, {end_date})))"
            ),
        )
        .selectExpr(
            f"_day AS {date_column}",
            *(
                f"if(_day = {date_column}, {name}, 0) AS {name}"
                for name in count_columns
            ),
        )
    )
