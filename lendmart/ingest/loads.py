"""Run a sequence of loads into one table and report audit metrics for each."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.errors import TableExistsError
from lendmart.operators.frames import union_all
from lendmart.sources.scratch import checkpoint
from lendmart.sources.warehouse import Warehouse, WriteMode

log = logging.getLogger(__name__)


def run_loads(
    warehouse: Warehouse,
    table: str,
    key: str,
    loads: Iterable[tuple[WriteMode, DataFrame]],
) -> DataFrame:
    """Run the loads in order and return the table's row and distinct key counts after each.

    A write rejected because the table exists is reported and does not stop later loads.
    """
    audit_dfs = []
    for step, (mode, df) in enumerate(loads, start=1):
        written = True
        try:
            warehouse.write(table, df, mode)
        except TableExistsError as error:
            log.warning("Load %d was refused: %s", step, error)
            written = False
        audit_df = warehouse.read(table).select(
            F.lit(step).alias("step"),
            F.lit(mode).alias("write_mode"),
            F.lit(written).alias("written"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        # Checkpoint the counts now, before the next write changes the underlying files.
        audit_dfs.append(checkpoint(audit_df))
    return union_all(audit_dfs)
