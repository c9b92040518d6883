"""Erase the PII of closed accounts from every stored table that contains it."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.changes.feed import CHANGE_ORDER, IS_DELETE
from lendmart.operators.dedup import keep_last
from lendmart.operators.frames import union_all
from lendmart.operators.joins import lookup_join
from lendmart.sources.bucketed import BucketedTable
from lendmart.sources.warehouse import Warehouse

PII_COLUMNS = ("name", "patron_name", "address", "email", "phone", "membership_date")


def find_closed_accounts(changes: DataFrame) -> DataFrame:
    """Return each ``patron_id`` whose latest change is a delete, with ``erased`` set to true."""
    change_events = changes.select("patron_id", "change_type", *CHANGE_ORDER)
    latest = keep_last(change_events, ["patron_id"], CHANGE_ORDER)
    return latest.filter(IS_DELETE).selectExpr("patron_id", "true AS erased")


def erase_table(warehouse: Warehouse, name: str, closed_accounts: DataFrame) -> int:
    """Erase closed accounts' PII from an unbucketed table and return the number of affected rows.

    Nothing is written if no rows are affected. Otherwise an erased copy is staged first, so that
    `finish_erasure` can recover if the run is interrupted while overwriting the original.
    """
    flagged_df = lookup_join(warehouse.read(name), closed_accounts, "patron_id")
    erased_count = _filter_rows_to_erase(flagged_df).count()
    if erased_count:
        warehouse.write(
            _erased_copy_name(name),
            _nullify_pii(flagged_df).select(*warehouse.read(name).columns),
        )
        warehouse.annotate(_erased_copy_name(name), {"pending": warehouse.notes(name)})
        finish_erasure(warehouse, name)
    return erased_count


def finish_erasure(warehouse: Warehouse, name: str) -> None:
    """Overwrite a table with its staged erased copy, if one is pending. Idempotent."""
    metadata = warehouse.notes(_erased_copy_name(name)).get("pending")
    if metadata is not None:
        erased_df = warehouse.write(name, warehouse.read(_erased_copy_name(name)))
        warehouse.annotate(name, metadata)
        warehouse.write(_erased_copy_name(name), erased_df.limit(0))


def erase_bucketed(table: BucketedTable, closed_accounts: DataFrame) -> int:
    """Erase PII in the affected buckets. This also overwrites the previous update's staging copy."""
    affected_df = _filter_rows_to_erase(table.read().join(closed_accounts, "patron_id"))
    erased_count = affected_df.count()
    table.upsert(_nullify_pii(affected_df).drop("erased"))
    return erased_count


def build_erasure_report(
    tables: Mapping[str, DataFrame], closed_accounts: DataFrame
) -> DataFrame:
    """Report account closure status, row count and remaining PII value count per table and patron."""
    counts = union_all(
        df.groupBy(F.lit(name).alias("table_name"), "patron_id").agg(
            F.count("*").alias("row_count"),
            F.sum(_count_pii_values(df)).alias("personal_values"),
        )
        for name, df in tables.items()
    )
    return counts.join(closed_accounts, "patron_id", "left").selectExpr(
        "table_name",
        "patron_id",
        "erased IS NOT NULL AS erased",
        "row_count",
        "personal_values",
    )


def _erased_copy_name(name: str) -> str:
    return f"{name}_erased"


def _get_pii_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in PII_COLUMNS]


def _count_pii_values(df: DataFrame) -> Column:
    return reduce(add, (F.isnotnull(name).cast("int") for name in _get_pii_columns(df)))


def _filter_rows_to_erase(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter(F.col("erased") & (_count_pii_values(flagged_df) > 0))


def _nullify_pii(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.withColumns(
        {
            name: F.when(F.isnull("erased"), F.col(name))
            for name in _get_pii_columns(flagged_df)
        }
    )
