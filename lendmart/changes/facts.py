"""Build rows for the incrementally maintained loan fact table, using stable surrogate keys."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal
from lendmart.functions.loans import first_whole_day
from lendmart.mart.dimensions import assign_new_member_keys
from lendmart.mart.facts import FACT_COLUMNS, with_surrogate_keys, with_loan_measures
from lendmart.operators.joins import join_null_safe
from lendmart.operators.key_filters import semi_join_keys
from lendmart.schemas import LOANS
from lendmart.sources.bucketed import BucketedTable
from lendmart.sources.scratch import materialize
from lendmart.sources.tables import parse_temporal_columns

# Start date used to recompute the duration of an open loan; null for all other loans.
OPEN_SINCE = "open_since"


@dataclass(frozen=True)
class StoredDimension:
    """A dimension table with ``<name>_id`` and ``<name>_key``, plus source attributes for new members."""

    name: str
    table: BucketedTable
    attributes: DataFrame

    def keys(self) -> DataFrame:
        """Return the ID and surrogate key of every member."""
        key_col = f"{self.name}_key"
        return (
            self.table.read()
            .filter(f"{key_col} IS NOT NULL")
            .select(f"{self.name}_id", key_col)
        )

    def admit(self, loans: DataFrame, batch_col: str) -> None:
        """Upsert a member with a new surrogate key for each ID in ``loans`` that lacks one, including null.

        Keys are assigned in order of each ID's minimum ``batch_col`` value, then by ID.
        Existing placeholder rows without a key keep their non-attribute columns.
        """
        id_col = f"{self.name}_id"
        key_col = f"{self.name}_key"
        ids = loans.groupBy(id_col).agg(
            F.struct(F.min(batch_col), id_col).alias("turn")
        )
        new_members = materialize(
            assign_new_member_keys(
                self.keys(), ids, id_col, key_col, order="turn"
            ).drop("turn")
        )
        if new_members.isEmpty():
            return
        placeholders = self.table.read(new_members).drop(
            key_col, *self.attributes.drop(id_col).columns
        )
        enriched = new_members.join(
            semi_join_keys(self.attributes, new_members.select(id_col)), id_col, "left"
        )
        self.table.upsert(join_null_safe(enriched, placeholders, [id_col], "left"))


def build_fact_rows(
    loans: DataFrame,
    dimensions: list[StoredDimension],
    run_time: datetime,
    *passthrough_cols: str,
) -> DataFrame:
    """Build a fact row for each raw loan, including `OPEN_SINCE` and ``passthrough_cols``."""
    key_lookups = {dimension.name: dimension.keys() for dimension in dimensions}
    open_since = F.when(F.isnull("return_date"), first_whole_day())
    # Compute the measures after the key lookups to keep them out of the shuffle.
    facts = with_loan_measures(
        with_surrogate_keys(parse_temporal_columns(loans, LOANS), **key_lookups),
        run_time,
    )
    return facts.select(*FACT_COLUMNS, open_since.alias(OPEN_SINCE), *passthrough_cols)


def days_loaned_as_of(run_time: datetime) -> Column:
    """Return a fact row's days loaned, counting open loans up to the start of the run date."""
    return F.expr(
        f"coalesce(datediff({date_literal(run_time)}, {OPEN_SINCE}), days_loaned)"
    )
