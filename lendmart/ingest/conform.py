"""Bulk loads that check the integrity constraints Parquet cannot enforce."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.labels import first_matching_label
from lendmart.operators.dedup import first_positions
from lendmart.operators.frames import cached, union_all
from lendmart.operators.joins import flag_known_keys
from lendmart.schemas import BOOKS, LOANS, PATRONS, ROW_NO, Entity
from lendmart.session import run_together
from lendmart.sources.tables import Tables, parse_temporal_columns
from lendmart.sources.warehouse import Warehouse

LOADED = "loaded"


def with_defaults(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the schema columns missing from ``df``, filled with their default value or null."""
    return df.withColumns(
        {
            field.name: F.lit(entity.defaults.get(field.name)).cast(field.dataType)
            for field in entity.schema
            if field.name not in df.columns
        }
    )


def validate_rows(
    extract_df: DataFrame, entity: Entity, parent_tables: Tables
) -> DataFrame:
    """Return every raw row with an ``outcome``: the first constraint it violates, or `LOADED`.

    ``parent_tables`` is used for foreign key checks. Later occurrences of a primary key or unique
    value count as duplicates even if the first occurrence is itself rejected.
    """
    raw_df = with_defaults(extract_df, entity)
    df = parse_temporal_columns(
        raw_df.withColumn("_raw", F.struct(*raw_df.columns)), entity
    )
    df = flag_known_keys(
        df, {parent.key: parent_tables[parent] for parent in entity.parents}
    )
    for column in (entity.key, *entity.unique):
        df = df.join(
            first_positions(raw_df, column, ROW_NO, f"first_{column}"), ROW_NO, "left"
        )
    violations = {
        "missing_value": [f"{column} IS NULL" for column in entity.required],
        "repeated_key": [f"first_{entity.key} IS NULL"],
        "repeated_unique": [
            f"{column} IS NOT NULL AND first_{column} IS NULL"
            for column in entity.unique
        ],
        "missing_parent": [f"NOT known_{parent.key}" for parent in entity.parents],
    }
    conditions = {
        outcome: " OR ".join(checks) for outcome, checks in violations.items() if checks
    }
    return df.select(
        "_raw.*", first_matching_label(conditions, LOADED).alias("outcome")
    )


def load_extracts(extracts: Tables, warehouse: Warehouse) -> DataFrame:
    """Load the extracts, parent tables first, and return stored row counts by table and outcome.

    Each table is written under its own name, and its rejected rows to ``refused_<name>``.
    """
    load = partial(_load_entity, extracts, warehouse)
    parent_outcomes = run_together(
        warehouse.spark, partial(load, BOOKS), partial(load, PATRONS)
    )
    outcomes_df = union_all([*parent_outcomes, load(LOANS)])
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def _load_entity(extracts: Tables, warehouse: Warehouse, entity: Entity) -> DataFrame:
    parent_tables = {parent: warehouse.read(parent.name) for parent in entity.parents}
    with cached(validate_rows(extracts[entity], entity, parent_tables)) as validated_df:
        valid_df = validated_df.filter(f"outcome = '{LOADED}'").select(
            *entity.schema.names
        )
        invalid_df = validated_df.filter(f"outcome <> '{LOADED}'")
        loaded_df, rejected_df = run_together(
            warehouse.spark,
            lambda: warehouse.write(
                entity.name, parse_temporal_columns(valid_df, entity).to(entity.schema)
            ),
            lambda: warehouse.write(f"refused_{entity.name}", invalid_df),
        )
    outcomes_df = loaded_df.selectExpr(f"'{LOADED}' AS outcome").unionByName(
        rejected_df.select("outcome")
    )
    return outcomes_df.withColumn("table_name", F.lit(entity.name))
