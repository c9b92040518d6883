"""Row count reconciliation and referential integrity checks for the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.frames import union_all
from lendmart.operators.joins import join_null_safe
from lendmart.operators.key_filters import split_by_keys
from lendmart.operators.key_sets import build_key_bitmaps, word_index
from lendmart.sources.scratch import materialize


def reconcile_row_counts(
    staging: DataFrame,
    dimensions: Mapping[str, DataFrame],
    facts: Mapping[str, DataFrame | int],
) -> DataFrame:
    """Return one row per table with its row count, the staging count, ``verdict`` and ``passed``.

    For fact tables, ``verdict`` only detects join fan-out, while ``passed`` also detects missing rows.
    Pass a precomputed row count in place of a fact table to avoid scanning it again.
    """
    staging_count = staging.agg(F.count("*")).scalar()

    def count_rows(table: DataFrame | int) -> DataFrame:
        if isinstance(table, int):
            return staging.sparkSession.sql(f"SELECT {table}L AS row_count")
        return table.selectExpr("count(*) AS row_count")

    def check_row_counts(
        tables: Mapping[str, DataFrame | int], verdict_sql: str, passed_sql: str
    ) -> DataFrame:
        counts = union_all(
            count_rows(table).selectExpr(f"'{name}' AS table_name", "row_count")
            for name, table in tables.items()
        )
        return counts.withColumn("staging_count", staging_count).selectExpr(
            "*", f"{verdict_sql} AS verdict", f"{passed_sql} AS passed"
        )

    dimension_checks = check_row_counts(
        dimensions, "if(row_count > 0, 'TABLE OK', 'TABLE EMPTY')", "row_count > 0"
    )
    fact_checks = check_row_counts(
        facts,
        "if(row_count <= staging_count, 'Row count is valid', 'Unexpectedly larger than staging')",
        "row_count > 0 AND row_count = staging_count",
    )
    return dimension_checks.unionByName(fact_checks)


def audit_foreign_keys(
    facts: DataFrame, dimension_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """For each foreign key, count the fact rows that a join to its dimension would drop or duplicate.

    ``dimension_keys`` maps each foreign key column to a single-column DataFrame of dimension keys.
    Keys are integers and are compared as 64-bit bitmap words. Facts are counted per key only for
    words containing a key that does not have exactly one match. Both sides are aggregated before
    the join to avoid skew from hot keys.
    """
    foreign_keys = facts.unpivot([], list(dimension_keys), "key_column", "key")
    primary_keys = union_all(
        keys.toDF("key").withColumn("key_column", F.lit(name))
        for name, keys in dimension_keys.items()
    )
    match_counts = primary_keys.groupBy("key_column", "key").agg(
        F.count("*").alias("matches")
    )
    bitmap_words = _validate_key_bitmaps(
        foreign_keys, match_counts.filter("matches = 1")
    )
    invalid_words = materialize(
        bitmap_words.filter("NOT sound").select("key_column", "word")
    )
    candidates, _ = split_by_keys(
        foreign_keys.select("*", word_index("key")), invalid_words
    )
    key_counts = join_null_safe(
        candidates.groupBy(candidates.columns).count(),
        invalid_words,
        invalid_words.columns,
        "left_semi",
    )
    valid_counts = bitmap_words.filter("sound").selectExpr(
        "key_column", "count", "1L AS matches"
    )
    return (
        key_counts.join(match_counts, ["key_column", "key"], "left")
        .unionByName(valid_counts, allowMissingColumns=True)
        .groupBy("key_column")
        .agg(
            F.expr("sum(count) AS fact_rows"),
            F.expr("count_if(matches IS NULL) AS unmatched_keys"),
            F.expr("min(key) FILTER (WHERE matches IS NULL) AS first_unmatched_key"),
            F.expr("sum(if(matches IS NULL, count, 0)) AS dropped_rows"),
            F.expr("sum(if(matches > 1, count, 0)) AS multiplied_rows"),
        )
        .withColumn("passed", F.expr("dropped_rows + multiplied_rows = 0"))
    )


def _validate_key_bitmaps(foreign_keys: DataFrame, valid_keys: DataFrame) -> DataFrame:
    """Return each foreign key bitmap word with its row ``count`` and ``sound`` (all its keys are valid)."""
    masks = build_key_bitmaps(valid_keys, "key", "key_column").selectExpr(
        "key_column", "word", "bits AS allowed"
    )
    joined = build_key_bitmaps(foreign_keys, "key", "key_column").join(
        masks, ["key_column", "word"], "left"
    )
    return materialize(
        joined.selectExpr(
            "key_column", "word", "count", "(bits & ~allowed) <=> 0 AS sound"
        )
    )
