"""Filter a large table by key while avoiding a shuffle of most non-matching rows.

Key sets too large to broadcast are hashed into a size-bounded Bloom filter, which is broadcast
instead. It rules out most rows before the shuffle, so only candidates reach the exact join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.frames import with_column_evaluated_once
from lendmart.operators.joins import join_null_safe
from lendmart.operators.skew import is_small

# Maximum number of 64-bit words in the broadcast Bloom filter. A more saturated filter has more
# false positives but never changes the result.
_WORDS = 2**20
_CANDIDATE_COLUMN = "_suspect"


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    if _should_prefilter(df, keys):
        df = (
            _flag_candidates(df, keys).filter(_CANDIDATE_COLUMN).drop(_CANDIDATE_COLUMN)
        )
    return join_null_safe(df, keys.distinct(), keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of `semi_join_keys`."""
    if not _should_prefilter(df, keys):
        return join_null_safe(df, keys.distinct(), keys.columns, "left_anti")
    flagged = _flag_candidates(df, keys)
    false_positives = join_null_safe(
        flagged.filter(_CANDIDATE_COLUMN), keys.distinct(), keys.columns, "left_anti"
    )
    return (
        flagged.filter(f"NOT {_CANDIDATE_COLUMN}")
        .unionByName(false_positives)
        .drop(_CANDIDATE_COLUMN)
    )


def split_by_keys(df: DataFrame, *key_tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key table and rows that match none (null-safe).

    The first DataFrame contains every match plus some false positives. Key columns must have the
    same data types as in ``df``.
    """
    flags = [f"{_CANDIDATE_COLUMN}_{index}" for index in range(len(key_tables))]
    for flag, keys in zip(flags, key_tables):
        df = _flag_candidates(df, keys).withColumnRenamed(_CANDIDATE_COLUMN, flag)
    is_candidate = F.expr(" OR ".join(flags))
    return df.filter(is_candidate).drop(*flags), df.filter(~is_candidate).drop(*flags)


def _should_prefilter(df: DataFrame, keys: DataFrame) -> bool:
    # Key types must match because equal values of different types hash differently.
    return (
        set(keys.dtypes) <= set(df.dtypes) and not is_small(df) and not is_small(keys)
    )


def _flag_candidates(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Flag rows that pass a Bloom filter on ``keys``: every match plus some false positives."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod({key_hash}, {_WORDS})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    all_bits_set = F.expr(f"(({mask}) & ~coalesce(_bits, 0)) = 0")
    # The generator also prevents Spark from reordering the exact join ahead of this one.
    return with_column_evaluated_once(joined, _CANDIDATE_COLUMN, all_bits_set).drop(
        "_word", "_bits"
    )
