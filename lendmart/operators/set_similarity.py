"""Exact Jaccard similarity between sets, each given as distinct rows of ``owner`` and ``member``.

Sets are never collected into a single row, so a set may be as large as the table.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.joins import lookup_join
from lendmart.operators.ordering import OrderedGroups
from lendmart.sources.scratch import materialize

_SIGNATURE_WORDS = 2


def find_similar_set_pairs(
    memberships: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return all pairs of sets with size >= ``min_size`` and similarity >= ``threshold``.

    The output columns are ``owner`` < ``other``, ``shared`` and ``similarity``. Candidates come from
    prefix filtering (Xiao et al., 2008): with members ordered rarest first, similar sets must overlap
    in their prefixes, which avoids pairing on common members. A bitmap filter then prunes most
    candidates before verification (Sandes et al., 2020).
    """
    signature_columns = [f"bits_{index}" for index in range(_SIGNATURE_WORDS)]
    memberships = materialize(memberships)
    sets = memberships.groupBy("owner").agg(
        F.expr("count(*) AS size"),
        *(
            F.expr(f"bit_xor(shiftleft(1L, hash('{name}', member))) AS {name}")
            for name in signature_columns
        ),
    )
    df = lookup_join(memberships, sets.filter(f"size >= {min_size}"), "owner", "inner")
    df = materialize(
        lookup_join(df, member_frequencies(memberships), "member", probe=memberships)
    )
    rarest_first = OrderedGroups(["owner"], ["frequency", "member"])
    df = rarest_first.running_total(rarest_first.split(df), "position", F.lit(1))
    df = df.filter("frequency > 1").selectExpr(
        "member",
        f"struct(size, owner, size - position + 1 AS rest, {', '.join(signature_columns)}) AS side",
    )

    # Sets of sizes a and b are similar if overlap >= (a + b) * numerator / (numerator + denominator).
    numerator, denominator = threshold.as_integer_ratio()
    size_sum = "(small.size + large.size)"
    hamming_distances = ", ".join(
        f"bit_count(small.{name} ^ large.{name})" for name in signature_columns
    )
    large_prefixes = df.filter(f"side.rest * {denominator} >= side.size * {numerator}")
    small_prefixes = df.filter(
        f"side.rest * {numerator + denominator} >= side.size * {2 * numerator}"
    )
    candidates = (
        lookup_join(
            large_prefixes.toDF("member", "large"),
            small_prefixes.toDF("member", "small"),
            "member",
            "inner",
        )
        .filter("(small.size, small.owner) < (large.size, large.owner)")
        .filter(
            f"least(small.rest, large.rest) * {numerator + denominator} >= {size_sum} * {numerator}"
        )
        .filter(
            f"greatest({hamming_distances}) * {numerator + denominator} <= {size_sum} * {denominator - numerator}"
        )
        .selectExpr(
            "small.owner AS small", "large.owner AS large", f"{size_sum} AS sizes"
        )
        .distinct()
    )
    return (
        count_shared_members(materialize(candidates), memberships)
        .filter(f"shared * {numerator + denominator} >= sizes * {numerator}")
        .selectExpr(
            "least(small, large) AS owner",
            "greatest(small, large) AS other",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )


def member_frequencies(memberships: DataFrame) -> DataFrame:
    """Return each member's ``frequency``, the number of sets that contain it."""
    return memberships.groupBy("member").agg(F.expr("count(*) AS frequency"))


def count_shared_members(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``shared``, the intersection size of ``small`` and ``large``, dropping disjoint pairs."""
    small_members, large_members = (
        memberships.selectExpr(f"owner AS {side}", "member")
        for side in ("small", "large")
    )
    return (
        lookup_join(small_members, pairs, "small", "inner")
        .join(large_members, ["large", "member"], "left_semi")
        .groupBy(*pairs.columns)
        .agg(F.expr("count(*) AS shared"))
    )
