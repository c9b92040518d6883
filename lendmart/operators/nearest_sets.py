"""Exact nearest-neighbour search over sets by Jaccard similarity.

Overlaps on *rare* members are counted directly, at a bounded cost per row. A *common* member may
appear in every set, so its sets are never self-joined. Instead, sets with the same common members
form an equivalence class (``kind``), and those overlaps are counted once per pair of classes. Among
sets with the same overlap with a class, only the smallest few can be nearest, so the rest are skipped.

The most frequent members would still pair nearly all classes. They are encoded as bitsets instead,
and the nearest sets by those members alone come from the branch-and-bound search in `nearest_bitsets`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.joins import lookup_join
from lendmart.operators.nearest_bitsets import MAX_BITS, BitsetTrie
from lendmart.operators.ordering import number_rows, top_per_group
from lendmart.operators.set_similarity import count_shared_members, member_frequencies
from lendmart.operators.skew import shuffle_partitions, estimate_task_count
from lendmart.sources.scratch import materialize

# A member that appears in more sets than this is common. Affects performance only, never results.
COMMON_MEMBER_THRESHOLD = 512

# Minimum number of members two sets must share to be neighbours.
_MIN_SHARED = 2

# Columns of a candidate pair.
_PAIR_COLUMNS = ("owner", "size", "other", "other_size", "shared")


def nearest_sets(
    memberships: DataFrame, count: int, common_threshold: int = COMMON_MEMBER_THRESHOLD
) -> DataFrame:
    """Return each set's ``count`` most similar sets among those sharing at least two members.

    Expects distinct rows of ``owner`` and ``member``. The output columns are ``owner``, ``place``,
    ``other``, ``shared`` and ``similarity``. Ties are broken by ascending ``other``.
    """
    memberships = materialize(memberships)
    sizes = materialize(
        memberships.groupBy("owner").agg(F.expr("nullif(count(owner), 0) AS size"))
    )
    non_null = memberships.filter("member IS NOT NULL")
    frequencies = materialize(member_frequencies(non_null))
    is_common = f"frequency > {common_threshold}"
    has_common, rare_pair_count = frequencies.selectExpr(
        f"any({is_common})",
        f"sum(if({is_common}, 0, frequency * (frequency - 1) div 2))",
    ).first()
    task_count = estimate_task_count(memberships, rare_pair_count or 0)
    if not has_common:
        pairs = _symmetrize_pairs(
            _count_rare_overlaps(non_null, sizes.select("size", "owner"), task_count)
        )
    else:
        common = materialize(frequencies.filter(is_common).select("member"))
        rare = lookup_join(non_null, common, "member", "left_anti")
        classes = _SetClasses(
            lookup_join(
                lookup_join(non_null, common, "member", "left_semi"), sizes, "owner"
            )
        )
        # A pair may come from several searches. At least one has its full overlap, so take the max.
        pairs = (
            _top_matches(
                _symmetrize_pairs(
                    classes.pairs_with_rare_members(rare, sizes, task_count)
                ),
                count,
            )
            .select(*_PAIR_COLUMNS)
            .unionByName(classes.best_by_common_members(count))
            .groupBy(*_PAIR_COLUMNS[:-1])
            .agg(F.expr("max(shared) AS shared"))
        )
    return _top_matches(pairs, count).select(
        "owner", "place", "other", "shared", "similarity"
    )


class _SetClasses:
    """Equivalence classes of sets with the same common members.

    A class is identified by its lowest ``owner``, stored as ``kind``. Its ``bits`` encode the most
    frequent members; the remaining common members are *listed* as rows.
    """

    def __init__(self, common: DataFrame):
        common = materialize(common)
        order = [F.desc("frequency"), "member"]
        bit_positions = materialize(
            member_frequencies(common)
            .orderBy(*order)
            .limit(MAX_BITS)
            .select(
                "member", (F.row_number().over(Window.orderBy(*order)) - 1).alias("bit")
            )
        )
        self._width = bit_positions.count()
        common = common.join(F.broadcast(bit_positions), "member", "left")
        # Fingerprint each set by XORing 180 bits of its member digests, to avoid collecting members.
        digest = "sha2(string(member), 256)"
        parts = (
            f"bit_xor(bigint(conv(substr({digest}, {start}, 15), 16, 10)))"
            for start in (1, 16, 31)
        )
        sets = materialize(
            common.groupBy("owner", "size").agg(
                F.expr(f"concat_ws(':', {', '.join(parts)}) AS fingerprint"),
                F.expr("count_if(bit IS NULL) AS listed"),
                F.expr("coalesce(bit_or(shiftleft(1L, bit)), 0) AS bits"),
            )
        )
        class_ids = sets.groupBy("fingerprint").agg(F.expr("min(owner) AS kind"))
        self._sets = materialize(
            lookup_join(sets, class_ids, "fingerprint").drop("fingerprint")
        )
        representatives = self._sets.filter("owner = kind").select(
            "owner", "listed", "bits"
        )
        self._listed = materialize(
            lookup_join(common.filter("bit IS NULL"), representatives, "owner", "inner")
        )

    def pairs_with_rare_members(
        self, rare: DataFrame, sizes: DataFrame, task_count: int
    ) -> DataFrame:
        """Return the full overlap of each candidate pair that shares a rare member."""
        enriched = sizes.join(self._sets.drop("size"), "owner", "left")
        sets = enriched.select("listed", "size", "kind", "owner", "bits")
        pairs = _count_rare_overlaps(
            rare, sets, task_count, has_common="listed IS NOT NULL"
        ).withColumn(
            "shared", F.expr("shared + coalesce(bit_count(bits & other_bits), 0)")
        )
        pairs = materialize(pairs.filter(f"shared >= {_MIN_SHARED} OR listed > 0"))
        class_pairs = (
            pairs.filter("listed > 0")
            .selectExpr("kind AS small", "other_kind AS large")
            .distinct()
        )
        overlaps = materialize(
            count_shared_members(class_pairs, self._listed).toDF(
                "kind", "other_kind", "common"
            )
        )
        return lookup_join(pairs, overlaps, ["kind", "other_kind"]).withColumn(
            "shared", F.expr("shared + coalesce(common, 0)")
        )

    def best_by_common_members(self, count: int) -> DataFrame:
        """Return each set's top candidates based on common members only."""
        # Keep one extra candidate because a set may match itself.
        smallest_first = ["other_size", "other"]
        limit = count + 1
        sets = self._sets.selectExpr(
            "kind AS other_kind", "owner AS other", "size AS other_size"
        )
        smallest = top_per_group(sets, ["other_kind"], smallest_first, limit)
        candidates = lookup_join(
            self._overlapping_kinds(), smallest, "other_kind", "inner"
        )
        top_candidates = top_per_group(
            candidates, ["kind", "shared"], smallest_first, limit
        )
        listed_matches = lookup_join(
            self._sets, top_candidates, "kind", "inner"
        ).select(*_PAIR_COLUMNS)
        trie = BitsetTrie(
            self._sets.select("owner", "size", "bits"), self._width, _MIN_SHARED
        )
        return listed_matches.unionByName(trie.nearest(limit)).filter("owner <> other")

    def _overlapping_kinds(self) -> DataFrame:
        """Return the full overlap of class pairs that share a listed member, in both directions."""
        postings = self._listed.selectExpr(
            "member", "struct(listed, owner, bits) AS small"
        )
        repartitioned = postings.repartition(shuffle_partitions(postings), "small")
        class_pairs = (
            lookup_join(
                repartitioned,
                postings.toDF("member", "large"),
                "member",
                "inner",
                probe=postings,
            )
            .filter("small <= large")
            .selectExpr(
                "small.owner AS small",
                "large.owner AS large",
                "bit_count(small.bits & large.bits) AS in_bits",
            )
            .distinct()
        )
        overlaps = count_shared_members(
            materialize(class_pairs), self._listed
        ).selectExpr(
            "stack(2, small, large, large, small) AS (kind, other_kind)",
            "shared + in_bits AS shared",
        )
        return materialize(overlaps.distinct())


def _count_rare_overlaps(
    rare: DataFrame, sets: DataFrame, task_count: int, has_common: str = "false"
) -> DataFrame:
    """Count the rare members shared by each pair of ``sets`` and attach the columns of both sets.

    Sets are numbered by sorting on their columns, which must put those satisfying ``has_common``
    last. Each set receives the higher numbers it co-occurs with as arrays and counts them within one
    task. As a result, only candidate pairs are shuffled and the largest sets receive the least data.
    """
    numbered = materialize(number_rows(sets, sets.columns, "number"))
    set_count, rare_only_count = numbered.selectExpr(
        "count(*)", f"count_if(NOT ({has_common}))"
    ).first()
    set_numbers = numbered.select(
        "owner", F.col("number").cast("int" if set_count < 2**31 else "long")
    )
    pairs = materialize(
        lookup_join(rare, set_numbers, "owner", null_safe=True)
        # Repartition explicitly: Spark's partition sizing ignores the fan-out that follows.
        .repartition(shuffle_partitions(rare), "member")
        .groupBy("member")
        .agg(F.sort_array(F.collect_list("number")).alias("holders"))
        .selectExpr(
            "holders",
            "posexplode(slice(holders, 1, size(holders) - 1)) AS (at, number)",
        )
        .selectExpr(
            "bigint(number) AS number",
            "slice(holders, at + 2, size(holders)) AS higher",
        )
        .repartition(task_count, "number")
        .selectExpr("number", "explode(higher) AS other_number")
        .groupBy("number", F.expr("bigint(other_number) AS other_number"))
        .agg(F.expr("count(*) AS shared"))
        .filter(f"shared >= {_MIN_SHARED} OR number > {rare_only_count}")
        .join(numbered, "number", "left")
        .drop("number")
    )
    other_sets = numbered.toDF(
        *("other" if name == "owner" else f"other_{name}" for name in numbered.columns)
    )
    return lookup_join(pairs, other_sets, "other_number").drop("other_number")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, owner, size, other, other_size, other, other_size, owner, size)"
        " AS (owner, size, other, other_size)",
        "shared",
    )


def _top_matches(pairs: DataFrame, count: int) -> DataFrame:
    scored = pairs.filter(f"shared >= {_MIN_SHARED}").withColumn(
        "similarity", F.expr("shared / (size + other_size - shared)")
    )
    return top_per_group(scored, ["owner"], [F.desc("similarity"), "other"], count)
