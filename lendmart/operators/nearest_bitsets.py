"""Exact nearest-neighbour search for sets whose shareable members fit in a 64-bit bitset.

Sets are indexed in a trie by bit prefix. Each node stores the minimum size and maximum bit count of
the sets in its subtree, which gives an upper bound on their similarity to any query set. A beam
search first finds approximate top-k neighbours. A branch-and-bound pass then prunes only nodes whose
bound is below the k-th similarity found, so the result is exact.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.joins import lookup_join
from lendmart.operators.ordering import top_per_group
from lendmart.operators.skew import shuffle_partitions
from lendmart.sources.scratch import materialize

MAX_BITS = 60

_BITS_PER_LEVEL = 5
# Number of nodes the beam search keeps per requested neighbour.
_BEAM_WIDTH = 4
_QUERY_COLUMNS = ("bits", "size")


class BitsetTrie:
    """A trie over sets given as ``owner``, ``size`` and ``bits``, using the lowest ``width`` bits."""

    def __init__(self, sets: DataFrame, width: int, min_shared: int):
        self._sets = materialize(sets.filter(f"bit_count(bits) >= {min_shared}"))
        self._min_shared = min_shared
        depths = range(_BITS_PER_LEVEL, width + _BITS_PER_LEVEL, _BITS_PER_LEVEL)
        self._masks = [2**depth - 1 for depth in depths]

    def nearest(self, count: int) -> DataFrame:
        """Return each set's ``count`` nearest neighbours by shared bits, possibly including itself.

        The output columns are ``owner``, ``size``, ``other``, ``other_size`` and ``shared``.
        """
        return lookup_join(
            self._sets,
            _top_matches(self.contenders(count), count),
            _QUERY_COLUMNS,
            "inner",
        ).select("owner", "size", "other", "other_size", "shared")

    def contenders(self, count: int) -> DataFrame:
        """Return the unpruned candidates (``other``) for each distinct ``bits`` and ``size``."""

        def prune_to_beam(nodes: DataFrame) -> DataFrame:
            return top_per_group(
                nodes, _QUERY_COLUMNS, [F.desc("bound"), "prefix"], _BEAM_WIDTH * count
            )

        queries = materialize(self._sets.select(*_QUERY_COLUMNS).distinct())
        beam_matches = _top_matches(self._descend(queries, prune_to_beam, count), count)
        thresholds = beam_matches.filter(f"place = {count}").selectExpr(
            *_QUERY_COLUMNS, "similarity AS bar"
        )
        with_thresholds = queries.join(thresholds, list(_QUERY_COLUMNS), "left").fillna(
            {"bar": 0.0}
        )
        return self._descend(
            with_thresholds, lambda nodes: nodes.filter("bound >= bar"), count
        )

    def _descend(
        self, queries: DataFrame, prune: Callable[[DataFrame], DataFrame], count: int
    ) -> DataFrame:
        frontier = queries.selectExpr("*", "0L AS parent")
        parent_mask = 0
        for mask in self._masks:
            # Repartition explicitly: Spark's partition sizing ignores the fan-out at each level.
            repartitioned = materialize(frontier).repartition(
                shuffle_partitions(queries), *_QUERY_COLUMNS
            )
            max_shared = f"bit_count(bits & prefix) + least(bit_count(bits & ~{mask}L), most_below)"
            min_unshared = (
                "greatest(bit_count(prefix & ~bits) + least_own, least_size - shared)"
            )
            children = (
                lookup_join(
                    repartitioned, self._nodes(mask, parent_mask), "parent", "inner"
                )
                .withColumn("shared", F.expr(max_shared))
                .filter(f"shared >= {self._min_shared}")
                .withColumn("bound", F.expr(f"shared / (size + {min_unshared})"))
            )
            frontier = prune(children).selectExpr(*queries.columns, "prefix AS parent")
            parent_mask = mask

        # Among sets with identical bits, only the `count` smallest can be nearest neighbours.
        leaves = self._sets.selectExpr(
            "bits AS parent", "owner AS other", "size AS other_size"
        )
        smallest = top_per_group(
            leaves, ["parent"], ["other_size", "other"], count
        ).drop("place")
        return (
            lookup_join(materialize(frontier), materialize(smallest), "parent", "inner")
            .withColumn("shared", F.expr("bigint(bit_count(bits & parent))"))
            .withColumn("similarity", F.expr("shared / (size + other_size - shared)"))
        )

    def _nodes(self, mask: int, parent_mask: int) -> DataFrame:
        return materialize(
            self._sets.groupBy(F.expr(f"bits & {mask}L AS prefix"))
            .agg(
                F.expr("min(size) AS least_size"),
                F.expr("min(size - bit_count(bits)) AS least_own"),
                F.expr(f"max(bit_count(bits & ~{mask}L)) AS most_below"),
            )
            .withColumn("parent", F.expr(f"prefix & {parent_mask}L"))
        )


def _top_matches(pairs: DataFrame, count: int) -> DataFrame:
    return top_per_group(pairs, _QUERY_COLUMNS, [F.desc("similarity"), "other"], count)
