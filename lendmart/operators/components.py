"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.joins import lookup_join
from lendmart.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the lowest node in its component.

    Roots have no row of their own. Each iteration rewires edges towards lower nodes without
    increasing the edge count, and a chain of n nodes converges in about log n iterations.
    """
    edges = materialize(
        edge_list.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), probe=edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if lower."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_neighbours, "root", shuffled=True)
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, probe: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges), "node", "inner", probe=probe, shuffled=True
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_higher)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(is_higher) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
