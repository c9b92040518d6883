"""Community detection on a bipartite user-item graph, using label propagation and merging.

Users and items both have community labels, and the objective is bipartite modularity (Barber, 2007).
With one side's labels fixed, each node on the other side can be optimized independently, so updates
alternate between sides. Communities are merged between iterations to escape local optima (Liu and
Murata, 2010). Every step is an aggregation over all edges; item pairs are never generated.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.frames import cached
from lendmart.operators.joins import Salting, lookup_join
from lendmart.operators.ordering import number_rows
from lendmart.operators.skew import is_small, estimate_task_count
from lendmart.sources.scratch import materialize

# Stop at the first iteration that improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.002


def find_communities(
    choices: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Return each item's ``users`` count and ``community``, given distinct ``user``-``item`` pairs."""
    choices = materialize(choices)
    total = max(choices.count(), 1)
    users = _BipartiteSide(choices, "user")
    items = _BipartiteSide(choices, "item")
    edges = lookup_join(choices, items.nodes, "item").drop("item")
    edges = materialize(
        lookup_join(edges, users.nodes, "user", probe=choices).drop("user")
    )

    best_labels = item_labels = items.apart()
    best_modularity = -1.0
    with (
        _Edges.held(edges, items, users, total) as to_users,
        _Edges.held(edges, users, items, total) as to_items,
    ):
        while True:
            user_labels = to_users.follow(
                to_users.votes(
                    item_labels, materialize(_community_volumes(item_labels))
                )
            )
            user_volumes = materialize(_community_volumes(user_labels))
            with cached(to_items.votes(user_labels, user_volumes)) as votes:
                item_labels = to_items.follow(votes)
                modularity = (item_labels.agg(F.sum("gain")).first()[0] or 0) / total
                best_labels = (
                    item_labels if modularity >= best_modularity else best_labels
                )
                if modularity - best_modularity < min_gain:
                    break
                best_modularity = modularity
                item_labels = _merge_communities(
                    to_items.crossings(votes, item_labels),
                    item_labels,
                    user_volumes,
                    total,
                )
    assignments = best_labels.selectExpr(
        "node AS item_node", "degree AS users", "community"
    )
    return materialize(
        assignments.join(items.nodes, "item_node", "left").select(
            "item", "users", "community"
        )
    )


class _BipartiteSide:
    """The user or item side of the graph. ``nodes`` holds compact IDs that also encode the degree."""

    def __init__(self, choices: DataFrame, name: str):
        degrees = materialize(choices.groupBy(name).agg(F.expr("count(*) AS degree")))
        self._count = max(degrees.count(), 1)
        self.column, self.degree = f"{name}_node", f"(node div {self._count})"
        indexed_df = number_rows(degrees, [F.xxhash64(name), name], "number", first=0)
        node_id_expr = f"degree * {self._count} + number AS {self.column}"
        self.nodes = materialize(indexed_df.selectExpr(name, node_id_expr))

    def apart(self) -> DataFrame:
        """Return labels that assign each node to its own singleton community."""
        nodes = self.nodes.selectExpr(f"{self.column} AS node")
        return nodes.selectExpr(
            "node", f"{self.degree} AS degree", f"node % {self._count} AS community"
        )


class _Edges:
    """Directed edges, pre-partitioned by source node so that each label update shuffles them once.

    Labels have ``node``, ``degree`` and ``community``. A node's votes are aggregated in one partition
    unless they would skew it, in which case they are salted by community using the ``part`` column.
    """

    def __init__(
        self,
        df: DataFrame,
        salting: Salting,
        degree_expr: str,
        total: int,
        num_partitions: int,
    ):
        self._rows = df
        self._salting = salting
        self._degree = degree_expr
        self._total, self._tasks = total, num_partitions
        self._parts = (
            f"(coalesce({degree_expr}, 0) * {4 * num_partitions} div {total} + 1)"
        )

    @classmethod
    @contextmanager
    def held(
        cls,
        edges: DataFrame,
        source: _BipartiteSide,
        target: _BipartiteSide,
        total: int,
    ) -> Iterator["_Edges"]:
        """Yield the ``total`` edges from ``source`` to ``target``, cached until the context exits."""
        df = edges.selectExpr(f"{source.column} AS voter", f"{target.column} AS node")
        salting = Salting(df, ["voter"])
        num_partitions = estimate_task_count(df, total)
        # Sort by node so that the votes compress well in the shuffle output.
        salted_df = (
            salting.spread(df)
            .repartition(num_partitions, *salting.join_keys)
            .sortWithinPartitions("node")
        )
        with cached(salted_df):
            yield cls(salted_df, salting, target.degree, total, num_partitions)

    def votes(self, labels: DataFrame, volumes: DataFrame) -> DataFrame:
        """Count ``links`` per node and community, and add the community's source-side ``volume``."""
        source_labels = labels.selectExpr("node AS voter", "community")
        if is_small(volumes):
            return self._counted(source_labels).join(F.broadcast(volumes), "community")
        return self._counted(lookup_join(source_labels, volumes, "community", "inner"))

    def follow(self, votes: DataFrame) -> DataFrame:
        """Assign each node to the community with the highest ``gain``: actual minus expected links."""
        gain = f"links - double({self._degree}) * volume / {self._total}"
        return materialize(
            votes.groupBy("node", "part")
            .agg(F.expr(f"max(struct({gain} AS gain, community)) AS best"))
            .groupBy("node")
            .agg(F.expr("max(best) AS best"))
            .selectExpr("node", f"{self._degree} AS degree", "best.*")
        )

    def crossings(self, votes: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the ``links`` between different communities, with the lower ID as ``community``."""
        salted_labels = labels.selectExpr(
            "node", f"explode(sequence(0, {self._parts} - 1)) part", "community own"
        )
        return (
            votes.join(salted_labels.hint("shuffle_hash"), ["node", "part"])
            .filter("community <> own")
            .selectExpr(
                "least(community, own) AS community",
                "greatest(community, own) AS partner",
                "links",
            )
        )

    def _counted(self, source_labels: DataFrame) -> DataFrame:
        label_columns = source_labels.drop("voter").columns
        return (
            self._rows.join(
                self._salting.copied(source_labels).hint("shuffle_hash"),
                self._salting.join_keys,
            )
            .selectExpr("node", f"community % {self._parts} AS part", *label_columns)
            .repartition(self._tasks, "node", "part")
            .groupBy("node", "part", *label_columns)
            .agg(F.expr("count(*) AS links"))
        )


def _community_volumes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("community").agg(F.expr("sum(degree) AS volume"))


def _merge_communities(
    cross_edges: DataFrame, item_labels: DataFrame, user_volumes: DataFrame, total: int
) -> DataFrame:
    """Relabel items by merging each community into its highest-gain neighbour, if that is larger."""
    item_sizes = _community_volumes(item_labels).toDF("community", "items")
    user_sizes = user_volumes.toDF("community", "users")
    sizes = materialize(item_sizes.join(user_sizes, "community", "full").fillna(0))
    pair_links = materialize(
        cross_edges.groupBy("community", "partner").agg(F.expr("sum(links) AS links"))
    )
    partner_sizes = sizes.toDF("partner", "its_items", "its_users")
    gain = f"links - (double(users) * its_items + double(its_users) * items) / {total}"
    is_larger = (
        "array(its_items + its_users, partner) > array(items + users, community)"
    )
    symmetric_pairs = (
        "stack(2, community, partner, is_larger, partner, community, NOT is_larger)"
    )
    merges = materialize(
        lookup_join(
            lookup_join(pair_links, sizes, "community"),
            partner_sizes,
            "partner",
            probe=pair_links,
        )
        .selectExpr(
            "community", "partner", f"{gain} AS gain", f"{is_larger} AS is_larger"
        )
        .filter("gain > 0")
        .selectExpr(f"{symmetric_pairs} AS (community, partner, is_larger)", "gain")
        .groupBy("community")
        .agg(F.expr("max(struct(gain, partner, is_larger)) AS best"))
        .filter("best.is_larger")
        .select("community", "best.partner")
    )
    joined_df = lookup_join(item_labels, merges, "community")
    return materialize(
        joined_df.selectExpr(
            "node", "degree", "coalesce(partner, community) AS community"
        )
    )
