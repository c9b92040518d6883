"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.frames import cached
from lendmart.operators.joins import Salting
from lendmart.operators.skew import shuffle_partitions
from lendmart.sources.scratch import checkpoint, materialize


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``score`` of every ``node`` after a fixed number of iterations from uniform scores.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. Every node must appear as
    a target; a self-loop with weight 0 is enough. A dangling node (zero outgoing weight) distributes
    its score evenly across all nodes, so the scores sum to 1.
    """
    edges = materialize(edges)
    salting = Salting(edges, ["source"])
    out_weights = edges.groupBy("source").agg(F.expr("sum(weight) AS outflow"))
    transitions = (
        salting.spread(edges)
        .repartition(shuffle_partitions(edges), *salting.join_keys)
        .join(salting.copied(out_weights), salting.join_keys)
        .selectExpr(
            *salting.join_keys, "target", "if(weight = 0, 0, weight / outflow) AS share"
        )
        .sortWithinPartitions(*salting.join_keys)
    )
    inflows = checkpoint(edges.selectExpr("target AS node", "0D AS inflow").distinct())
    # Edges are partitioned and sorted once, so each iteration shuffles only scores and partial sums.
    with cached(transitions):
        for _ in range(iterations):
            scores = _scores(inflows, damping).withColumnRenamed("node", "source")
            inflows = checkpoint(
                transitions.join(salting.copied(scores), salting.join_keys)
                .groupBy(F.expr("target AS node"))
                .agg(F.expr("sum(score * share) AS inflow"))
            )
    return _scores(inflows, damping)


def _scores(inflows: DataFrame, damping: float) -> DataFrame:
    """Score each node as its damped inflow plus a uniform share of the remaining probability mass."""
    uniform_share = inflows.selectExpr(
        f"(1 - {damping}D * sum(inflow)) / count(*)"
    ).scalar()
    return inflows.select(
        "node", (F.expr(f"{damping}D * inflow") + uniform_share).alias("score")
    )
