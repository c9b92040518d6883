"""Allocate exact block quotas to equal-sized shards, as a global random shuffle would.

Each tree node holds a range of shards and the block count allocated to it from each source. Its left
child gets a multivariate hypergeometric sample of the blocks and its right child the rest (Sanders et
al., 2018). Samples depend only on the seed and the node, so nodes split in parallel and task retries
are deterministic. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.llm.columns import bind_once, deterministic_uniform

# Maximum sources per tree. Sources are grouped into panels with one tree each to bound node size.
SOURCES_PER_PANEL = 256

_LEVELS_PER_SHUFFLE = 6
# The probability mass beyond this many standard deviations from the mean is less than 1e-20.
_MAX_STDDEVS = 12


def allocate_quotas(
    quotas_df: DataFrame,
    num_shards: int,
    seed: int,
    panel_sources: int = SOURCES_PER_PANEL,
) -> DataFrame:
    """Split each ``source_no``'s ``quota`` into one range of draws per shard.

    The result has ``shard``, ``source_no``, ``quota``, ``first_draw`` and ``draws``. A source's
    ranges partition ``[0, quota)``, and shard totals differ by at most one block.
    """
    panel = F.expr(f"source_no div {panel_sources}").alias("panel")
    share = F.expr("struct(source_no, quota, 0L AS first_draw, quota AS draws)")
    cumulative_blocks = F.sum("blocks").over(Window.orderBy("panel"))
    nodes_df = (
        quotas_df.filter("quota > 0")
        .groupBy(panel)
        .agg(
            F.sort_array(F.collect_list(share)).alias("shares"),
            F.sum("quota").alias("blocks"),
        )
        .select(
            (cumulative_blocks - F.col("blocks")).alias("blocks_before"),
            cumulative_blocks.alias("blocks_through"),
            F.lit(0).cast("long").alias("low"),
            F.lit(num_shards).cast("long").alias("high"),
            "shares",
        )
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_SHUFFLE == 0:
            nodes_df = nodes_df.repartition("blocks_before", "low")
        nodes_df = _split_nodes(nodes_df, num_shards, seed)
    return nodes_df.select(F.col("low").alias("shard"), F.inline("shares"))


def sample_hypergeometric(
    successes: Column, population: Column, sample_size: Column, key: Column
) -> Column:
    """Sample the success count in ``sample_size`` draws without replacement from ``population`` items.

    Uses weighted reservoir sampling: each possible count in turn replaces the selection according to
    its share of the cumulative probability. This only requires the ratio of adjacent probabilities.
    """
    rate = successes / population
    stddev = F.sqrt(sample_size * rate * (1 - rate) * (1 - sample_size / population))
    margin = _MAX_STDDEVS * (stddev + 2)
    min_count = F.greatest(
        F.lit(0),
        sample_size - (population - successes),
        F.floor(sample_size * rate - margin),
    )
    max_count = F.least(successes, sample_size, F.ceil(sample_size * rate + margin))

    def update_reservoir(acc: Column, count: Column) -> Column:
        pmf_ratio = (count / (successes - count + 1)) * (
            (population - successes - sample_size + count) / (sample_size - count + 1)
        )
        odds = 1 + acc.odds * pmf_ratio
        chosen = F.when(deterministic_uniform(key, count) * odds < 1, count).otherwise(
            acc.chosen
        )
        return F.struct(odds.alias("odds"), chosen.alias("chosen"))

    initial_state = F.expr("struct(0D AS odds, 0L AS chosen)")
    return F.aggregate(
        F.sequence(min_count, max_count), initial_state, update_reservoir
    ).chosen


def _split_nodes(nodes_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each node into two children. A single-shard node passes through as its own right child."""
    with_midpoint_df = nodes_df.withColumn("middle", F.expr("(low + high) div 2"))
    total_blocks = F.expr("aggregate(shares, 0L, (sum, share) -> sum + share.draws)")
    key = F.xxhash64(F.lit(seed), "blocks_before", "low", "high")
    left_counts = _sample_multivariate_hypergeometric(
        F.col("shares"), total_blocks, _count_left_blocks(num_shards), key
    )

    def build_children(counts: Column) -> Column:
        left = F.zip_with(
            "shares", counts, lambda share, count: share.withField("draws", count)
        )
        right = F.zip_with(
            "shares",
            counts,
            lambda share, count: share.withField(
                "draws", share.draws - count
            ).withField("first_draw", share.first_draw + count),
        )
        return F.array(_node("low", "middle", left), _node("middle", "high", right))

    children_df = with_midpoint_df.select(
        "blocks_before",
        "blocks_through",
        F.inline(bind_once(left_counts, build_children)),
    )
    return children_df.filter("size(shares) > 0")


def _node(low_col: str, high_col: str, shares: Column) -> Column:
    nonzero_shares = F.filter(shares, lambda share: share.draws > 0)
    return F.struct(
        F.col(low_col).alias("low"),
        F.col(high_col).alias("high"),
        nonzero_shares.alias("shares"),
    )


def _count_left_blocks(num_shards: int) -> Column:
    """Count the blocks of a panel that a global round-robin assignment would give the left child."""

    def count_in_prefix(blocks_col: str) -> Column:
        return F.expr(
            f"({blocks_col} div {num_shards}) * (middle - low)"
            f" + least(greatest({blocks_col} % {num_shards} - low, 0), middle - low)"
        )

    return count_in_prefix("blocks_through") - count_in_prefix("blocks_before")


def _sample_multivariate_hypergeometric(
    shares: Column, population: Column, sample_size: Column, key: Column
) -> Column:
    """Sample a count per source using sequential hypergeometric draws from the remaining population."""

    def sample_source(acc: Column, share: Column) -> Column:
        count = sample_hypergeometric(
            share.draws, acc.total, acc.drawn, F.xxhash64(key, share.source_no)
        )
        return bind_once(
            count,
            lambda sampled_count: F.struct(
                (acc.total - share.draws).alias("total"),
                (acc.drawn - sampled_count).alias("drawn"),
                F.array_append(acc.counts, sampled_count).alias("counts"),
            ),
        )

    empty_counts = F.array().cast("array<long>").alias("counts")
    initial_state = F.struct(
        population.alias("total"), sample_size.alias("drawn"), empty_counts
    )
    return F.aggregate(shares, initial_state, sample_source).counts
