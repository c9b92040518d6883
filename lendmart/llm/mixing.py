"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

Each source's documents are concatenated in a seeded order, repeated if needed, and truncated at the
source's target size. Splitting that stream into blocks gives the source an exact block quota.
`splitting_tree` allocates the quotas across shards; each shard then samples its own range of the
source's permuted blocks and shuffles their documents. Text is only shuffled in the final step.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.llm.columns import row_key, unused_column_name, words
from lendmart.llm.runtime import settle
from lendmart.llm.splitting_tree import allocate_quotas
from lendmart.operators.joins import Salting, join_null_safe
from lendmart.operators.ordering import top_per_group
from lendmart.operators.skew import shuffle_partitions

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_PRIME = 2**61 - 1
_DUPLICATE_BATCH_SIZE = 1 << 10


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. Sizes are measured in words, delimited by ASCII whitespace.

    ``weights`` is either a source-to-weight mapping, which excludes unlisted sources, or a sequence
    cycled over the sources in code point order, nulls last. The total budget is ``volume`` times
    the corpus size. Each source is capped at ``max_epochs`` times its own size, and the excess is
    redistributed to the other sources by weight.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A mixture plan, backed by narrow materialized tables.

    ``sources`` has each source's ``source_size``, ``target`` and block ``quota``. ``usage`` has
    every input row's ``doc_id``, ``source``, ``size``, ``copies`` and ``taken`` words, with the size
    and target of its source. ``placements`` has the ``shard`` and ``position`` of every copy.
    """

    sources: DataFrame
    usage: DataFrame
    placements: DataFrame


def plan_mixture(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Compute how many times each document is sampled, and the shard and position of each copy.

    Documents are never split, so a source misses its target by at most half a document. Null is
    treated as its own source. Null or blank text has size 0 and is never sampled. Duplicate rows
    count as separate documents, each with its own position in the order. The plan depends on the
    rows and the seed, not on the input partitioning.
    """
    sizes_df = settle(_compute_document_sizes(documents))
    sources_df = settle(_allocate_source_targets(sizes_df, config))
    offsets_df = settle(_assign_word_offsets(sizes_df, sources_df, config.seed))
    n_blocks = sources_df.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(-(-n_blocks // config.shard_blocks), 1)

    blocks_df = _sample_blocks(
        settle(allocate_quotas(sources_df, n_shards, config.seed)), config.seed
    )
    copy_keys = ("source_no", "start", "epoch")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), *copy_keys), *copy_keys
    )
    placements_df = settle(
        _generate_copies(offsets_df, config)
        .join(blocks_df, ["source_no", "block"])
        .withColumn("position", F.row_number().over(shard_window) - 1)
    )
    copy_counts_df = placements_df.groupBy("key", "start").agg(
        F.count("*").alias("copies")
    )
    usage_df = offsets_df.join(copy_counts_df, ["key", "start"], "left").selectExpr(
        "key.id AS doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "coalesce(copies, 0) AS copies",
        "coalesce(copies, 0) * size AS taken",
    )
    return Mixture(sources_df, usage_df, placements_df)


def mix_documents(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    placement_col: str | None = None,
) -> DataFrame:
    """Return one full document row for each copy sampled by `plan_mixture`.

    Each shard is in a single partition, in its shuffled order, ready to be written. If set,
    ``placement_col`` names an added struct column with each row's ``shard`` and ``position``. Rows
    with the same id, text and source are all output as copies of one representative row.
    """
    key_col = unused_column_name(documents, "_key")
    rank_col = unused_column_name(documents, "_twin")
    sort_col = placement_col or unused_column_name(documents, "_place")
    placements_df = plan_mixture(documents, config).placements.select(
        F.col("key").alias(key_col), F.struct("shard", "position").alias(sort_col)
    )
    keyed_df = documents.drop(sort_col).withColumn(key_col, _key())
    salting = Salting(placements_df, [key_col])
    replicated_df = salting.copied(
        top_per_group(keyed_df, [key_col], [key_col], 1, rank_col)
    )
    mixed_df = replicated_df.join(
        salting.spread(placements_df), salting.join_keys
    ).drop(*salting.join_keys, rank_col)
    sorted_df = mixed_df.repartition(F.col(sort_col).shard).sortWithinPartitions(
        sort_col
    )
    return sorted_df if placement_col else sorted_df.drop(sort_col)


def _key() -> Column:
    return row_key("doc_id", "text", "source")


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``source`` and ``size``, plus a ``twin`` index to distinguish duplicates.

    Duplicates are pre-aggregated before the shuffle, then numbered in batches across many tasks.
    """
    word_count = F.size(words(F.col("text"))).cast("long")
    sizes_df = documents.select(_key().alias("key"), "source", word_count.alias("size"))
    counts_df = sizes_df.groupBy(*sizes_df.columns).count()
    batches_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_DUPLICATE_BATCH_SIZE})) AS first"
    )
    index_expr = f"explode(sequence(first, least(first + {_DUPLICATE_BATCH_SIZE}, count) - 1)) AS twin"
    return batches_df.repartition("key", "first").selectExpr(
        *sizes_df.columns, index_expr
    )


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    )
    mapped_weight = F.try_element_at(
        weight_map.cast("map<string, double>"), F.col("source")
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        F.nvl(mapped_weight, F.lit(0.0))
    )


def _allocate_source_targets(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate targets by water-filling: each source gets its weight times a common level, up to its cap.

    Assuming the first k sources to saturate are capped, splitting the remaining budget among the
    others gives a candidate level. The true level is the maximum. Windows run over one row per source.
    """
    sources_df = (
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", _source_weight(config.weights))
    )
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * config.max_epochs
    ).otherwise(0)
    asc_window = Window.orderBy(F.try_divide(cap, F.col("weight")), "source_no")
    desc_window = Window.orderBy(
        F.try_divide(cap, F.col("weight")).desc(), F.desc("source_no")
    )
    budget = F.sum("source_size").over(Window.partitionBy()) * float(config.volume)
    remaining = budget - (F.sum(cap).over(asc_window) - cap)
    levels_df = sources_df.withColumn(
        "level", F.try_divide(remaining, F.sum("weight").over(desc_window))
    )
    target = F.least(
        cap.cast("double"), F.col("weight") * F.max("level").over(Window.partitionBy())
    )
    return (
        levels_df.withColumn("target", target)
        .withColumn("quota", F.ceil(F.col("target") / config.block_words))
        .drop("level")
    )


def _assign_word_offsets(
    sizes_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Add ``start``, each row's word offset in its source's seeded order, and the source's columns.

    Rows are bucketed by the leading bits of the sort hash to parallelize a large source's prefix sum.
    """
    slice_bits = shuffle_partitions(sizes_df).bit_length() + 1
    sort_hash = F.xxhash64(F.lit(seed), "key", "twin")
    sliced_df = sizes_df.withColumns(
        {"turn": sort_hash, "slice": F.shiftright(sort_hash, 64 - slice_bits)}
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    )
    slice_offsets_df = (
        sliced_df.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .select(
            "source", "slice", (cumulative_words - F.col("words")).alias("slice_start")
        )
    )
    slice_window = (
        Window.partitionBy("source", "slice")
        .orderBy("turn", "key", "twin")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = join_null_safe(
        sliced_df,
        join_null_safe(slice_offsets_df, sources_df, ["source"]),
        ["source", "slice"],
    )
    start = F.col("slice_start") + F.sum("size").over(slice_window) - F.col("size")
    return joined_df.withColumn("start", start).drop(
        "twin", "turn", "slice", "slice_start", "weight"
    )


def _generate_copies(offsets_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Generate the copies whose midpoint is below the source's target, assigned to blocks by midpoint."""
    return (
        offsets_df.filter("size > 0")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumn("middle", F.expr("epoch * source_size + start + size / 2"))
        .filter("middle < target")
        .withColumn("block", F.floor(F.col("middle") / config.block_words))
        .select("key", "source_no", "start", "epoch", "block")
    )


def _sample_blocks(allocations_df: DataFrame, seed: int) -> DataFrame:
    """Map each shard's range of draws to block indices using a seeded per-source permutation."""
    draws_df = allocations_df.selectExpr(
        "*", "explode(sequence(first_draw, first_draw + draws - 1)) AS draw"
    )
    shift_expr = f"pmod(xxhash64({seed}, source_no), quota)"
    block_expr = f"(cast(draw AS DECIMAL(19)) * cast({_PRIME} % quota AS DECIMAL(17)) + {shift_expr}) % quota"
    return draws_df.selectExpr("shard", "source_no", f"bigint({block_expr}) AS block")
