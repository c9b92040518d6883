"""Approximate nearest neighbour search by inner product, using multiprobe LSH (`stable_hashing`).

The buckets of each hash table are partitioned into *cells* of bounded size. A vector is routed to one
cell per table, and a query only to the cells of the buckets it probes. Candidates are scored exactly
within each cell, and the top results are merged across tables. Skewed cells are split into tiles.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.llm.runtime import add_package_to_worker_path, concat_ranges, settle
from lendmart.llm.stable_hashing import StableHashes
from lendmart.operators.joins import lookup_join
from lendmart.operators.ordering import top_per_group
from lendmart.operators.skew import shuffle_partitions

NUM_NEIGHBOURS = 20
NUM_HASH_TABLES = 12
# The hash tables are fitted to reach this recall on a query sample of this size.
TARGET_RECALL = 0.96
FIT_SAMPLE_SIZE = 256
# Target number of vector components on each side of a tile (queries and indexed vectors).
TILE_VALUES = 1 << 22

_QUERY_BATCH_SIZE = 256
_TILE_KEYS = ("cell", "row_part", "query_part")
_SCORE_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = NUM_NEIGHBOURS,
    num_tables: int = NUM_HASH_TABLES,
    target_recall: float = TARGET_RECALL,
    fitted_queries: int = FIT_SAMPLE_SIZE,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return ``count`` approximate neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact double-precision inner product.
    Ties go to the lower id, and a query never matches its own id. Every vector is indexed. Queries with
    too few candidates fall back to exact search, which returns all matches if fewer than ``count`` exist.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component, are
    ignored. Shorter vectors are zero-padded. Duplicate ids are returned once, with their highest score.
    """
    add_package_to_worker_path(vectors.sparkSession)
    valid_queries = settle(_filter_valid_vectors(queries))
    indexed = settle(_limit_duplicate_vectors(_filter_valid_vectors(vectors), count))
    num_vectors, max_norm = indexed.select(F.count("*"), F.max(_l2_norm())).first()
    max_dim_df = valid_queries.unionByName(indexed).agg(F.max(F.size("embedding")))
    exact_hashes = StableHashes(max_dim_df.first()[0] or 1)
    search = partial(
        _search, indexed=indexed, size=num_vectors, count=count, tile_values=tile_values
    )

    sample = settle(
        valid_queries.orderBy(F.xxhash64("vec_id", "embedding")).limit(fitted_queries)
    )
    unfitted_hashes = StableHashes(exact_hashes.dimensions, max_norm or 1.0, num_tables)
    neighbours = search(
        valid_queries,
        _fit_hash_tables(
            unfitted_hashes,
            sample,
            search(sample, exact_hashes),
            indexed,
            target_recall,
        ),
    )

    complete_ids = neighbours.filter(F.col("rank") == count).select("query_id")
    fallback_queries = settle(
        valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return neighbours
    return neighbours.join(complete_ids, "query_id", "left_semi").unionByName(
        search(fallback_queries, exact_hashes)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite & is_non_zero)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding").distinct()


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the lowest ``count + 1`` ids per embedding. Duplicates tie, so no others can be returned."""
    return top_per_group(vectors, ["embedding"], ["vec_id"], count + 1).drop("place")


def _l2_norm() -> Column:
    return F.sqrt(
        F.expr("aggregate(embedding, 0D, (sum, value) -> sum + pow(value, 2))")
    )


def _fit_hash_tables(
    hashes: StableHashes,
    sample: DataFrame,
    ground_truth: DataFrame,
    indexed: DataFrame,
    target_recall: float,
) -> StableHashes:
    """Fit the hash tables to a query sample's exact neighbours. Both are bounded, so safe to collect."""
    sample_neighbours = sample.toDF("query_id", "query").join(ground_truth, "query_id")
    pairs = indexed.join(F.broadcast(sample_neighbours), "vec_id").toArrow()
    if not len(pairs):
        return StableHashes(hashes.dimensions)
    queries, query_indices = np.unique(
        _to_matrix(pairs["query"], hashes), axis=0, return_inverse=True
    )
    return hashes.fit(
        queries, query_indices, _to_matrix(pairs["embedding"], hashes), target_recall
    )


def _search(
    asked: DataFrame,
    hashes: StableHashes,
    indexed: DataFrame,
    size: int,
    count: int,
    tile_values: int,
) -> DataFrame:
    tile_size = max(tile_values // hashes.dimensions, 1)
    num_cells = size // tile_size + 1
    candidates = _route_to_cells(
        indexed, lambda batch: hashes.buckets(batch)[..., None], hashes, num_cells
    )
    probes = _route_to_cells(asked, hashes.probe_sequences, hashes, num_cells)
    salt_counts = settle(
        candidates.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_size).alias("row_part"))
        .join(
            probes.groupBy("cell").agg(
                F.ceil(F.count("*") / tile_size).alias("query_part")
            ),
            "cell",
        )
    )

    def group_by_tile(routed: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = lookup_join(
            routed, salt_counts, "cell", "inner", by=["vec_id"]
        ).withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), salt_col))
        replicated = salted.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {replica_col} - 1))")
        )
        # Tiles are compute-heavy relative to their size in bytes, so partitions must not be coalesced.
        return replicated.repartition(shuffle_partitions(routed), *_TILE_KEYS).groupBy(
            *_TILE_KEYS
        )

    scored = (
        group_by_tile(probes, "query_part", "row_part")
        .cogroup(group_by_tile(candidates, "row_part", "query_part"))
        .applyInArrow(
            lambda left, right: _score_tile(left, right, hashes, count), _SCORE_SCHEMA
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    deduplicated = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = deduplicated.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return settle(ranked.filter(F.col("rank") <= count))


def _route_to_cells(
    vectors: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    hashes: StableHashes,
    num_cells: int,
) -> DataFrame:
    """Explode each vector into one row per ``cell`` that contains any of its ``buckets``."""

    def route(embeddings: pa.Array) -> pa.Array:
        batch_starts = range(0, len(embeddings), _QUERY_BATCH_SIZE)
        batches = (
            _to_matrix(embeddings[start : start + _QUERY_BATCH_SIZE], hashes)
            for start in batch_starts
        )
        return pa.concat_arrays(
            [_group_by_cell(bucket_fn(batch), num_cells) for batch in batches]
        )

    routes = F.arrow_udf(route, "array<struct<cell: long, buckets: array<long>>>")(
        "embedding"
    )
    return settle(vectors.withColumn("routes", routes)).select(
        "vec_id", "embedding", F.inline("routes")
    )


def _group_by_cell(buckets: np.ndarray, num_cells: int) -> pa.ListArray:
    """Group each vector's buckets by cell, preserving order. The input shape is (vector, table, probe)."""
    num_vectors, num_tables, _ = buckets.shape
    cell_ids = (
        np.arange(num_tables)[:, None] * num_cells + (buckets >> 16) % num_cells
    ).reshape(num_vectors, -1)
    order = np.argsort(cell_ids, axis=1, kind="stable")
    cell_ids, keys = (
        np.take_along_axis(v.reshape(num_vectors, -1), order, 1)
        for v in (cell_ids, buckets)
    )
    is_cell_start = np.diff(cell_ids, axis=1, prepend=-1) != 0
    bucket_lists = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_cell_start), is_cell_start.size), keys.ravel()
    )
    routes = pa.StructArray.from_arrays(
        [cell_ids[is_cell_start], bucket_lists], ["cell", "buckets"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(is_cell_start.sum(axis=1))), routes
    )


def _score_tile(
    probes: pa.Table, candidates: pa.Table, hashes: StableHashes, count: int
) -> pa.Table:
    """Return each query's top ``count`` matches among the tile's vectors in the buckets it probes."""
    keys = pc.list_flatten(candidates["buckets"]).to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    ids = candidates["vec_id"].to_numpy()[order]
    vectors = _to_matrix(candidates["embedding"].take(order), hashes)

    probe_keys = pc.list_flatten(probes["buckets"]).to_numpy()
    bucket_starts = np.searchsorted(keys, probe_keys)
    bucket_sizes = np.searchsorted(keys, probe_keys, side="right") - bucket_starts
    probe_offsets = np.append(
        0, np.cumsum(pc.list_value_length(probes["buckets"]).to_numpy())
    )
    query_ids = probes["vec_id"].to_numpy()
    neighbour_ids, scores = [ids[:0]], [np.zeros(0)]
    for i, query in enumerate(_to_matrix(probes["embedding"], hashes)):
        probe_slice = slice(probe_offsets[i], probe_offsets[i + 1])
        indices = concat_ranges(bucket_starts[probe_slice], bucket_sizes[probe_slice])
        indices = indices[ids[indices] != query_ids[i]]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie.
        products = np.einsum("nd,d->n", vectors.take(indices, axis=0), query)
        if len(indices) > count:
            top_mask = products >= np.partition(products, -count)[-count]
            indices = indices[top_mask]
            products = products[top_mask]
        top_k = np.lexsort((ids[indices], -products))[:count]
        neighbour_ids.append(ids[indices[top_k]])
        scores.append(products[top_k])
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids,
                np.array([len(matches) for matches in neighbour_ids[1:]], int),
            ),
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )


def _to_matrix(embeddings: pa.Array, hashes: StableHashes) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), hashes.dimensions))
    matrix[np.arange(hashes.dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix
