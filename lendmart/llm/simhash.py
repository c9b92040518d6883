"""Detect near-duplicate documents using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs
in at most one bit. Each fingerprint is indexed under 64 signatures, each a segment with one bit masked
out, so near duplicates share at least one. An equi-join finds and verifies the candidate pairs.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendmart.llm.bit_groups import find_hamming_components
from lendmart.llm.columns import row_key, unused_column_name
from lendmart.llm.runtime import (
    to_utf8_bytes,
    add_package_to_worker_path,
    make_row_udf,
    releasing_shuffles,
    settle,
)
from lendmart.operators.components import connected_components
from lendmart.operators.joins import lookup_join
from lendmart.operators.ordering import top_per_group
from lendmart.operators.skew import is_small

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Signature buckets with more fingerprints than this are searched in tiles instead of self-joined.
MAX_BUCKET_SIZE = 16
TILE_SIZE = 1 << 14

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of all word shingle hashes as a signed 64-bit integer.

    ASCII letters are lowercased. A text with too few words is one shingle, and one with none returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[i : i + _SHINGLE_BATCH_SIZE]
            for i in range(start, start + shingle_size)
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each group is
    a connected component, identified by its lowest non-null id. Null and blank texts have
    fingerprint 0 and are linked like any other text.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    members_df = _cluster_fingerprints(fingerprints_df, max_distance)
    components_df = members_df.groupBy("root").agg(
        F.expr("min(first).id AS component_id"),
        F.expr("sum(documents) AS component_size"),
    )
    labeled_df = lookup_join(members_df, components_df, "root", shuffled=True).select(
        "fingerprint", "component_id", "component_size"
    )
    return lookup_join(
        fingerprints_df, labeled_df, "fingerprint", shuffled=True
    ).selectExpr("key.id AS doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group in `near_duplicate_groups`, choosing the lowest id.

    Null ids sort last, and ties on id are broken by text hash.
    """
    key_col = unused_column_name(documents, "_key")
    rank_col = unused_column_name(documents, "_copy")
    members_df = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    canonical_keys_df = members_df.groupBy("root").agg(F.min("first").alias(key_col))
    keyed_df = documents.withColumn(key_col, row_key("doc_id", "text"))
    deduplicated_df = top_per_group(keyed_df, [key_col], [key_col], 1, rank_col)
    return deduplicated_df.join(
        canonical_keys_df.hint("merge"), key_col, "left_semi"
    ).drop(key_col, rank_col)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    crowded_above: int = MAX_BUCKET_SIZE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(one, other)`` that connect distinct fingerprints as an all-pairs search would.

    A hot signature bucket is split further on its remaining bits and emits a spanning forest instead
    of every matching pair, so the edge count grows linearly with the size of a near-duplicate group.
    """
    add_package_to_worker_path(fingerprints_df.sparkSession)
    masks = signature_masks(max_distance)
    index_df = (
        fingerprints_df.filter("fingerprint IS NOT NULL")
        .select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
        .selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS signature")
    )
    hot_keys_df = settle(
        index_df.groupBy("signature").count().filter(F.col("count") > crowded_above)
    )

    sparse_df = index_df.join(hot_keys_df, "signature", "left_anti")
    # Near duplicates share dozens of signatures, so emit each pair only for the first one.
    first_match_cases = " ".join(
        f"WHEN (one ^ other) & {mask}L = 0 THEN xxhash64({mask}L, one & {mask}L)"
        for mask in masks
    )
    # Spark's size estimate misses that the index is 64 times larger than its input. Both joins need
    # explicit hints, or Spark would collect the entire index on the driver to broadcast it.
    sparse_edges_df = (
        sparse_df.selectExpr("signature", "fingerprint AS one")
        .join(
            sparse_df.selectExpr("signature", "fingerprint AS other").hint("merge"),
            "signature",
        )
        .filter(f"one < other AND bit_count(one ^ other) <= {max_distance}")
        .filter(f"signature = CASE {first_match_cases} END")
        .select("one", "other")
    )
    dense_df = index_df.join(
        hot_keys_df.hint("broadcast" if is_small(hot_keys_df) else "merge"), "signature"
    )
    dense_edges_df = (
        _build_tiles(dense_df, tile_side)
        .groupBy("signature", "low_block", "high_block")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, max_distance),
            "one long, other long",
        )
    )
    return sparse_edges_df.unionByName(dense_edges_df)


def signature_masks(max_distance: int) -> np.ndarray:
    """Return one mask for each of the 64 bits, selecting the other bits in its segment."""
    segments = np.array_split(
        np.arange(_FINGERPRINT_BITS, dtype=np.uint64), max_distance // 2 + 1
    )
    bits = [np.uint64(1) << segment for segment in segments]
    return np.concatenate([segment.sum() - segment for segment in bits]).view(np.int64)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_row_udf(
        documents.sparkSession, lambda text: simhash(text, shingle_words), "long"
    )
    return settle(
        documents.select(
            row_key("doc_id", "text").alias("key"),
            simhash_udf(to_utf8_bytes("text")).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` key, ``documents`` count and component ``root``."""
    distinct_df = settle(
        fingerprints_df.groupBy("fingerprint").agg(
            F.expr("min(key) first"), F.expr("count(*) documents")
        )
    )
    with releasing_shuffles(fingerprints_df.sparkSession):
        roots_df = connected_components(link_fingerprints(distinct_df, max_distance))
    roots_df = roots_df.withColumnRenamed("node", "fingerprint")
    joined_df = distinct_df.join(roots_df.hint("merge"), "fingerprint", "left")
    return settle(joined_df.withColumn("root", F.coalesce("root", "fingerprint")))


def _build_tiles(dense_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each signature's fingerprints into blocks and build one tile per pair of blocks."""
    num_blocks_sql = f"ceil(count / {tile_size})"
    return dense_df.selectExpr(
        "signature",
        "fingerprint",
        f"pmod(xxhash64(fingerprint), {num_blocks_sql}) AS block",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS partner",
    ).selectExpr(
        "signature",
        "fingerprint",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )


def _find_spanning_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint in a tile to the smallest fingerprint in its connected component."""
    fingerprints = np.sort(tile["fingerprint"].to_numpy())
    roots = fingerprints[
        find_hamming_components(fingerprints.view(np.uint64), max_distance)
    ]
    return pa.table({"one": roots, "other": fingerprints}).filter(roots != fingerprints)
