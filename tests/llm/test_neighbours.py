"""Test approximate nearest neighbours against a brute-force inner product search."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from lendmart.llm import jobs
from lendmart.llm.neighbours import find_nearest_neighbours
from lendmart.llm.stable_hashing import StableHashes
from tests.compare import sorted_rows
from tests.llm.corpus import (
    sample_rows,
    write_corpus_table,
    table,
    with_conflicting_columns,
)


def validate_and_measure_recall(actual, vectors, count=20):
    """Validate ranks and scores, then return recall against the exact top ``count`` neighbours."""
    by_query = defaultdict(list)
    for query_id, rank, neighbour_id, score in sorted_rows(actual):
        by_query[query_id].append((-score, neighbour_id))
        assert rank == len(by_query[query_id]) and neighbour_id != query_id
        assert score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], rel=1e-12, abs=1e-12
        )
    assert set(by_query) == set(range(0, len(vectors), 20))
    hits = 0
    for query_id, neighbours in by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == count
        exact_ranking = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            set(exact_ranking[exact_ranking != query_id][:count])
            & {neighbour_id for _, neighbour_id in neighbours}
        )
    return hits / (count * len(by_query))


def test_recall_on_the_sample_table(spark, samples):
    vectors = np.array(
        [row[1] for row in sorted(sample_rows(samples, "embeddings", "sf0.1"))]
    )
    assert (
        validate_and_measure_recall(
            jobs.embedding_neighbours(spark, str(samples / "sf0.1")), vectors
        )
        >= 0.9
    )


def test_recall_with_varying_norms_skew_and_small_tiles(harsh):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=3000)]
    vectors = (vectors + 0.4 * rng.normal(size=vectors.shape)) * rng.lognormal(
        0, 0.3, (3000, 1)
    )
    vectors[::3] = 3 * vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings = with_conflicting_columns(
        table(harsh, "embeddings", enumerate(vectors.tolist()))
    )
    actual = find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"),
        embeddings,
        fitted_queries=60,
        tile_values=2000,
    )
    assert validate_and_measure_recall(actual, vectors) >= 0.9


def test_returns_all_valid_candidates_for_small_edge_case_input(spark, tmp_path):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-3.0, -3.0]),
        (2, [2.0]),
        (3, [0.0, 1.0]),
        (None, [9.0, 9.0]),
        (20, None),
        (40, [0.0, -0.0]),
        (60, []),
        (4, [1.0, None]),
        (5, [float("nan"), 1.0]),
        (6, [float("-inf"), 1.0]),
    ]
    actual = jobs.embedding_neighbours(
        spark, write_corpus_table(spark, tmp_path, "embeddings", rows)
    )
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert sorted_rows(actual) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -9.0)]


def test_buckets_are_probed_in_order_of_boundary_distance():
    hashes = StableHashes(6, tables=1, hashes=4, probes=20)
    query = np.random.default_rng(1).normal(size=(1, 6))
    projected = hashes._project(hashes.lift_queries(query))
    bucket_offsets = (projected % 1).ravel()

    def score_perturbation(perturbation):
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(perturbation, bucket_offsets)
        )

    best_perturbations = sorted(product((-1, 0, 1), repeat=4), key=score_perturbation)[
        :20
    ]
    expected = [
        hashes._keys(np.floor(projected) + perturbation).item()
        for perturbation in best_perturbations
    ]
    assert hashes.probe_sequences(query).ravel().tolist() == expected
