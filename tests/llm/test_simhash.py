"""Test SimHash groups against a brute-force comparison of all fingerprint pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendmart.llm import jobs
from lendmart.llm.bit_groups import find_hamming_components
from lendmart.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    signature_masks,
    simhash,
)
from lendmart.operators.frames import create_local_df
from tests.compare import rows_of, sorted_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    write_corpus_table,
    table,
    with_conflicting_columns,
)
from tests.plans import get_explain_output, written_plans


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(fingerprints, distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def make_near_duplicates():
    words = generate_text("original", 600).split()
    edited_texts = [
        " ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(0, 600, 10)
    ]
    return make_documents(
        [
            *edited_texts,
            *[generate_text("copied", 80)] * 30,
            generate_text("copied", 80).upper(),
        ],
        5000,
    )


def test_groups_match_brute_force(spark, samples, tmp_path):
    rows = (
        sample_rows(samples, "documents")
        + make_near_duplicates()
        + make_edge_case_documents()
    )
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = find_connected_components(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints)
    )
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint]
        ]
        min_doc_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected.append((doc_id, f"{fingerprint:016x}", min_doc_id, len(member_ids)))
    actual_df = jobs.simhash_groups(
        spark, write_corpus_table(spark, tmp_path, "documents", rows)
    )
    assert sorted(rows_of(actual_df), key=str) == sorted(expected, key=str)


def test_single_shingle_hash_matches_spark_xxhash64(spark):
    assert (
        simhash("A  b\tÇ".encode())
        == spark.range(1).select(F.xxhash64(F.lit("a b Ç"))).first()[0]
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_fingerprints_within_distance_share_a_signature(distance):
    masks = signature_masks(distance).view(np.uint64).tolist()
    rng = random.Random(distance)
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_tiling_skewed_signatures_preserves_connected_components(harsh):
    rng, fingerprints = random.Random(1), set()
    for _ in range(4):
        fingerprint = rng.getrandbits(64)
        for _ in range(40):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(24, 64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints_df = create_local_df(
        harsh, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows_of(link_fingerprints(fingerprints_df, crowded_above=3, tile_side=16))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )


def generate_bit_flip_variants(rng, count, num_bits, max_flips):
    """Generate variants of a random value by flipping up to ``max_flips`` of its lowest ``num_bits`` bits."""
    centre = rng.getrandbits(64)
    flip_positions = (
        rng.sample(range(num_bits), rng.randint(0, max_flips)) for _ in range(count)
    )
    return [centre ^ sum(1 << bit for bit in positions) for positions in flip_positions]


@pytest.mark.parametrize("distance", [0, 2, 4, 7])
@pytest.mark.parametrize(
    "clusters",
    [
        pytest.param([], id="nothing"),
        pytest.param([(3, 64, 4)] * 700, id="many small groups"),
        pytest.param([(2000, 30, 9)], id="one dense cluster"),
        pytest.param(
            [(300, 40, 6)] * 4 + [(2, 64, 4)] * 600, id="clusters among others"
        ),
        pytest.param([(400, 3, 3)] + [(1, 64, 0)] * 1800, id="repeated values"),
    ],
)
def test_hamming_components_match_brute_force(clusters, distance):
    rng = random.Random(distance)
    values = [
        value
        for cluster in clusters
        for value in generate_bit_flip_variants(rng, *cluster)
    ]
    rng.shuffle(values)
    values = np.array(values, np.uint64)

    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    expected, previous = np.arange(len(values)), None
    while not np.array_equal(expected, previous):
        expected, previous = (
            np.array([expected[row].min() for row in adjacency], int),
            expected,
        )
    assert find_hamming_components(values, distance).tolist() == expected.tolist()


def test_deduplication_keeps_one_full_row_per_group(harsh):
    rows = (
        make_documents(
            [
                generate_text(1, 90),
                generate_text(2, 90),
                generate_text(1, 90).replace(" ", "  "),
            ]
        )
        + make_edge_case_documents()
    )
    documents_df = with_conflicting_columns(table(harsh, "documents", rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    ids = [doc_id for (doc_id,) in sorted_rows(deduplicated_df.select("doc_id"))]
    assert ids == [None, -5, 0, 1, 9001, 9004, 9005, 9006, 9007, 9007]


def get_index_self_joins(spark, operator):
    """Run ``operator`` on synthetic texts and return the signature index self-join strategies."""
    with written_plans() as plans:
        operator(spark.range(50).selectExpr("id AS doc_id", "string(id) AS text"))
    return set(re.findall(r"(\w+Join) \[signature.*Inner.*bit_count", "".join(plans)))


def test_deduplication_never_broadcasts_signature_index(spark):
    assert get_index_self_joins(spark, drop_near_duplicates) == {"SortMergeJoin"}


def test_grouping_never_broadcasts_signature_index(spark):
    assert get_index_self_joins(spark, near_duplicate_groups) == {"SortMergeJoin"}


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_documents_edges_and_groups_are_not_broadcast(spark, tmp_path, operator):
    input_dir = write_corpus_table(spark, tmp_path, "documents", make_near_duplicates())
    with written_plans() as plans:
        plans.append(
            get_explain_output(
                operator(jobs.read_corpus_table(spark, input_dir, "documents"))
            )
        )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) <= {
        "signature"
    }
