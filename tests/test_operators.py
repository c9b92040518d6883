"""Test the generic operators against brute-force references on skewed data."""

import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from lendmart.models.recommendations import top_unread_books
from lendmart.operators.communities import find_communities
from lendmart.operators.components import connected_components
from lendmart.operators.edit_distance import find_similar_text_pairs
from lendmart.operators.frames import create_local_df
from lendmart.operators.joins import Salting, join_null_safe, lookup_join
from lendmart.operators.nearest_bitsets import BitsetTrie
from lendmart.operators.nearest_sets import nearest_sets
from lendmart.operators.ordering import OrderedGroups, number_rows
from lendmart.operators.set_similarity import find_similar_set_pairs
from lendmart.operators.skew import find_hot_keys
from tests.compare import assert_results_equal, rows_of, sorted_rows
from tests.plans import get_explain_output, count_shuffled_rows, written_plans

ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(harsh):
    """Return a skewed DataFrame with sparse values: half of the keys are -1 and a third are null."""
    return harsh.range(0, ROWS, numPartitions=12).selectExpr(
        "id",
        "CASE WHEN id % 6 < 3 THEN -1 WHEN id % 6 = 3 THEN id % 997 END AS key",
        "if(pmod(hash(id), 10) = 0 AND id NOT BETWEEN 5000 AND 27000, id, NULL) AS value",
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(rows_of(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_finds_hot_keys_including_null(skewed):
    assert {key for key, _ in rows_of(find_hot_keys(skewed, ["key"]))} == {-1, None}
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(harsh, skewed, how, null_safe):
    lookup_df = create_local_df(
        harsh, [(-1, "a"), (-1, "b"), (None, "c"), (3, "d")], "key long, tag string"
    )
    unsalted_join = partial(join_null_safe, skewed) if null_safe else skewed.join
    expected_df = unsalted_join(lookup_df, ["key"], how)
    assert_results_equal(
        lookup_join(skewed, lookup_df, "key", how, null_safe=null_safe), expected_df
    )


def test_salting_distributes_hot_key_from_single_partition(harsh):
    df = harsh.range(0, ROWS, numPartitions=1).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS key"
    )
    salted_df = Salting(df, ["key"]).spread(df).filter("key = 0").drop("id")
    sizes = Counter(rows_of(salted_df))
    assert len(sizes) >= 5 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_lookup_join_splits_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(0, ROWS, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = session.range(ROWS).toDF("key")
    assert largest_task_share(df.join(lookup_df, "key")) > 0.5
    assert largest_task_share(lookup_join(df, lookup_df, "key", "inner")) < 0.25


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df = number_rows(skewed, [F.desc("id")], "number", first=11)
    assert sorted_rows(numbered_df.select("number", "id")) == list(
        enumerate(range(ROWS)[::-1], 11)
    )
    assert largest_task_share(numbered_df) < 0.5
    assert number_rows(skewed.filter("id < 0"), ["id"], "number").count() == 0


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_operations_span_slices_of_skewed_group(skewed, keys):
    groups = OrderedGroups(keys, ["id"])
    df = groups.previous(groups.split(skewed), "before", F.col("value"))
    df = groups.following(df, "after", F.col("value"))
    df = groups.running_total(df, "total", F.col("id"))

    input_rows = [
        (row_id, key if keys else 0, value)
        for row_id, key, value in sorted_rows(skewed)
    ]
    expected = {row_id: [row_id] for row_id, _, _ in input_rows}
    for ordered_rows in (input_rows, input_rows[::-1]):
        last_non_null = {}
        for row_id, key, value in ordered_rows:
            expected[row_id].append(last_non_null.get(key))
            last_non_null[key] = last_non_null.get(key) if value is None else value
    totals = Counter()
    for row_id, key, _ in input_rows:
        totals[key] += row_id
        expected[row_id].append(totals[key])
    actual = sorted_rows(df.select("id", "before", "after", "total"))
    assert actual == [tuple(values) for values in expected.values()]


def test_connected_components_of_chain_star_and_ring(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(1500, leaf) for leaf in range(1000, 2000)]
    ring = [(5000, 5001), (5001, 5002), (5002, 5000), (5001, 5000), (7, None)]
    edges_df = create_local_df(
        spark, [*itertools.pairwise(chain), *star, *ring], "a long, b long"
    )
    assert dict(rows_of(connected_components(edges_df))) == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys(range(1001, 2000), 1000),
        **dict.fromkeys([5001, 5002], 5000),
    }


def generate_skewed_sets() -> dict[int, set[int]]:
    """Generate sets with a few very frequent members, some moderately frequent ones and a long tail."""
    rng = random.Random(5)
    probabilities = [0.95, 0.7, 0.6] + [0.15] * 10 + [0.02] * 80
    sets = {
        owner: {member for member, p in enumerate(probabilities) if rng.random() < p}
        or {0}
        for owner in range(250)
    }
    return {**sets, 250: set(range(400)), 251: set(range(150, 400))}


def make_membership_df(session, sets):
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    return create_local_df(session, rows, "owner long, member long")


def reference_top3_neighbours(sets):
    expected = []
    for owner, left in sets.items():
        neighbours = sorted(
            (-len(left & right) / len(left | right), other, len(left & right))
            for other, right in sets.items()
            if other != owner and len(left & right) >= 2
        )
        for rank, (negated_jaccard, other, overlap) in enumerate(neighbours[:3], 1):
            expected.append((owner, rank, other, overlap, -negated_jaccard))
    return expected


@pytest.mark.parametrize("common_above", [0, 12, 1000])
def test_nearest_sets_are_exact_for_any_frequency_threshold(spark, common_above):
    sets = generate_skewed_sets()
    neighbours_df = nearest_sets(make_membership_df(spark, sets), 3, common_above)
    assert sorted_rows(neighbours_df) == reference_top3_neighbours(sets)


def test_bitset_trie_prunes_candidate_pairs_for_dense_sets(spark):
    rng = random.Random(8)
    bitsets = [rng.getrandbits(20) for _ in range(1200)]
    sets = {
        n: {bit for bit in range(20) if value >> bit & 1}
        for n, value in enumerate(bitsets)
    }
    assert sorted_rows(
        nearest_sets(make_membership_df(spark, sets), 3)
    ) == reference_top3_neighbours(sets)

    rows = [(owner, value.bit_count(), value) for owner, value in enumerate(bitsets)]
    trie = BitsetTrie(
        create_local_df(spark, rows, "owner long, size long, bits long"),
        20,
        min_shared=2,
    )
    assert trie.contenders(4).count() < 0.05 * len(sets) ** 2 / 2


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(4, 5)])
def test_similar_set_pairs_match_brute_force(spark, threshold):
    sets = generate_skewed_sets()
    expected = [
        (owner, other, len(left & right), len(left & right) / len(left | right))
        for (owner, left), (other, right) in itertools.combinations(sets.items(), 2)
        if min(len(left), len(right)) >= 4
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    assert (
        sorted_rows(
            find_similar_set_pairs(make_membership_df(spark, sets), threshold, 4)
        )
        == expected
    )


def edits(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize(("limit", "crowded_above"), [(2, 1), (2, 1000), (1, 4)])
def test_similar_text_pairs_match_brute_force_for_any_split_threshold(
    spark, limit, crowded_above
):
    rng = random.Random(8)
    templates = ["{}", "volume {}", "{} of the set", "a{}é{}📘"]
    texts = [
        (
            text_id,
            rng.choice("xxxy"),
            rng.choice(templates).format(
                *("".join(rng.choices("aé📘", k=rng.randint(1, 7))) for _ in range(2))
            ),
        )
        for text_id in range(320)
    ]
    expected = [
        (left[0], right[0], distance)
        for left, right in itertools.combinations(texts, 2)
        if left[1] == right[1] and (distance := edits(left[2], right[2])) <= limit
    ]
    df = create_local_df(spark, texts, "id long, block string, text string")
    assert sorted_rows(find_similar_text_pairs(df, limit, crowded_above)) == expected


def test_finds_planted_communities_despite_hub_item(spark):
    rng = random.Random(4)
    interactions = {("loner", "lone item")}
    for user in range(400):
        community_items = [f"{user % 4}:{item}" for item in rng.sample(range(30), 8)]
        noise_item = f"{rng.randrange(4)}:{rng.randrange(30)}"
        interactions |= {
            (f"user {user}", item)
            for item in [*community_items, noise_item, "bestseller"]
        }
    labels_df = find_communities(
        create_local_df(spark, interactions, "user string, item string")
    )

    actual = defaultdict(set)
    for item, community in rows_of(labels_df.select("item", "community")):
        actual[community] |= {item} - {"bestseller"}
    expected = [{f"{group}:{item}" for item in range(30)} for group in range(4)] + [
        {"lone item"}
    ]
    assert sorted(filter(None, actual.values()), key=min) == expected


def test_long_user_histories_are_not_split_across_communities(spark):
    interactions = [
        (f"user {n}", f"{n % 2}:{item}") for n in range(6) for item in range(1001)
    ]
    labels_df = find_communities(
        create_local_df(spark, interactions, "user string, item string")
    )
    groups = Counter(
        (item[0], label)
        for item, label in rows_of(labels_df.select("item", "community"))
    )
    assert (
        list(groups.values()) == [1001, 1001]
        and len({label for _, label in groups}) == 2
    )


def test_candidate_books_are_not_shuffled_individually(spark):
    history_df = spark.range(1000).selectExpr("id div 5 AS patron_id", "id AS book_id")
    books_df = history_df.selectExpr(
        "book_id", "1L AS readers", "book_id % 20 AS community"
    )
    recommendations_df = top_unread_books(history_df, books_df, 10)
    assert (
        0 < count_shuffled_rows(recommendations_df) < 3 * 1000
        and recommendations_df.count() == 200 * 10
    )


def test_community_votes_are_shuffled_once_per_iteration(spark):
    interactions_df = spark.range(40).selectExpr("id div 2 AS user", "id % 4 AS item")
    with written_plans() as plans:
        labels_df = find_communities(interactions_df)
    vote_plans = [plan for plan in plans if "best" in plan and "partner" not in plan]
    assert vote_plans and not any(
        re.search(r"hashpartitioning\(node[^)]*community", plan) for plan in vote_plans
    )
    assert labels_df.select("community").distinct().count() == 2


def test_set_pairs_with_one_shared_member_are_not_shuffled(spark):
    sets = {owner: {0, 1 + owner // 2} for owner in range(200)}
    with written_plans() as plans:
        neighbours_df = nearest_sets(make_membership_df(spark, sets), 3)
    assert not re.search(
        r"hashpartitioning\([^)]*, other",
        "".join([*plans, get_explain_output(neighbours_df)]),
    )
    assert 0 < count_shuffled_rows(neighbours_df) < 1000 and sorted_rows(
        neighbours_df
    ) == reference_top3_neighbours(sets)
