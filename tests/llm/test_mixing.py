"""Test mixture targets against a reference implementation, and the splitting tree's distribution."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lendmart.llm import jobs
from lendmart.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from lendmart.llm.splitting_tree import allocate_quotas, sample_hypergeometric
from lendmart.operators.frames import create_local_df
from tests.compare import rows_of, sorted_rows
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    write_corpus_table,
    table,
    with_conflicting_columns,
)

SOURCES = {"a": 3, "B": 300, "c": 40, "é": 8, "\uffff": 60, "😀": 20, None: 30}


def make_corpus():
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        make_document(n, generate_text(n, 5 + n % 40), source=source)
        for n, source in enumerate(sources)
    ]


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if weights[s] * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: weights[source] * scale for source in uncapped}
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    rows = (
        make_corpus()
        + make_edge_case_documents()
        + [make_document(8000, " ", source="blank")]
    )
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += count_words(text)
    usage = jobs.source_mix(
        spark, write_corpus_table(spark, tmp_path, "documents", rows)
    ).collect()

    assert Counter((r.doc_id, r.size) for r in usage) == Counter(
        (r[0], count_words(r[1])) for r in rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in usage if row.source == source]
        assert all(
            r.source_size == sizes[source] and r.target == pytest.approx(target)
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        copies = {row.copies for row in source_rows if row.size} or {0}
        assert max(copies) <= min(3, min(copies) + 1)


def test_shards_are_shuffled_and_do_not_depend_on_partitioning(spark, harsh):
    config = MixtureConfig(
        {"B": 1, "c": 1, None: 1}, volume=0.5, block_words=32, shard_blocks=20
    )
    documents = with_conflicting_columns(table(spark, "documents", make_corpus()))
    mixed = mix_documents(documents, config, "slot")
    assert mixed.columns == [*documents.columns, "slot"]
    placements = rows_of(mixed.select("slot.*", "doc_id", "source"))

    rerun_placements = plan_mixture(
        table(harsh, "documents", make_corpus()[::-1]), config
    ).placements
    assert sorted_rows(
        rerun_placements.select("shard", "position", "key.id")
    ) == sorted(r[:3] for r in placements)
    shards = defaultdict(list)
    for shard, position, _, source in placements:
        assert position == len(shards[shard])
        shards[shard].append(source)
    assert len(shards) > 5
    assert all(set(sources) == {"B", "c", None} for sources in shards.values())


def test_heavily_duplicated_row_is_distributed_evenly_across_shards(harsh):
    rows = [make_document(None, "the same")] * 4000 + [
        make_document(n, f"text {n}") for n in range(8000)
    ]
    documents = with_conflicting_columns(table(harsh, "documents", rows))
    mixed = mix_documents(
        documents, MixtureConfig(volume=0.5, block_words=1500, shard_blocks=1), "slot"
    )
    assert mixed.columns == [*documents.columns, "slot"]
    shard_counts = rows_of(
        mixed.groupBy("slot.shard").agg(F.count("*"), F.count_if(F.isnull("doc_id")))
    )
    assert [total for _, total, _ in shard_counts] == [750] * 8
    assert all(190 < duplicates < 310 for _, _, duplicates in shard_counts)


@pytest.mark.parametrize("shards", [1, 13, 150])
def test_allocates_exact_quotas_to_balanced_shards(spark, shards):
    quotas = dict(enumerate([1000, 1, 0, 37, 400, 2, 3_000_000]))
    quotas_df = create_local_df(spark, quotas.items(), "source_no int, quota long")
    allocations = allocate_quotas(quotas_df, shards, seed=3, panel_sources=4).collect()
    shard_totals, source_totals = Counter(), Counter()
    for allocation in sorted(allocations, key=lambda allocation: allocation.first_draw):
        assert allocation.first_draw == source_totals[allocation.source_no]
        source_totals[allocation.source_no] += allocation.draws
        shard_totals[allocation.shard] += allocation.draws
    assert source_totals == Counter(quotas)
    assert (
        set(shard_totals) == set(range(shards))
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )


def test_draws_follow_the_hypergeometric_distribution(spark):
    successes = 12
    population_size = 30
    sample_size = 22
    trials = 20_000
    counts = (
        F.lit(count).cast("long") for count in (successes, population_size, sample_size)
    )
    draws = (
        spark.range(trials).groupBy(sample_hypergeometric(*counts, F.col("id"))).count()
    )
    observed = dict(rows_of(draws))
    for hits in range(successes + 1):
        combinations = math.comb(successes, hits) * math.comb(
            population_size - successes, sample_size - hits
        )
        expected = trials * combinations / math.comb(population_size, sample_size)
        assert abs(observed.get(hits, 0) - expected) <= 4 * math.sqrt(expected)
