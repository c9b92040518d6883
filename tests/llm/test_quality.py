"""Test counts against plain Python, and adaptive verdicts against labels and synthetic outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from lendmart.llm import jobs, quantile_sketch
from lendmart.llm.quality import drop_low_quality
from lendmart.operators.frames import create_local_df
from tests.compare import rows_of
from tests.llm.corpus import (
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    write_corpus_table,
    table,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def test_counts_match_python_reference(spark, samples, tmp_path):
    synthetic_texts = [
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 9)} {generate_text(2, 50)} {generate_text(1, 9)}",
        "x\n \nx\n \nx \nx\r\n<#>",
    ]
    rows = (
        sample_rows(samples, "documents")
        + make_documents(synthetic_texts, 5000)
        + make_edge_case_documents()
    )
    actual = rows_of(
        jobs.quality_verdicts(
            spark, write_corpus_table(spark, tmp_path, "documents", rows)
        )
    )
    expected = [reference_counts(*row[:2]) for row in rows]
    assert sorted((row[:7] for row in actual), key=str) == sorted(expected, key=str)
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual)


def test_verdicts_agree_with_labels(spark, samples):
    verdicts_df = jobs.quality_verdicts(spark, str(samples / "sf0.01")).filter(
        "NOT base_failed"
    )
    kept_by_id = dict(rows_of(verdicts_df.select("doc_id", "kept")))
    labels = [
        row for row in sample_rows(samples, "labels", "sf0.01") if row[0] in kept_by_id
    ]
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good, _ in labels if is_good])
        >= 0.98
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good, _ in labels if not is_good])
        <= 0.1
    )


def test_thresholds_adapt_to_source_and_language(harsh):
    def make_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", "* ")

    def make_long_word_text(seed):
        return generate_text(seed, 80).replace(" ", "keitsgesetz ")

    typical_rows = [
        *(make_document(n, generate_text(n, 80)) for n in range(150)),
        *(
            make_document(200 + n, make_symbol_heavy_text(n), source="markdown")
            for n in range(60)
        ),
        *(
            make_document(300 + n, make_long_word_text(n), None, None)
            for n in range(60)
        ),
        make_document(
            400, make_long_word_text(0), None, "too small to have its own thresholds"
        ),
        make_document(0, generate_text(0, 80)),
        make_document(
            401,
            "\n".join(["Read on", " ".join(generate_text(6, 80).split()), "Read on"]),
        ),
    ]
    outlier_rows = [
        make_document(1, make_symbol_heavy_text(1)),
        make_document(501, make_long_word_text(1)),
        make_document(502, generate_text(2, 80).upper(), source="markdown"),
        make_document(503, generate_text(3, 80), None, None),
        make_document(None, make_symbol_heavy_text(4), "rare language"),
        make_document(505, None),
        make_document(
            506,
            " ".join(word for word in generate_text(5, 12).split() for _ in range(5)),
        ),
    ]
    documents_df = with_conflicting_columns(
        table(harsh, "documents", typical_rows + outlier_rows)
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert Counter(rows_of(filtered_df.select(filtered_df.columns[:5]))) == Counter(
        typical_rows
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(2).lognormal(0, 3, 4000), np.zeros(1000))
    rows = [(i % 7, "all", value) for i, value in enumerate(values)]
    df = create_local_df(spark, rows, "part int, k string, v double")
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["part", "k"], "v"), ["k"]
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["k"], probabilities
    ).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(
            exact, rel=quantile_sketch.RELATIVE_ERROR
        )
