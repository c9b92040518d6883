"""Test suffix arrays against naive sorting, and deduplication against a sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from lendmart.llm import jobs
from lendmart.llm.substring_dedup import decode_kept_text, remove_duplicate_substrings
from lendmart.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.compare import rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    write_corpus_table,
    table,
    with_conflicting_columns,
)


def reference_dedup(rows, window_size):
    """Return the removed spans and retained bytes for each distinct (doc_id, text) pair."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(content[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, removed in zip(content, removed_mask) if not removed
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ], kept_bytes
    return results


@pytest.mark.parametrize("alphabet", [1, 2, 3, 200])
@pytest.mark.parametrize("length", [0, 1, 2, 17, 2500])
def test_suffix_and_plcp_arrays_match_naive_sort(alphabet, length):
    rng = random.Random(length)
    random_bytes = bytes(rng.choices(range(1, alphabet + 1), k=length))
    for content in (
        random_bytes + b"\0",
        random_bytes + random_bytes[:7] * 40 + random_bytes[: length // 4] + b"\0",
    ):
        text = np.frombuffer(content, np.uint8)
        suffixes = build_suffix_array(text)
        assert suffixes.tolist() == sorted(
            range(len(content)), key=lambda start: content[start:]
        )
        assert build_plcp_array(text, suffixes)[suffixes[1:]].tolist() == [
            len(os.path.commonprefix([content[a:], content[b:]]))
            for a, b in zip(suffixes, suffixes[1:])
        ]


def test_digests_match_sliding_window_reference(spark, samples, tmp_path):
    digits = "".join(map(str, range(100, 200)))
    synthetic_texts = [
        f"<{digits[:99]}>",
        f"[{digits[:99]}]",
        f"({digits[100:200]})",
        f"{{{digits[100:200]}}}",
        digits[200:250],
        digits[250:],
        digits[200:],
        "z" * 100,
        "y" * 101,
        "é" * 20_000,
        generate_text("long", 40_000)[16_000:17_000],
    ]
    rows = (
        sample_rows(samples, "documents")
        + make_documents(synthetic_texts, 5000)
        + make_edge_case_documents()
    )
    reference_results = reference_dedup(rows, 100)
    expected = []
    for doc_id, text, *_ in rows:
        (spans, kept_bytes), size = reference_results[doc_id, text], len(
            (text or "").encode()
        )
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    actual_df = jobs.repeated_passages(
        spark, write_corpus_table(spark, tmp_path, "documents", rows)
    )
    assert sorted(rows_of(actual_df), key=str) == sorted(expected, key=str)


def test_splitting_anchors_across_small_shards_preserves_results(harsh):
    rng = random.Random(4)

    def make_random_text(length):
        return "".join(rng.choices("abc", k=length))

    texts = [f"{make_random_text(9)} common {make_random_text(9)}" for _ in range(200)]
    rows = make_documents(
        [*texts, *[generate_text(1, 12)] * 60, make_random_text(3000), "ab" * 300]
    )
    documents_df = with_conflicting_columns(table(harsh, "documents", rows + rows[:5]))
    actual = remove_duplicate_substrings(
        documents_df, min_bytes=12, shard_bytes=400
    ).collect()
    assert len(actual) == len(rows) + 5
    results = {
        (r.doc_id, r.text): ([tuple(span) for span in r.removed], r.kept)
        for r in actual
    }
    assert results == reference_dedup(rows, 12)


def test_heavily_duplicated_row_counts_as_one_occurrence(harsh):
    passage = generate_text("passage", 60)
    rows = make_documents(
        [
            passage[:150],
            passage,
            f"{passage[200:]} and more",
            generate_text("other", 60),
        ]
    )
    actual = remove_duplicate_substrings(
        table(harsh, "documents", rows + rows[1:2] * 3000)
    ).collect()
    assert len(actual) == len(rows) + 3000
    expected = reference_dedup(rows, 100)
    assert all(
        (list(map(tuple, r.removed)), r.kept) == expected[r.doc_id, r.text]
        for r in actual
    )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    documents_df = table(
        spark, "documents", make_documents(["abcdefghé", "abcdefghè!"])
    )
    deduplicated_df = remove_duplicate_substrings(documents_df, min_bytes=8).select(
        "doc_id", decode_kept_text()
    )
    assert dict(rows_of(deduplicated_df)) == {0: "abcdefghé", 1: "�!"}
