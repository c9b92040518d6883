"""Test encodings against SentencePiece, and N-best lists against exhaustive segmentation."""

import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendmart.llm import jobs
from lendmart.llm.piece_encoding import (
    DEFAULT_MODEL,
    MODEL_DIR_ENV_VAR,
    alternative_ids,
    decode_documents,
    encode_documents,
)
from lendmart.llm.piece_lattice import NO_PATH, Lattice
from lendmart.llm.piece_model import COST_UNIT, load_model
from lendmart.operators.frames import create_local_df
from tests.compare import rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    sample_rows,
    write_corpus_table,
    table,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "  two  spaces   ",
    " " * 40 + "x",
    "\n\n\tif (a):\r\n",
    "日本語のテキスト 𝔘 🙂",
    "a" * 3000,
    "<s></s>",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


def compute_segmentation_costs(model, processor, text):
    """Return the sorted costs of all segmentations of a normalised text."""

    def iter_segmentations(suffix):
        if not suffix:
            yield []
        for length in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:length].replace(" ", "▁")):
                yield from (
                    [piece_id, *tail] for tail in iter_segmentations(suffix[length:])
                )

    paths = (np.array([model.unknown, *ids]) for ids in iter_segmentations(text))
    return sorted(int(model.joint_costs(path[:-1], path[1:]).sum()) for path in paths)


def with_all_paths(encoded_df):
    alternative_paths = F.transform(
        "alternatives", lambda alternative: alternative_ids(F.col("ids"), alternative)
    )
    return encoded_df.withColumn(
        "paths", F.array_prepend(alternative_paths, F.col("ids"))
    )


def build_unigram_model(scores):
    """Return a serialised unigram model with the given synthetic piece scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([24, 1]))
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_best_path_matches_sentencepiece(spark, samples, library, tmp_path):
    rows = sample_rows(samples, "documents") + make_documents(EDGE_CASE_TEXTS, 5000)
    texts = {row[0]: row[1] for row in rows}
    encoded_rows = jobs.piece_encodings(
        spark, write_corpus_table(spark, tmp_path, "documents", rows)
    ).collect()
    assert len(encoded_rows) == len(rows)
    for row in encoded_rows:
        assert row.ids == library.encode(texts[row.doc_id])
        assert row.round_trip and row.score == 0 and row.n_pieces == len(row.ids)


@settings(deadline=None, database=None, max_examples=150)
@given(st.one_of(st.text(min_size=1), st.text("ae tnr.-=", min_size=1, max_size=40)))
def test_arbitrary_text_encoding_matches_sentencepiece(model_file, library, text):
    model = load_model(model_file)
    ids, _ = Lattice(model, pa.array([model.normalize(text)])).best_paths()
    assert model.decode(ids) == [text]
    assert "▁" in text or ids.to_pylist() == [library.encode(text)]


def test_search_returns_lowest_cost_paths_in_order(model_file, library):
    model = load_model(model_file)
    words = [" the", " unbelievable", "x", "    ", "aaaaaa"]
    lattice = Lattice(model, pa.array(words))
    best_paths, second_best_gaps = lattice.best_paths()
    for i, word in enumerate(words):
        actual, expected = lattice.search(i, 12), compute_segmentation_costs(
            model, library, word
        )
        assert [cost for cost, _ in actual] == expected[:12]
        assert len({tuple(ids) for _, ids in actual}) == len(actual)
        assert (
            actual[0][1] == best_paths[i].as_py()
            and second_best_gaps[i] == [*expected, NO_PATH][1]
        )


def test_document_alternatives_are_next_best_paths(spark, model_file, library):
    model = load_model(model_file)
    texts = ["to be or no", "it, it, it", "I", "7"]
    for row in encode_documents(
        table(spark, "documents", make_documents(texts)), paths=6
    ).collect():
        expected = compute_segmentation_costs(
            model, library, model.normalize(row.text)
        )[1:6]
        assert [alternative.score for alternative in row.alternatives] == [
            -cost * COST_UNIT for cost in expected
        ]


def test_all_paths_round_trip_for_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        table(
            spark,
            "documents",
            make_edge_case_documents() + make_documents(EDGE_CASE_TEXTS),
        )
    )
    encoded_df = with_all_paths(encode_documents(documents_df))
    paths_df = encoded_df.select(
        F.col("text").alias("original"), "paths", F.explode("paths").alias("ids")
    )
    decoded_df = decode_documents(paths_df).select(
        "original", "text", F.size("paths") == F.size(F.array_distinct("paths"))
    )
    assert all(
        text == (original or "") and unique
        for original, text, unique in rows_of(decoded_df)
    )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    scores = {
        "▁": -2.03,
        "a": -2.57,
        "b": -3.11,
        "ab": -3.71,
        "▁a": -2.93,
        "ba": -4.397,
        "▁ab": -5.231,
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    processor = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    documents_df = table(
        spark, "documents", make_documents(["abab", "ab  ba", "aba b"])
    )
    encoded_df = encode_documents(
        documents_df, str(tmp_path / "unigram.model"), paths=4
    )
    for row in with_all_paths(encoded_df).collect():
        assert row.paths == processor.nbest_encode_as_ids(row.text, 4)
        assert row.score == pytest.approx(
            sum(map(processor.get_score, row.ids)), abs=1e-4
        )
        assert row.round_trip == ("  " not in row.text)


def test_decoding_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, -1, None, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_documents(
        create_local_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "Hello",
        "Hello" + " ⁇ " * 3,
        "�",
    ]
