"""Encode documents into their N-best SentencePiece segmentations, and decode them.

Text is pre-tokenized into *words* at boundaries no piece can span, so its lattice is the concatenation
of the word lattices and each distinct word is encoded once per batch. A document's N-best paths differ
from its best only in the N - 1 words with the smallest second-best cost gap, so only those are searched.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendmart.errors import LendmartError
from lendmart.llm.columns import with_struct_fields
from lendmart.llm.piece_lattice import NO_PATH, Lattice
from lendmart.llm.piece_model import COST_UNIT, PieceModel, load_model
from lendmart.llm.runtime import chunk_ranges, add_package_to_worker_path, to_valid_text
from lendmart.sources import files

NUM_BEST_PATHS = 4

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Bytes of text per batch (words are deduplicated within a batch), and bytes of words per lattice.
_BATCH_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 16

_ENCODING_SCHEMA = """ids array<int>, score double, round_trip boolean, alternatives array<struct<
    score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"""

Edit = tuple[int, int, list[int]]


def encode_documents(
    documents: DataFrame, model_path: str | None = None, paths: int = NUM_BEST_PATHS
) -> DataFrame:
    """Add the ``ids`` and ``score`` of each text's best segmentation, and its ``alternatives``.

    There are up to ``paths - 1`` alternatives, sorted by descending score. Each is stored as ``edits``
    that replace ``length`` ids from ``start``; use `alternative_ids` to expand one. Ties are ordered
    deterministically. A unigram model's score is a log probability. For a BPE model it is 0 for the
    canonical encoding and negative for any other.

    ``round_trip`` is true if the ids decode to the original text, as they always do with byte fallback
    and no normalisation. Null text is treated as empty and yields no ids. ``model_path`` can be any
    file Spark can read, and defaults to `DEFAULT_MODEL` in the directory set by `MODEL_DIR_ENV_VAR`.
    """
    model_file = _read_model(documents.sparkSession, model_path)
    data_type = DataType.fromDDL(_ENCODING_SCHEMA)
    arrow_type = to_arrow_type(data_type)

    def encode(texts: pa.Array) -> pa.Array:
        model = load_model(model_file)
        batches = [
            encode_texts(model, texts[start:end], paths, arrow_type)
            for start, end in chunk_ranges(
                pc.binary_length(texts).to_numpy(), _BATCH_BYTES
            )
        ]
        return pa.concat_arrays(batches or [pa.array([], arrow_type)])

    return with_struct_fields(
        documents, F.arrow_udf(encode, data_type)(to_valid_text("text"))
    )


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, which is null if ``ids`` is null.

    Control ids are skipped, out-of-vocabulary ids become the unknown symbol, and invalid UTF-8 U+FFFD.
    """
    model_file = _read_model(encoded.sparkSession, model_path)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(load_model(model_file).decode(ids), pa.string())

    return encoded.withColumn("text", F.arrow_udf(decode, "string")(F.col("ids")))


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Apply an alternative's edits to ``ids`` and return its full token id sequence."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit.start + edit.length + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit.start), edit.ids, suffix)

    return F.aggregate(F.reverse(alternative.edits), ids, apply_edit)


def encode_texts(
    model: PieceModel, texts: pa.Array, paths: int, result_type: pa.StructType
) -> pa.StructArray:
    """Encode one batch of texts."""
    originals = texts.to_pylist()
    words, word_ids, text_offsets = _pretokenize(
        model, [model.normalize(text).encode() for text in originals]
    )
    token_chunks = [pa.array([], pa.list_(pa.int32()))]
    costs = np.zeros(len(words), np.int64)
    cost_gaps = np.zeros(len(words), np.int64)
    for start, end, lattice in _build_lattices(model, words):
        word_tokens, cost_gaps[start:end] = lattice.best_paths()
        costs[start:end] = lattice.costs
        token_chunks.append(word_tokens)

    word_tokens = pa.concat_arrays(token_chunks).take(word_ids)
    token_offsets = word_tokens.offsets.to_numpy()
    ids = pa.ListArray.from_arrays(token_offsets[text_offsets], word_tokens.values)
    text_costs = np.diff(
        np.append(0, np.cumsum(costs[word_ids]))[text_offsets]
    ).tolist()

    candidate_positions = [
        start + _smallest_indices(cost_gaps[word_ids[start:end]], paths - 1)
        for start, end in zip(text_offsets, text_offsets[1:])
    ]
    candidate_word_ids = np.unique(word_ids[np.concatenate(candidate_positions)])
    nbest_by_word = {
        int(candidate_word_ids[i]): lattice.search(i - start, paths)
        for start, end, lattice in _build_lattices(
            model, words.take(candidate_word_ids)
        )
        for i in range(start, end)
    }
    alternatives = []
    for cost, text_start, positions in zip(
        text_costs, token_offsets[text_offsets], candidate_positions
    ):
        word_paths = [
            (int(token_offsets[i] - text_start), nbest_by_word[word_ids[i]])
            for i in positions
        ]
        next_best = _combine_word_paths(word_paths, paths)
        alternatives.append(
            [
                (-(cost + extra_cost) * COST_UNIT, edits)
                for extra_cost, edits in next_best
            ]
        )
    round_trip = [
        decoded == text
        for decoded, text in zip(model.decode(ids), originals, strict=True)
    ]
    columns = [
        ids,
        [-cost * COST_UNIT for cost in text_costs],
        round_trip,
        alternatives,
    ]
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, result_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(result_type))


def _read_model(spark: SparkSession, path: str | None) -> bytes:
    add_package_to_worker_path(spark)
    if path is None:
        if MODEL_DIR_ENV_VAR not in os.environ:
            raise LendmartError(
                f"Name a SentencePiece model, or set {MODEL_DIR_ENV_VAR}"
            )
        path = (
            f"file://{os.path.abspath(os.environ[MODEL_DIR_ENV_VAR])}/{DEFAULT_MODEL}"
        )
    return files.read_bytes(spark, path)


def _pretokenize(
    model: PieceModel, texts: list[bytes]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's word index, and the text boundaries as word offsets."""
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.ones(len(buffer) + 1, bool)
    is_boundary[1:-1] = model.always_cut[buffer[:-1], buffer[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
    )
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
    )


def _build_lattices(
    model: PieceModel, words: pa.Array
) -> Iterator[tuple[int, int, Lattice]]:
    for start, end in chunk_ranges(pc.binary_length(words).to_numpy(), _LATTICE_BYTES):
        yield start, end, Lattice(model, words[start:end])


def _smallest_indices(cost_gaps: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest gaps below `NO_PATH`; ties go to the first."""
    if not count:
        return np.zeros(0, np.int64)
    threshold = (
        np.partition(cost_gaps, count - 1)[count - 1]
        if count < len(cost_gaps)
        else NO_PATH
    )
    candidates = np.flatnonzero(cost_gaps <= min(threshold, NO_PATH - 1))
    return np.sort(candidates[np.argsort(cost_gaps[candidates], kind="stable")[:count]])


def _combine_word_paths(
    word_paths: list[tuple[int, list[tuple[int, list[int]]]]], paths: int
) -> list[tuple[int, list[Edit]]]:
    """Return a text's next-best paths, given each word's token offset and N-best paths."""
    beam: list[tuple[int, list[Edit]]] = [(0, [])]
    for offset, ((_, best_ids), *alternatives) in word_paths:
        candidates = [
            (path_cost + extra_cost, [*edits, (offset, len(best_ids), ids)])
            for path_cost, edits in beam
            for extra_cost, ids in alternatives
        ]
        beam = sorted(beam + candidates)[:paths]
    return beam[1:]
