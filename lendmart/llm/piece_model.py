"""Load a SentencePiece model and convert its scores to lattice costs.

In a unigram model, a piece costs its negative log probability. A BPE model has only merge ranks, so
costs are assigned to bigrams (pairs of adjacent pieces). A segmentation is the canonical BPE encoding
if and only if BPE reproduces every bigram from its own text (Berglund and van der Merwe, 2023). Such
bigrams cost zero; for any other, the earlier the merge it blocks, the higher its cost. For both model
types, the minimum-cost path is therefore the model's canonical encoding.
"""

import math
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# Costs are integer multiples of this unit, so equal-cost paths tie exactly.
COST_UNIT = 2.0**-20

SPACE_MARK = "▁"
CODE_POINTS = 0x110000

# An unknown character's cost above the rarest unigram piece, and the text it decodes to.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "

# The bigram cache has a fixed, prime number of slots, each packing a key (high bits) and cost (low bits).
_BIGRAM_SLOTS = 4_194_301
_COST_BITS = 24


class PieceModel:
    """A SentencePiece vocabulary and its lookup trie, with space marks replaced by spaces."""

    def __init__(self, model_file: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_file)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        pieces = processor.id_to_piece(list(range(self.size)))
        scores = np.array(processor.get_score(list(range(self.size))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._texts = {
            piece_id: piece.replace(SPACE_MARK, " ")
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece_id, piece in enumerate(pieces)
            if processor.is_byte(piece_id)
        }
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)

        regular_ids = list(self._texts)
        self._is_ranked = bool(np.all(scores == np.round(scores)))
        ranks = np.unique(-scores[regular_ids], return_inverse=True)[1]
        self._ranks = dict(zip(self._texts.values(), ranks.tolist(), strict=True))
        self._joints = np.full(_BIGRAM_SLOTS if self._is_ranked else 0, -1)
        scores[self.unknown] = scores[regular_ids].min() - _UNKNOWN_PENALTY
        self.piece_costs = np.round(-scores / COST_UNIT).astype(np.int64) * (
            not self._is_ranked
        )

        self._index_pieces()
        surfaces = {self.unknown: _UNKNOWN_SURFACE.encode()}
        surfaces |= {piece_id: text.encode() for piece_id, text in self._texts.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        self._surfaces = pa.array(
            [surfaces.get(n, b"") for n in range(self.size)], pa.binary()
        )

    def normalize(self, text: str) -> str:
        """Apply the model's normalisation to ``text``.

        If normalisation changes nothing else, a literal space mark is kept distinct from a space.
        It is then encoded with byte fallback, so it round-trips correctly.
        """
        normalized = self._processor.normalize(text).replace(SPACE_MARK, " ")
        if (
            self._byte_ids
            and SPACE_MARK in text
            and normalized.endswith(text.replace(SPACE_MARK, " "))
        ):
            return normalized[: -len(text)] + text
        return normalized

    def spell_unknown(self, code_point: int) -> list[int]:
        """Encode an out-of-vocabulary character with byte fallback if available, else as the unknown id."""
        if not self._byte_ids:
            return [self.unknown]
        return [self._byte_ids[byte] for byte in chr(code_point).encode()]

    def joint_costs(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the bigram cost for each pair of pieces in ``left_ids`` and ``right_ids``.

        The unknown id on the left also represents the start of a word.
        """
        if not self._is_ranked:
            return np.zeros(len(left_ids), np.int64)
        keys = left_ids.astype(np.int64) * self.size + right_ids
        entries = self._joints[keys % _BIGRAM_SLOTS]
        cache_misses = np.flatnonzero(entries >> _COST_BITS != keys)
        inverse, new_keys = pd.factorize(keys[cache_misses])
        costs = (self._joint_cost(*divmod(key, self.size)) for key in new_keys.tolist())
        new_entries = new_keys << _COST_BITS | np.fromiter(
            costs, np.int64, len(new_keys)
        )
        self._joints[new_keys % _BIGRAM_SLOTS], entries[cache_misses] = (
            new_entries,
            new_entries[inverse],
        )
        return entries & (2**_COST_BITS - 1)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        flat_ids = pc.list_flatten(ids).fill_null(self.unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.unknown
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(valid_ids), mask=ids.is_null()
        )
        dummy_prefix = b" " if self._adds_space else b""
        return [
            (
                None
                if joined is None
                else joined.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for joined in pc.binary_join(surfaces, b"").to_pylist()
        ]

    def _index_pieces(self) -> None:
        """Build the trie and the lookup table of byte pairs that always form a piece boundary."""
        transitions: dict[int, int] = {}
        piece_by_node = {}
        self.always_cut = np.ones((256, 256), bool)
        self.always_cut[:, 0x80:0xC0] = False
        for piece_id, text in self._texts.items():
            node = 0
            for character in text:
                node = transitions.setdefault(
                    node * CODE_POINTS + ord(character), len(transitions) + 1
                )
            piece_by_node[node] = piece_id
            for left_byte, right_byte in pairwise(text.encode()):
                self.always_cut[left_byte, right_byte] = False
        # A transition's target node is its position in this index plus one.
        self.trie_steps = pd.Index(list(transitions), dtype=np.int64)
        self.node_pieces = np.array(
            [piece_by_node.get(n, -1) for n in range(len(transitions) + 1)], np.int32
        )

    def _joint_cost(self, left_id: int, right_id: int) -> int:
        """Run BPE on a bigram's text. Return 0 if it yields the same pieces, else a rank-based penalty."""
        expected = [
            self._texts[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id in self._texts
        ]
        if right_id not in self._texts:
            return 0
        symbols = list("".join(expected))
        no_merge_rank = len(self._ranks)
        boundary = len(expected[0]) if len(expected) == 2 else 0
        rank = no_merge_rank
        while len(symbols) > 1:
            ranks = [
                self._ranks.get(left + right, no_merge_rank)
                for left, right in pairwise(symbols)
            ]
            i = ranks.index(rank := min(ranks))
            if rank == no_merge_rank or i + 1 == boundary:
                break
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            boundary -= i < boundary
            rank = no_merge_rank
        if rank == no_merge_rank and symbols == expected:
            return 0
        return round((1 + math.log((no_merge_rank + 1) / (rank + 1))) / COST_UNIT)


@lru_cache(maxsize=2)
def load_model(model_file: bytes) -> PieceModel:
    """Load a model from its serialised bytes, cached per Python worker."""
    return PieceModel(model_file)
