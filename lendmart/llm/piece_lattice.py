"""Batched N-best search over piece lattices: forward Viterbi, then backward A* (Kudo, 2018).

A node is a piece at a position. The forward pass computes the minimum cost from the start of the word
through each node. This is an exact heuristic for the backward search from the end of the word, so A*
completes paths in cost order and never expands one unnecessarily.
"""

from bisect import insort
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendmart.llm.piece_model import CODE_POINTS, PieceModel
from lendmart.llm.runtime import concat_ranges

NO_PATH = np.iinfo(np.int64).max

# The start node shared by all words. Piece nodes are numbered next, then one end node per word.
_OPENING = 0


class Lattice:
    """All segmentations of a batch of non-empty ``words`` into a model's pieces."""

    def __init__(self, model: PieceModel, words: pa.StringArray):
        self._model = model
        self._text = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy()
        word_ends = np.cumsum(lengths)
        char_offsets = concat_ranges(np.zeros_like(lengths), lengths)
        starts, ends, pieces = self._find_pieces(np.repeat(word_ends, lengths))

        # Number nodes by depth (character offset within the word), which gives a topological order.
        order = np.argsort(
            char_offsets[starts].astype(np.min_scalar_type(lengths.max())),
            kind="stable",
        )
        starts, ends, depths = starts[order], ends[order], char_offsets[starts[order]]
        self._starts = np.append(-1, starts)
        self._pieces = np.append(model.unknown, pieces[order]).astype(np.int32)
        self._closing = len(self._pieces)

        # A node's predecessors are all nodes that end where it starts; no piece ends at position 0.
        nodes_by_end = np.argsort(np.append(0, ends))
        end_counts = np.bincount(np.append(0, ends))
        predecessor_ends = np.append(np.where(depths > 0, starts, 0), word_ends)
        self._arc_counts = end_counts[predecessor_ends]
        self._arc_bounds = np.concatenate(([0, 0], np.cumsum(self._arc_counts)))
        end_offsets = np.cumsum(end_counts) - end_counts
        self._tails = nodes_by_end[
            concat_ranges(end_offsets[predecessor_ends], self._arc_counts)
        ]

        level_offsets = np.flatnonzero(np.diff(depths, prepend=-1)) + 1
        self._forward(
            [*level_offsets.tolist(), self._closing, self._closing + len(words)]
        )

    @property
    def costs(self) -> np.ndarray:
        """The minimum path cost for each word."""
        return self._reach[self._closing :]

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's best token ids and the cost gap to its second-best path (`NO_PATH` if none).

        This is a single-path `search`, vectorised over all words. The lowest-cost arc that is not
        taken is where the second-best path diverges.
        """
        word_ids = np.arange(len(self.costs))
        nodes = self._closing + word_ids
        cost_gaps = np.full(len(word_ids), NO_PATH)
        node_by_start = np.zeros(len(self._text), np.int64)
        path_lengths = np.zeros(len(word_ids), np.int64)
        while len(nodes):
            counts = self._arc_counts[nodes - 1]
            arcs = concat_ranges(self._arc_bounds[nodes], counts)
            arc_offsets = np.cumsum(counts) - counts
            extra_costs = self._losses[arcs]
            predecessors = self._tails[arcs]
            nodes = np.minimum.reduceat(
                np.where(extra_costs == 0, predecessors, NO_PATH), arc_offsets
            )
            extra_costs[predecessors == np.repeat(nodes, counts)] = NO_PATH
            cost_gaps[word_ids] = np.minimum(
                cost_gaps[word_ids], np.minimum.reduceat(extra_costs, arc_offsets)
            )
            word_ids = word_ids[nodes != _OPENING]
            nodes = nodes[nodes != _OPENING]
            node_by_start[self._starts[nodes]] = nodes
            path_lengths[word_ids] += 1

        path = node_by_start[node_by_start != _OPENING]
        unk_indices = np.flatnonzero(self._pieces[path] == self._model.unknown)
        fallback_ids = [self._ids(node) for node in path[unk_indices]]
        id_counts = np.ones(len(path), np.int64)
        id_counts[unk_indices] = [len(ids) for ids in fallback_ids]
        ids = np.repeat(self._pieces[path], id_counts)
        offsets = np.append(0, np.cumsum(id_counts))
        ids[concat_ranges(offsets[unk_indices], id_counts[unk_indices])] = [
            n for char_ids in fallback_ids for n in char_ids
        ]
        return (
            pa.ListArray.from_arrays(
                offsets[np.append(0, np.cumsum(path_lengths))], ids
            ),
            cost_gaps,
        )

    def search(self, word_id: int, num_paths: int) -> list[tuple[int, list[int]]]:
        """Return a word's ``num_paths`` best paths in order, as (cost above the best path, token ids)."""
        arc_offsets, predecessors, extra_costs = map(
            memoryview, (self._arc_bounds, self._tails, self._losses)
        )
        tie_break = count()
        agenda = [(0, self._closing + word_id, next(tie_break), None)]
        results = []
        while agenda and len(results) < num_paths:
            extra_cost, node, _, suffix = agenda.pop(0)
            if node == _OPENING:
                ids = []
                while suffix[1] is not None:
                    node, suffix = suffix
                    ids += self._ids(node)
                results.append((extra_cost, ids))
                continue
            for arc in range(arc_offsets[node], arc_offsets[node + 1]):
                insort(
                    agenda,
                    (
                        extra_cost + extra_costs[arc],
                        predecessors[arc],
                        next(tie_break),
                        (node, suffix),
                    ),
                )
            # The heuristic is exact, so entries beyond the number of paths still needed can be pruned.
            del agenda[num_paths - len(results) :]
        return results

    def _ids(self, node: int) -> list[int]:
        piece = int(self._pieces[node])
        if piece == self._model.unknown:
            return self._model.spell_unknown(self._text[self._starts[node]])
        return [piece]

    def _find_pieces(self, word_ends: np.ndarray) -> list[np.ndarray]:
        """Walk the trie from all positions at once. Out-of-vocabulary characters get the unknown piece."""
        model = self._model
        starts = np.arange(len(self._text))
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        for length in count(1):
            transitions = nodes * CODE_POINTS + self._text[starts + length - 1]
            nodes = model.trie_steps.get_indexer(transitions) + 1
            pieces = model.node_pieces[nodes]
            if length == 1:
                pieces[pieces < 0] = model.unknown
            is_match = pieces >= 0
            matches.append(
                (starts[is_match], starts[is_match] + length, pieces[is_match])
            )
            can_extend = (nodes > 0) & (starts + length < word_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                return [np.concatenate(column) for column in zip(*matches, strict=True)]

    def _forward(self, level_offsets: list[int]) -> None:
        """Compute each node's minimum path cost, and each arc's cost above the best arc into its node."""
        offsets, tails = self._arc_bounds, self._tails
        head_pieces = np.repeat(self._pieces[1:], self._arc_counts[: self._closing - 1])
        path_costs = np.zeros(len(tails), np.int64)
        path_costs[: len(head_pieces)] = self._model.piece_costs[head_pieces]
        path_costs[: len(head_pieces)] += self._model.joint_costs(
            self._pieces[tails[: len(head_pieces)]], head_pieces
        )
        self._reach = np.zeros(level_offsets[-1], np.int64)
        for start, end in pairwise(level_offsets):
            arcs = slice(offsets[start], offsets[end])
            path_costs[arcs] += self._reach[tails[arcs]]
            self._reach[start:end] = np.minimum.reduceat(
                path_costs[arcs], offsets[start:end] - offsets[start]
            )
        self._losses = path_costs - np.repeat(self._reach[1:], self._arc_counts)
