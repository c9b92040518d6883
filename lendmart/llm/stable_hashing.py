"""Multi-probe locality-sensitive hashing (LSH) with Gaussian projections (Datar et al., 2004).

A neighbour outside the query's bucket is most likely just across the nearest boundaries. Buckets
that differ by one slot in some hashes are therefore ranked by the sum of squared distances to the
boundaries crossed, and probed in that order (Lv et al., 2007).

Maximum inner product search reduces to nearest neighbour search by scaling the vectors into the unit
ball and lifting them onto the sphere with an extra coordinate (Neyshabur and Srebro, 2015).
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

MAX_HASHES = 24
MAX_PROBES = 64

# Bucket width as a multiple of the query-to-neighbour distance at _FAR_QUANTILE.
_BUCKET_WIDTH_FACTOR = 2.5
_FAR_QUANTILE = 0.9
_MIN_BUCKET_WIDTH = 1e-3


@dataclass(frozen=True)
class StableHashes:
    """LSH with ``tables`` tables of ``hashes`` projections each, for vector norms up to ``longest``.

    With zero hashes, all vectors share one bucket and the search is exact.
    """

    dimensions: int
    longest: float = 1.0
    tables: int = 1
    hashes: int = 0
    probes: int = 1
    width: float = 1.0
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(np.floor(self._project(self.lift(vectors))))

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query and table, most promising first."""
        projected = self._project(self.lift_queries(queries))
        slots = np.floor(projected)
        slot_offsets = projected - slots
        keys = self._keys(slots)[..., None]
        scores = np.zeros(keys.shape)
        # Scores are additive across hashes, so only the best partial perturbations need extending.
        for hash_index in range(self.hashes):
            step = self._draws[2][:, hash_index, None]
            offset = slot_offsets[..., hash_index, None]
            keys = np.concatenate([keys, keys - step, keys + step], axis=-1)
            scores = np.concatenate(
                [scores, scores + offset**2, scores + (1 - offset) ** 2], axis=-1
            )
            top_indices = np.argsort(scores, axis=-1, kind="stable")[..., : self.probes]
            keys, scores = (
                np.take_along_axis(values, top_indices, -1) for values in (keys, scores)
            )
        return keys

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors onto the unit sphere by scaling them and appending a coordinate."""
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        """Normalize queries to unit length and append a zero coordinate."""
        return np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )

    def fit(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbours: np.ndarray,
        target_recall: float,
    ) -> "StableHashes":
        """Return the most selective configuration that reaches ``target_recall`` on known neighbours.

        ``query_indices`` maps each neighbour to its query. Falls back to exact search if none qualifies.
        """
        distances = np.linalg.norm(
            self.lift_queries(queries)[query_indices] - self.lift(neighbours), axis=1
        )
        width = max(
            _BUCKET_WIDTH_FACTOR * float(np.quantile(distances, _FAR_QUANTILE)),
            _MIN_BUCKET_WIDTH,
        )
        best = StableHashes(self.dimensions)
        for num_hashes in range(1, MAX_HASHES + 1):
            candidate = replace(self, hashes=num_hashes, probes=MAX_PROBES, width=width)
            probed_buckets = candidate.probe_sequences(queries)[query_indices]
            hits = (probed_buckets == candidate.buckets(neighbours)[..., None]).any(
                axis=1
            )
            meets_recall = (
                np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= target_recall
            )
            if not meets_recall[-1]:
                break
            best = replace(candidate, probes=int(meets_recall.argmax()) + 1)
        return best

    @cached_property
    def _draws(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Random projection vectors, offsets, and multipliers that combine a table's slots into one key."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        return (
            rng.standard_normal((*shape, self.dimensions + 1)),
            rng.random(shape),
            rng.integers(2**62, size=shape),
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        return (
            np.einsum("nd,thd->nth", points, self._draws[0]) / self.width
            + self._draws[1]
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self._draws[2]).sum(axis=-1)
