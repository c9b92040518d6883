"""Exact connected components of one tile's 64-bit values under a Hamming distance threshold.

By the pigeonhole principle, values within distance d match exactly on at least one of any d + 1
disjoint bit masks. Values are therefore grouped by each mask in turn, and large groups are split
recursively on the bits that still vary. If grouping would not halve the candidate pairs, the values
form one dense cluster and a flood fill is used instead, comparing each value only with unvisited ones.
"""

from collections.abc import Iterator

import numpy as np

# Groups up to this size use brute-force pairwise comparison.
_SMALL_GROUP_SIZE = 256


def find_hamming_components(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in each unsigned value's connected component.

    Two values are adjacent if their Hamming distance is at most ``max_distance``.
    """
    roots = np.arange(len(values))
    if len(values) <= _SMALL_GROUP_SIZE:
        return _merge_components(
            roots,
            *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance),
        )
    groupings = [
        _group_by_key(values & mask)
        for mask in _build_balanced_masks(values, max_distance + 1)
    ]
    if 2 * sum(sizes @ sizes for _, sizes in groupings) > len(values) ** 2:
        return _flood_fill(values, max_distance)

    for order, sizes in groupings:
        for left, right in _find_close_pairs_in_small_groups(
            values[order], sizes, max_distance
        ):
            roots = _merge_components(roots, order[left], order[right])
        is_large = sizes > _SMALL_GROUP_SIZE
        for end, size in zip(np.cumsum(sizes)[is_large], sizes[is_large], strict=True):
            members = order[end - size : end]
            if np.ptp(roots[members]):
                roots = _merge_components(
                    roots,
                    members,
                    members[find_hamming_components(values[members], max_distance)],
                )
    return roots


def _build_balanced_masks(values: np.ndarray, count: int) -> list[np.uint64]:
    """Build disjoint masks, assigning bits round-robin in order of how evenly they split ``values``."""
    bit_matrix = np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    bias = np.abs(2 * bit_matrix.sum(axis=0, dtype=np.int32) - len(values))
    bits = np.uint64(1) << np.argsort(bias).astype(np.uint64)
    return [bits[offset::count].sum() for offset in range(count)]


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the size of each group of equal keys."""
    order = np.argsort(keys)
    group_ends = np.append(np.flatnonzero(np.diff(keys[order])) + 1, len(keys))
    return order, np.diff(group_ends, prepend=0)


def _find_close_pairs_in_small_groups(
    values: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within ``max_distance``, scanning all small groups at increasing offsets."""
    group_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.flatnonzero(np.repeat(sizes <= _SMALL_GROUP_SIZE, sizes))
    offset = 1
    while len(indices := indices[indices + offset < group_ends[indices]]):
        matches = indices[
            np.bitwise_count(values[indices] ^ values[indices + offset]) <= max_distance
        ]
        yield matches, matches + offset
        offset += 1


def _flood_fill(values: np.ndarray, max_distance: int) -> np.ndarray:
    roots = np.arange(len(values))
    unvisited, unvisited_values = roots.copy(), values
    while len(unvisited):
        root = unvisited[0]
        unvisited = unvisited[1:]
        unvisited_values = unvisited_values[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_close = (
                np.bitwise_count(unvisited_values ^ values[frontier.pop()])
                <= max_distance
            )
            if is_close.any():
                roots[unvisited[is_close]] = root
                frontier += unvisited[is_close].tolist()
                unvisited = unvisited[~is_close]
                unvisited_values = unvisited_values[~is_close]
    return roots


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each element's lowest connected index; mutates ``roots``."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
