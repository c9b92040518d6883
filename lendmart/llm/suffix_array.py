"""Build the suffix array of a shard with SA-IS induced sorting (Nong, Zhang and Chan, 2009).

The permuted longest common prefix (PLCP) array is derived from the irreducible LCP values
(Kärkkäinen, Manzini and Puglisi, 2009). The input text must be an array of small positive integers
terminated by a single 0 sentinel.
"""

import numpy as np

_PENDING = -1
# For ranges shorter than this, a scalar loop is cheaper than vectorised induction.
_SHORT_RANGE_THRESHOLD = 96
# Maximum number of symbols held in memory per prefix comparison step.
_COMPARISON_BATCH_SIZE = 1 << 21


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    partially_sorted = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = partially_sorted[is_lms[partially_sorted]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[build_suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def build_plcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order."""
    previous = np.empty_like(suffixes)
    previous[suffixes] = np.roll(suffixes, 1)
    # If the same symbol precedes both suffixes, the value is reducible: PLCP[i] = PLCP[i - 1] - 1.
    preceding_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(
        (preceding_symbols != preceding_symbols[previous])[:-1]
    )
    match_ends = np.zeros(len(text), np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, previous[irreducible]
    )
    match_ends[-1] = len(text) - 1
    return np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols takes the type of its end."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the order of the leftmost S-type (LMS) suffixes."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), sub_bucket_sizes)

    # Suffix 0 has no predecessor, so 0 is a safe fill value for slots that must not induce a suffix.
    suffixes = np.zeros(len(text), np.int32)
    reversed_view = suffixes[::-1]
    _append_to_buckets(
        reversed_view, len(text) - bucket_ends, text, lms_positions[::-1]
    )
    suffixes[is_l_slot] = _PENDING
    _induce_pass(
        suffixes, bucket_ends - bucket_sizes, text, np.append(False, ~is_s_type[:-1])
    )
    suffixes[~is_l_slot] = _PENDING
    suffixes[0] = len(text) - 1
    _induce_pass(
        reversed_view, len(text) - bucket_ends, text, np.append(False, is_s_type[:-1])
    )
    return suffixes


def _induce_pass(
    suffixes: np.ndarray, heads: np.ndarray, text: np.ndarray, induce_mask: np.ndarray
) -> None:
    """Scan the array once, appending the predecessor of each suffix in ``induce_mask`` to its bucket.

    Entries before the first pending slot are final, so they are processed as one vectorised batch.
    """
    suffixes_view, heads_view, text_view, mask_view = map(
        memoryview, (suffixes, heads, text, induce_mask)
    )
    offset, window_size = 0, _SHORT_RANGE_THRESHOLD
    while offset < len(suffixes):
        batch = suffixes[offset : offset + window_size]
        min_index = int(batch.argmin())
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        if len(batch) >= _SHORT_RANGE_THRESHOLD:
            _append_to_buckets(suffixes, heads, text, batch[induce_mask[batch]] - 1)
        else:
            for suffix in suffixes_view[offset : offset + _SHORT_RANGE_THRESHOLD]:
                if mask_view[suffix]:
                    symbol = text_view[suffix - 1]
                    suffixes_view[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
        processed = max(len(batch), _SHORT_RANGE_THRESHOLD)
        offset = offset + processed
        window_size = 4 * processed


def _append_to_buckets(
    suffixes: np.ndarray, heads: np.ndarray, text: np.ndarray, positions: np.ndarray
) -> None:
    """Write the suffixes at ``positions`` to the next free slots of their buckets, preserving order."""
    if not len(positions):
        return
    symbols = text[positions]
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    bounds = np.flatnonzero(
        np.concatenate(([True], symbols[1:] != symbols[:-1], [True]))
    )
    starts = bounds[:-1]
    counts = bounds[1:] - bounds[:-1]
    buckets = symbols[starts]
    suffixes[np.repeat(heads[buckets] - starts, counts) + np.arange(len(positions))] = (
        positions[order]
    )
    heads[buckets] += counts


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each LMS substring, in text order."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions[:-1]] = np.diff(lms_positions)
    lengths = by_position[sorted_lms]
    differs = lengths[1:] != lengths[:-1]
    unresolved, depth = np.flatnonzero(~differs), 0
    while len(unresolved):
        equal = (
            text[sorted_lms[unresolved] + depth]
            == text[sorted_lms[unresolved + 1] + depth]
        )
        differs[unresolved[~equal]] = True
        unresolved = unresolved[equal & (lengths[unresolved] > depth)]
        depth += 1
    by_position[sorted_lms] = np.append(0, np.cumsum(differs))
    return by_position[lms_positions].astype(
        np.min_scalar_type(np.count_nonzero(differs))
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing blocks of increasing size."""
    lengths = np.zeros(len(left), np.int32)
    unresolved, depth = np.arange(len(left)), 0
    while len(unresolved):
        width = max(1, min(depth // 2, _COMPARISON_BATCH_SIZE // len(unresolved)))
        offsets = np.arange(depth, depth + width)[:, None]
        equal = text.take(left + offsets, mode="clip") == text.take(
            right + offsets, mode="clip"
        )
        all_equal = equal.all(axis=0)
        lengths[unresolved[~all_equal]] = depth + equal[:, ~all_equal].argmin(axis=0)
        unresolved = unresolved[all_equal]
        left = left[all_equal]
        right = right[all_equal]
        depth += width
    return lengths
