"""Find all repeated windows in a table of symbol streams, using one suffix array per shard.

Data is sharded by content so that identical windows are co-located. A window's *anchor* is the
minimum hash of its shorter substrings (its minimizer), and consecutive windows with the same anchor
form a *segment*. A unique anchor cannot be part of a repeat, so its segment is pruned before sharding.

Hot anchors that exceed one shard's capacity are salted across several shards. Each shard resolves
nearly all of its windows locally, and the rest are resolved by a cross-shard aggregation by window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.runtime import (
    chunk_ranges,
    add_package_to_worker_path,
    concat_ranges,
    releasing_shuffles,
    settle,
)
from lendmart.llm.suffix_array import build_plcp_array, build_suffix_array
from lendmart.operators.joins import lookup_join
from lendmart.operators.skew import find_hot_keys, shuffle_partitions

# Streams of any length are split into overlapping chunks of this many windows.
_WINDOWS_PER_PIECE = 1 << 14
_HASH_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEGMENT_SCHEMA = "piece long, start int, windows int, anchor long, recurs boolean"
_REPEAT_SPANS_SCHEMA = (
    "owner long, variant long, start int, end int, repeated boolean, symbols binary"
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Matching and sharding settings for the repeat search.

    With ``spare_first``, a window of ``window`` symbols is a repeat if it also occurs earlier,
    ordered by owner, variant and position. Otherwise, it is a repeat if it occurs under another owner.
    ``anchor`` (a power of two) and ``shard_symbols`` affect performance only, not the result.
    """

    window: int
    anchor: int
    symbol_bytes: int
    spare_first: bool
    shard_symbols: int = 1 << 20

    def __post_init__(self) -> None:
        if self.anchor.bit_count() != 1 or not 0 < self.anchor <= self.window:
            raise ValueError(
                "The anchor must be a power of two that fits into the window"
            )


def find_repeated_spans(streams_df: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the maximal spans covered by repeated windows. Matches never cross stream boundaries.

    ``streams_df`` has binary ``symbols`` and is keyed by the non-null longs ``owner`` and ``variant``.
    The result has one row per stream containing a repeat, with sorted ``spans`` of ``start`` and
    exclusive ``end``. Duplicate rows of the same stream do not count as repeats of each other.
    """
    add_package_to_worker_path(streams_df.sparkSession)
    chunks_df = _pieces(streams_df, search)
    with releasing_shuffles(streams_df.sparkSession):
        results_df = settle(
            _search_shards(chunks_df, _plan_segments(chunks_df, search), search)
        )
        local_df = results_df.filter("repeated AND symbols IS NULL").drop(
            "repeated", "symbols"
        )
        cross_shard_df = _find_cross_shard_repeats(
            results_df.filter("symbols IS NOT NULL"), search
        )
        spans = F.array_sort(F.collect_list(F.struct("start", "end")))
        return settle(
            local_df.unionByName(cross_shard_df)
            .groupBy("owner", "variant")
            .agg(spans.alias("spans"))
            .withColumn("spans", _merge_spans("spans"))
        )


def _pieces(streams_df: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    last_start = F.expr(
        f"int(length(symbols) div {search.symbol_bytes}) - {search.window}"
    )
    offsets = F.sequence(F.lit(0), last_start, F.lit(_WINDOWS_PER_PIECE))
    exploded_df = streams_df.withColumn(
        "offset", F.explode(F.when(last_start >= 0, offsets))
    )
    return exploded_df.select(
        "owner",
        "variant",
        "offset",
        F.xxhash64("owner", "variant", "offset").alias("piece"),
        _windows(F.col("offset"), F.lit(_WINDOWS_PER_PIECE), search).alias("symbols"),
    )


def _windows(start: Column, count: Column, search: RepeatSearchConfig) -> Column:
    """Return the slice of ``symbols`` covered by ``count`` consecutive windows."""
    symbol_bytes = search.symbol_bytes
    return F.substring(
        "symbols", start * symbol_bytes + 1, (count + search.window - 1) * symbol_bytes
    )


def _plan_segments(chunks_df: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return segments with a recurring anchor, adding a salted anchor hash as the ``route`` shard key."""
    segments_df = chunks_df.select("piece", "symbols").mapInArrow(
        partial(_winnow_segments, search), _SEGMENT_SCHEMA
    )
    recurring_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(
            F.expr(f"sum(windows + {search.window - 1}) AS load"),
            F.expr("sum(1 + int(recurs)) n"),
        )
        .filter("n > 1")
        .select(
            "anchor", F.ceil(F.col("load") * 2 / search.shard_symbols).alias("ways")
        )
    )
    # No aggregation follows this join, so Spark can split the skewed partitions of hot anchors.
    return settle(
        segments_df.join(recurring_anchors_df, "anchor").selectExpr(
            "piece",
            "start",
            "windows",
            "hash(anchor, pmod(xxhash64(piece, start), ways)) AS route",
            "ways > 1 AS dealt_out",
        )
    )


def _winnow_segments(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each chunk into segments of consecutive windows with the same anchor."""
    hashes_per_window = search.window - search.anchor + 1
    for batch in batches:
        for row_start, row_end in chunk_ranges(
            pc.binary_length(batch["symbols"]).to_numpy(), _HASH_BATCH_SIZE
        ):
            symbols, offsets = _concat_symbols(
                batch["symbols"][row_start:row_end], search
            )
            hashes = _rolling_hashes(symbols, search.anchor)
            anchors = _sliding_minima(hashes, hashes_per_window)

            start_limits = offsets[1:] - search.window + 1
            is_boundary = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
            is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
            boundaries = np.flatnonzero(is_boundary)
            starts = boundaries[:-1]
            # A segment can only contain duplicate windows if its anchor occurs in it more than once.
            anchor_recurs = (
                np.append(False, hashes[hashes_per_window:] == anchors[:-1])
                & ~is_boundary[:-1]
            )
            chunk_indices = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.record_batch(
                {
                    "piece": batch["piece"].take(chunk_indices + row_start),
                    "start": (starts - offsets[chunk_indices]).astype(np.int32),
                    "windows": np.diff(boundaries).astype(np.int32),
                    "anchor": anchors[starts],
                    "recurs": np.logical_or.reduceat(anchor_recurs, starts),
                }
            ).filter(starts < start_limits[chunk_indices])


def _concat_symbols(
    column: pa.Array, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all rows and the row boundary offsets."""
    symbols = np.frombuffer(b"".join(column.to_pylist()), f"<u{search.symbol_bytes}")
    lengths = pc.binary_length(column).to_numpy() // search.symbol_bytes
    return symbols, np.append(0, np.cumsum(lengths))


def _rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    hashes, width = symbols.astype(np.uint64), 1
    while width < window_size:
        mixed = hashes[:-width] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed *= _HASH_MULTIPLIER + np.uint64(2 * width)
        mixed += hashes[width:]
        hashes, width = mixed, 2 * width
    return (hashes * _HASH_MULTIPLIER).view(np.int64)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _search_shards(
    chunks_df: DataFrame, plan_df: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    total_symbols = plan_df.agg(F.sum(F.col("windows") + search.window)).first()[0] or 0
    num_shards = total_symbols // search.shard_symbols + 1
    chunk_segments_df = plan_df.groupBy("piece").agg(
        F.collect_set(F.struct("start", "windows", "route", "dealt_out")).alias(
            "segments"
        )
    )
    segments_df = (
        _deduplicate_hot_chunks(chunks_df, plan_df)
        .join(chunk_segments_df, "piece")
        .select("owner", "variant", "offset", "symbols", F.inline("segments"))
        .select(
            F.pmod("route", F.lit(num_shards)).alias("shard"),
            "owner",
            "variant",
            F.expr("offset + start AS start"),
            "dealt_out",
            _windows(F.col("start"), F.col("windows"), search).alias("symbols"),
        )
    )
    # Shards are compute-heavy for their size, so partition them evenly and prevent coalescing.
    partitioned_df = segments_df.repartitionById(
        min(shuffle_partitions(segments_df), num_shards), "shard"
    )
    return partitioned_df.groupBy("shard").applyInArrow(
        lambda table: _ShardIndex(table, search).findings(), _REPEAT_SPANS_SCHEMA
    )


def _deduplicate_hot_chunks(chunks_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Deduplicate chunks that occur often enough to overload a shard.

    Duplicate streams already count as one. There are fewer hot chunks than twice the partition count.
    """
    hot_keys_df = find_hot_keys(plan_df, ["piece"])
    if hot_keys_df is None:
        return chunks_df
    deduplicated_df = chunks_df.join(
        F.broadcast(hot_keys_df), "piece", "left_semi"
    ).distinct()
    return chunks_df.join(F.broadcast(hot_keys_df), "piece", "left_anti").unionByName(
        deduplicated_df
    )


class _ShardIndex:
    """Suffix array over a shard's segments, dictionary-encoded so duplicates are indexed once."""

    def __init__(self, segments: pa.Table, search: RepeatSearchConfig):
        self._segments, self._search = segments, search
        encoded = segments["symbols"].combine_chunks().dictionary_encode()
        self._entry_of = encoded.indices.to_numpy()
        self._symbols, self._bounds = _concat_symbols(encoded.dictionary, search)
        self._entry_at = np.repeat(
            np.arange(len(encoded.dictionary)), np.diff(self._bounds)
        )

        text = _compact_alphabet(self._symbols)
        suffixes = build_suffix_array(text)
        plcp = build_plcp_array(text, suffixes)
        # Group adjacent suffixes whose common prefix covers a full window. Exclude positions where
        # the window would extend past the end of its dictionary entry.
        remaining_lengths = self._bounds[1:][self._entry_at] - np.arange(
            len(self._symbols)
        )
        is_window = np.append(remaining_lengths >= search.window, False)[suffixes]
        group_ids = np.cumsum(plcp[suffixes] < search.window, dtype=np.int32)[is_window]
        self._windows = suffixes[is_window]
        self._kind_starts = np.flatnonzero(np.diff(group_ids, prepend=0))

    def findings(self) -> pa.Table:
        """Return spans repeated within the shard, plus cross-shard candidates with ``symbols`` set."""
        owner, variant, start, is_salted = (
            self._segments[name].to_numpy()
            for name in ("owner", "variant", "start", "dealt_out")
        )
        stream_ids = np.unique(
            np.column_stack([owner, variant]), axis=0, return_inverse=True
        )[1]
        positions = (stream_ids << 32) + start
        first_positions = self._lowest_per_entry(positions)
        is_original = positions == first_positions[self._entry_of]

        entry_ids = self._entry_at[self._windows]
        window_positions = (
            first_positions[entry_ids] + self._windows - self._bounds[entry_ids]
        )
        is_first = window_positions == self._lowest_per_kind(window_positions)
        is_cross_shard = ~self._lowest_per_entry(~is_salted)[entry_ids]
        if self._search.spare_first:
            span_tables = [
                self._spans(~is_first, is_original),
                self._spans(np.ones_like(is_first), ~is_original),
                self._spans(
                    is_cross_shard & is_first,
                    is_original,
                    repeated=False,
                    passed_on=True,
                ),
            ]
        else:
            min_owner, inverted_max_owner = (
                self._lowest_per_kind(self._lowest_per_entry(values)[entry_ids])
                for values in (owner, ~owner)
            )
            is_shared = min_owner != ~inverted_max_owner
            all_segments = np.ones_like(is_original)
            span_tables = [
                self._spans(is_shared, all_segments),
                self._spans(
                    is_cross_shard & is_shared & is_first, is_original, passed_on=True
                ),
                self._spans(
                    is_cross_shard & ~is_shared,
                    all_segments,
                    repeated=False,
                    passed_on=True,
                ),
            ]
        return pa.concat_tables(span_tables)

    def _lowest_per_entry(self, values: np.ndarray) -> np.ndarray:
        minima = np.full(len(self._bounds) - 1, values.max())
        np.minimum.at(minima, self._entry_of, values)
        return minima

    def _lowest_per_kind(self, values: np.ndarray) -> np.ndarray:
        group_sizes = np.diff(self._kind_starts, append=len(values))
        return np.repeat(np.minimum.reduceat(values, self._kind_starts), group_sizes)

    def _spans(
        self,
        window_mask: np.ndarray,
        segment_mask: np.ndarray,
        repeated: bool = True,
        passed_on: bool = False,
    ) -> pa.Table:
        """Merge consecutive windows in ``window_mask`` into spans for each segment in ``segment_mask``."""
        labels = np.zeros(len(self._symbols) + 1, np.int32)
        window_starts = self._windows[window_mask]
        labels[window_starts] = self._entry_at[window_starts] + 1
        boundaries = np.flatnonzero(np.diff(labels, prepend=0))
        run_start_indices = np.flatnonzero(labels[boundaries])
        run_offsets = np.searchsorted(boundaries[run_start_indices], self._bounds)

        entry_ids = self._entry_of[segment_mask]
        run_counts = np.diff(run_offsets)[entry_ids]
        runs = run_start_indices[concat_ranges(run_offsets[entry_ids], run_counts)]
        starts = boundaries[runs]
        ends = boundaries[runs + 1] + self._search.window - 1
        rows = self._segments.select(["owner", "variant", "start"])
        rows = rows.take(np.repeat(np.flatnonzero(segment_mask), run_counts))
        shift = rows["start"].to_numpy() - np.repeat(
            self._bounds[entry_ids], run_counts
        )
        symbols = [None] * len(rows)
        if passed_on:
            symbols = [
                self._symbols[start:end].tobytes() for start, end in zip(starts, ends)
            ]
        return pa.table(
            {
                "owner": rows["owner"],
                "variant": rows["variant"],
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
                "repeated": np.full(len(rows), repeated),
                "symbols": pa.array(symbols, pa.binary()),
            }
        )


def _compact_alphabet(symbols: np.ndarray) -> np.ndarray:
    """Encode symbols as positive integers in the smallest dtype and append a 0 sentinel."""
    if symbols.itemsize > 1:
        symbols = np.unique(symbols, return_inverse=True)[1]
    text = np.zeros(len(symbols) + 1, np.min_scalar_type(int(symbols.max()) + 1))
    text[:-1] = symbols
    text[:-1] += 1
    return text


def _find_cross_shard_repeats(
    passed_on: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Return the windows with salted anchors that are repeated in another shard."""
    window_symbols = _windows(F.col("step"), F.lit(1), search)
    windows_df = passed_on.withColumn(
        "step", F.expr(f"explode(sequence(0, end - start - {search.window}))")
    ).select(
        "repeated",
        F.xxhash64(window_symbols).alias("high"),
        F.xxhash64(F.lit(1), window_symbols).alias("low"),
        F.struct("owner", "variant", F.expr("start + step AS start")).alias("place"),
    )
    duplicate_hashes_df = (
        windows_df.groupBy("high", "low")
        .agg(
            F.expr("min(place) first"),
            F.expr("max(place) last"),
            F.expr("any(repeated) known"),
        )
        .filter(
            "first < last"
            if search.spare_first
            else "first.owner < last.owner OR known"
        )
    )
    matched_df = lookup_join(
        windows_df.filter("NOT repeated"),
        settle(duplicate_hashes_df),
        ["high", "low"],
        "inner",
    )
    repeats_df = (
        matched_df.filter("place > first") if search.spare_first else matched_df
    )
    return repeats_df.selectExpr("place.*", f"place.start + {search.window} AS end")


def _merge_spans(spans_col: str) -> Column:
    """Merge overlapping or adjacent spans. They are runs of equal-length windows, so none are nested."""
    return F.expr(f"""zip_with(
            filter({spans_col}, (span, i) -> coalesce(get({spans_col}, i - 1).end < span.start, true)),
            filter({spans_col}, (span, i) -> coalesce(span.end < get({spans_col}, i + 1).start, true)),
            (head, tail) -> named_struct('start', head.start, 'end', tail.end))""")
