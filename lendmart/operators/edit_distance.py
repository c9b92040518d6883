"""An exact edit-distance self-join that uses segment blocking to limit comparisons.

If a text is split into ``max_distance + 1`` segments, ``max_distance`` edits leave at least one
unchanged (Li et al., 2011), and removing it from both texts keeps them within that distance. An
oversized bucket can therefore be split by segment, then recursively by the segments of the
remaining text, without losing any matching pair.

Within a bucket, all ``anchor`` rows have a remaining text (``rest``) of the same ``length``. The
other rows are their candidate matches, whose ``rest`` is up to ``max_distance`` characters longer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.frames import union_all
from lendmart.operators.joins import lookup_join
from lendmart.sources.scratch import materialize

# A bucket is split if it has more anchors than this.
MAX_BUCKET_SIZE = 32

# Texts that still share a bucket after this many splits are too similar to benefit from more.
_MAX_SPLITS = 6


def find_similar_text_pairs(
    texts: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find all row pairs in the same ``block`` whose ``text`` is within ``max_distance`` edits.

    Returns ``id`` < ``other_id`` and their ``distance`` in code points. Texts are deduplicated
    before matching, and the matches are then expanded back to all original rows.
    """
    distinct_texts = materialize(
        texts.groupBy("block", "text").agg(F.expr("min(id) AS text_id"))
    )
    other_texts = distinct_texts.toDF("other_block", "other_text", "other_text_id")
    fuzzy_matches = (
        _candidate_pairs(distinct_texts, max_distance, max_bucket_size)
        .join(distinct_texts, "text_id")
        .join(other_texts, "other_text_id")
        .filter("block = other_block")
        .withColumn("distance", F.levenshtein("text", "other_text", max_distance))
        .select("text_id", "other_text_id", "distance")
        .filter("distance >= 0")
    )
    exact_matches = distinct_texts.selectExpr(
        "text_id", "text_id AS other_text_id", "0 AS distance"
    )
    id_mapping = materialize(
        lookup_join(texts, distinct_texts, ["block", "text"]).select("text_id", "id")
    )
    other_id_mapping = id_mapping.toDF("other_text_id", "other_id")
    left_matches = lookup_join(
        id_mapping,
        materialize(fuzzy_matches).unionByName(exact_matches),
        "text_id",
        "inner",
    )
    return (
        lookup_join(left_matches, other_id_mapping, "other_text_id", "inner")
        .filter("distance > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "distance",
        )
    )


def _candidate_pairs(
    texts: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return candidate pairs of distinct texts, including every pair within ``max_distance``."""
    df = texts.selectExpr(
        "*", f"explode(sequence(-1, {max_distance})) AS excess"
    ).selectExpr(
        "xxhash64(block, length(text) - greatest(excess, 0)) AS bucket",
        "length(text) - greatest(excess, 0) AS length",
        "excess < 0 AS anchor",
        "text_id",
        "text AS rest",
    )
    final_buckets = []
    for _ in range(_MAX_SPLITS):
        anchor_counts = (
            df.filter(f"anchor AND length > {max_distance}").groupBy("bucket").count()
        )
        oversized_buckets = materialize(
            anchor_counts.filter(f"count > {max_bucket_size}").select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        final_buckets.append(lookup_join(df, oversized_buckets, "bucket", "left_anti"))
        df = materialize(
            _split_buckets(
                _trim_common_affixes(
                    lookup_join(df, oversized_buckets, "bucket", "left_semi")
                ),
                max_distance,
            )
        )
    return _compare_within_buckets(union_all([*final_buckets, df]), max_distance)


def _trim_common_affixes(df: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all rows in a bucket, which preserves edit distances."""

    def common_prefix_length(text_expr: str) -> str:
        char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (a, b) -> a <=> b)"
        return f"int(array_position(array_append({char_matches}, false), false)) - 1"

    affix_lengths = df.groupBy("bucket").agg(
        F.expr(f"least({common_prefix_length('rest')}, min(length)) AS head"),
        F.expr(f"{common_prefix_length('reverse(rest)')} AS tail"),
    )
    return (
        lookup_join(df, materialize(affix_lengths), "bucket", "inner")
        .withColumn("cut", F.expr("least(head + tail, length)"))
        .selectExpr(
            "bucket",
            "length - cut AS length",
            "anchor",
            "text_id",
            "substr(rest, head + 1, length(rest) - cut) AS rest",
        )
    )


def _split_buckets(df: DataFrame, max_distance: int) -> DataFrame:
    """Rebucket anchors by each segment, and candidates by each substring that could match it."""
    # At least one unchanged segment has at most one edit per segment before it, and likewise after.
    length_diff = "length(rest) - length"
    segments_after = f"({max_distance} - piece)"
    shifts = f"sequence(greatest(-piece, {length_diff} - {segments_after}), least(piece, {length_diff} + {segments_after}))"
    start, end = (
        f"int(length * ({boundary}) DIV {max_distance + 1})"
        for boundary in ("piece", "piece + 1")
    )
    return (
        df.selectExpr("*", f"explode(sequence(0, {max_distance})) AS piece")
        .selectExpr("*", f"explode(if(anchor, array(0), {shifts})) AS shift")
        .selectExpr("*", f"{start} + shift AS start", f"{end} - {start} AS width")
        .filter("start >= 0 AND start + width <= length(rest)")
        .selectExpr(
            "xxhash64(bucket, piece, substr(rest, start + 1, width)) AS bucket",
            "length - width AS length",
            "anchor",
            "text_id",
            "overlay(rest, '', start + 1, width) AS rest",
        )
        .distinct()
    )


def _compare_within_buckets(df: DataFrame, max_distance: int) -> DataFrame:
    anchors = df.filter("anchor").selectExpr(
        "bucket", "text_id AS other", "rest AS other_rest"
    )
    return (
        lookup_join(df.filter("NOT anchor"), anchors, "bucket", "inner")
        # Equal-length texts are paired twice, once with each as the anchor, so keep only one pair.
        .filter("length(rest) > length OR text_id < other")
        .filter(f"levenshtein(rest, other_rest, {max_distance}) >= 0")
        .selectExpr(
            "least(text_id, other) AS text_id",
            "greatest(text_id, other) AS other_text_id",
        )
        .distinct()
    )
