"""Exact substring deduplication of long passages across a corpus (based on Lee et al., 2022)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.columns import bind_once, unused_column_name
from lendmart.llm.repeats import RepeatSearchConfig, find_repeated_spans
from lendmart.llm.runtime import to_utf8_bytes

MIN_BYTES = 100
SHARD_BYTES = 1 << 20

_MAX_ID = 2**63 - 1
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    documents_df: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed`` (the maximal duplicate byte spans in ``text``) and ``kept`` (the remaining bytes).

    A UTF-8 byte is removed if it is in a substring of ``min_bytes`` that also occurs under a lower
    ``doc_id`` or earlier in the same text. Matches are computed on the original input, may overlap and
    never cross documents. The result is exact over the whole table, regardless of ``shard_bytes``.

    ``kept`` is binary because a span boundary may split a character; see `decode_kept_text`. Null text
    is treated as empty, null ids sort last, and ties on id are broken by text hash. Duplicate rows
    count as one document, so each gets the same result.
    """
    text_bytes = to_utf8_bytes("text")
    stream_key = F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("owner"),
        F.xxhash64(text_bytes).alias("variant"),
    )
    # An anchor about a third of the window length is selective enough, yet shared by many adjacent windows.
    anchor_length = 1 << (max(min_bytes // 3, 1).bit_length() - 1)
    spans_df = find_repeated_spans(
        documents_df.select(
            stream_key.alias("name"), text_bytes.alias("symbols")
        ).select("name.*", "symbols"),
        RepeatSearchConfig(
            min_bytes, anchor_length, 1, spare_first=True, shard_symbols=shard_bytes
        ),
    )
    join_key = unused_column_name(documents_df, "_name")
    removals_df = spans_df.select(
        F.struct("owner", "variant").alias(join_key), F.col("spans").alias("removed")
    )
    return (
        documents_df.drop("removed")
        .withColumn(join_key, stream_key)
        .join(removals_df, join_key, "left")
        .drop(join_key)
        .withColumn("removed", F.coalesce("removed", F.array().cast(_SPANS_SCHEMA)))
        .withColumn(
            "kept",
            bind_once(
                text_bytes, lambda content: _remove_spans(content, F.col("removed"))
            ),
        )
    )


def decode_kept_text() -> Column:
    """Decode the ``kept`` bytes as UTF-8, replacing split characters with U+FFFD."""
    return F.make_valid_utf8(F.col("kept").cast("string"))


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")
