"""Extract the main text of web pages by removing boilerplate repeated within a host.

Each page is tokenized into tags and words, hashed with a per-host seed. Suffix arrays over the
concatenated token streams find every long span shared by two distinct pages of a host. The search
is exact for hosts of any size. Blocks covered by these spans are boilerplate; unique text is kept.

Repetition alone is not enough: ads and comments vary between pages, a host may have a single page,
and articles quote each other. Markup is therefore a second signal. Elements marked as boilerplate
are dropped, and the body of a marked-up article is collapsed into one token and always kept.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from lendmart.llm.columns import unused_column_name, url_host, with_struct_fields
from lendmart.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADER,
    MAIN,
    Element,
    parse_blocks,
)
from lendmart.llm.repeats import RepeatSearchConfig, find_repeated_spans
from lendmart.llm.runtime import make_row_udf, settle, to_valid_text

MIN_TOKENS = 8
SHARD_TOKENS = 1 << 19
# Fraction of a block's words, or of an article's text, that must be repeated to count as a duplicate.
COVERED_SHARE = 0.7
# Fraction of a page's text a container must hold to be treated as the article based on its name alone.
DECLARED_SHARE = 0.25
# Text weights by container distance from the headline: 0, 1, 2+. Halved for text before the headline.
_PROXIMITY_WEIGHTS = (1.0, 0.25, 0.1)

_EXTRACTION_SCHEMA = (
    "text string, n_blocks int, n_repeated_blocks int, n_kept_blocks int"
)


def extract_main_text(
    pages: DataFrame, min_tokens: int = MIN_TOKENS, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Add each page's main ``text`` and its total, repeated and kept block counts.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in page order. Null or empty ``html`` yields an empty text. Pages whose ``url`` is null
    or has no host are grouped as one host. Pages with identical text, such as duplicate rows, count
    as one page and do not mark each other as boilerplate. ``shard_tokens`` never affects the result.
    """
    spark = pages.sparkSession
    key_col = unused_column_name(pages, "_page")
    spans_col = unused_column_name(pages, "_spans")
    host = url_host(F.col("url"))
    html = to_valid_text("html")
    tokenize_udf = make_row_udf(spark, _hash_page_tokens, "owner long, symbols binary")
    streams_df = pages.select(
        F.xxhash64(host, html).alias("variant"),
        tokenize_udf(html, F.xxhash64(host)).alias("stream"),
    )
    anchor_size = 1 << (max(min_tokens // 2, 1).bit_length() - 1)
    spans_df = find_repeated_spans(
        settle(streams_df.select("variant", "stream.*")),
        RepeatSearchConfig(
            min_tokens, anchor_size, 4, spare_first=False, shard_symbols=shard_tokens
        ),
    ).select(F.col("variant").alias(key_col), F.col("spans").alias(spans_col))

    # Never broadcast the spans: they grow with the input and decompress to many times their stored size.
    keyed_df = pages.withColumn(key_col, F.xxhash64(host, html))
    joined_df = keyed_df.join(spans_df.hint("merge"), key_col, "left")
    extract_udf = make_row_udf(
        spark, lambda html, spans: Page(html).extract(spans or ()), _EXTRACTION_SCHEMA
    )
    return with_struct_fields(joined_df, extract_udf(html, spans_col)).drop(
        key_col, spans_col
    )


def _hash_page_tokens(html: str, host_hash: int) -> tuple[int, bytes]:
    """Return the page's content hash and its token hashes, seeded by host to avoid cross-host matches."""
    page = Page(html)
    tokens = (token.encode() for block in page.tokens for token in block)
    hashes = np.fromiter(
        map(xxh64_intdigest, tokens, repeat(host_hash % 2**64)), np.uint64
    )
    return xxh64_intdigest(page.reading.encode()) >> 1, hashes.astype("<u4").tobytes()


class Page:
    """A parsed page with its blocks, tokens and markup-based block classification."""

    def __init__(self, html: str):
        self._blocks, elements = parse_blocks(html)
        self._texts = [" ".join(block.words) for block in self._blocks]
        self._is_headline = [block.element.tag == "h1" for block in self._blocks]
        self._allowed = [
            not inside for inside in self._inside(self._furniture(elements))
        ]
        self.reading = "\n".join(
            text for text, allowed in zip(self._texts, self._allowed) if allowed
        )

        self._scope = self._declared_scope(elements)
        self._vouched = [False] * len(self._blocks)
        if self._scope:
            in_scope = _and_masks(self._allowed, self._inside([self._scope]))
            self._vouched = self._running_text(in_scope)
        self.tokens = [self._tokens_of(index) for index in range(len(self._blocks))]

    def extract(self, spans: Iterable[Mapping[str, int]]) -> tuple[str, int, int, int]:
        """Return the main text and block counts, given the token spans shared with other pages."""
        repeated = self._repeated_blocks(spans)
        keep_mask = _and_masks(
            self._allowed,
            (body or not dup for body, dup in zip(self._vouched, repeated)),
        )
        if not self._scope:
            keep_mask = [
                keep or copied
                for keep, copied in zip(keep_mask, self._copied_article(keep_mask))
            ]
        main_texts = [
            self._texts[index]
            for index in self._main_run(keep_mask)
            if keep_mask[index]
        ]
        return "\n".join(main_texts), len(self._blocks), sum(repeated), len(main_texts)

    def _tokens_of(self, index: int) -> list[str]:
        block = self._blocks[index]
        if not self._vouched[index]:
            return block.tags + block.words
        if index and self._vouched[index - 1]:
            return []
        return [*block.tags, f"<{xxh32_intdigest(self._texts[index].encode())}>"]

    def _repeated_blocks(self, spans: Iterable[Mapping[str, int]]) -> list[bool]:
        offsets = list(accumulate(map(len, self.tokens), initial=0))
        covered = bytearray(offsets[-1])
        for span in spans:
            covered[span["start"] : span["end"]] = b"\1" * (span["end"] - span["start"])
        return [
            not is_body and covered.count(1, end - size, end) >= COVERED_SHARE * size
            for is_body, size, end in zip(
                self._vouched, (len(b.words) for b in self._blocks), offsets[1:]
            )
        ]

    def _furniture(self, elements: Sequence[Element]) -> list[Element]:
        """Return boilerplate elements (menus, notices, etc.), excluding content wrappers named like them."""
        content_elements = [
            element for element in elements if element.role in (ARTICLE, MAIN)
        ]
        in_content = self._inside(content_elements)
        in_main = _prefix_sums(
            self._inside(
                element for element in content_elements if element.role == MAIN
            )
        )
        char_sums = _prefix_sums(map(len, self._texts))
        h1_sums = _prefix_sums(self._is_headline)

        def is_wrapper(element: Element) -> bool:
            contains_main = element.first < element.last and 0 < in_main[
                -1
            ] == _sum_over_element(in_main, element)
            return (
                contains_main
                or _sum_over_element(h1_sums, element)
                and 2 * _sum_over_element(char_sums, element) > char_sums[-1]
            )

        return [
            element
            for element in elements
            if element.first < element.last
            and (
                element.role == FURNITURE
                or element.role == HEADER
                and not in_content[element.first]
            )
            and (
                element.tag in ("header", "nav", "aside", "footer")
                or not is_wrapper(element)
            )
        ]

    def _declared_scope(self, elements: Sequence[Element]) -> Element | None:
        """Select the article or main element, preferring one with a headline, then articles, then length."""
        char_sums = _prefix_sums(
            len(text) * allowed for text, allowed in zip(self._texts, self._allowed)
        )
        h1_sums = _prefix_sums(_and_masks(self._is_headline, self._allowed))

        def is_candidate(elem: Element) -> bool:
            is_explicit = (
                elem.role == MAIN
                or elem.tag == ARTICLE
                and _sum_over_element(h1_sums, elem)
            )
            return _sum_over_element(char_sums, elem) > (
                0 if is_explicit else DECLARED_SHARE * char_sums[-1]
            )

        return max(
            (
                elem
                for elem in elements
                if elem.role in (ARTICLE, MAIN) and not elem.box and is_candidate(elem)
            ),
            key=lambda elem: (
                _sum_over_element(h1_sums, elem) > 0 and elem.last - elem.first > 1,
                elem.tag == ARTICLE,
                elem.role == ARTICLE,
                _sum_over_element(char_sums, elem),
            ),
            default=None,
        )

    def _running_text(self, eligible: Sequence[bool]) -> list[bool]:
        """Flag the ``eligible`` body blocks: the first headline and the slot with the most weighted text."""
        h1_mask = _and_masks(eligible, self._is_headline)
        h1_index = h1_mask.index(True) if any(h1_mask) else None
        containers = [block.element.box or block.element for block in self._blocks]
        boundary_sums = _prefix_sums(
            prev is not curr for prev, curr in pairwise(containers)
        )

        def proximity_weight(index: int) -> float:
            if h1_index is None:
                return 1.0
            distance = min(
                abs(boundary_sums[index] - boundary_sums[h1_index]),
                len(_PROXIMITY_WEIGHTS) - 1,
            )
            return _PROXIMITY_WEIGHTS[distance] / (2 if index < h1_index else 1)

        slot_scores: Counter[int] = Counter()
        for index, block in enumerate(self._blocks):
            if eligible[index] and index != h1_index and not block.mostly_links:
                slot_scores[block.element.slot] += len(
                    self._texts[index]
                ) * proximity_weight(index)
        best_slot = max(slot_scores, key=slot_scores.__getitem__, default=None)
        return [
            is_eligible and block.element.slot == best_slot or index == h1_index
            for index, (is_eligible, block) in enumerate(zip(eligible, self._blocks))
        ]

    def _copied_article(self, unique_mask: Sequence[bool]) -> list[bool]:
        """Flag the body blocks if the article, including its headline, is duplicated within the host."""
        body_mask = self._running_text(self._allowed)
        body_chars = sum(
            len(text) for text, flag in zip(self._texts, body_mask) if flag
        )
        unique_body_chars = sum(
            len(text)
            for text, flag in zip(self._texts, _and_masks(body_mask, unique_mask))
            if flag
        )
        h1_repeated = any(
            b and h and not u
            for b, h, u in zip(body_mask, self._is_headline, unique_mask)
        )
        unique_chars = sum(
            len(text) for text, flag in zip(self._texts, unique_mask) if flag
        )
        is_duplicate = (
            h1_repeated
            and unique_body_chars <= (1 - COVERED_SHARE) * body_chars
            and unique_chars < body_chars
        )
        return body_mask if is_duplicate else [False] * len(body_mask)

    def _main_run(self, keep_mask: Sequence[bool]) -> range:
        """Return the block range of the article element, or else of the body and adjacent unique text."""
        if self._scope and self._scope.tag == ARTICLE:
            return range(self._scope.first, self._scope.last)
        prose_mask = _and_masks(
            keep_mask, (not block.mostly_links for block in self._blocks)
        )
        body_mask = self._vouched if self._scope else self._running_text(prose_mask)
        body_indices = [index for index, is_body in enumerate(body_mask) if is_body]
        if not body_indices:
            return range(0)
        start, end = body_indices[0], body_indices[-1] + 1
        # The headline often appears just before the container named as the article body.
        min_start = self._scope.first if self._scope and self._scope.role == MAIN else 0
        max_end = self._scope.last if self._scope else len(keep_mask)
        while (
            start > min_start and prose_mask[start - 1] and not self._is_headline[start]
        ):
            start -= 1
        container = self._blocks[end - 1].element.box or self._blocks[end - 1].element
        while (
            end < max_end
            and prose_mask[end]
            and (end < container.last or not self._is_heading(end))
        ):
            end += 1
        return range(start, end)

    def _is_heading(self, index: int) -> bool:
        return self._blocks[index].element.tag in ("h1", "h2", "h3", "h4", "h5", "h6")

    def _inside(self, elements: Iterable[Element]) -> list[bool]:
        """Flag the blocks contained in any of ``elements``."""
        depth_deltas = [0] * (len(self._blocks) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.last] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _and_masks(left: Iterable[bool], right: Iterable[bool]) -> list[bool]:
    return [a and b for a, b in zip(left, right)]


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(accumulate(values, initial=0))


def _sum_over_element(prefix_sums: Sequence[int], element: Element) -> int:
    return prefix_sums[element.last] - prefix_sums[element.first]
