"""Quality filters with adaptive thresholds per language and source, using built-in Spark functions.

Metrics are computed once per document. Quantile sketches then estimate each signal's distribution
per language and source, and outliers are rejected. A threshold is the median plus a multiple of the
spread rather than a percentile, so no documents are dropped from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm import quantile_sketch
from lendmart.llm.columns import bind_once, row_key, unused_column_name, words
from lendmart.llm.runtime import settle
from lendmart.operators.joins import join_null_safe, lookup_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Maximum deviation of a signal from its median, in multiples of the spread.
TOLERANCE = 6.0
# Smaller groups fall back to language-level thresholds, and rare languages to corpus-level ones.
MIN_GROUP_DOCUMENTS = 50

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}


@dataclass(frozen=True)
class Signal:
    """A ratio of document counts. ``least_spread`` floors the spread, as smaller differences are noise."""

    name: str
    ratio: str
    least_spread: float
    bad_when_low: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.4, bad_when_low=True),
    Signal("symbols", "n_symbols / n_words", 0.025),
    Signal("capitals", "n_capitals / word_chars", 0.04),
    Signal("digits", "n_digits / word_chars", 0.05),
    Signal("stutters", "n_stutters / n_words", 0.04),
    # A single duplicate line is weak evidence in a short text, so these two ratios are smoothed.
    Signal("duplicate_lines", "n_dup_lines / (n_lines + 5)", 0.05),
    Signal("repeated_words", "n_repeat_words / (n_words + 50)", 0.04),
)


def compute_document_metrics(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, group and counts, and whether it fails either fixed base rule.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, ``n_repeat_words`` counts words covered by a repeated n-gram of length `REPEAT_WINDOW`, and
    ``n_stutters`` counts words equal to the previous word. Null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tokenized = documents.select(
        _key().alias("key"),
        *GROUP_COLUMNS,
        text.alias("text"),
        words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count("text", F.lit("[0-9]")),
        "n_stutters": bind_once(F.col("words"), _count_adjacent_duplicates),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind_once(F.col("words"), _count_repeated_words),
    }
    metrics = tokenized.select(
        "key",
        *GROUP_COLUMNS,
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )
    return metrics.selectExpr(
        "*",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
        " AS base_failed",
    )


def sketch_signals(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per group and signal from the documents that pass the base rules.

    Sketches from multiple corpora can be stored, then unioned and passed to `compute_thresholds`.
    """
    stack_args = ", ".join(
        f"'{signal.name}', double({signal.ratio})" for signal in signals
    )
    unpivoted = metrics.filter("NOT base_failed").selectExpr(
        *GROUP_COLUMNS, f"stack({len(signals)}, {stack_args}) AS (signal, value)"
    )
    return quantile_sketch.build_sketches(
        unpivoted, [*GROUP_COLUMNS, "signal"], "value"
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    tolerance: float = TOLERANCE,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return one row per group, with ``min_<signal>`` and ``max_<signal>`` for each signal.

    The spread is twice the distance from the median to the nearer quartile, so outliers must make up
    half of a group before they widen its thresholds.
    """
    group_stats = sketches.select(*GROUP_COLUMNS, "signal").distinct()
    levels = {
        "of_group": GROUP_COLUMNS,
        "of_language": GROUP_COLUMNS[:1],
        "of_corpus": (),
    }
    for level, group_cols in levels.items():
        keys = [*group_cols, "signal"]
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, _QUARTILES
        )
        eligible = quartiles.filter(
            F.col("count") >= (min_group_documents if group_cols else 0)
        )
        level_stats = eligible.select(*keys, F.struct(*_QUARTILES).alias(level))
        group_stats = join_null_safe(group_stats, level_stats, keys, "left")

    spread = F.expr("2 * least(median - lower, upper - median)")
    threshold_exprs = []
    for signal in signals:
        margin = tolerance * F.greatest(spread, F.lit(signal.least_spread))
        median = F.when(F.col("signal") == signal.name, F.col("median"))
        lower_bound = F.max(median - margin) if signal.bad_when_low else F.lit(0.0)
        threshold_exprs.append(lower_bound.alias(f"min_{signal.name}"))
        threshold_exprs.append(F.max(median + margin).alias(f"max_{signal.name}"))
    resolved_stats = group_stats.select(
        *GROUP_COLUMNS, "signal", F.inline(F.array(F.coalesce(*levels)))
    )
    return resolved_stats.groupBy(*GROUP_COLUMNS).agg(*threshold_exprs)


def evaluate_quality(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    tolerance: float = TOLERANCE,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the output of `compute_document_metrics` plus ``doc_id``, ``failed_signals`` and ``kept``.

    A null language or source forms its own group. Null and empty texts fail the base rules.
    Duplicate rows each count towards the sketches and get the same result.
    """
    metrics = settle(compute_document_metrics(documents))
    sketches = settle(sketch_signals(metrics, signals))
    thresholds = settle(
        compute_thresholds(sketches, signals, tolerance, min_group_documents)
    )
    checks_sql = ", ".join(
        f"if({s.ratio} BETWEEN min_{s.name} AND max_{s.name}, NULL, '{s.name}')"
        for s in signals
    )
    failed_signals = F.expr(
        f"if(base_failed, array(), array_compact(array({checks_sql})))"
    )
    evaluated = lookup_join(metrics, thresholds, GROUP_COLUMNS, null_safe=True).select(
        F.col("key.id").alias("doc_id"),
        *metrics.columns,
        failed_signals.alias("failed_signals"),
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_signals) = 0")
    )


def drop_low_quality(documents: DataFrame, **options: object) -> DataFrame:
    """Return the input rows that pass `evaluate_quality` with ``options``, keeping all columns."""
    join_key = unused_column_name(documents, "_key")
    rejected = evaluate_quality(documents, **options).filter("NOT kept")
    rejected_keys = rejected.select(F.col("key").alias(join_key)).distinct()
    return (
        documents.withColumn(join_key, _key())
        .join(rejected_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _key() -> Column:
    return row_key("doc_id", "text", *GROUP_COLUMNS)


def _count_adjacent_duplicates(all_words: Column) -> Column:
    return F.size(F.filter(all_words, lambda word, i: word == F.get(all_words, i - 1)))


def _count_repeated_words(all_words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have none, so a cheap hash check precedes the exact one."""
    num_ngrams = F.size(all_words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), num_ngrams)
    ngram_hashes = bind_once(
        F.transform(all_words, lambda word: F.xxhash64(word)),
        lambda word_hashes: F.transform(
            starts, lambda i: F.xxhash64(F.slice(word_hashes, i, REPEAT_WINDOW))
        ),
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(all_words, start, REPEAT_WINDOW), " ")
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.words.isin(
                F.get(sorted_ngrams, i - 1).words, F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        new_word_counts = F.transform(
            sorted_starts,
            lambda start, i: F.least(
                start - F.get(sorted_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    exact_count = bind_once(
        bind_once(F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(ngram_hashes)) == num_ngrams, 0)
        .otherwise(exact_count)
    )
