"""Jobs that run each corpus operator over a full stored table and return per-row results.

``source`` is a directory containing ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html) and ``embeddings.parquet`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.html_extraction import extract_main_text
from lendmart.llm.license_scan import scan_licenses
from lendmart.llm.license_texts import BASE_PHRASES
from lendmart.llm.mixing import plan_mixture
from lendmart.llm.neighbours import find_nearest_neighbours
from lendmart.llm.piece_encoding import encode_documents
from lendmart.llm.quality import COUNT_COLUMNS, evaluate_quality
from lendmart.llm.runtime import to_utf8_bytes
from lendmart.llm.secret_scan import BASE_KINDS, scan_secrets
from lendmart.llm.simhash import fingerprint_to_hex, near_duplicate_groups
from lendmart.llm.substring_dedup import remove_duplicate_substrings
from lendmart.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Embeddings whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_EVERY = 20


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, source, "documents"))
    return groups_df.withColumn("fingerprint", fingerprint_to_hex(F.col("fingerprint")))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 5, 2, 1."""
    usage_df = plan_mixture(read_corpus_table(spark, source, "documents")).usage
    return usage_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report where each document mentions the four base licences, and all licences detected in it.

    ``score`` is the maximum template coverage in the document, or 0 if nothing matches.
    """
    scanned_df = scan_licenses(read_corpus_table(spark, source, "documents"))
    findings = F.col("licenses")
    base_findings = F.filter(
        findings, lambda finding: finding.template.isin(*BASE_PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["start"]).alias("first_word"),
        F.array_max(base_findings["start"]).alias("last_word"),
        _format_labels(base_findings).alias("base_labels"),
        _format_labels(findings).alias("labels"),
        F.coalesce(F.array_max(findings["coverage"]), F.lit(0.0)).alias("score"),
    )


def piece_encodings(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's best subword segmentations and whether its ids decode back to the text."""
    return select_encoding_columns(
        encode_documents(read_corpus_table(spark, source, "documents"), model_path)
    )


def select_encoding_columns(encoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and the encoding results, omitting the text."""
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    return encoded_df.select(
        "doc_id", *extra_cols, n_pieces, "ids", "score", "round_trip", "alternatives"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's main text, its length and its block counts."""
    return extract_main_text(read_corpus_table(spark, source, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_repeated_blocks",
        "n_kept_blocks",
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of `QUERY_EVERY`."""
    embeddings_df = read_corpus_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter(F.col("vec_id") % QUERY_EVERY == 0), embeddings_df
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts, whether it passes the quality filter, and its failed signals."""
    quality_df = evaluate_quality(read_corpus_table(spark, source, "documents"))
    return quality_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each page is allowed by `URL_RULES`, falling back to host reputation."""
    classified_df = classify_urls(read_corpus_table(spark, source, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secret count per base pattern, a hash of those spans, and all spans."""
    scanned_df = scan_secrets(read_corpus_table(spark, source, "documents"))

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(filter_secrets(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, and a hash of the remaining bytes."""
    n_bytes = F.length(to_utf8_bytes("text")).cast("long")
    return remove_duplicate_substrings(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _format_labels(findings: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(findings["label"])), ",")


def _format_spans(secrets: Column) -> Column:
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
