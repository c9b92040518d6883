"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to the shared checkpoint directory before the next stage reads it. All
stages except the last preserve their input columns, regardless of name. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from lendmart.llm.jobs import select_encoding_columns, read_corpus_table
from lendmart.llm.mixing import mix_documents
from lendmart.llm.piece_encoding import encode_documents
from lendmart.llm.quality import drop_low_quality
from lendmart.llm.runtime import settle
from lendmart.llm.secret_scan import redact_secrets
from lendmart.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source.

    Null and blank texts are dropped. A null language or source forms its own group, and duplicate
    rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the lowest id in each cluster.

    Null ids sort last. Duplicate rows collapse to a single row, as do all null and blank texts.
    """
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, keeping every row. Null texts and texts without secrets are unchanged."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight and shuffle the result into shards.

    Documents are never split. A null source is treated as its own source, null and blank texts are
    never sampled, and duplicate rows count as separate documents.
    """
    return mix_documents(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece ids, next-best segmentations and a round-trip check.

    Returns one row per input row. Null or empty texts produce no ids.
    """
    return select_encoding_columns(encode_documents(docs), "lang", "source")


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
