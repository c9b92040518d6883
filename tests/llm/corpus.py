"""Helpers for building small test corpora of synthetic text."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.operators.frames import create_local_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

_SYLLABLES = "ba ke li mo nu ra se ti vo wé ün zo".split()

# Names that the operators use for output or temporary columns.
_CONFLICTING_COLUMNS = (
    "key _key _copy _twin _place _name _page _spans _record _scores _salt _ways size shard position"
    " kept removed spans count words fingerprint root score ids host path rule verdict trust rank"
    " licenses n_words secrets owner variant first place odd.name"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic synthetic text with occasional line breaks."""
    rng = random.Random(str(seed))
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(" " * 15 + "\n")
        for _ in range(n_words)
    ).strip()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    """Build a row for the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    """Build document rows with consecutive IDs."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\n\x0b\x0c\r"),
        make_document(9004, "One"),
        make_document(
            9005, "ÀB\u00a0ab\u2003İ 😀 \x00 \x1c ▁x  AB\r\n" * 9, None, None
        ),
        make_document(None, generate_text("no id", 60)),
        make_document(None, None, None, None),
        make_document(9006, generate_text("twice", 70)),
        make_document(9006, generate_text("twice", 70)),
        make_document(9007, generate_text("one text", 50), source=""),
        make_document(9007, generate_text("another text", 50)),
        make_document(-5, generate_text("long", 40_000)),
    ]


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a multi-partition DataFrame with the schema of the named corpus table."""
    return create_local_df(spark, rows, SCHEMAS[name]).repartition(3)


def write_corpus_table(
    spark: SparkSession, folder: Path, name: str, rows: Iterable[Sequence[object]]
) -> str:
    """Write rows to Parquet as the named corpus table and return ``folder`` as a string."""
    table(spark, name, rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def sample_rows(samples_dir: Path, name: str, scale: str = "sf0.001") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(samples_dir / scale / f"{name}.parquet").to_pylist()
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' column names, plus an unhashable map column."""
    extra_columns = {name: F.lit("extra") for name in _CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})
