"""A naive Bayes classifier that predicts genre from title and author tokens.

The model is stored as a table with one row per token, so the vocabulary scales with the catalogue.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.errors import MissingTableError
from lendmart.functions.text import clean_title
from lendmart.operators.joins import lookup_join
from lendmart.schemas import GENRES
from lendmart.sources import files
from lendmart.sources.warehouse import Warehouse

# Additive smoothing: the pseudo-count added to every (token, genre) pair.
_SMOOTHING_ALPHA = 0.1

# Log-likelihoods are summed as fixed-point integers so that summation order cannot affect predictions.
_FIXED_POINT_SCALE = 1_000_000

# Sentinel token emitted once per book, so its counts equal the number of books per genre.
_BOOK_PREFIX = "book:"


def with_split(books: DataFrame) -> DataFrame:
    """Add ``split``: 80% ``train`` and 20% ``test`` for books with a known genre, else ``unlabelled``."""
    is_test = F.expr("right(book_id, 1) IN ('0', '5')")
    labelled_split = F.when(is_test, "test").otherwise("train")
    split = F.when(F.col("genre").isin(*GENRES), labelled_split).otherwise("unlabelled")
    return books.withColumn("split", split)


class GenreModel:
    """A genre classifier persisted in a warehouse directory."""

    def __init__(self, warehouse: Warehouse, model_dir: str):
        self._store = Warehouse(warehouse.spark, warehouse.path(model_dir))
        self._totals_path = self._store.path("totals.json")

    def fit(self, books: DataFrame) -> GenreModel:
        """Train on books with known genres, overwriting the stored model."""
        genre_counts_sql = ", ".join(f"count_if(genre = '{genre}')" for genre in GENRES)
        token_counts = (
            _tokenize_books(books)
            .groupBy("word")
            .agg(F.expr(f"array({genre_counts_sql}) AS counts"))
        )
        totals = self._store.write("words", token_counts).selectExpr(
            "count(*) AS vocabulary",
            f"{_per_genre_array_sql('coalesce(sum(counts[{at}]), 0)')} AS words",
            f"max(if(word = '{_BOOK_PREFIX}', counts, NULL)) AS books",
        )
        files.write_records(
            books.sparkSession, self._totals_path, [totals.first().asDict()]
        )
        return self

    def predict(self, books: DataFrame) -> DataFrame:
        """Add ``predicted_genre``. Books with no known tokens get the most frequent genre."""
        totals = files.read_record(books.sparkSession, self._totals_path)
        if not totals:
            raise MissingTableError(f"There is no fitted model at {self._store.root}")
        score_exprs = []
        for genre_index, token_count in enumerate(totals["words"]):
            log_prior = math.log(
                (totals["books"][genre_index] if totals["books"] else 0)
                + _SMOOTHING_ALPHA
            )
            smoothed_total = token_count + _SMOOTHING_ALPHA * max(
                totals["vocabulary"], 1
            )
            log_likelihood = f"bigint({_FIXED_POINT_SCALE} * ln((counts[{genre_index}] + {_SMOOTHING_ALPHA}D) / {smoothed_total!r}D))"
            score_exprs.append(
                f"{int(_FIXED_POINT_SCALE * log_prior)} + coalesce(sum({log_likelihood}), 0)"
            )
        tokens = _tokenize_books(books).filter(f"word <> '{_BOOK_PREFIX}'")
        genre_literals = ", ".join(f"'{genre}'" for genre in GENRES)
        predictions = (
            lookup_join(tokens, self._store.read("words"), "word")
            .groupBy("book_id")
            .agg(F.expr(f"array({', '.join(score_exprs)}) AS scores"))
            .selectExpr(
                "book_id",
                f"elt(int(array_position(scores, array_max(scores))), {genre_literals}) AS predicted_genre",
            )
        )
        return books.join(predictions, "book_id")


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the book count and prediction accuracy for the test split."""
    return predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_books", "avg(int(predicted_genre = genre)) AS accuracy"
    )


def _tokenize_books(books: DataFrame) -> DataFrame:
    """Return one row per book and distinct token (``word``). The author's full name is a single token."""
    title_tokens = F.expr(
        r"array_distinct(regexp_extract_all(lower(title), r'[\p{L}\p{M}\p{N}]+', 0))"
    )
    author_token = F.concat(F.lit("author:"), clean_title(F.lower("author")))
    return books.withColumn(
        "word",
        F.explode(F.concat(title_tokens, F.array(author_token, F.lit(_BOOK_PREFIX)))),
    )


def _per_genre_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(at=genre_index) for genre_index in range(len(GENRES)))})"
