"""Similarity and graph analytics on patron-book borrowing relationships."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.mart.facts import dated_loans
from lendmart.operators.communities import MIN_MODULARITY_GAIN, find_communities
from lendmart.operators.joins import lookup_join
from lendmart.operators.nearest_sets import nearest_sets
from lendmart.operators.ordering import OrderedGroups
from lendmart.operators.pagerank import pagerank
from lendmart.operators.set_similarity import find_similar_set_pairs

TOP_CO_BORROWED_BOOKS = 5

MIN_READER_SIMILARITY = Fraction(1, 2)
MIN_BOOKS_READ = 5

PAGERANK_ITERATIONS = 10
PAGERANK_DAMPING = 0.85


def find_co_borrowed_books(loans: DataFrame) -> DataFrame:
    """Find each book's nearest neighbours by Jaccard similarity of their reader sets."""
    book_readers = loans.selectExpr(
        "book_id AS owner", "patron_id AS member"
    ).distinct()
    return nearest_sets(book_readers, TOP_CO_BORROWED_BOOKS).toDF(
        "book_id", "place", "other_book_id", "shared_readers", "similarity"
    )


def find_similar_readers(loans: DataFrame) -> DataFrame:
    """Find patron pairs whose sets of borrowed books have a Jaccard similarity of at least 0.5."""
    patron_books = loans.selectExpr(
        "patron_id AS owner", "book_id AS member"
    ).distinct()
    return find_similar_set_pairs(
        patron_books, MIN_READER_SIMILARITY, MIN_BOOKS_READ
    ).toDF("patron_id_a", "patron_id_b", "shared_books", "similarity")


def compute_book_pagerank(loans: DataFrame) -> DataFrame:
    """Compute each borrowed book's PageRank, with edges to the books its readers borrowed next."""
    ordering = OrderedGroups(["patron_id"], ["loan_timestamp", "loan_id"])
    history = dated_loans(loans).select(*ordering.keys, *ordering.order, "book_id")
    transitions = ordering.previous(
        ordering.split(history, probe=loans), "before", F.col("book_id")
    )
    # First loans and consecutive repeats become zero-weight self-loops, keeping the book as a node.
    edges = (
        transitions.selectExpr(
            "coalesce(before, book_id) AS source", "book_id AS target"
        )
        .groupBy("source", "target")
        .agg(F.expr("count_if(source <> target) AS weight"))
    )
    return pagerank(edges, PAGERANK_ITERATIONS, PAGERANK_DAMPING).toDF(
        "book_id", "score"
    )


def detect_book_communities(
    loans: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Return each borrowed book with its community and the book's reader count.

    A community is identified by its lowest book id.
    """
    interactions = loans.selectExpr("patron_id AS user", "book_id AS item").distinct()
    assignments = find_communities(interactions, min_gain)
    communities = assignments.groupBy("community").agg(
        F.expr("min(item) AS community_id"), F.expr("count(*) AS community_size")
    )
    return lookup_join(assignments, communities, "community").selectExpr(
        "item AS book_id", "community_id", "community_size", "users AS readers"
    )
