"""Book recommendations based on popularity within each patron's reading communities.

A score estimates the probability that a patron borrows a book next: the patron's affinity to the
book's community times the book's share of reads in that community. Affinity is the fraction of the
patron's books in the community, smoothed towards the community's share of all reads. Loans are not
sampled, and the top ten books by score are computed exactly.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.mart.facts import dated_loans
from lendmart.operators.communities import find_communities
from lendmart.operators.joins import lookup_join
from lendmart.operators.ordering import number_rows, top_per_group
from lendmart.operators.skew import estimate_task_count
from lendmart.sources.scratch import materialize

RECOMMENDED_BOOKS = 10

# Prior weight, in books, for smoothing each patron's affinity towards the global distribution.
PRIOR_BOOKS = 5


def recommend_books(
    loans: DataFrame, learn_before: date, count: int = RECOMMENDED_BOOKS
) -> DataFrame:
    """Recommend the top unread books to each patron with a loan before ``learn_before``."""
    history = materialize(reading_history(loans, learn_before))
    books = find_communities(history.toDF("user", "item")).toDF(
        "book_id", "readers", "community"
    )
    return top_unread_books(history, books, count)


def reading_history(loans: DataFrame, learn_before: date) -> DataFrame:
    """Return the distinct patron-book pairs from loans made before ``learn_before``."""
    prior_loans = dated_loans(loans, learn_before - timedelta(days=1))
    return prior_loans.select("patron_id", "book_id").distinct()


def top_unread_books(history: DataFrame, books: DataFrame, count: int) -> DataFrame:
    """Return each patron's top unread books, given every book's ``readers`` and ``community``.

    Within a community, scores are ordered by reader count. For a patron who has read n of its books,
    only its top n + ``count`` are candidates; the global ranking covers other communities likewise.
    Candidates are shuffled as rank ranges and exploded only after repartitioning by patron.
    """
    volumes = books.groupBy("community").agg(F.expr("sum(readers) AS volume"))
    books = materialize(lookup_join(books, volumes, "community"))
    popularity_order = [F.desc("readers"), "book_id"]
    ranked_books = materialize(
        number_rows(books, ["community", *popularity_order], "rank")
    )

    patron_communities = materialize(
        lookup_join(history, books, "book_id")
        .groupBy("patron_id", "community")
        .agg(F.expr("count(*) own"))
    )
    patrons = materialize(
        patron_communities.groupBy("patron_id").agg(F.expr("sum(own) AS books_read"))
    )
    total_reads, max_books_read = patrons.selectExpr(
        "sum(books_read)", "max(books_read)"
    ).first()
    rank_bounds = materialize(
        ranked_books.groupBy("community")
        .agg(F.expr("min(rank) AS first"), F.expr("max(rank) AS last"))
        .join(
            patron_communities.groupBy("community").agg(F.expr("max(own) AS most")),
            "community",
        )
        .selectExpr(
            "community", "first", f"least(last, first + most + {count - 1}) AS last"
        )
    )
    # Keep only candidate books. Global ranks are negated to distinguish them from community ranks.
    global_top_books = number_rows(books, popularity_order, "rank").filter(
        f"rank <= {(max_books_read or 0) + count}"
    )
    candidate_books = materialize(
        lookup_join(ranked_books, rank_bounds, "community")
        .filter("rank <= last")
        .unionByName(
            global_top_books.withColumn("rank", -F.col("rank")),
            allowMissingColumns=True,
        )
        .select("rank", "book_id", "readers", "volume")
    )

    community_ranges = lookup_join(
        patron_communities, rank_bounds, "community", "inner"
    ).selectExpr(
        "patron_id",
        "own",
        "first",
        f"least(last - first, own + {count - 1}) AS further",
    )
    global_ranges = patrons.selectExpr(
        "patron_id",
        "0L AS own",
        f"-books_read - {count} AS first",
        f"books_read + {count - 1} AS further",
    )
    already_read = history.selectExpr("patron_id", "book_id AS read_id")
    ranges = community_ranges.unionByName(global_ranges).unionByName(
        already_read, allowMissingColumns=True
    )
    num_partitions = estimate_task_count(
        ranges,
        3 * (total_reads or 0) + count * (patron_communities.count() + patrons.count()),
    )
    rank_exprs = (
        "patron_id",
        "own",
        "read_id",
        "explode_outer(sequence(first, first + further)) AS rank",
    )
    candidate_ranks = ranges.repartition(num_partitions, "patron_id").selectExpr(
        *rank_exprs
    )
    weight = f"readers * (own / volume + {PRIOR_BOOKS} / {total_reads or 1})"
    unread_books = (
        lookup_join(
            candidate_ranks,
            candidate_books,
            "rank",
            probe=ranges.selectExpr(*rank_exprs),
        )
        .filter("volume IS NOT NULL OR read_id IS NOT NULL")
        .groupBy("patron_id", F.expr("coalesce(book_id, read_id) AS book_id"))
        .agg(F.expr(f"max({weight}) AS weight"), F.expr("count(read_id) AS times_read"))
        .filter("times_read = 0")
    )
    top_books = top_per_group(
        unread_books, ["patron_id"], [F.desc("weight"), "book_id"], count
    )
    return top_books.join(patrons, "patron_id").selectExpr(
        "patron_id",
        "place",
        "book_id",
        f"weight / (books_read + {PRIOR_BOOKS}) AS score",
    )
