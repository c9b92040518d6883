"""Synthetic books, patrons and loans at any scale, for experiments and load tests.

Values are derived by hashing the seed and row ID, so generation needs no shuffle and is
deterministic regardless of partitioning. The tables use the raw schemas and meet all constraints.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.dates import date_literal, timestamp_literal
from lendmart.functions.labels import first_matching_label
from lendmart.functions.text import isbn_check_digit, padded_id
from lendmart.schemas import BOOKS, GENRES, LOANS, PATRONS
from lendmart.sources.tables import Tables

FIRST_LOAN = datetime(2023, 1, 1)

# Loan distribution: the percentage returned, the percentage of those returned promptly, and the
# (min, max) days from checkout to the due date, a prompt return and a slow return.
RETURNED_PERCENT = 80
PROMPT_PERCENT = 90
DUE_DAYS = (7, 30)
PROMPT_DAYS = (1, 14)
SLOW_DAYS = (15, 60)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


@dataclass(frozen=True)
class SyntheticLibrary:
    """A synthetic library dataset with the given row counts, as of ``now``."""

    spark: SparkSession
    now: datetime
    book_count: int = 500
    patron_count: int = 500
    loan_count: int = 1500
    seed: int = 0

    def tables(self) -> Tables:
        """Generate the books, patrons and loans tables."""
        return {BOOKS: self.books(), PATRONS: self.patrons(), LOANS: self.loans()}

    def books(self) -> DataFrame:
        """Generate books published in the last ten years, each with one to five copies."""
        words = F.array(*(self._word(f"title {i}") for i in range(7)))
        title = F.array_join(
            F.slice(words, 1, self._draw("title", 3, 7).cast("int")), " "
        )
        df = self._rows(self.book_count).withColumn(
            "stem", F.expr("string(978000000000 + id)")
        )
        return df.select(
            padded_id("B", F.col("id"), 5).alias("book_id"),
            F.initcap(title).alias("title"),
            self._name("author").alias("author"),
            F.concat("stem", isbn_check_digit("stem")).alias("isbn"),
            self._choice("genre", GENRES).alias("genre"),
            self._recent_day("published", years=10).alias("publication_date"),
            self._draw("copies", 1, 5).cast("int").alias("total_copies"),
        )

    def patrons(self) -> DataFrame:
        """Generate patrons who joined in the last two years."""
        street = F.initcap(self._word("street"))
        town = F.initcap(self._word("town"))
        address = F.format_string(
            "%d %s Street, %s", self._draw("house", 1, 300), street, town
        )
        return self._rows(self.patron_count).select(
            padded_id("P", F.col("id"), 5).alias("patron_id"),
            self._name("patron").alias("name"),
            address.alias("address"),
            F.format_string("%s%d@library.example", self._word("mailbox"), "id").alias(
                "email"
            ),
            F.format_string("+999 %010d", self._draw("phone", 0, 10**10 - 1)).alias(
                "phone"
            ),
            self._recent_day("joined", years=2).alias("membership_date"),
        )

    def loans(self) -> DataFrame:
        """Generate loans uniformly distributed over books, patrons and time since `FIRST_LOAN`."""
        now = timestamp_literal(self.now)
        days_to_return = F.when(
            self._draw("prompt", 1, 100) <= PROMPT_PERCENT,
            self._draw("kept", *PROMPT_DAYS),
        ).otherwise(self._draw("kept", *SLOW_DAYS))
        offsets_df = self._rows(self.loan_count).withColumns(
            {
                "second": self._draw(
                    "lent", 0, int((self.now - FIRST_LOAN).total_seconds())
                ),
                "period": self._draw("due", *DUE_DAYS),
                "kept": F.when(
                    self._draw("returned", 1, 100) <= RETURNED_PERCENT, days_to_return
                ),
            }
        )
        status = first_matching_label(
            {"Returned": "back IS NOT NULL", "On Loan": f"due > {now}"}, "Overdue"
        )
        return offsets_df.selectExpr(
            "id",
            f"{timestamp_literal(FIRST_LOAN)} + INTERVAL 1 SECOND * second AS lent",
            "lent + INTERVAL 1 DAY * period AS due",
            f"if(kept IS NULL, NULL, least(lent + INTERVAL 1 DAY * kept, {now})) AS back",
        ).select(
            padded_id("L", F.col("id"), 6).alias("loan_id"),
            padded_id("B", self._draw("book", 1, self.book_count), 5).alias("book_id"),
            padded_id("P", self._draw("patron", 1, self.patron_count), 5).alias(
                "patron_id"
            ),
            F.expr("string(lent) AS loan_timestamp"),
            F.expr("string(date(due)) AS due_date"),
            F.expr("string(date(back)) AS return_date"),
            status.alias("status"),
        )

    def _rows(self, count: int) -> DataFrame:
        return self.spark.range(1, count + 1)

    def _draw(self, salt: str, min_value: int, max_value: int) -> Column:
        hash_expr = f"xxhash64({self.seed}L, '{salt}', id)"
        return F.expr(f"{min_value} + pmod({hash_expr}, {max_value - min_value + 1})")

    def _choice(self, salt: str, options: Sequence[str]) -> Column:
        literals = ", ".join(f"'{option}'" for option in options)
        return F.get(
            F.expr(f"array({literals})"), self._draw(salt, 0, len(options) - 1)
        )

    def _word(self, salt: str) -> Column:
        return F.concat(*(self._choice(f"{salt} {i}", _SYLLABLES) for i in range(3)))

    def _name(self, salt: str) -> Column:
        names = self._word(f"{salt} given name"), self._word(f"{salt} family name")
        return F.initcap(F.concat_ws(" ", *names))

    def _recent_day(self, salt: str, years: int) -> Column:
        days_ago = self._draw(salt, 0, 365 * years).cast("int")
        return F.date_sub(F.expr(date_literal(self.now)), days_ago).cast("string")
