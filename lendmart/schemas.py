"""Schemas and constraints for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Allowed loan status values.
LOAN_STATUSES = ("Returned", "On Loan", "Overdue")

# Genres in the book catalogue.
GENRES = (
    "Art",
    "Biography",
    "Education",
    "Fiction",
    "Health",
    "History",
    "Literature",
    "Science",
    "Technology",
    "Travel",
)

# The row number column of a landed extract.
ROW_NO = "row_no"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """The schema and constraints of a table in the lending system."""

    name: str
    schema: StructType
    key: str
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    parents: tuple[Entity, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def time_columns(self) -> list[str]:
        """The names of the date and timestamp columns."""
        return [
            column.name
            for column in self.schema
            if column.dataType in (DATE, TIMESTAMP)
        ]

    def raw_schema(self, **leading_columns: DataType) -> StructType:
        """Return the raw schema, with temporal columns as strings and ``leading_columns`` prepended."""
        types = {column.name: column.dataType for column in self.schema}
        return columns(
            **leading_columns, **(types | dict.fromkeys(self.time_columns, TEXT))
        )


BOOKS = Entity(
    name="books",
    schema=columns(
        book_id=TEXT,
        title=TEXT,
        author=TEXT,
        isbn=TEXT,
        genre=TEXT,
        publication_date=DATE,
        total_copies=INT,
    ),
    key="book_id",
    required=("book_id", "title", "author", "total_copies"),
    unique=("isbn",),
    defaults={"total_copies": 1},
)

PATRONS = Entity(
    name="patrons",
    schema=columns(
        patron_id=TEXT,
        name=TEXT,
        address=TEXT,
        email=TEXT,
        phone=TEXT,
        membership_date=DATE,
    ),
    key="patron_id",
    required=("patron_id", "name", "membership_date"),
    unique=("email",),
)

LOANS = Entity(
    name="loans",
    schema=columns(
        loan_id=TEXT,
        book_id=TEXT,
        patron_id=TEXT,
        loan_timestamp=TIMESTAMP,
        due_date=DATE,
        return_date=DATE,
        status=TEXT,
    ),
    key="loan_id",
    required=(
        "loan_id",
        "book_id",
        "patron_id",
        "loan_timestamp",
        "due_date",
        "status",
    ),
    parents=(BOOKS, PATRONS),
)

# Dependency order: parent tables come before the table that references them.
ENTITIES = (BOOKS, PATRONS, LOANS)

_CHANGE_HEADER = {
    "change_id": BIGINT,
    "change_type": TEXT,
    "changed_at": TIMESTAMP,
    "received_at": TIMESTAMP,
}

INPUT_SCHEMAS = {
    "books": BOOKS.raw_schema(),
    "patrons": PATRONS.raw_schema(),
    "loans": LOANS.raw_schema(),
    "landed_books": BOOKS.raw_schema(row_no=BIGINT),
    "landed_patrons": PATRONS.raw_schema(row_no=BIGINT),
    "landed_loans": LOANS.raw_schema(row_no=BIGINT),
    "loan_changes": LOANS.raw_schema(**_CHANGE_HEADER),
    "patron_changes": PATRONS.raw_schema(**_CHANGE_HEADER),
    "book_csv_lines": columns(line_id=BIGINT, file_name=TEXT, line_text=TEXT),
    "csv_manifest": columns(file_name=TEXT, sent_at=TIMESTAMP, declared_rows=BIGINT),
}
