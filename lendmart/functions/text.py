"""Cleaning and normalization of names, titles and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters, all of which are below U+3001. Spark's `trim` strips only U+0020.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# The same characters as a regex class, which avoids testing each one individually.
_GAP = r"(?U)[\s\x1C-\x1F]+"

_ISBN_LENGTH = 13


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_title(text: Column | str) -> Column:
    """Trim whitespace and dots from both ends and collapse inner whitespace to single spaces."""
    return F.btrim(F.regexp_replace(text, _GAP, " "), F.lit(" ."))


def single_line(text: Column | str) -> Column:
    """Join the lines of an address with commas."""
    return F.replace(text, F.lit("\n"), F.lit(", "))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_digits(text: Column | str) -> Column:
    """Return whether the text consists of one or more ASCII digits."""
    return F.rlike(text, F.lit(r"\A[0-9]+\z"))


def padded_id(prefix: str, number: Column, width: int) -> Column:
    """Return ``prefix`` followed by ``number``, zero-padded to ``width`` digits without truncation."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def normalize_id(text: Column | str, prefix: str, width: int) -> Column:
    """Normalize an ID that is padded, lowercase or missing its prefix; return null if invalid."""
    regex = rf"\A[{prefix}{prefix.lower()}]?0*([1-9][0-9]*+|0)\z"
    return padded_id(
        prefix, null_if_empty(F.regexp_extract(strip(text), regex, 1)), width
    )


def normalize_isbn(text: Column | str) -> Column:
    """Remove hyphens and whitespace from an ISBN, returning null if the result is empty."""
    return null_if_empty(F.translate(text, "-" + WHITE_SPACE, ""))


def isbn_check_digit(column: str) -> Column:
    """Return the ISBN-13 check digit for the first twelve digits of ``column``, as a string."""
    weighted_sum = " + ".join(
        f"{1 if position % 2 else 3} * try_cast(substr({column}, {position}, 1) AS INT)"
        for position in range(1, _ISBN_LENGTH)
    )
    return F.expr(f"string(pmod(-({weighted_sum}), 10))")


def is_valid_isbn(column: str) -> Column:
    """Return whether ``column`` is a normalized ISBN-13 with a valid check digit; null if null."""
    isbn = F.col(column)
    return isbn.rlike(r"\A97[89][0-9]{10}\z") & isbn.endswith(isbn_check_digit(column))
