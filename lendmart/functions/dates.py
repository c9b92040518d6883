"""Date and TIMESTAMP_NTZ expressions that are independent of the session time zone and ANSI mode.

Arguments are column names or SQL expressions.
"""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DATE_KEY = -1

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")
_SECONDS_PER_DAY = 24 * 60 * 60


def date_literal(value: date) -> str:
    """Return a SQL DATE literal for a date, or for the date part of a datetime."""
    return f"DATE '{value.year:04d}-{value.month:02d}-{value.day:02d}'"


def timestamp_literal(value: datetime) -> str:
    """Return a SQL TIMESTAMP_NTZ literal; ``F.lit`` would apply the system time zone."""
    return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ', 'seconds')}'"


def parse_date(text: str) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null if it is invalid."""
    return _cast_if_matches(text, _DAY, "DATE")


def parse_timestamp(text: str) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid."""
    return _cast_if_matches(text, f"{_DAY} {_TIME}", "TIMESTAMP_NTZ")


def reformat_datetime(text: str, source_format: str, target_format: str) -> Column:
    """Convert ``text`` from ``source_format`` to ``target_format``, which must have the same fields.

    A format contains yyyy, MM, dd, HH, mm and ss between literal characters, which may be quoted.
    Non-matching values are prefixed with a question mark, so they stay non-null but never parse.
    """
    if source_format == target_format:
        return F.expr(text)
    parts = _FIELD.split(source_format.replace("'", ""))
    fields = parts[1::2]
    if sorted(fields) != sorted(_FIELD.findall(target_format)):
        raise ValueError(
            f"The pattern {source_format!r} must have each field of {target_format!r} once"
        )
    regex_parts = (
        rf"(\d{{{len(part)}}})" if part in fields else re.escape(part) for part in parts
    )
    regex = rf"\A{''.join(regex_parts)}\z"
    replacement = _FIELD.sub(
        lambda match: f"${fields.index(match[0]) + 1}", target_format
    )
    value = F.expr(text)
    invalid = F.concat(F.lit("?"), value)
    return F.when(
        value.rlike(regex), F.regexp_replace(value, regex, replacement)
    ).otherwise(invalid)


def date_key(date_expr: str) -> Column:
    """Return the date as a yyyyMMdd integer key, or `UNKNOWN_DATE_KEY` if it is null."""
    key_expr = (
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )
    return F.expr(f"coalesce({key_expr}, {UNKNOWN_DATE_KEY})")


def day_name(date_expr: str) -> Column:
    """Return the full English name of the weekday."""
    return F.expr(f"elt(weekday({date_expr}) + 1, {', '.join(map(repr, _WEEKDAYS))})")


def is_weekend(date_expr: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return F.expr(f"int(weekday({date_expr}) >= 5)")


def month_number(date_expr: str) -> Column:
    """Return a sequential calendar month index for computing differences in months."""
    return F.expr(f"year({date_expr}) * 12 + month({date_expr})")


def month_starts(start: str, end: str) -> Column:
    """Return the first day of each month from the month of ``start`` through that of ``end``.

    ``end`` must not precede ``start``. Uses integer offsets because a date ``sequence`` can drop
    the last month in time zones with a DST transition at midnight.
    """
    offsets = F.sequence(F.lit(0), month_number(end) - month_number(start))
    return F.transform(
        offsets, lambda offset: F.add_months(F.trunc(F.expr(start), "month"), offset)
    )


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the number of seconds between two timestamps, rounded down."""
    return F.expr(f"bigint(floor(cast(({end}) - ({start}) AS DECIMAL(18, 6))))")


def elapsed_days(start: str, end: str) -> Column:
    """Return the number of 24-hour days between two second-precision timestamps, rounded down.

    Unlike ``datediff``, going from 10:00 back to 00:00 on the same day gives -1, not 0.
    """
    return F.expr(f"int(floor(bigint(({end}) - ({start})) / {_SECONDS_PER_DAY}))")


def _cast_if_matches(text: str, regex: str, sql_type: str) -> Column:
    # A plain cast would also accept padding, short fields and trailing text.
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A{regex}\z' THEN try_cast({text} AS {sql_type}) END"
    )
