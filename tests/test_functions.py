"""Column expressions, checked against plain Python on synthetic, deliberately malformed strings."""

import random
import re
from datetime import date, datetime

import pytest

from lendmart.clock import calendar_end
from lendmart.functions import dates, text
from lendmart.operators.frames import create_local_df
from tests.compare import rows_of


def apply(spark, column, values):
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return [result for (result,) in rows_of(df.select(column))]


def misspellings(valid_value: str) -> list[str]:
    rng = random.Random(1)
    variants = [valid_value]
    for _ in range(3000):
        chars = list(valid_value)
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*"0001239 -:T+.\n٣", "", "00"]
            )
        variants.append("".join(chars))
    return variants


@pytest.mark.parametrize(
    ("parse", "kind", "example"),
    [
        (dates.parse_date, date, "2000-02-29"),
        (dates.parse_timestamp, datetime, "2020-03-08 02:30:09"),
    ],
)
def test_parsers_accept_only_valid_datetimes_in_exact_format(
    harsh, parse, kind, example
):
    def parse_with_python(value):
        try:
            format_match = re.fullmatch(re.sub(r"\d", "[0-9]", example), value)
            return kind.fromisoformat(value) if format_match else None
        except ValueError:
            return None

    values = misspellings(example)
    assert apply(harsh, parse("value"), values) == [
        parse_with_python(value) for value in values
    ]


def test_custom_format_dates_parse_after_reformatting(spark):
    values = ["17/08/2024", "soon", None, "31/02/2024", "7/8/2024", "2024-08-17"]
    reformatted = apply(
        spark, dates.reformat_datetime("value", "dd/MM/yyyy", dates.ISO_DATE), values
    )
    assert [value is None for value in reformatted] == [
        value is None for value in values
    ]
    assert apply(spark, dates.parse_date("value"), reformatted) == [
        date(2024, 8, 17),
        *[None] * 5,
    ]


def test_elapsed_days_are_rounded_down(harsh):
    days = dates.elapsed_days(
        "cast(value AS TIMESTAMP_NTZ)", "TIMESTAMP_NTZ '2025-03-10'"
    )
    start_times = [
        "2025-03-03 10:00:00",
        "2025-03-09 00:00:00",
        "2025-03-10 00:00:01",
        None,
    ]
    assert apply(harsh, days, start_times) == [6, 1, -1, None]


def test_month_starts_handles_midnight_dst_transition(spark):
    session = spark.newSession()
    # In this time zone, DST moved the clocks from 00:00 to 01:00 on 1 October 2023.
    session.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    months = dates.month_starts("date(value)", "TIMESTAMP_NTZ '2023-11-01'")
    expected = [[date(2023, 10, 1), date(2023, 11, 1)], [date(2023, 11, 1)], None]
    assert apply(session, months, ["2023-10-31", "2023-11-01", None]) == expected


def test_calendar_end_for_leap_day_is_february_28():
    assert calendar_end(datetime(2024, 2, 29, 12)) == date(2025, 2, 28)


def test_strip_matches_python_on_unicode_whitespace(spark):
    values = [f"{chr(code)}a b{chr(code)}" for code in range(1, 0x3100)] + ["", " \t"]
    assert apply(spark, text.strip("value"), values) == [
        value.strip() for value in values
    ]


def test_clean_title_matches_python_whitespace_normalization(spark):
    values = [f"{char}.a{char}{char}b. {char}" for char in map(chr, range(1, 0x3100))]
    expected = [" ".join(value.split()).strip(" .") for value in values]
    assert apply(spark, text.clean_title("value"), values) == expected


def test_normalize_id_zero_pads_without_truncating(spark):
    values = ["b7", " 0012 ", "000", "B0123456789012345678901", "B", "B1x", "BB1", None]
    expected = [
        "B00007",
        "B00012",
        "B00000",
        "B123456789012345678901",
        None,
        None,
        None,
        None,
    ]
    normalized_id = text.normalize_id("value", "B", 5)
    assert apply(spark, normalized_id, values) == expected
    assert apply(spark, normalized_id, expected) == expected


def test_isbn_validation(spark):
    values = [
        "9780306406157",
        "9780306406158",
        "9770306406158",
        "978030640615X",
        "978",
        None,
    ]
    assert apply(spark, text.is_valid_isbn("value"), values) == [
        True,
        *[False] * 4,
        None,
    ]
