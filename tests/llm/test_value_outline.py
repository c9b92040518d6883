"""Test that merged outlines score the same as the fully concatenated value.

All values in this module are fake test data.
"""

import math
import re
import string
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lendmart.llm.value_outline import outline

PLACEHOLDER_PATTERN = r"""(?isx)(.)\1* | <.*> | \[.*\] | [$%\#]?[{(].*[})]s? | \$[a-z_]+ | %\w+% | null | none | true
    | false | undefined | .*(?:change.?me|example|placeholder|redacted|dummy|your[_\ -]|xxxx|\*{4}).*"""
IDENTIFIER_PATTERN = r"[^\W\d]+(?:[.-][^\W\d]+)*[.!?]*"
PIECES = [
    *"aAx1é$%<>{}.-!_ \n",
    "",
    "xx",
    "place",
    "holder",
    "change",
    "me",
    "a" * 30,
    string.ascii_letters,
]


def reference_score(value, quoted):
    if (
        len(value) < 6
        or re.fullmatch(PLACEHOLDER_PATTERN, value)
        or (not quoted and re.fullmatch(IDENTIFIER_PATTERN, value))
    ):
        return 0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    num_char_classes = sum(
        bool(re.search(pattern, value))
        for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")
    )
    is_sentence = value.count(" ") >= max(2, len(value) / 12)
    return (
        0.5 + 0.3 * min(entropy_bits / 100, 1) + 0.2 * min(num_char_classes / 3, 1)
    ) * (0.6 if is_sentence else 1)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), min_size=1, max_size=5),
        min_size=1,
        max_size=4,
    )
)
@example([["a" * 5000, "placeholde"], ["r", "1" * 5000]])
@example([["$", "a" * 5000], ["1", "a" * 5000]])
@example([["%", "a" * 5000], ["1", "%"]])
@example([["a" * 5000, "."], ["b-c", "!?"]])
def test_outline_score_matches_concatenated_value(groups):
    merged_outline = outline(map(outline, groups))
    value = "".join(map("".join, groups))
    for quoted in (False, True):
        assert merged_outline.plausibility(quoted) == pytest.approx(
            reference_score(value, quoted)
        )
