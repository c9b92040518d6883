"""Score how closely a value resembles a credential without materialising the full string.

Constants that reference each other can expand to a value far longer than their source text. A
`ValueSummary` has a bounded size, is built by merging the summaries of the value's parts, and gives
the same score as the full value.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import islice
from typing import NamedTuple

MIN_LENGTH = 6

_FULL_SCORE_ENTROPY_BITS = 100
# Caps on distinct characters and on each character's count. At either cap, a value with at least
# two distinct characters already exceeds `_FULL_SCORE_ENTROPY_BITS`.
_AMPLE_VARIETY, _AMPLE_COUNT = 32, 2**128
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")))

# The four kinds of dummy value.
_CHAR_RUN_PATTERN = re.compile(r"(?is)(.)\1*+")
_VARIABLE_PATTERN = re.compile(r"(?i)\$[a-z_]+|%\w+%")
_NON_VALUE_PATTERN = re.compile(
    r"(?is)<.*>|\[.*\]|[$%#]?[{(].*[})]s?|null|none|true|false|undefined"
)
_PLACEHOLDER_PATTERN = re.compile(
    r"(?is)change.?me|example|placeholder|redacted|dummy|your[_ -]|xxxx|\*\*\*\*"
)
# Maximum number of characters by which a placeholder match can extend into the next part.
_PLACEHOLDER_OVERLAP = len("placeholder") - 1

_LETTERS_PATTERN = re.compile(r"(?i)[a-z_]+")
_WORD_PATTERN = re.compile(r"\w{2,}")
_DOTTED_NAME_PATTERN = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+")
_PUNCTUATION_RUN_PATTERN = re.compile(r"[.!?]{2,}")
_IDENTIFIER_PATTERN = re.compile(rf"{_DOTTED_NAME_PATTERN.pattern}[.!?]*+")


class ValueSummary(NamedTuple):
    """The features needed to score a value.

    ``counts`` determines entropy, and ``spacing`` is negative if under 1/12 of the value is spaces.
    Each string field gives the same result as the full value for one check, even after concatenation
    on either side: ``sample`` for character classes, ``ends`` for non-values and placeholders, ``run``
    for a single repeated character, ``variable`` for variable references and ``identifier`` for
    identifiers.
    """

    counts: Mapping[str, int]
    spacing: float
    sample: str
    ends: str
    run: str
    variable: str
    identifier: str

    def plausibility(self, quoted: bool) -> float:
        """Score from 0 to 1 by length, entropy and character classes. Dummy values like ``<key>`` score 0."""
        length = sum(self.counts.values())
        if (
            length < MIN_LENGTH
            or _CHAR_RUN_PATTERN.fullmatch(self.run)
            or _VARIABLE_PATTERN.fullmatch(self.variable)
        ):
            return 0.0
        if _NON_VALUE_PATTERN.fullmatch(self.ends) or _PLACEHOLDER_PATTERN.search(
            self.ends
        ):
            return 0.0
        if not quoted and _IDENTIFIER_PATTERN.fullmatch(self.identifier):
            return 0.0
        entropy_bits = -sum(
            count * math.log2(count / length) for count in self.counts.values()
        )
        class_count = sum(
            1 for pattern in _CHARACTER_CLASSES if pattern.search(self.sample)
        )
        is_sentence = self.sample.count(" ") >= 2 and self.spacing >= 0
        score = (
            0.5
            + 0.3 * min(entropy_bits / _FULL_SCORE_ENTROPY_BITS, 1)
            + 0.2 * min(class_count / 3, 1)
        )
        return score * (0.6 if is_sentence else 1)


def outline(parts: Iterable[str | ValueSummary]) -> ValueSummary:
    """Summarise the concatenation of one or more strings or already summarised values."""
    part_counts, spacings, *texts = zip(
        *(
            _uncompressed_summary(part) if isinstance(part, str) else part
            for part in parts
        )
    )
    counts: Counter[str] = Counter()
    for char_counts in part_counts:
        counts.update(char_counts)
    sample, ends, run, variable, identifier = map("".join, texts)
    return ValueSummary(
        {
            character: min(counts[character], _AMPLE_COUNT)
            for character in islice(counts, _AMPLE_VARIETY)
        },
        sum(spacings),
        _sample_character_classes(sample),
        _placeholder_or_ends(ends),
        run[:1] if not run or _CHAR_RUN_PATTERN.fullmatch(run) else "01",
        _collapse_identifier(
            _WORD_PATTERN.sub("0", _LETTERS_PATTERN.sub("a", variable))
        ),
        _collapse_identifier(
            _PUNCTUATION_RUN_PATTERN.sub("!", _DOTTED_NAME_PATTERN.sub("a", identifier))
        ),
    )


def _uncompressed_summary(text: str) -> ValueSummary:
    return ValueSummary(
        Counter(text), 12.0 * text.count(" ") - len(text), text, text, text, text, text
    )


def _sample_character_classes(text: str) -> str:
    """Return one character from each class present in ``text``, plus up to two of its spaces."""
    first_matches = [
        match[0] for pattern in _CHARACTER_CLASSES if (match := pattern.search(text))
    ]
    return "".join(first_matches) + " " * min(text.count(" "), 2)


def _placeholder_or_ends(text: str) -> str:
    """Return the first placeholder, or else the prefix and suffix with a separator no placeholder can span."""
    if match := _PLACEHOLDER_PATTERN.search(text):
        return match[0]
    return (
        text
        if len(text) <= 2 * _PLACEHOLDER_OVERLAP
        else f"{text[:_PLACEHOLDER_OVERLAP]}\0\0{text[-_PLACEHOLDER_OVERLAP:]}"
    )


def _collapse_identifier(collapsed: str) -> str:
    """Replace text longer than three characters with a space to mark it as a non-match.

    Substrings of a variable or identifier collapse to at most three characters and contain no spaces.
    """
    return collapsed if len(collapsed) <= 3 else " "
