"""Detect and redact credentials in documents.

Three regexes cover the simple cases. Each text is also parsed with `parse_assignments`, constants
are propagated between variables, and each literal is scored by the most sensitive name it flows into.
For example, ``a = "..."`` is reported if ``db_password = a + b`` follows, but a long ``checksum`` is not.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.assignments import Assignment, Literal, parse_assignments
from lendmart.llm.runtime import make_row_udf, to_valid_text
from lendmart.llm.value_outline import MIN_LENGTH, ValueSummary, outline

MIN_SCORE = 0.5
REDACTION = "[SECRET]"

BASE_KINDS = ("assign", "access", "hex")
# A literal is either assigned directly to a sensitive name or propagated to it through other variables.
KINDS = (*BASE_KINDS, "literal", "propagated")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Confidence that a variable holds a credential, based on the suffix of its name.
_SENSITIVE_SUFFIXES = {
    1.0: "password passwd passphrase pwd secret secret_key private_key api_key access_key",
    0.9: "token credential credentials auth_key signing_key encryption_key master_key license_key",
    0.8: "pass auth authorization bearer dsn connection_string",
    0.55: "key salt signature cookie session",
}
_SENSITIVITY_BY_SUFFIX = {
    suffix.replace("_", ""): weight
    for weight, suffixes in _SENSITIVE_SUFFIXES.items()
    for suffix in suffixes.split()
}
# Words that can follow a sensitive suffix without changing the name's sensitivity.
_QUALIFIERS = {
    "value",
    "val",
    "str",
    "string",
    "text",
    "b",
    "base",
    "hex",
    "prod",
    "dev",
    "old",
    "new",
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

_SECRETS_SCHEMA = """array<struct<
    kind: string, start: long, end: long, value_start: long, name: string, score: double>>"""


class Secret(NamedTuple):
    """A detected span in code points, end exclusive. The credential itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None = None
    score: float = 1.0


def scan_secrets(documents_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column by applying `find_secrets` to ``text``, treating null as empty.

    Rows are scanned independently, without a shuffle.
    """
    scan_udf = make_row_udf(
        documents_df.sparkSession,
        lambda text: find_secrets(text, min_score),
        _SECRETS_SCHEMA,
    )
    return documents_df.withColumn("secrets", scan_udf(to_valid_text("text")))


def redact_secrets(documents_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace every credential in ``text`` with `REDACTION`, and update ``n_chars`` if present.

    No rows are dropped. Null texts and texts without secrets are left unchanged.
    """

    def redact_or_none(text: str) -> str | None:
        secrets = find_secrets(text, min_score)
        return redact(text, secrets) if secrets else None

    redacted_text = make_row_udf(documents_df.sparkSession, redact_or_none, "string")(
        to_valid_text("text")
    )
    updates = {"text": F.coalesce(redacted_text, "text")}
    if "n_chars" in documents_df.columns:
        updates["n_chars"] = F.coalesce(F.length(redacted_text), "n_chars")
    return documents_df.withColumns(updates)


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    """Return all base pattern matches, plus any literals that score at least ``min_score``.

    Results are sorted by start, then in `KINDS` order. Literals fully covered by base matches are omitted.
    """
    secrets = list(_find_base_matches(text))
    coverage_mask = bytearray(len(text) if secrets else 0)
    for secret in secrets:
        coverage_mask[secret.value_start : secret.end] = b"\1" * (
            secret.end - secret.value_start
        )
    secrets += [
        secret
        for secret in _score_literals(text, parse_assignments(text))
        if secret.score >= min_score
        and coverage_mask.count(1, secret.start, secret.end) < secret.end - secret.start
    ]
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def redact(text: str, secrets: Sequence[Secret]) -> str:
    """Replace each group of overlapping credentials with a single `REDACTION`."""
    unredacted_parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            unredacted_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return REDACTION.join([*unredacted_parts, text[cursor:]])


def name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1: ``dbPassword`` scores 1, ``password_file`` and ``tokenizer`` score 0."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    while words:
        suffixes = ["".join(words[-2:]), words[-1]]
        # Handle names without word separators, such as PGPASSWORD.
        suffixes += [
            suffix
            for suffix in _SENSITIVITY_BY_SUFFIX
            if len(suffix) > 4 and words[-1].endswith(suffix)
        ]
        weight = max(_SENSITIVITY_BY_SUFFIX.get(suffix, 0.0) for suffix in suffixes)
        if weight or words.pop() not in _QUALIFIERS:
            return weight
    return 0.0


def value_plausibility(value: str, quoted: bool) -> float:
    """Score a value from 0 to 1 by length, entropy and character mix. Placeholders like ``<key>`` score 0."""
    return outline([value]).plausibility(quoted)


def _find_base_matches(text: str) -> Iterator[Secret]:
    if "=" in text or ":" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[1]) >= MIN_LENGTH:
                yield Secret("assign", *match.span(), match.start(1))
    for kind, pattern in _TOKEN_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Secret(kind, *match.span(), match.start())


def _most_sensitive_names(
    assignments: Sequence[Assignment],
) -> list[tuple[float, str, str]]:
    """Return ``(sensitivity, name, kind)`` for the most sensitive name each value flows into."""
    sensitivities = [
        (name_sensitivity(name), name, "literal") for name, _, _ in assignments
    ]
    _propagate_scores_backward(assignments, sensitivities)
    return sensitivities


def _propagate_scores_backward(
    assignments: Sequence[Assignment], scores: list[tuple[float, str, str]]
) -> None:
    """Raise each constant's score in place to the highest score of any value that references it."""
    for index in reversed(range(len(assignments))):
        score, name, _ = scores[index]
        for part in assignments[index].parts:
            if not isinstance(part, Literal) and score > scores[part][0]:
                scores[part] = (score, name, "propagated")


def _score_literals(text: str, assignments: Sequence[Assignment]) -> Iterator[Secret]:
    """Score each value after constant folding, then propagate the scores back to its literals.

    Each constant is also scored individually under the name it flows into, so padding cannot mask it.
    """
    summaries: dict[int, ValueSummary] = {}
    scores = _most_sensitive_names(assignments)
    for index, (_, parts, quoted) in enumerate(assignments):
        sensitivity, name, kind = scores[index]
        if sensitivity:
            summaries[index] = outline(
                (
                    text[part.start : part.end]
                    if isinstance(part, Literal)
                    else summaries[part]
                )
                for part in parts
            )
            scores[index] = (
                sensitivity * summaries[index].plausibility(quoted),
                name,
                kind,
            )
    _propagate_scores_backward(assignments, scores)
    for (_, parts, _), (score, name, kind) in zip(assignments, scores, strict=True):
        for part in parts:
            if isinstance(part, Literal):
                yield Secret(kind, part.start, part.end, part.start, name, score)
