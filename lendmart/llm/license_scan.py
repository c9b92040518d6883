"""Detect licence names and texts in documents, even when the wording has been edited.

A single suffix automaton indexes the words of all templates. One pass over a document yields the
longest match ending at each word. Long matches that occur in the same order in the document and a
template are chained, and a chain is reported if it meets the template coverage threshold.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendmart.llm.columns import with_struct_fields
from lendmart.llm.license_texts import BASE_PHRASES, SHORT_NOTICES, STANDARD_TEXTS
from lendmart.llm.runtime import to_utf8_bytes, make_row_udf
from lendmart.llm.suffix_automaton import SuffixAutomaton

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 30
MIN_COVERAGE = 0.25

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_RESULT_SCHEMA = """n_words long, licenses array<struct<
    label: string, template: string, start: long, end: long, coverage: double,
    template_spans: array<struct<start: int, end: int>>>>"""


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the licence ``label``. If ``whole``, only full matches count."""

    name: str
    label: str
    text: str
    whole: bool = False


TEMPLATES = (
    *(
        Template(text, label, text, True)
        for text, label in (BASE_PHRASES | SHORT_NOTICES).items()
    ),
    *(Template(f"{label} text", label, text) for label, text in STANDARD_TEXTS.items()),
)


class Match(NamedTuple):
    """A match of ``length`` words at offset ``start`` in the document and ``origin`` in a template."""

    start: int
    origin: int
    length: int


class Finding(NamedTuple):
    """A licence detected at word offsets ``start`` to ``end``, with the template spans it matches."""

    label: str
    template: str
    start: int
    end: int
    coverage: float
    template_spans: list[tuple[int, int]]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of every `Finding` in ``text`` sorted by start.

    Words are runs of ASCII letters, digits and any non-ASCII characters. They are indexed from 0,
    and A-Z is lowercased. Null text is treated as empty. If the standard texts of several licences
    match the same passage, only the best match is reported. Rows are scanned independently, without
    a shuffle, and the automaton's size depends only on the templates.
    """
    scanner = LicenseScanner(templates, min_coverage)
    scan_udf = make_row_udf(documents.sparkSession, scanner.scan, _RESULT_SCHEMA)
    return with_struct_fields(documents, scan_udf(to_utf8_bytes("text")))


class LicenseScanner:
    """Match one text at a time against a suffix automaton built from licence templates."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float = MIN_COVERAGE
    ):
        template_words = [
            template.text.encode().translate(_NORMALIZATION_TABLE).split()
            for template in templates
        ]
        self._templates = templates
        self._sizes = [len(words) for words in template_words]
        self._min_coverage = min_coverage
        self._automaton = SuffixAutomaton(template_words)
        self._phrases_ending = list(
            map(self._whole_suffixes, range(len(self._automaton.places)))
        )

    def scan(self, text: bytes) -> tuple[int, list[Finding]]:
        """Return the word count and licence findings for ``text``."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        phrase_findings = []
        # Longest match so far, keyed by template id and then by (document start, template start).
        match_lengths: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)
        for end, length, state in self._automaton.matching_statistics(words):
            for template_id in self._phrases_ending[state]:
                if (size := self._sizes[template_id]) <= length:
                    phrase_findings.append(
                        self._finding(template_id, [Match(end - size, 0, size)])
                    )
            if length >= MIN_MATCH_WORDS:
                for (template_id, template_end), match_length in self._reaches(
                    state, length
                ).items():
                    match_lengths[template_id][
                        end - match_length, template_end - match_length
                    ] = match_length
        chained_findings = [
            self._finding(template_id, chain)
            for template_id, lengths in match_lengths.items()
            for chain in _chain_matches(
                sorted(Match(*starts, size) for starts, size in lengths.items())
            )
        ]
        candidates = [
            finding
            for finding in chained_findings
            if finding.coverage >= self._min_coverage
        ]
        findings = phrase_findings + _drop_overlapping_findings(candidates)
        return len(words), sorted(
            findings, key=lambda finding: (finding.start, finding.template)
        )

    def _whole_suffixes(self, state: int) -> set[int]:
        """Return the ids of full-match templates that are suffixes of the state's longest sequence."""
        return {
            template_id
            for match_length, suffix in self._automaton.suffixes(
                state, max(self._sizes, default=0), 1
            )
            for template_id, end in self._automaton.places[suffix]
            if self._templates[template_id].whole
            and end == self._sizes[template_id] <= match_length
        }

    def _reaches(self, state: int, length: int) -> dict[tuple[int, int], int]:
        """Return the longest match length ending at the current word, per position in a standard text."""
        match_lengths: dict[tuple[int, int], int] = {}
        for match_length, suffix in self._automaton.suffixes(
            state, length, MIN_MATCH_WORDS
        ):
            for occurrence in self._automaton.places[suffix]:
                if not self._templates[occurrence[0]].whole:
                    match_lengths.setdefault(occurrence, match_length)
        return match_lengths

    def _finding(self, template_id: int, chain: Sequence[Match]) -> Finding:
        template = self._templates[template_id]
        last_match = chain[-1]
        return Finding(
            template.label,
            template.name,
            chain[0].start,
            last_match.start + last_match.length,
            sum(match.length for match in chain) / self._sizes[template_id],
            [(match.origin, match.origin + match.length) for match in chain],
        )


def _chain_matches(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Yield disjoint chains of matches that are in order in both texts, highest word coverage first."""
    scores: list[int] = []
    backpointers: list[tuple[int | None, Match]] = []
    predecessors: list[int] = []
    for index, match in enumerate(matches):
        predecessors = [
            prev
            for prev in predecessors
            if matches[prev].start + matches[prev].length + MAX_GAP_WORDS >= match.start
        ]
        best_score = match.length
        backpointer = (None, match)
        for prev in predecessors:
            trimmed = _trim_match_overlap(matches[prev], match)
            if trimmed and scores[prev] + trimmed.length > best_score:
                best_score = scores[prev] + trimmed.length
                backpointer = (prev, trimmed)
        scores.append(best_score)
        backpointers.append(backpointer)
        predecessors.append(index)

    visited = set()
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index is not None and index not in visited:
            visited.add(index)
            index, segment = backpointers[index]
            chain.append(segment)
        if chain:
            yield chain[::-1]


def _trim_match_overlap(previous: Match, match: Match) -> Match | None:
    """Return the part of ``match`` after ``previous`` in both texts, or None if nothing remains."""
    overlap = (
        max(previous.start - match.start, previous.origin - match.origin)
        + previous.length
    )
    offset = max(overlap, 0)
    if offset >= match.length:
        return None
    return Match(match.start + offset, match.origin + offset, match.length - offset)


def _drop_overlapping_findings(findings: Sequence[Finding]) -> list[Finding]:
    """Drop findings with more than half of their words covered by higher-scoring findings."""

    def score_finding(finding: Finding) -> float:
        return finding.coverage * sum(
            end - start for start, end in finding.template_spans
        )

    covered_positions: set[int] = set()
    selected = []
    for finding in sorted(findings, key=score_finding, reverse=True):
        span = range(finding.start, finding.end)
        if 2 * len(covered_positions.intersection(span)) <= len(span):
            covered_positions.update(span)
            selected.append(finding)
    return selected
