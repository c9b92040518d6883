"""Test the suffix automaton against substring search, and license detection on known texts."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm import jobs
from lendmart.llm.license_scan import TEMPLATES, LicenseScanner, scan_licenses
from lendmart.llm.license_texts import BASE_PHRASES, STANDARD_TEXTS
from lendmart.llm.suffix_automaton import SuffixAutomaton
from tests.compare import rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    write_corpus_table,
    table,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(TEMPLATES)

LATER_PARTS = {
    "bsd": """IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
        INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
        LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
        SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "isc": """IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
        ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "zlib": """If you use this software in a product, an acknowledgment in the product documentation would
        be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and
        must not be misrepresented as being the original software. 3. This notice may not be removed or
        altered from any source distribution.""",
    "unlicense": """In jurisdictions that recognize copyright laws, the author or authors of this software
        dedicate any and all copyright interest in the software to the public domain. We make this
        dedication for the benefit of the public at large and to the detriment of our heirs and
        successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
        present and future rights to this software under copyright law.""",
}


def find_license_text_matches(text):
    return [
        finding
        for finding in SCANNER.scan(text.encode())[1]
        if finding.template.endswith(" text")
    ]


def reference_report(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (offset, label)
        for phrase, label in BASE_PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    starts = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_equal_substring_search(templates, text):
    automaton = SuffixAutomaton(templates)
    matches_by_end = {
        end: (length, state)
        for end, length, state in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in t for t in templates)
        ]
        length, state = matches_by_end.get(end, (0, 0))
        assert length == max(lengths, default=0)
        if length:
            assert sorted(automaton.places[state]) == [
                (template_index, offset)
                for template_index, template in enumerate(templates)
                for offset in range(len(template) + 1)
                if template[:offset].endswith(text[end - length : end])
            ]


def test_base_phrase_matches_equal_brute_force_search(spark, samples, tmp_path):
    license_texts = [
        "CC-BY cc_by cc\nby, CC BY-SA; acc by; cc byé",
        "gnu gnu General Public License mit MIT license license",
        "GNU Lesser General Public License, apache\u00a0license",
        *STANDARD_TEXTS.values(),
    ]
    rows = (
        sample_rows(samples, "documents")
        + make_documents(license_texts, 5000)
        + make_edge_case_documents()
    )
    actual = rows_of(
        jobs.license_report(
            spark, write_corpus_table(spark, tmp_path, "documents", rows)
        )
    )
    expected = [reference_report(*row[:2]) for row in rows]
    assert sorted((row[:6] for row in actual), key=str) == sorted(expected, key=str)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_distinguishes_each_standard_text_from_similar_licenses():
    for label, text in STANDARD_TEXTS.items():
        (finding,) = find_license_text_matches(
            f"{generate_text(1, 50)}\n{text}\n{generate_text(2, 50)}"
        )
        assert (finding.label, finding.start, finding.coverage) == (label, 50, 1.0)


@pytest.mark.parametrize("label", LATER_PARTS)
def test_matches_entire_excerpt_from_later_in_license(label):
    n_words, findings = SCANNER.scan(LATER_PARTS[label].encode())
    assert [(finding.label, finding.start, finding.end) for finding in findings] == [
        (label, 0, n_words)
    ]
    assert findings[0].coverage < 0.5


def test_detects_unlicense_from_opening_sentence():
    _, findings = SCANNER.scan(
        b"This is free and unencumbered software released into the public domain."
    )
    assert [finding.label for finding in findings] == ["unlicense"]


def test_matches_are_chained_across_edits():
    edited = STANDARD_TEXTS["mit"].replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "ACME AND ITS STAFF"
    )
    commented = edited.replace("sublicense, ", "").replace("\n", "\n * ")
    first, second = find_license_text_matches(
        commented + generate_text(3, 200) + commented
    )
    assert first.label == second.label == "mit" and second.start == first.end + 200
    assert 0.9 < first.coverage < 1 and len(first.template_spans) == 3


def test_ignores_generic_legal_wording():
    assert SCANNER.scan(
        b"Sold without any express or implied warranty, in the hope that it fits"
    ) == (13, [])


def test_other_columns_pass_through(spark):
    documents = with_conflicting_columns(
        table(spark, "documents", make_documents(["the MIT license"]))
    )
    (row,) = scan_licenses(documents).collect()
    assert (row.n_words, row.licenses[0].start, row.key, row["odd.name"]) == (
        3,
        1,
        "extra",
        "extra",
    )
