"""Test base patterns against a regex reference, and assignment lexing against handwritten cases.

All credentials in this module are fake test data.
"""

import hashlib
import re
import time

import pytest

from lendmart.llm import jobs
from lendmart.llm.secret_scan import BASE_KINDS, find_secrets, redact, redact_secrets
from tests.compare import rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    sample_rows,
    write_corpus_table,
    table,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)

TEXTS_WITH_SECRETS = [
    "😀 TOKEN = '" + "0123456789abcdef" * 2 + "' and AKIA" + "MADEUP00" * 2,
    "token=token: abcdefg secret=abc ApiKey\":  'a.b-c_d' toKen:\nabcdefg ſecret=abcdefg",
    "AKIA" + "A" * 15 + " " + "f" * 23 + " " + "f" * 24,
    "seed = 'k9$Lm2#Qz'\npwd = seed",
]


def reference_report(doc_id, text):
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(pattern_index == i for _, pattern_index, _ in matches) for i in range(3)
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in matches).encode()).hexdigest(),
    )


def test_base_spans_match_regex_reference(spark, samples, tmp_path):
    rows = (
        sample_rows(samples, "documents", "sf0.01")
        + make_documents(TEXTS_WITH_SECRETS, 5000)
        + make_edge_case_documents()
    )
    actual = rows_of(
        jobs.secret_report(
            spark, write_corpus_table(spark, tmp_path, "documents", rows)
        )
    )
    expected = [reference_report(*row[:2]) for row in rows]
    assert sorted((row[:5] for row in actual), key=str) == sorted(expected, key=str)
    for *_, digest, spans in actual:
        base_spans = ",".join(
            span for span in spans.split(",") if span.startswith(BASE_KINDS)
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == digest
    assert [row[5] for row in actual if row[0] == 5003] == ["propagated:8:17"]


@pytest.mark.parametrize(
    "template",
    [
        'db_pass = "@"',
        "const privateKey: string = `@`;",
        '{"user": "alexandra", "clientSecret": "@"}',
        "database:\n  host: db.internal\n  passphrase: @\n",
        "export PGPASSWORD=@ && run",
        "$conf = ['auth_key' => '@'];",
        'os.environ["SIGNING_KEY_2"] = b"@"',
        'pwd := "@"',
        '#define MASTER_KEY "@"',
        "<user>alexandra</user><credentials>@</credentials>",
        'connect(host="db.internal", pwd="@")',
        'a = "@"\nb = a\nself.pwd = b',
        'a = "harmless value"\na = "@"\npwd = a\na = "harmless again"',
        'head = "@"; tail = "@"; access_key = head + tail',
        'PART=@\nAUTH="${PART}"',
        'pwd = prefix + "@"',
    ],
)
def test_redacts_literals_assigned_to_sensitive_names(template):
    text = template.replace("@", "x7!Qv9_Lp2#mZ4")
    assert redact(text, find_secrets(text)) == template.replace("@", "[SECRET]")


@pytest.mark.parametrize(
    "text",
    [
        'checksum = "x7!Qv9_Lp2#mZ4"',
        'tokenizer = "word-piece-32k"; password_file = "/etc/app/login.txt"',
        'pwd = "<your password>"; pass = "${FROM_VAULT}"; auth = "********"',
        "pwd = read_password()\nauth = settings.auth_backend",
        'if pwd == "x7!Qv9_Lp2#mZ4":',
        'a = "x7!Qv9_Lp2#mZ4"\na = load()\npwd = a',
        'sort_key = "created_at"',
        "Here is the key: practise every day.",
    ],
)
def test_benign_text_has_no_false_positives(text):
    assert find_secrets(text) == []


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        "a",
        "a-",
        "a--",
        "a.-",
        'a="',
        "a = a + a\n",
        "pwd: ",
        "<a>",
        "a='''\n",
        "pwd=1.",
    ],
)
def test_adversarial_input_scans_in_linear_time(piece):
    start_time = time.process_time()
    find_secrets('a = "xy"\n' + piece * 40_000 + "=")
    assert time.process_time() - start_time < 10


def test_constant_is_not_expanded_on_every_reference():
    # Both literals are fake test data.
    text = f'a = "{"xY1" * 1400}"\nb = "Qv9"\npwd = ' + "a + " * 100_000 + "b"
    start_time = time.process_time()
    secrets = find_secrets(text)
    assert time.process_time() - start_time < 10
    assert [text[secret.start : secret.end] for secret in secrets] == [
        "xY1" * 1400,
        "Qv9",
    ]


@pytest.mark.parametrize("filler", ["a", "x", "*"])
@pytest.mark.parametrize(
    "use", ["password = pad + part", "both = pad + part\npwd = both", "PWD=$pad$part"]
)
def test_redacts_secret_concatenated_after_long_operand(filler, use):
    # The credential is fake test data.
    text = f'pad = "{filler * 5000}"\npart = "x7!Qv9_Lp2#mZ4"\n{use}'
    assert 'part = "[SECRET]"' in redact(text, find_secrets(text))


def test_detects_short_fragments_in_arbitrarily_long_concatenation():
    # The credential is fake test data.
    text = (
        'pad = "a"\n'
        + "pad = pad + pad\n" * 20_000
        + 'b = "x7!Q"\nc = "v9_L"\npwd = pad + b + c + pad'
    )
    start_time = time.process_time()
    secrets = find_secrets(text)
    assert time.process_time() - start_time < 10
    assert [text[secret.start : secret.end] for secret in secrets] == [
        "a",
        "x7!Q",
        "v9_L",
    ]


def test_redaction_preserves_rows_and_non_secret_text(spark):
    documents_df = with_conflicting_columns(
        table(
            spark,
            "documents",
            make_documents(TEXTS_WITH_SECRETS[:1]) + make_edge_case_documents(),
        )
    )
    redacted_df = redact_secrets(documents_df)
    assert redacted_df.columns == documents_df.columns
    expected = (
        make_documents(["😀 TOKEN = '[SECRET]' and [SECRET]"])
        + make_edge_case_documents()
    )
    assert sorted(
        rows_of(redacted_df.select(redacted_df.columns[:5])), key=str
    ) == sorted(expected, key=str)
