"""Test strong secret matches against reference regexes, and weak match linking against hand-written cases.

All credentials and hosts in this module are fake test data.
"""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents
from tillproof.llm.credentials import redact_secrets, scan_secrets, with_secret_spans

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_TOKEN = "madeUp0For1This2Test3Only4Qz"

STRONG_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def reference_strong_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in STRONG_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_values(text, reach=200):
    return [
        (span.kind, text[span.value_start : span.end])
        for span in scan_secrets(pa.array([text]), reach)[0]
    ]


TEXT_FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "apikey",
    "to\u212aen",
    "\u017fecret",
    *"=: \"'\né\U0001f600",
]
TEXT_FRAGMENTS += [
    "abc",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
    "user=",
    "https://",
    HIGH_ENTROPY_TOKEN,
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_strong_spans_match_reference_regexes_regardless_of_other_matches(texts):
    for text, spans in zip(texts, scan_secrets(pa.array(texts), 200)):
        assert [
            (span.kind, span.start, span.end) for span in spans if span.strong
        ] == reference_strong_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        HIGH_ENTROPY_TOKEN,
        "user=sam",
        "password: abc",
        "user=sam at https://db.example.org/sales",
        f"https://docs.example.org/d/{HIGH_ENTROPY_TOKEN}/edit",
        f"pwd=abc {HIGH_ENTROPY_TOKEN}",
        f"user=sam\n \r\n{HIGH_ENTROPY_TOKEN}",
        "user=sam Donaudampfschifffahrtsgesellschaft",
    ],
)
def test_ignores_weak_matches_without_complementary_match_in_scope(text):
    assert scan_secret_values(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f"{ACCESS_ID}\n{HIGH_ENTROPY_TOKEN}",
            [("access", ACCESS_ID), ("random_word", HIGH_ENTROPY_TOKEN)],
        ),
        (f"{ACCESS_ID}\n\n{HIGH_ENTROPY_TOKEN}", [("access", ACCESS_ID)]),
        (
            "pg://sam:p!1@db.example/x",
            [("url_user", "sam"), ("url_password", "p!1"), ("url", "db.example/x")],
        ),
        (
            "Server=db.example;User Id=sam;Pwd=p!1",
            [("host", "db.example"), ("account", "sam"), ("passphrase", "p!1")],
        ),
        (
            f"token={HIGH_ENTROPY_TOKEN} https://api.example",
            [("assign", HIGH_ENTROPY_TOKEN), ("url", "api.example")],
        ),
    ],
)
def test_complementary_matches_are_reported_together(text, expected):
    assert scan_secret_values(text) == expected


def test_max_link_distance_is_inclusive_and_ties_prefer_earlier_match():
    gap = " and pwd="
    assert len(scan_secret_values(f"user=sam{gap}abc", reach=len(gap))) == 2
    assert scan_secret_values(f"user=sam{gap}abc", reach=len(gap) - 1) == []
    spans = scan_secrets(
        pa.array([f"{ACCESS_ID} {HIGH_ENTROPY_TOKEN} {ACCESS_ID}"]), 200
    )[0]
    assert [span.partner_start for span in spans] == [21, 0, 21]


def test_matches_link_anywhere_within_paragraph_but_not_across_paragraphs(spark):
    # Fake credentials file: the long session token puts the secret key far from its access key id.
    profile = (
        "aws_access_key_id = {}\naws_session_token = {}\naws_secret_access_key = {}"
    )
    filler = " and so on" * 5000
    redactions = {
        profile.format(
            ACCESS_ID, HIGH_ENTROPY_TOKEN * 30, HIGH_ENTROPY_TOKEN
        ): profile.format(*["[REDACTED]"] * 3),
        f"user=sam{filler}\npwd=abc": f"user=[REDACTED]{filler}\npwd=[REDACTED]",
        f"user=sam{filler}\n\npwd=abc": f"user=sam{filler}\n\npwd=abc",
    }
    rows = collect_by_doc_id(
        redact_secrets(with_secret_spans(create_documents(spark, list(redactions))))
    )
    assert [len(rows[doc_id].secret_spans) for doc_id in sorted(rows)] == [3, 2, 0]
    assert [rows[doc_id].text for doc_id in sorted(rows)] == list(redactions.values())


def test_long_text_with_many_matches_is_fully_scanned(spark):
    spans_df = with_secret_spans(
        create_documents(spark, ["\U0001f600 user=sam pwd=abc " * 30_000])
    )
    assert spans_df.selectExpr(
        "size(secret_spans)", "element_at(secret_spans, -1).end"
    ).first() == (60_000, 569_999)


def test_redaction_replaces_only_values_and_leaves_no_detectable_secrets(spark):
    redactions = {
        f"é token = \"{'ab12' * 10}\" and {ACCESS_ID}.": 'é token = "[REDACTED]" and [REDACTED].',
        "see pg://sam:p!1@db.example/x now": "see pg://[REDACTED]:[REDACTED]@[REDACTED] now",
        "user=sam password=abcdef!rest": "user=[REDACTED] password=[REDACTED]",
    }
    redacted = collect_by_doc_id(
        with_secret_spans(
            redact_secrets(create_documents(spark, [*redactions, *EDGE_CASE_TEXTS]))
        )
    )
    assert [redacted[doc_id].text for doc_id in sorted(redacted)] == [
        *redactions.values(),
        *EDGE_CASE_TEXTS,
    ]
    assert all(row.secret_spans == [] for row in redacted.values())
