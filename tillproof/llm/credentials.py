"""Secret detection and redaction, including multi-part credentials.

A credential has up to three parts: an identifier, a secret and the endpoint where they are valid. Strong
candidates are always reported. Weak ones, such as a user name, a URL or a random-looking word, are harmless alone
and are reported only if an interval join finds a complementary part anywhere in the same scope. A scope is a block
of lines delimited by blank lines. Scopes never cross documents, so the join needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.llm.columns import (
    column,
    apply_chunked_udf,
    sanitize_text,
    with_struct_fields,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Roles a weak candidate must be linked to in order to be reported. An identifier and an endpoint alone grant no access.
COMPLEMENTARY_ROLES = {
    IDENTIFIER: {SECRET},
    SECRET: {IDENTIFIER, ENDPOINT},
    ENDPOINT: {SECRET},
}


@dataclass(frozen=True)
class Detector:
    """A regex detection rule. ``pattern`` must be valid in both RE2 and ``re`` and capture the value in its only group.

    Matches are leftmost and non-overlapping; those whose value is shorter than ``min_length`` are then dropped.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    must_look_random: bool = False


_ACCOUNT_LABEL = r"(?i:user(?:_?name)?|login|\buid|(?:user|client|key|app)[_ ]?id)"
_PASSPHRASE_LABEL = r"(?i:pass(?:word|wd|phrase)|(?:\b|_)(?:pass|pwd|key)|accountkey)"
_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"
_ANY_VALUE = r"""([^\s"',;<>\[\]]+)"""

# Spans with the same start are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}",
        strong=True,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", strong=True),
    Detector("hex", SECRET, r"([0-9a-f]{24,})", strong=True),
    Detector("account", IDENTIFIER, f"{_ACCOUNT_LABEL}{_ASSIGNMENT}{_ANY_VALUE}"),
    Detector("session_access", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b"),
    Detector("url_user", IDENTIFIER, r"://([^\s:/@\[\]]+):[^\s/@]+@"),
    Detector("url_password", SECRET, r"://[^\s:/@]*:([^\s/@\[\]]+)@"),
    Detector("passphrase", SECRET, f"{_PASSPHRASE_LABEL}{_ASSIGNMENT}{_ANY_VALUE}"),
    Detector(
        "random_word", SECRET, r"([A-Za-z0-9+/_-]{20,}={0,2})", must_look_random=True
    ),
    Detector(
        "url", ENDPOINT, r"""://(?:[^\s/@]+@)?([A-Za-z0-9][^\s"',;<>?#()\[\]]*)"""
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT}([A-Za-z0-9-]+\.[A-Za-z0-9.:-]+)",
    ),
)

_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
_CHARACTER_CLASSES = (re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[0-9]"))
_MIN_DISTINCT_CHARACTERS = 12

_SPANS_SQL = """ARRAY<STRUCT<kind: STRING, role: STRING, start: BIGINT, value_start: BIGINT, end: BIGINT,
    strong: BOOLEAN, partner_start: BIGINT>>"""
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "role": pa.string(),
            "start": pa.int64(),
            "value_start": pa.int64(),
            "end": pa.int64(),
            "strong": pa.bool_(),
            "partner_start": pa.int64(),
        }
    )
)


class Span(NamedTuple):
    """A candidate with zero-based, end-exclusive code point offsets. A strong span starts at its label, if any."""

    kind: str
    role: str
    start: int
    value_start: int
    end: int
    strong: bool
    partner_start: int | None = None


def with_secret_spans(
    docs: DataFrame,
    reach: int | None = None,
    detectors: tuple[Detector, ...] = DETECTORS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secret_spans``: every reportable ``Span`` in the full text, sorted by start and then by detector order.

    Parts in the same scope are linked at any distance, unless ``reach`` sets the maximum gap between them in code
    points. ``partner_start`` is the start offset of the nearest linked part, with ties going to the earlier one; it
    is null for an unlinked strong candidate.

    Null or empty text has no spans. Duplicate rows get identical results and empty input returns no rows. Other
    columns pass through, including nulls; an existing ``secret_spans`` column is overwritten.
    """
    spans = apply_chunked_udf(
        lambda texts: pa.array(
            scan_secrets(texts, reach, detectors), _SPANS_ARROW_TYPE
        ),
        _SPANS_SQL,
        sanitize_text(text_col),
    )
    return with_struct_fields(docs, F.struct(spans.alias("secret_spans")))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    reach: int | None = None,
    detectors: tuple[Detector, ...] = DETECTORS,
    text_col: str = "text",
) -> DataFrame:
    """Mask the value of every span that ``with_secret_spans`` reports; overlapping values share one ``mask``.

    All rows and columns are preserved. Texts without a span, including nulls, are unchanged.
    """
    redact = partial(_redact_batch, mask=mask, reach=reach, detectors=detectors)
    return docs.withColumn(
        text_col,
        F.coalesce(
            apply_chunked_udf(redact, "STRING", sanitize_text(text_col)),
            column(text_col),
        ),
    )


def scan_secrets(
    texts: pa.Array, reach: int | None, detectors: tuple[Detector, ...] = DETECTORS
) -> list[list[Span]]:
    """Return the secret spans of each text. An RE2 prefilter avoids converting most texts to Python strings."""
    detectors_by_row: dict[int, list[Detector]] = {}
    for detector in detectors:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).to_pylist():
            detectors_by_row.setdefault(row, []).append(detector)
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, matched_detectors in detectors_by_row.items():
        text = texts[row].as_py()
        candidates = sorted(
            (span for d in matched_detectors for span in _find_candidates(text, d)),
            key=lambda s: s.start,
        )
        scope_ends = [match.start() for match in _BLANK_LINE.finditer(text)]
        linked = _link_candidates(
            _drop_nested_weak_candidates(candidates),
            scope_ends,
            len(text) if reach is None else reach,
        )
        spans_by_row[row] = [
            span for span in linked if span.strong or span.partner_start is not None
        ]
    return spans_by_row


def _find_candidates(text: str, detector: Detector) -> list[Span]:
    return [
        Span(
            detector.kind,
            detector.role,
            match.start(0 if detector.strong else 1),
            *match.span(1),
            detector.strong,
        )
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.min_length
        and (not detector.must_look_random or _looks_random(match[1]))
    ]


def _looks_random(value: str) -> bool:
    return len(set(value)) >= _MIN_DISTINCT_CHARACTERS and all(
        char_class.search(value) for char_class in _CHARACTER_CLASSES
    )


def _drop_nested_weak_candidates(candidates: list[Span]) -> list[Span]:
    """Drop weak candidates contained in another candidate, such as a random-looking URL path."""
    nested_spans, max_end = set(), 0
    for span in sorted(candidates, key=lambda span: (span.start, -span.end)):
        if not span.strong and span.end <= max_end:
            nested_spans.add(span)
        max_end = max(max_end, span.end)
    return [span for span in candidates if span not in nested_spans]


def _link_candidates(
    candidates: list[Span], scope_ends: list[int], reach: int
) -> list[Span]:
    """Link each candidate to the nearest complementary candidate within ``reach`` in the same scope.

    Only the closest neighbour on each side can be the nearest, so two binary searches replace an all-pairs join.
    """
    starts, ends = {}, {}
    for role, partner_roles in COMPLEMENTARY_ROLES.items():
        partners = [span for span in candidates if span.role in partner_roles]
        starts[role] = [span.start for span in partners]
        ends[role] = sorted((span.end, span.start) for span in partners)

    def find_partner_start(span: Span) -> int | None:
        left_idx = bisect_left(ends[span.role], (span.start + 1,))
        right_idx = bisect_left(starts[span.role], span.end)
        gaps = [
            (span.start - end, start)
            for end, start in ends[span.role][max(left_idx - 1, 0) : left_idx]
        ]
        gaps += [
            (start - span.end, start)
            for start in starts[span.role][right_idx : right_idx + 1]
        ]
        scope = bisect_right(scope_ends, span.start)
        eligible = [
            (gap, start)
            for gap, start in gaps
            if gap <= reach and bisect_right(scope_ends, start) == scope
        ]
        return min(eligible)[1] if eligible else None

    return [
        span._replace(partner_start=find_partner_start(span)) for span in candidates
    ]


def _redact_batch(
    texts: pa.Array, mask: str, reach: int | None, detectors: tuple[Detector, ...]
) -> pa.Array:
    """Redact a batch of texts, returning null for unchanged ones to avoid sending them back to the JVM."""
    spans_by_row = scan_secrets(texts, reach, detectors)
    redacted = [
        _mask_spans(text.as_py(), spans, mask) if spans else None
        for text, spans in zip(texts, spans_by_row)
    ]
    return pa.array(redacted, pa.string())


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= position:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])
