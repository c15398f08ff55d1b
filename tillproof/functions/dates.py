"""Date and timestamp parsing, independent of the session time zone.

A format such as ``"D/M/Y"`` or ``"Y-M-D h:m:s"`` consists of Y, M and D in any order with single-character
separators, optionally followed by `` h:m:s``. Y matches four digits (1900 or later); other fields match one or two.
"""

import re
from collections.abc import Sequence
from datetime import date
from itertools import product

from tillproof.functions.sql import literal

_YEAR_PATTERN = {"Y": "(19[0-9]{2}|[2-9][0-9]{3})"}
_FIELD_PATTERNS = _YEAR_PATTERN | dict.fromkeys("MDhms", "([0-9]{1,2}+)")
_PADDED_FIELD_PATTERNS = (
    _YEAR_PATTERN | dict.fromkeys("MD", r"\d\d") | dict.fromkeys("hms", r"\d\d?+")
)
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MONTHS = "array('JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC')"

# Matches candidate dates in a filename. The lookahead allows overlapping matches.
_FILENAME_DATE_PATTERN = (
    r"(?<!\d)(?=(\d{8}|\d\d-\d\d-\d\d|\d\d [A-Za-z]{3} \d\d)(?!\d))"
)


def parse_time(cell: str, formats: Sequence[str]) -> str:
    """Parse a timestamp using the first matching format; return null unless the entire cell is valid.

    A regex validates the format, the fields are put in ISO order, and the cast rejects impossible dates and times.
    """
    branches = (
        f"WHEN {cell} RLIKE r'{pattern}' THEN {iso_expr}"
        for fmt in formats
        for pattern, iso_expr in _build_iso_conversions(cell, fmt)
    )
    return f"try_cast(CASE {' '.join(branches)} END AS TIMESTAMP_NTZ)"


def _build_iso_conversions(cell: str, fmt: str) -> list[tuple[str, str]]:
    """Return regexes that together cover ``fmt``, each paired with SQL that converts a match to ISO order."""
    pattern = _format_to_regex(fmt, _FIELD_PATTERNS)
    if fmt.startswith("Y-M-D"):
        return [(pattern, cell)]
    # Fast path: most dates are zero-padded and can be sliced at fixed offsets, which halves the cost.
    padded_format = fmt.replace("Y", "YYYY").replace("M", "MM").replace("D", "DD")
    year, month, day = (
        f"substr({cell}, {padded_format.index(part) + 1}, {padded_format.count(part)})"
        for part in "YMD"
    )
    fields = [symbol for symbol in fmt if symbol in _FIELD_PATTERNS]
    iso_format = "Y-M-D h:m:s" if "h" in fields else "Y-M-D"
    replacement = "".join(
        f"${fields.index(part) + 1}" if part in fields else part for part in iso_format
    )
    return [
        (
            _format_to_regex(fmt, _PADDED_FIELD_PATTERNS),
            f"concat({year}, '-', {month}, '-', {day}, substr({cell}, 11))",
        ),
        (pattern, f"regexp_replace({cell}, r'{pattern}', '{replacement}')"),
    ]


def _format_to_regex(fmt: str, field_patterns: dict[str, str]) -> str:
    return (
        r"\A"
        + "".join(field_patterns.get(symbol, re.escape(symbol)) for symbol in fmt)
        + r"\z"
    )


def may_be_on(cell: str, formats: Sequence[str], *days: date) -> str:
    """Build a cheap prefilter for ``days``, with no false negatives, to avoid parsing other dates.

    On a plain column, the predicate is pushed down to the Parquet scan, which can then skip row groups.
    """
    prefixes = {
        fmt.split(" ")[0]
        .replace("Y", str(day.year))
        .replace("M", month)
        .replace("D", day_of_month)
        for day in days
        for fmt, month, day_of_month in product(
            formats, _padding_variants(day.month), _padding_variants(day.day)
        )
    }
    return (
        "("
        + " OR ".join(
            f"startswith({cell}, {literal(prefix)})" for prefix in sorted(prefixes)
        )
        + ")"
    )


def _padding_variants(value: int) -> tuple[str, str]:
    return str(value), f"{value:02}"


def day_in_name(path: str) -> str:
    """Extract the first valid date (2000 to 2099) from a filename: 20231228, 28122023, 28-12-23 or 28 DEC 23."""

    def build_date_expr(
        pattern: str, year_pos: int, month_expr: str, day_pos: int
    ) -> str:
        iso_expr = f"concat('20', substr(text, {year_pos}, 2), '-', {month_expr}, '-', substr(text, {day_pos}, 2))"
        return rf"if(text RLIKE r'\A{pattern}\z', try_cast({iso_expr} AS DATE), NULL)"

    date_exprs = (
        build_date_expr(r"20\d{6}", 3, "substr(text, 5, 2)", 7),
        build_date_expr(r"\d{4}20\d\d", 7, "substr(text, 3, 2)", 1),
        build_date_expr("..-..-..", 7, "substr(text, 4, 2)", 1),
        build_date_expr(
            ".. ... ..", 8, f"array_position({_MONTHS}, upper(substr(text, 4, 3)))", 1
        ),
    )
    candidates = f"regexp_extract_all(substring_index({path}, '/', -1), r'{_FILENAME_DATE_PATTERN}', 1)"
    return f"get(array_compact(transform({candidates}, text -> coalesce({', '.join(date_exprs)}))), 0)"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timezone-naive timestamp to whole seconds since 1970-01-01."""
    return f"CAST({timestamp} - {_EPOCH} AS BIGINT)"


def epoch_micros(timestamp: str) -> str:
    """Convert a timezone-naive timestamp to microseconds since 1970-01-01."""
    return f"CAST(CAST({timestamp} - {_EPOCH} AS DECIMAL(20,6)) * 1000000 AS BIGINT)"
