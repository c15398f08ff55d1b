"""Text cleaning and normalization."""

from string import ascii_lowercase, ascii_uppercase

from tillproof.functions.sql import one_of

# Strings that spreadsheets and export tools use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_blank(cell: str) -> str:
    """Check whether the cell is null or exactly matches one of ``NULL_MARKERS``."""
    return f"({cell} IS NULL OR {one_of(cell, NULL_MARKERS)})"


def blank_to_null(cell: str) -> str:
    """Replace ``NULL_MARKERS`` with null, leaving other values unchanged."""
    return f"if({one_of(cell, NULL_MARKERS)}, NULL, {cell})"


def without_apostrophes(cell: str) -> str:
    """Remove the apostrophes that providers add to stop spreadsheets from reformatting a cell."""
    return rf"replace({cell}, '\'')"


def folded(text: str) -> str:
    """Trim spaces and uppercase ASCII letters. Non-ASCII letters keep their case."""
    return f"translate(trim({text}), '{ascii_lowercase}', '{ascii_uppercase}')"


def loose_id(identifier: str) -> str:
    """Normalize an ID that may have been reformatted by a spreadsheet, returning null if the result is empty.

    Uppercases ASCII letters and removes apostrophes, spaces, a trailing '.0' and leading zeros.
    """
    cleaned_id = folded(f"replace({without_apostrophes(identifier)}, ' ')")
    return rf"nullif(trim(LEADING '0' FROM regexp_replace({cleaned_id}, r'\.0\z', '')), '')"
