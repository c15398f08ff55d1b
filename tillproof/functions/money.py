"""Amount parsing and aggregation. Money is an exact decimal with two places, never a float."""

from tillproof.functions.text import without_apostrophes

MONEY = "DECIMAL(18,2)"

# Matches a fully numeric cell: an optional sign and at most twelve digits before an optional decimal point.
NUMBER_PATTERN = r"\A *+[+-]?+(?:[0-9]{1,12}+(?:\.[0-9]*+)?+|\.[0-9]++) *+\z"

# Match a decimal token within free text, and a string that is exactly one such token, respectively.
TOKEN_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++"
SINGLE_TOKEN_PATTERN = r"\A[0-9]{1,12}+\.[0-9]++\z"


def money(amount: str) -> str:
    """Cast to ``MONEY``, rounding half away from zero. Overflow raises an error."""
    return f"CAST({amount} AS {MONEY})"


def cents(amount: str) -> str:
    """Convert money to integer cents, which are equally exact and several times cheaper to sum and shuffle."""
    return f"CAST(({amount}) * 100 AS BIGINT)"


def from_cents(amount: str) -> str:
    """Convert integer cents to ``MONEY``."""
    return money(f"({amount}) * 0.01")


def total(amount: str, where: str | None = None) -> str:
    """Aggregate amounts into an exact ``MONEY`` sum, or 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return money(f"coalesce(sum({amount}){filter_clause}, 0)")


def number(cell: str) -> str:
    """Parse a plain signed number as ``MONEY``; return null for anything else, such as '1,200.00'."""
    return f"if({cell} RLIKE r'{NUMBER_PATTERN}', {money(cell)}, NULL)"


def plain_number(cell: str) -> str:
    """Parse the cell as ``MONEY`` after removing apostrophes and thousands separators."""
    return number(f"replace({without_apostrophes(cell)}, ',')")


def token_sum(cell: str) -> str:
    """Sum all decimal tokens (``digits.digits``) in free text. The result is never null.

    This is the agreed rule for wallet amounts, although results can be surprising: '10.00 5.25' gives 15.25,
    '-20.00' gives 20.00, '1,234.50' gives 234.50 and '100' gives 0.
    """
    text = without_apostrophes(f"coalesce({cell}, '')")
    merge_expr = money(f"so_far + coalesce({number('token')}, 0)")
    tokens = f"regexp_extract_all({text}, r'{TOKEN_PATTERN}', 0)"
    sum_expr = f"aggregate({tokens}, {money('0')}, (so_far, token) -> {merge_expr})"
    return f"if({text} RLIKE r'{SINGLE_TOKEN_PATTERN}', {money(text)}, {sum_expr})"
