"""Scalar expression builders for text, dates and money.

Each takes a column name or Spark SQL expression and returns a Spark SQL string, so they can be nested and
used in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. All expressions are evaluated in the JVM.
"""

from tillproof.functions.dates import (
    day_in_name,
    epoch_micros,
    epoch_seconds,
    may_be_on,
    parse_time,
)
from tillproof.functions.money import (
    cents,
    from_cents,
    money,
    number,
    plain_number,
    token_sum,
    total,
)
from tillproof.functions.sql import (
    computed_once,
    literal,
    named,
    one_of,
    union_all,
    with_columns,
)
from tillproof.functions.text import (
    blank_to_null,
    folded,
    is_blank,
    loose_id,
    without_apostrophes,
)

__all__ = [
    "blank_to_null",
    "cents",
    "computed_once",
    "day_in_name",
    "epoch_micros",
    "epoch_seconds",
    "folded",
    "from_cents",
    "is_blank",
    "literal",
    "loose_id",
    "may_be_on",
    "money",
    "named",
    "number",
    "one_of",
    "parse_time",
    "plain_number",
    "token_sum",
    "total",
    "union_all",
    "with_columns",
    "without_apostrophes",
]
