"""Helpers for using SQL expressions with DataFrames."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark would otherwise expand ${...} as a variable.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | date | datetime | Decimal | int) -> str:
    """Format a Python value as a Spark SQL literal. Timestamps are timezone-naive."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"{Decimal(value):f}"


def one_of(expression: str, values: Iterable) -> str:
    """Build an ``IN`` predicate from Python values, or ``false`` if there are none."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def named(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as ``name="SQL"`` pairs."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def computed_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown through a projection duplicates the expression. A generator blocks the pushdown,
    so a single-element ``explode`` evaluates it once per row, within the same codegen stage.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
