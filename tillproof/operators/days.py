"""Helpers for the distinct dates in a table. Their number is bounded by the calendar, regardless of row count."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_days(df: DataFrame, column: str = "business_day") -> list[date]:
    """Return the distinct dates in ``column`` in ascending order."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


def cross_join_days(
    df: DataFrame, date_source: DataFrame, column: str = "business_day"
) -> DataFrame:
    """Cross join ``df`` with the distinct dates in ``column`` of ``date_source``."""
    days = date_source.agg(F.collect_set(column)).scalar()
    return (
        df.withColumn("_days", days)
        .withColumn(column, F.explode("_days"))
        .drop("_days")
    )
