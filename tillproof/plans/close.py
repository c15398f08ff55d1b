"""Daily and monthly close reports, running balances and receivable aging.

Window partitions here hold one row per day for a store, so their size does not depend on transaction volume.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillproof.defaults import PERIOD_END
from tillproof.functions import literal, money, named, total
from tillproof.ledger.report import (
    DIFFERENCE_EXPR,
    REPORT_TABLES,
    build_all_days_report,
)
from tillproof.sources.tables import read_tables

# Aging bands for outstanding receivables, oldest first, each mapped to its minimum age in days.
AGE_BANDS = {"days_15_up": 15, "days_8_14": 8, "days_3_7": 3, "days_0_2": 0}


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_all_days_report(read_tables(spark, data_dir, *REPORT_TABLES))


def daily_close_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stores are short or over on each business day, and by how much.

    ``hidden_stores`` counts stores whose discrepancy is reported as 0 because they are missing from a ledger.
    """
    agg_exprs = named(
        stores="count(*)",
        short_stores="count_if(difference > 0)",
        over_stores="count_if(difference < 0)",
        hidden_stores=f"count_if(difference = 0 AND {DIFFERENCE_EXPR} <> 0)",
        short_amount=total("difference", where="difference > 0"),
        over_amount=total("difference", where="difference < 0"),
        any_discrepancy="any(difference <> 0)",
    )
    return _build_report(spark, data_dir).groupBy("business_day").agg(*agg_exprs)


def period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily reports by store and month, with store subtotals, month subtotals and a grand total."""
    agg_exprs = {
        "booked": total("pos_total + journal_total"),
        "received": total("received_total"),
        "difference": total("difference"),
        "unbalanced_days": "count_if(difference <> 0)",
    }
    grain = "CASE grouping_id() WHEN 0 THEN 'store_month' WHEN 1 THEN 'month' WHEN 2 THEN 'store' ELSE 'all' END"
    return (
        _build_report(spark, data_dir)
        .selectExpr("*", "trunc(business_day, 'MONTH') AS month_start")
        .cube("month_start", "store")
        .agg(*named(grain=grain, **agg_exprs))
        .select("grain", "month_start", "store", *agg_exprs)
    )


def running_store_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance and the rolling seven-calendar-day sum of each store's discrepancies."""

    def window_sum(frame_start: str) -> str:
        window_spec = f"PARTITION BY store ORDER BY unix_date(business_day) RANGE BETWEEN {frame_start} AND CURRENT ROW"
        return money(f"sum(gap) OVER ({window_spec})")

    discrepancies = _build_report(spark, data_dir).selectExpr(
        "store", "business_day", f"{DIFFERENCE_EXPR} AS gap"
    )
    return discrepancies.select(
        "*",
        *named(
            balance=window_sum("UNBOUNDED PRECEDING"),
            week_gap=window_sum("6 PRECEDING"),
        ),
    )


def receivable_aging(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Age each store's outstanding card receivables, applying excess receipts to the oldest shortfalls first (FIFO).

    The amount outstanding at or above a given age is the sum of shortfalls at least that old, less all excess
    receipts. Each band is the difference between two such cumulative amounts, so one aggregation is enough.
    """
    discrepancies = _build_report(spark, data_dir).selectExpr(
        "store",
        f"datediff({literal(as_of)}, business_day) AS age",
        f"{DIFFERENCE_EXPR} AS gap",
    )
    band_exprs, older_outstanding = {}, "0"
    for band, min_age in AGE_BANDS.items():
        outstanding = f"greatest(sum(if(gap < 0 OR age >= {min_age}, gap, 0)), 0)"
        band_exprs[band], older_outstanding = (
            money(f"{outstanding} - {older_outstanding}"),
            outstanding,
        )
    aging = (
        discrepancies.filter("age >= 0")
        .groupBy("store")
        .agg(*named(**band_exprs, credit=money("greatest(-sum(gap), 0)")))
    )
    return aging.select("store", *reversed(AGE_BANDS), "credit")
