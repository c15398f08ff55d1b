"""Analysis of reconciliation differences: rankings, streaks, timing reversals and root causes."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import cents, from_cents, money, named, total
from tillproof.ledger.payments import payments
from tillproof.ledger.report import (
    FEED_TOTAL_COLUMNS,
    DIFFERENCE_EXPR,
    REPORT_TABLES,
    STORE_DAY_KEYS,
    build_trading_days_report,
)
from tillproof.ledger.terminals import TERMINAL_KEYS, get_home_stores
from tillproof.session import checkpoint
from tillproof.sources.tables import Tables, read_tables


def _load_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    report = build_trading_days_report(read_tables(spark, data_dir, *REPORT_TABLES))
    return report.select("store", "business_day", "difference").filter(
        "difference <> 0"
    )


def worst_discrepancies(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each day's largest differences by absolute value, with their share of the day's absolute total."""
    differences = checkpoint(_load_differences(spark, data_dir))
    # Spark applies the rank limit within each task before the shuffle, so no task receives a whole day's rows.
    top_differences = differences.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY business_day ORDER BY abs(difference) DESC, store) AS place",
    ).filter(f"place <= {places}")
    day_totals = differences.groupBy("business_day").agg(
        *named(day_total="sum(abs(difference))")
    )
    return top_differences.join(day_totals, "business_day").selectExpr(
        "business_day",
        "place",
        "store",
        "difference",
        "double(abs(difference)) / double(day_total) AS day_share",
    )


def discrepancy_streaks(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive calendar days on which a store is out of balance."""
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    with_streak_ids = _load_differences(spark, data_dir).selectExpr(
        "*",
        "unix_date(business_day) - row_number() OVER (PARTITION BY store ORDER BY business_day) AS run",
    )
    aggregations = named(
        first_day="min(business_day)",
        last_day="max(business_day)",
        streak_days="CAST(count(*) AS INT)",
        net_difference=total("difference"),
    )
    return (
        with_streak_ids.groupBy("store", "run")
        .agg(*aggregations)
        .filter(f"streak_days >= {min_days}")
        .drop("run")
    )


def timing_reversals(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find timing differences, which are exactly reversed at the same store in the next ``within_days`` days."""
    lookahead_window = f"""OVER (PARTITION BY store, abs(difference) ORDER BY unix_date(business_day)
        RANGE BETWEEN 1 FOLLOWING AND {within_days} FOLLOWING)"""
    reversed_on = f"""if(difference > 0, min(if(difference < 0, business_day, NULL)) {lookahead_window},
                                         min(if(difference > 0, business_day, NULL)) {lookahead_window})"""
    return (
        _load_differences(spark, data_dir)
        .select("*", *named(reversed_on=reversed_on))
        .dropna()
    )


def hidden_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences that the report masks as 0 because the store is missing from the till ledger or journal."""
    report = build_trading_days_report(
        read_tables(spark, data_dir, *REPORT_TABLES),
        lacking="""CASE WHEN pos_total IS NULL AND journal_total IS NULL THEN 'both'
                        WHEN pos_total IS NULL THEN 'pos'
                        WHEN journal_total IS NULL THEN 'journal' END""",
    )
    booked_total = money("pos_total + journal_total")
    gap_columns = named(
        missing_ledger="lacking",
        booked=booked_total,
        received="received_total",
        gap=DIFFERENCE_EXPR,
    )
    return report.select(*STORE_DAY_KEYS, *gap_columns).filter(
        "missing_ledger IS NOT NULL AND gap <> 0"
    )


def explain_differences(report: DataFrame, tables: Tables) -> DataFrame:
    """Return the report rows with a non-zero difference, adding the ``difference_breakdown`` columns."""
    payment_groups = (
        payments(tables, "txn_ref", "fee")
        .groupBy(
            *TERMINAL_KEYS, "business_day", "txn_ref", *named(amount=cents("amount"))
        )
        .agg(*named(copies="count(*)", fees=f"sum({cents('fee')})"))
    )
    terminal_totals = payment_groups.groupBy(*TERMINAL_KEYS, "business_day").agg(
        *named(
            paid="sum(amount * copies)",
            repeated="sum(amount * (copies - 1)) FILTER (WHERE txn_ref IS NOT NULL)",
            fees="sum(fees)",
        )
    )
    store_totals = (
        terminal_totals.join(get_home_stores(tables["terminal_master"]), TERMINAL_KEYS)
        .groupBy(*STORE_DAY_KEYS)
        .agg(*named(paid="sum(paid)", repeated="sum(repeated)", fees="sum(fees)"))
    )
    breakdown_columns = named(
        listing_part=money(f"{from_cents('coalesce(paid, 0)')} - received_total"),
        repeat_part=from_cents("-coalesce(repeated, 0)"),
        fee_part=from_cents("coalesce(fees, 0)"),
    )
    breakdown = (
        report.filter("difference <> 0")
        .join(store_totals, STORE_DAY_KEYS, "left")
        .select(*report.columns, *breakdown_columns)
    )
    return breakdown.select(
        "*",
        *named(unexplained=money("difference - listing_part - repeat_part - fee_part")),
    )


def difference_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reported difference into its known causes and an unexplained remainder.

    ``listing_part`` comes from duplicate terminal listings, ``repeat_part`` from duplicate payments,
    and ``fee_part`` from fees deducted by the provider.
    """
    tables = read_tables(spark, data_dir, *REPORT_TABLES)
    return explain_differences(build_trading_days_report(tables), tables).drop(
        *FEED_TOTAL_COLUMNS, "received_total"
    )
