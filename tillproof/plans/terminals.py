"""Terminal master data quality checks: duplicate listings, idle terminals and corrupted IDs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillproof.defaults import BUSINESS_DAY
from tillproof.functions import literal, loose_id, money, named, total
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.terminals import (
    TERMINAL_KEYS,
    get_home_stores,
    get_listings,
    count_terminal_routes,
)
from tillproof.sources.tables import read_tables


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminals with duplicate listings and the amount that the report double-counts for each."""
    tables = read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    master = tables["terminal_master"]
    conflicts = (
        get_listings(master)
        .groupBy(*TERMINAL_KEYS)
        .agg(
            *named(
                listings="count(*)",
                stores="count(DISTINCT store)",
                home_store="min_by(store, row_no)",
            )
        )
        .filter("listings > 1")
    )
    payment_totals = (
        payments(tables).groupBy(*TERMINAL_KEYS).agg(*named(paid="sum(amount)"))
    )
    amount_columns = named(
        amount=money("coalesce(paid, 0)"),
        double_counted=money("coalesce(paid, 0) * greatest(reported - 1, 0)"),
    )
    joined = conflicts.join(count_terminal_routes(master), TERMINAL_KEYS).join(
        payment_totals, TERMINAL_KEYS, "left"
    )
    return joined.select(*conflicts.columns, *amount_columns)


def terminal_activity(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Report whether each listed terminal had payments on ``day``, and its idle days as of that date."""
    tables = read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    last_activity = (
        payments(tables)
        .filter(f"business_day <= {literal(day)}")
        .groupBy(*TERMINAL_KEYS)
        .agg(*named(last_day="max(business_day)"))
    )
    return (
        get_home_stores(tables["terminal_master"])
        .join(last_activity, TERMINAL_KEYS, "left")
        .selectExpr(
            *TERMINAL_KEYS,
            "store",
            f"last_day <=> {literal(day)} AS active",
            "last_day",
            f"datediff({literal(day)}, last_day) AS idle_days",
        )
    )


def terminal_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a listed terminal for each unknown ID that differs from it only by spreadsheet corruption."""
    tables = read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    home_stores = get_home_stores(tables["terminal_master"])
    normalized_id = f"{loose_id('terminal')} AS loose"
    unlisted_terminals = (
        payments(tables)
        .groupBy(*TERMINAL_KEYS)
        .agg(*named(payments="count(*)", amount=total("amount")))
        .join(
            home_stores.selectExpr(*TERMINAL_KEYS, "true AS listed"),
            TERMINAL_KEYS,
            "left",
        )
        .filter("listed IS NULL")
    )
    return (
        unlisted_terminals.selectExpr("*", normalized_id)
        .join(
            home_stores.selectExpr(
                "feed", normalized_id, "terminal AS listed_terminal", "store"
            ),
            ["feed", "loose"],
        )
        .select(*TERMINAL_KEYS, "listed_terminal", "store", "payments", "amount")
    )
