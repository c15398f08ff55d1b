"""Match individual card tenders to the provider payments that settle them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.functions import money, named, with_columns
from tillproof.ledger.bookings import (
    filter_with_site_store,
    get_card_tenders,
    with_site_store,
)
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS, TIMED_FEEDS
from tillproof.ledger.terminals import (
    TERMINAL_KEYS,
    filter_with_home_store,
    with_home_store,
)
from tillproof.operators.closest_pairs import match_closest_pairs
from tillproof.operators.skew import is_hot_key, lookup
from tillproof.sources.tables import Tables, read_tables

_INPUT_TABLES = ("pos_tender", "sites", "terminal_master")


def get_first_settlements(tables: Tables, *extra_columns: str) -> DataFrame:
    """Return the first payment received for each ``txn_ref``.

    The result includes ``feed, terminal, paid_day, paid_amount`` and ``extra_columns``. Deduplicating by
    reference prevents placeholder references from causing fan-out when joined to tenders.
    """
    payload_columns = ["business_day AS paid_day", *extra_columns]
    sort_fields = ", ".join(
        [
            "received_at",
            "feed",
            "amount",
            "terminal IS NULL AS unnamed",
            "terminal",
            *payload_columns,
        ]
    )
    first_payments = (
        payments(tables, "txn_ref", "received_at", *extra_columns)
        .filter("txn_ref IS NOT NULL")
        .groupBy("txn_ref")
        .agg(*named(first=f"min(struct({sort_fields}))"))
        .select("txn_ref", "first.*")
    )
    return first_payments.drop("received_at", "unnamed").withColumnRenamed(
        "amount", "paid_amount"
    )


def with_paid_store(settlements: DataFrame, terminal_master: DataFrame) -> DataFrame:
    """Add the payment's home store as ``paid_store``, preserving any existing ``store`` column."""
    enriched = with_home_store(
        settlements.withColumnRenamed("store", "_own_store"), terminal_master
    )
    return enriched.withColumnRenamed("store", "paid_store").withColumnRenamed(
        "_own_store", "store"
    )


def match_tenders_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card tender to the first payment received with its reference and assign a match status."""
    tables = read_tables(spark, data_dir, *PROVIDERS, *_INPUT_TABLES)
    tenders = with_site_store(get_card_tenders(tables["pos_tender"]), tables["sites"])
    settlements = get_first_settlements(tables)
    terminal_master = tables["terminal_master"]
    # Only hot keys need a join that can split skewed partitions. Force a sort-merge join, since a runtime switch
    # to a broadcast join would leave all tenders for a reference in one task.
    is_hot = is_hot_key(get_card_tenders(tables["pos_tender"]), "txn_ref")
    hot_settlements = with_paid_store(settlements.filter(is_hot), terminal_master).hint(
        "merge"
    )
    hot_joined = _with_comparison_columns(
        lookup(tenders.filter(is_hot), hot_settlements, ["txn_ref"])
    )
    # For the remaining keys, look up the store last, after references and unmatched payments have been dropped.
    regular_joined = with_paid_store(
        _with_comparison_columns(
            _join_settlements(tenders.filter(~is_hot), settlements.filter(~is_hot))
        ),
        terminal_master,
    )
    status_expr = """CASE WHEN unreferenced THEN 'no_reference'
                     WHEN feed IS NULL THEN 'unsettled'
                     WHEN (store = paid_store) IS NOT TRUE THEN 'other_store'
                     WHEN amount_differs THEN 'amount_differs'
                     ELSE 'matched' END"""
    return regular_joined.unionByName(hot_joined).select(
        "tender_id",
        "store",
        *named(status=status_expr),
        "feed",
        "paid_store",
        "paid_amount",
    )


def _join_settlements(tenders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Left join tenders to ``settlements`` with a plain join that reuses the ``get_first_settlements`` shuffle.

    Tenders without a reference or a payment have null keys, which would skew this join or the terminal lookup.
    Those keys are salted with the tender ID; the rest of each join condition prevents false matches.
    """
    salt_expr = "CAST(tender_id AS STRING)"
    join_condition = F.expr(
        f"coalesce(txn_ref, {salt_expr}) = paid_ref AND txn_ref IS NOT NULL"
    )
    joined = tenders.join(
        settlements.withColumnRenamed("txn_ref", "paid_ref"), join_condition, "left"
    ).drop("paid_ref")
    return with_columns(joined, terminal=f"if(feed IS NULL, {salt_expr}, terminal)")


def _with_comparison_columns(joined: DataFrame) -> DataFrame:
    """Replace the tender's reference and amount with the flags needed to derive its match status."""
    flagged = with_columns(
        joined, unreferenced="txn_ref IS NULL", amount_differs="amount <> paid_amount"
    )
    return flagged.drop("txn_ref", "amount")


def open_items_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tenders against payments by store, day and amount, and return the open items."""
    tables = read_tables(spark, data_dir, *PROVIDERS, *_INPUT_TABLES)
    match_keys = ["store", "business_day", "amount"]
    tenders = filter_with_site_store(
        get_card_tenders(tables["pos_tender"]), tables["sites"]
    )
    store_payments = filter_with_home_store(payments(tables), tables["terminal_master"])
    return (
        tenders.selectExpr(*match_keys, "true AS is_tender")
        .union(store_payments.selectExpr(*match_keys, "false"))
        .groupBy(*match_keys)
        .agg(*named(tenders="count_if(is_tender)", payments="count_if(NOT is_tender)"))
        .filter("tenders <> payments")
        .select("*", *named(open_amount=money("amount * (tenders - payments)")))
    )


def closest_time_matching(
    spark: SparkSession, data_dir: str, reach_seconds: int = 600
) -> DataFrame:
    """Match tenders one-to-one to payments with the same store and amount, closest in time first.

    References are ignored. Payments are deduplicated by feed, terminal, time and amount.
    """
    tables = read_tables(spark, data_dir, *TIMED_FEEDS, *_INPUT_TABLES)
    tenders = filter_with_site_store(
        get_card_tenders(tables["pos_tender"]), tables["sites"]
    )
    distinct_payments = (
        payments(tables).select(*TERMINAL_KEYS, "paid_at", "amount").distinct()
    )
    pairs = match_closest_pairs(
        tenders.withColumnRenamed("billdate", "paid_at"),
        filter_with_home_store(distinct_payments, tables["terminal_master"]),
        keys=["store", "amount"],
        left_id="tender_id",
        time="paid_at",
        reach_seconds=reach_seconds,
    )
    return pairs.select("tender_id", *TERMINAL_KEYS, "paid_at", "amount")
