"""Allocation of provider payments to aggregated journal vouchers.

Sales outside the POS database are booked as vouchers, each summing several payments for one store and day.
Payments are never split across vouchers, and the same rules apply regardless of a store-day's size. The ``basis``
column records which rule matched each row:

- ``same_amount``: a single payment equals the voucher amount.
- ``exact_sum``: several payments sum to the voucher amount, to the cent. Payments close in time are preferred.

``voucher_remainder`` and ``payment_remainder`` mark items that neither rule matches: no subset of a store-day's
remaining payments sums to any of its remaining vouchers. ``zero_amount`` marks a zero-value item needing no match.
"""

from pyspark.sql import DataFrame, SparkSession

from tillproof.filesystem import stage_and_clean_up
from tillproof.functions import (
    cents,
    epoch_seconds,
    from_cents,
    named,
    union_all,
    with_columns,
)
from tillproof.ledger.bookings import (
    filter_with_site_store,
    get_card_postings,
    get_card_tenders,
)
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.report import STORE_DAY_KEYS
from tillproof.ledger.terminals import TERMINAL_KEYS, with_home_store
from tillproof.operators.running import with_running_aggregate
from tillproof.operators.skew import find_hot_keys, lookup
from tillproof.operators.slices import explode_range
from tillproof.operators.subset_sum import exact_sums
from tillproof.session import staged
from tillproof.sources.tables import Tables, read_tables

# Sort payments by time of day, with null timestamps last in ascending order of absolute amount. Later duplicates
# get a small offset so that a large group of identical payments is spread over many slices.
_PAYMENT_SORT_KEY = f"""coalesce(pmod({epoch_seconds("payment.paid_at")}, 86400), 86400 + abs(payment.cents))
    + payment.no DIV 256"""

# Approximate hot key threshold. Below it, a store-day's equal amounts are numbered in a single window partition.
_ROWS_PER_WINDOW = 100_000


def voucher_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments that have no POS tender to journal vouchers, and list the unmatched items.

    Each row is a payment allocated to a voucher, an unmatched payment or an unmatched voucher. A voucher's rows sum
    to its amount, and each payment has exactly one row. ``voucher_no`` and ``payment_no`` distinguish items of equal
    amount within a store and day. Coincidental exact-sum matches become more likely as daily volume grows.
    """
    tables = read_tables(
        spark,
        data_dir,
        *PROVIDERS,
        "terminal_master",
        "pos_tender",
        "sites",
        "journal_export",
    )
    return stage_and_clean_up(spark, lambda: allocate_voucher_payments(tables))


def allocate_voucher_payments(tables: Tables) -> DataFrame:
    """Compute the ``voucher_payment_allocation`` result from the input tables."""
    untendered, unsettled = _unmatched_by_reference(tables)
    vouchers = _count_by_amount(get_card_postings(tables["journal_export"]), "voucher")
    items = staged(
        _pair_equal_amounts(
            union_all([vouchers, untendered, _count_by_amount(unsettled, "tender")])
        )
    )
    open_vouchers = items.filter("payment IS NULL").selectExpr(
        *STORE_DAY_KEYS, "voucher", "voucher.cents", "voucher.no"
    )
    open_payments = items.filter("voucher IS NULL").selectExpr(
        *STORE_DAY_KEYS,
        "payment",
        "payment.cents",
        "payment.no",
        f"{_PAYMENT_SORT_KEY} AS turn",
    )
    sum_matches = exact_sums(
        open_vouchers, open_payments, STORE_DAY_KEYS
    ).withColumnRenamed("total", "voucher")
    allocations = union_all(
        [
            items.filter("voucher IS NOT NULL AND payment IS NOT NULL").selectExpr(
                "*", "true AS same_amount"
            ),
            open_payments.join(sum_matches, [*STORE_DAY_KEYS, "cents", "no"], "left"),
            open_vouchers.join(sum_matches, [*STORE_DAY_KEYS, "voucher"], "left_anti"),
        ]
    )
    row_cents = "coalesce(payment.cents, voucher.cents)"
    basis = f"""CASE WHEN same_amount THEN 'same_amount' WHEN {row_cents} = 0 THEN 'zero_amount'
                     WHEN voucher IS NULL THEN 'payment_remainder' WHEN payment IS NULL THEN 'voucher_remainder'
                     ELSE 'exact_sum' END"""
    return allocations.select(
        *STORE_DAY_KEYS,
        *named(voucher_amount=from_cents("voucher.cents"), voucher_no="voucher.no"),
        *(f"payment.{name}" for name in (*TERMINAL_KEYS, "txn_ref")),
        *named(payment_amount=from_cents("payment.cents"), payment_no="payment.no"),
        *named(amount=from_cents(row_cents), basis=basis),
    )


def _unmatched_by_reference(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the payments (deduplicated, before fees) and the card tenders that have no match on ``txn_ref``."""
    charges = payments(tables, "txn_ref", "charged")
    untendered = (
        lookup(
            charges,
            tables["pos_tender"].select("txn_ref").distinct(),
            ["txn_ref"],
            "left_anti",
        ).groupBy(
            "txn_ref",
            *TERMINAL_KEYS,
            "business_day",
            "paid_at",
            *named(amount="charged"),
        )
        # Identical rows without a reference cannot be confirmed as duplicates, so count all of them.
        .agg(*named(kind="'payment'", copies="if(txn_ref IS NULL, count(*), 1)"))
    )
    unsettled = lookup(
        get_card_tenders(tables["pos_tender"]),
        charges.select("txn_ref").distinct(),
        ["txn_ref"],
        "left_anti",
    )
    return with_home_store(
        untendered, tables["terminal_master"]
    ), filter_with_site_store(unsettled, tables["sites"])


def _count_by_amount(df: DataFrame, kind: str) -> DataFrame:
    return df.groupBy(*STORE_DAY_KEYS, "amount").agg(
        *named(kind=f"'{kind}'", copies="count(*)")
    )


def _pair_equal_amounts(entries: DataFrame) -> DataFrame:
    """Match the n-th voucher to the n-th remaining payment of equal amount, after tenders offset the first payments.

    Each output row has a ``voucher``, a ``payment`` or both. Payments of equal amount are numbered in hash order,
    so even the most skewed store and amount can be spread over 4,096 slices.
    """
    keyed_entries = with_columns(
        with_columns(entries, cents=cents("amount")),
        queue="struct(business_day, store, kind = 'voucher')",
        lot=f"if(kind = 'tender', {-(1 << 32)}L, hash(paid_at, txn_ref, feed, terminal))",
    )
    measures = {"last_no": "if(kind = 'tender', -copies, copies)"}
    # Put the amount first so that most sort comparisons are resolved without reading the other keys.
    partition_keys = ["cents", "queue"]
    tiebreakers = ["paid_at", "txn_ref", *TERMINAL_KEYS]
    staged_entries = staged(keyed_entries)
    slice_bits = (
        []
        if find_hot_keys(staged_entries, partition_keys, _ROWS_PER_WINDOW).isEmpty()
        else [20]
    )
    ranked = with_running_aggregate(
        staged_entries, "sum", measures, "lot", slice_bits, partition_keys, tiebreakers
    )
    remaining = ranked.filter("kind <> 'tender' AND last_no > 0")
    return (
        explode_range(remaining, "greatest(last_no - copies + 1, 1)", "last_no", "no")
        .groupBy(
            "cents",
            *STORE_DAY_KEYS,
            "no",
            *named(storeless="if(store IS NULL, kind, NULL)"),
        )
        .agg(
            *named(
                voucher="max(if(kind = 'voucher', struct(cents, no), NULL))",
                payment="max(if(kind = 'payment', struct(paid_at, cents, no, feed, terminal, txn_ref), NULL))",
            )
        )
        .select(*STORE_DAY_KEYS, "voucher", "payment")
    )
