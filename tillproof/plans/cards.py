"""Detect double charges, refund origins and split payments per card and terminal.

A test card or a default token can account for a large share of all charges, so every job here processes a
card's charges in time buckets to avoid skew.
"""

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import (
    cents,
    epoch_micros,
    epoch_seconds,
    is_blank,
    named,
    union_all,
)
from tillproof.ledger.bookings import filter_with_site_store, get_card_tenders
from tillproof.ledger.payments import get_charge_lines
from tillproof.ledger.terminals import filter_with_home_store
from tillproof.operators.running import with_running_aggregate
from tillproof.operators.skew import is_hot_key, lookup, salted_join
from tillproof.operators.slices import explode_buckets, bucket_start
from tillproof.session import checkpoint, staged
from tillproof.sources.tables import read_table, read_tables

_CARD_KEYS = ["card_token", "terminal"]
_CARD_BUCKET_KEYS = [*_CARD_KEYS, "slice"]
_MICROS_PER_SECOND = 1_000_000

# Pairs are always enumerated directly for a card with at most this many distinct amounts in a bucket.
_SMALL_GROUP_THRESHOLD = 8


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Find charges repeating a card, terminal and amount under a different reference within ``within_seconds``."""
    bucket_width = max(30 * within_seconds, 1)
    card_net = read_table(spark, data_dir, "card_net")
    charge_lines = get_charge_lines(card_net).filter("gross_amount > 0")
    # Duplicate rows sort together, so the earlier_ref <> txn_ref filter drops all but the first.
    # Only hot references are deduplicated up front, as their duplicates could overload a single task.
    is_hot_ref = is_hot_key(card_net.filter(f"NOT {is_blank('txn_ref')}"), "txn_ref")
    charges = charge_lines.filter(~is_hot_ref).union(
        charge_lines.filter(is_hot_ref).distinct()
    )
    paid_seconds = epoch_seconds("paid_at")
    timestamped = charges.selectExpr("*", f"{paid_seconds} AS second")
    # A charge near the end of a bucket is replicated to the next bucket as a possible predecessor.
    bucketed = explode_buckets(
        timestamped, "second", f"second + {within_seconds}", bucket_width
    ).drop("second")
    window_spec = "OVER (PARTITION BY card_token, terminal, gross_amount, slice ORDER BY paid_at, txn_ref)"
    with_previous = bucketed.selectExpr(
        "*",
        f"lag(txn_ref) {window_spec} AS earlier_ref",
        f"CAST({paid_seconds} - {epoch_seconds(f'lag(paid_at) {window_spec}')} AS INT) AS seconds_apart",
    )
    return with_previous.filter(
        f"earlier_ref <> txn_ref AND seconds_apart <= {within_seconds} AND slice = {bucket_start(paid_seconds, bucket_width)}"
    ).drop("slice")


def refund_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the latest preceding charge with the same amount, card and terminal, if any."""
    card_net = read_table(spark, data_dir, "card_net")
    purchase_keys = [*_CARD_KEYS, "size"]

    def with_abs_amount(raw_df: DataFrame) -> DataFrame:
        return get_charge_lines(raw_df).selectExpr("*", "abs(gross_amount) AS size")

    # Refunds are rare, so semi-join first to keep only the purchases that have one.
    refunds = with_abs_amount(card_net.filter("contains(gross_amount, '-')")).filter(
        "gross_amount < 0"
    )
    candidates = lookup(
        with_abs_amount(card_net),
        refunds.select(*purchase_keys).distinct(),
        purchase_keys,
        "left_semi",
    ).distinct()
    with_origin = with_running_aggregate(
        checkpoint(candidates.selectExpr("*", f"{epoch_seconds('paid_at')} AS second")),
        "min",
        {
            "origin": "if(gross_amount > 0, struct(-second AS recency, txn_ref, paid_at), NULL)"
        },
        position="second",
        slice_bits=[12],
        keys=purchase_keys,
        ties=["gross_amount DESC"],
    )
    return with_origin.filter("gross_amount < 0").selectExpr(
        "terminal",
        "card_token",
        "paid_at AS refunded_at",
        "gross_amount",
        "txn_ref",
        "origin.txn_ref AS origin_ref",
        "origin.paid_at AS origin_at",
    )


def split_payment_matches(
    spark: SparkSession,
    data_dir: str,
    pair_seconds: int = 300,
    reach_seconds: int = 600,
) -> DataFrame:
    """Match tenders without a reference to pairs of charges on one card that sum to the tender amount.

    The second charge follows the first within ``pair_seconds``, and the first is within ``reach_seconds``
    of the tender. Returns the number of matching pairs and the references of the nearest pair for each tender.
    """
    tables = read_tables(
        spark, data_dir, "card_net", "terminal_master", "pos_tender", "sites"
    )
    bucket_width = max(2 * pair_seconds, 1) * _MICROS_PER_SECOND
    tolerance = reach_seconds * _MICROS_PER_SECOND
    charges = get_charge_lines(tables["card_net"]).filter("gross_amount > 0").distinct()
    charge_groups = staged(
        filter_with_home_store(
            _group_charges(charges, pair_seconds, bucket_width),
            tables["terminal_master"],
        )
    )
    unreferenced = filter_with_site_store(
        get_card_tenders(tables["pos_tender"]).filter("txn_ref IS NULL"),
        tables["sites"],
    )
    timestamped = unreferenced.select(
        "tender_id",
        "store",
        *named(whole=cents("amount"), billed_at=epoch_micros("billdate")),
    )
    tenders = explode_buckets(
        staged(timestamped),
        f"billed_at - {tolerance}",
        f"billed_at + {tolerance}",
        bucket_width,
    )

    charge_struct = "struct(at, charges, txn_ref)"
    first_charges = charge_groups.filter(
        f"slice = {bucket_start('at', bucket_width)}"
    ).selectExpr(*_CARD_BUCKET_KEYS, "cents", f"{charge_struct} AS first")
    # Aggregate to one row per store, sum and second to bound the join fan-out per tender.
    candidate_pairs = (
        _find_split_candidates(charge_groups, tenders)
        .join(first_charges, [*_CARD_BUCKET_KEYS, "cents"])
        .join(
            charge_groups.selectExpr(
                *_CARD_BUCKET_KEYS, "cents AS rest", f"{charge_struct} AS next"
            ),
            [*_CARD_BUCKET_KEYS, "rest"],
        )
        .filter(
            f"next.at - first.at BETWEEN 1 AND {pair_seconds * _MICROS_PER_SECOND} AND first.txn_ref <> next.txn_ref"
        )
        .groupBy("store", "slice", *named(whole="cents + rest", first_at="first.at"))
        .agg(
            *named(
                pairs="sum(first.charges * next.charges)",
                refs="min(struct(first.txn_ref AS first_ref, next.txn_ref AS second_ref))",
            )
        )
    )
    return (
        lookup(tenders, candidate_pairs, ["store", "slice", "whole"], "inner")
        .filter(f"abs(billed_at - first_at) <= {tolerance}")
        .groupBy("tender_id")
        .agg(
            *named(
                nearest="min(struct(abs(billed_at - first_at), refs))",
                pairs="sum(pairs)",
            )
        )
        .select(
            "tender_id", "nearest.refs.first_ref", "nearest.refs.second_ref", "pairs"
        )
    )


def _group_charges(
    charges: DataFrame, pair_seconds: int, bucket_width: int
) -> DataFrame:
    """Group charges into each bucket that could hold their pair's first charge, dropping single-charge card buckets.

    Charges with the same amount and timestamp are aggregated rather than paired individually. Only those
    whose reference repeats within the bucket stay separate, because a reference cannot pair with itself.
    """
    timestamped = charges.select(
        *_CARD_KEYS,
        "txn_ref",
        *named(at=epoch_micros("paid_at"), cents=cents("gross_amount")),
    )
    bucketed = explode_buckets(
        timestamped, f"at - {pair_seconds * _MICROS_PER_SECOND}", "at", bucket_width
    )
    partition_by = f"PARTITION BY {', '.join(_CARD_BUCKET_KEYS)}"
    pairable = bucketed.selectExpr(
        "*", f"count(*) OVER ({partition_by}) AS company"
    ).filter("company > 1")
    return (
        pairable.selectExpr(
            "*",
            f"if(count(*) OVER ({partition_by}, txn_ref) > 1, txn_ref, NULL) AS reused_ref",
        )
        .groupBy(*_CARD_BUCKET_KEYS, "at", "cents", "reused_ref")
        .agg(*named(feed="'card_net'", charges="count(*)", txn_ref="min(txn_ref)"))
    )


def _find_split_candidates(charge_groups: DataFrame, tenders: DataFrame) -> DataFrame:
    """Find amount pairs (``cents``, ``rest``) per card and bucket that sum to a tender in that store and bucket.

    Charges are then joined on these amounts, so charge pairs that match no tender are never built. For a card with
    few amounts, all pair sums are enumerated and joined to the tenders. A hot card with more amounts than its store's
    tenders in that bucket, such as a default token, is probed with each tender amount instead, with the same result.
    """
    join_keys = ["store", "slice"]
    tender_amounts = tenders.select(*join_keys, "whole").distinct()
    card_amounts = charge_groups.groupBy("store", *_CARD_BUCKET_KEYS).agg(
        *named(parts="collect_set(cents)")
    )
    cards = lookup(
        card_amounts,
        tender_amounts.groupBy(*join_keys).agg(*named(wholes="count(*)")),
        join_keys,
        "inner",
    )
    is_hot_card = f"size(parts) > greatest(wholes, {_SMALL_GROUP_THRESHOLD})"
    pair_sums = (
        cards.filter(f"NOT {is_hot_card}")
        .selectExpr("*", "explode(parts) AS cents")
        .selectExpr("*", "explode(parts) AS rest")
        .selectExpr("*", "cents + rest AS whole")
    )
    hot_card_pairs = (
        salted_join(tender_amounts, cards.filter(is_hot_card), join_keys)
        .selectExpr(
            "*",
            "explode(array_intersect(parts, transform(parts, part -> whole - part))) AS cents",
        )
        .selectExpr("*", "whole - cents AS rest")
    )
    candidate_dfs = [
        lookup(pair_sums, tender_amounts, [*join_keys, "whole"], "inner"),
        hot_card_pairs,
    ]
    return union_all(
        df.select("store", *_CARD_BUCKET_KEYS, "cents", "rest") for df in candidate_dfs
    )
