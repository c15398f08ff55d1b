"""POS data quality checks: duplicate postings, wrong tender types, mistyped references and clock drift."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import epoch_seconds, money, named
from tillproof.ledger.bookings import (
    filter_with_site_store,
    get_card_tenders,
    get_tenders_with_reference,
    with_site_store,
)
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS, TIMED_FEEDS
from tillproof.ledger.terminals import filter_with_home_store
from tillproof.operators.edit_distance import fuzzy_join
from tillproof.operators.skew import lookup
from tillproof.session import staged
from tillproof.sources.tables import read_tables


def double_posted_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card tenders posted more than once on the same bill, which show up as a store shortage.

    Duplicates must match on site, bill, tender type, amount and reference. Tenders without a reference are
    excluded because they may be a bill split between two cards.
    """
    tables = read_tables(spark, data_dir, "pos_tender", "sites")
    measures = {
        "first_tender_id": "min(tender_id)",
        "postings": "count(*)",
        "overbooked": money("amount * (count(*) - 1)"),
    }
    posting_keys = ["bill_id", "mopdesc", "txn_ref", "amount"]
    duplicates = (
        get_card_tenders(tables["pos_tender"])
        .filter("txn_ref IS NOT NULL")
        .groupBy("admsite_code", *posting_keys)
        .agg(*named(**measures))
        .filter("postings > 1")
    )
    return with_site_store(duplicates, tables["sites"]).select(
        "admsite_code", "store", *posting_keys, *measures
    )


def mislabelled_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card payments entered as cash or another tender type, which show up as a store overage.

    A non-card tender is flagged when a provider payment matches its reference, day and amount before fees.
    """
    tables = read_tables(spark, data_dir, *PROVIDERS, "pos_tender", "sites")
    join_keys = ["txn_ref", "business_day", "amount"]
    non_card_tenders = staged(
        get_tenders_with_reference(tables["pos_tender"]).filter("NOT is_card")
    )
    charges = payments(tables, "txn_ref", "charged").selectExpr(
        "txn_ref", "business_day", "charged AS amount", "feed"
    )
    settled = lookup(
        charges, non_card_tenders.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    matched = lookup(
        non_card_tenders,
        settled.groupBy(*join_keys).agg(*named(feed="min(feed)")),
        join_keys,
        "inner",
    )
    return with_site_store(matched, tables["sites"]).select(
        "tender_id", "store", "mopdesc", *join_keys, "feed"
    )


def mistyped_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the correct reference for card tenders that appear unsettled only because of a typo.

    The suggestion is the closest reference within an edit distance of two, among payments with the same
    store, day and amount before fees. References already used by a POS tender are excluded.
    """
    tables = read_tables(
        spark, data_dir, *PROVIDERS, "terminal_master", "pos_tender", "sites"
    )
    charges = staged(
        payments(tables, "txn_ref", "charged")
        .filter("txn_ref IS NOT NULL")
        .drop("paid_at", "amount")
    )
    tenders = get_card_tenders(tables["pos_tender"]).filter("txn_ref IS NOT NULL")
    unsettled = lookup(
        tenders, charges.select("txn_ref").distinct(), ["txn_ref"], "left_anti"
    )
    join_keys = ["store", "business_day", "charged"]
    tender_refs = filter_with_site_store(unsettled, tables["sites"]).withColumnRenamed(
        "amount", "charged"
    )
    tender_refs = staged(
        tender_refs.selectExpr("tender_id", *join_keys, "txn_ref AS text")
    )
    candidates = lookup(
        filter_with_home_store(charges, tables["terminal_master"]),
        tender_refs.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    unmatched = lookup(
        candidates,
        tables["pos_tender"].select("txn_ref").distinct(),
        ["txn_ref"],
        "left_anti",
    )
    best_matches = (
        fuzzy_join(
            tender_refs,
            staged(unmatched.selectExpr(*join_keys, "txn_ref AS text")),
            join_keys,
        )
        .groupBy(*join_keys, *named(text="left_text"))
        .agg(*named(best="min(struct(edits, right_text))"))
    )
    return lookup(tender_refs, best_matches, [*join_keys, "text"], "inner").selectExpr(
        "tender_id", "text AS txn_ref", "best.right_text AS proposed_ref", "best.edits"
    )


def till_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each site's POS clock is ahead of the providers', which can shift sales across midnight.

    Each reference with exactly one tender and one distinct payment timestamp contributes one offset, with no
    outlier filtering. Returns the 10th, 50th and 90th percentiles per site. These are exact and computed from
    counts per offset, so memory use depends on the number of distinct offsets rather than a site's volume.
    """
    tables = read_tables(spark, data_dir, *TIMED_FEEDS, "pos_tender", "sites")
    payment_times = payments(tables, "txn_ref").select("txn_ref", "paid_at")
    tender_times = get_card_tenders(tables["pos_tender"]).select(
        "txn_ref", "admsite_code", "billdate"
    )
    offsets = (
        tender_times.unionByName(payment_times, allowMissingColumns=True)
        .filter("txn_ref IS NOT NULL")
        .groupBy("txn_ref")
        .agg(
            *named(
                admsite_code="min(admsite_code)",
                ahead=f"{epoch_seconds('min(billdate)')} - {epoch_seconds('min(paid_at)')}",
                unambiguous="count(billdate) = 1 AND min(paid_at) = max(paid_at)",
            )
        )
        .filter("unambiguous AND admsite_code IS NOT NULL")
    )
    measures = {"pairs": "count(*)"} | {
        f"ahead_p{percent}": f"bigint(percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY ahead))"
        for percent in (10, 50, 90)
    }
    drift = offsets.groupBy("admsite_code").agg(*named(**measures))
    return with_site_store(drift, tables["sites"]).select(
        "admsite_code", "store", *measures
    )
