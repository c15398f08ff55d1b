"""Edge-case tests for each job's rules, using small synthetic inputs and hand-calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support.chain import RetailChainBuilder, january_date, january_timestamp
from tests.support.tables import collect_multiset
from tillproof.jobs import JOBS

JANUARY_FIRST = january_date(1)


@pytest.fixture
def expect(spark, tmp_path):
    """Assert that a job returns exactly the expected rows, in any order. Supports one chain per test."""

    def assert_job_output(job_name, chain, *expected_rows, **options):
        if not any(tmp_path.iterdir()):
            chain.write(tmp_path)
        assert collect_multiset(
            JOBS[job_name](spark, str(tmp_path), **options)
        ) == Counter(expected_rows)

    return assert_job_output


def test_detects_double_charges_within_120_seconds(expect):
    chain = RetailChainBuilder("A")
    payments = [
        ("a", 0, 5),
        ("a", 0, 5),
        ("b", 120, 5),
        ("c", 241, 5),
        ("c", 242, 5),
        ("d", 243, 6),
    ]
    for txn_ref, seconds, amount in payments:
        chain.payment(
            "A", 1, amount, txn_ref, hour=24, seconds=seconds - 60, card_token="k"
        )
    expect(
        "double_charges",
        chain,
        ("A", "k", january_timestamp(2, 0, 60), 5, "b", "a", 120),
    )


def test_refund_matches_latest_charge_at_or_before_refund_time(expect):
    chain = RetailChainBuilder("A")
    payments = [
        ("early", 1, -5),
        ("old", 2, 5),
        ("z", 3, 5),
        ("y", 3, 5),
        ("r", 3, -5),
        ("new", 4, 5),
    ]
    for txn_ref, day, amount in payments:
        chain.payment("A", day, amount, txn_ref, card_token="k")
    unmatched_refund = ("A", "k", january_timestamp(1), -5, "early", None, None)
    expect(
        "refund_origins",
        chain,
        unmatched_refund,
        ("A", "k", january_timestamp(3), -5, "r", "y", january_timestamp(3)),
    )


def test_split_payments_match_within_300_seconds_of_each_other_and_600_of_tender(
    expect,
):
    chain = RetailChainBuilder("A")
    for day, (first_offset, second_offset) in enumerate(
        [(600, 900), (-600, -599), (601, 602), (0, 301), (0, 0)]
    ):
        chain.tender("A", day, 30)
        chain.payment("A", day, 10, "one", seconds=first_offset, card_token="k")
        chain.payment("A", day, 20, "two", seconds=second_offset, card_token="k")
    expect("split_payment_matches", chain, (0, "one", "two", 1), (1, "one", "two", 1))


def test_buckets_receivables_by_age_and_applies_credits_fifo(expect):
    chain = RetailChainBuilder("bands", "paid", "credit")
    chain.differs("bands", {8: 999, 7: 1, 5: 2, 4: 4, 0: 8, -1: 16, -7: 32, -8: 64})
    chain.differs("paid", {-20: -30, -10: 20, 1: 25, 7: 5})
    chain.differs("credit", {1: 10, 2: -17})
    expect(
        "receivable_aging",
        chain,
        ("bands", 3, 12, 48, 64, 0),
        ("paid", 5, 15, 0, 0, 0),
        ("credit", 0, 0, 0, 0, 7),
    )


def test_reversals_streaks_and_balances_use_calendar_days(expect):
    chain = RetailChainBuilder("A")
    chain.differs("A", {1: 5, 2: 5, 3: 9, 4: -5, 5: 0, 7: -9, 8: 1})
    expect(
        "timing_reversals",
        chain,
        ("A", JANUARY_FIRST, 5, january_date(4)),
        ("A", january_date(2), 5, january_date(4)),
    )
    expect("discrepancy_streaks", chain, ("A", JANUARY_FIRST, january_date(4), 4, 14))
    expected_by_day = {1: (5, 5, 5), 2: (5, 10, 10), 3: (9, 19, 19), 4: (-5, 14, 14)}
    expected_by_day |= {5: (0, 14, 14), 7: (-9, 5, 5), 8: (1, 6, 1)}
    expect(
        "running_store_balance",
        chain,
        *(
            ("A", january_date(day), *amounts)
            for day, amounts in expected_by_day.items()
        ),
    )


def test_sampling_point_on_boundary_selects_tender_ending_there(expect):
    chain = RetailChainBuilder("A")
    for amount in (25_000, 0, -49_999, 100_001, 10):
        chain.tender("A", 1, amount)
    expect(
        "monetary_unit_sample", chain, (0, 25_000, 25_000, 1), (3, 100_001, 175_000, 3)
    )


def test_flags_days_over_five_mads_from_median_with_even_sample_size(expect):
    chain = RetailChainBuilder("A", "young")
    for store, amounts in {
        "A": [25, 98, 99, 100, 101, 102, 103, 113, 88, 114],
        "young": [1, 2, 3, 4, 5, 999],
    }.items():
        for day, amount in enumerate(amounts, 1):
            chain.payment(store, day, amount)
    expect(
        "unusual_store_days",
        chain,
        ("A", JANUARY_FIRST, 25, 100.5, 2.5),
        ("A", january_date(10), 114, 100.5, 2.5),
    )


def test_daily_close_includes_reported_discrepancies_and_hidden_gaps(expect):
    chain = RetailChainBuilder(
        "short", "over", "tie", "tills only", "journal only", "neither"
    )
    for store, difference in {"short": 25, "over": -50, "tie": 25}.items():
        chain.differs(store, {1: difference})
    chain.tender("tills only", 1, 3)
    chain.voucher("journal only", 1, 4)
    chain.payment("neither", 1, 5)
    expect("daily_close_status", chain, (JANUARY_FIRST, 6, 2, 1, 3, 50, -50, True))
    expect(
        "worst_discrepancies",
        chain,
        (JANUARY_FIRST, 1, "over", -50, 0.5),
        (JANUARY_FIRST, 2, "short", 25, 0.25),
        places=2,
    )
    expected_gaps = [
        ("tills only", "journal", 3, 0, 3),
        ("journal only", "pos", 4, 0, 4),
        ("neither", "both", 0, 5, -5),
    ]
    expect("hidden_gaps", chain, *((JANUARY_FIRST, *row) for row in expected_gaps))


def test_period_close_aggregates_reported_differences_at_four_levels(expect):
    chain = RetailChainBuilder("A", "B")
    december = date(2023, 12, 1)
    chain.differs("A", {0: 10, 1: 20})
    chain.payment("B", 1, 7)
    expect(
        "period_close",
        chain,
        ("store_month", december, "A", 10, 0, 10, 1),
        ("store_month", JANUARY_FIRST, "A", 20, 0, 20, 1),
        ("store_month", JANUARY_FIRST, "B", 0, 7, 0, 0),
        ("store", None, "A", 30, 0, 30, 2),
        ("store", None, "B", 0, 7, 0, 0),
        ("month", december, None, 10, 0, 10, 1),
        ("month", JANUARY_FIRST, None, 20, 7, 20, 1),
        ("all", None, None, 30, 7, 30, 2),
    )


def test_attributes_difference_to_duplicate_listings_duplicate_payments_and_fees(
    expect,
):
    chain = RetailChainBuilder("A")
    chain.differs("A", {1: 150})
    chain.invoice("dealer", 1, 30)
    for _ in range(2):
        chain.listing("dealer", "A", "finance")
        chain.payment("A", 1, 98, "r", gross=100)
    chain.listing("A", "B")
    expect("difference_breakdown", chain, (JANUARY_FIRST, "A", -106, -30, -98, 4, 18))
    expect(
        "master_conflicts",
        chain,
        ("finance", "dealer", 2, 1, "A", 30, 30),
        ("card_net", "A", 2, 2, "A", 196, 0),
    )
    accounts = [
        ("pos", "0", 1, 150, 150),
        ("journal", "A", 1, 0, 0),
        ("card_net", "A", 2, 196, 196),
    ]
    expect(
        "report_drilldown",
        chain,
        *(
            (JANUARY_FIRST, "A", *row)
            for row in [*accounts, ("finance", "dealer", 1, 30, 60)]
        ),
    )
    expect(
        "stream_drop_repeated_payments",
        chain,
        ("card_net", JANUARY_FIRST, 1, 98),
        ("finance", JANUARY_FIRST, 1, 30),
    )


def test_reports_unmapped_payments_and_malformed_values(expect):
    chain = RetailChainBuilder("A")
    chain.listing("blank", "N/A")
    chain.listing("blank", "A")
    payments = [
        ("''", 1, 1),
        ("stray", 1, 2),
        ("stray", 3, 2),
        ("blank", 1, 8),
        ("A", 1, "1,200.00"),
    ]
    for terminal, day, amount in payments:
        chain.payment(terminal, day, amount)
    chain.payment("A", 1, 5, tran_date="2024-02-30")
    expect(
        "unmapped_money",
        chain,
        ("card_net", None, "no_terminal", 1, 1, JANUARY_FIRST, JANUARY_FIRST),
        ("card_net", "stray", "unlisted", 2, 4, JANUARY_FIRST, january_date(3)),
        ("card_net", "blank", "no_store", 1, 8, JANUARY_FIRST, JANUARY_FIRST),
    )
    expect("misread_amounts", chain, ("card_net", "A", "comma", 1, 0, 1200))
    expect(
        "quarantine_bad_values",
        chain,
        ("card_net", "tid", "''", "missing_key", 1),
        ("card_net", "tran_date", "2024-02-30", "bad_date", 1),
        ("card_net", "net_amount", "1,200.00", "bad_amount", 1),
    )


def test_compares_pos_sources_and_reports_label_coverage(expect):
    chain = RetailChainBuilder("A", "B", "C")
    for store in chain.stores:
        chain.tender(store, 1, 10)
    chain.tender("A", 1, 1, mopdesc=" credit card")
    chain.voucher("A", 1, 4, entry_type_long="Manual")
    chain.rows["pos_export"] = [
        {
            "site_name": store,
            "mop": "Paytm_EDC_1",
            "collection_amt": amount,
            "file_day": JANUARY_FIRST,
        }
        for store, amount in [("A", "10"), ("B", "7"), ("c", "10")]
    ]
    expected_comparison = [("A", 10, 10, 0, "equal"), ("B", 10, 7, 3, "differs")]
    expected_comparison += [
        ("C", 10, None, 10, "database_only"),
        ("c", None, 10, -10, "export_only"),
    ]
    expect(
        "pos_source_comparison",
        chain,
        *((JANUARY_FIRST, *row) for row in expected_comparison),
    )
    expect(
        "booking_label_coverage",
        chain,
        ("pos_tender", "Credit Card", None, "counted", 3, 30),
        ("pos_tender", " credit card", None, "near_miss", 1, 1),
        ("pos_export", "Paytm_EDC_1", None, "counted", 3, 27),
        ("journal_export", "Credit Card Receivable", "Manual", "other", 1, 4),
    )


def test_reports_idle_terminals_malformed_ids_and_delivery_lag(expect):
    chain = RetailChainBuilder("A", "B")
    chain.listing("007a", "A")
    for terminal, day, received_day in [
        ("A", 5, 4),
        ("B", 2, 2),
        ("B", 6, 6),
        (" 7A.0", 5, 8),
    ]:
        chain.payment(
            terminal, day, 10, hour=23, received_at=january_timestamp(received_day, 0)
        )
    expected_activity = [
        ("A", "A", True, january_date(5), 0),
        ("B", "B", False, january_date(2), 3),
        ("007a", "A", False, None, None),
    ]
    expect(
        "terminal_activity",
        chain,
        *(("card_net", *row) for row in expected_activity),
        day=january_date(5),
    )
    expect("terminal_id_repairs", chain, ("card_net", " 7A.0", "007a", "A", 1, 10))
    expect(
        "delivery_lag",
        chain,
        *(
            ("card_net", *row)
            for row in [(-1, 1, 10, 0.25), (0, 2, 20, 0.75), (3, 1, 10, 1)]
        ),
    )


def test_suggests_names_within_edit_distance_two_and_groups_stores_transitively(expect):
    chain = RetailChainBuilder("ALPHA", "ALPHE", "OMEGA")
    for listing in [
        ("ALPHA", " alpha "),
        ("t", " alpha "),
        ("t", "ALP"),
        ("u", "AL"),
        ("u", "NA"),
    ]:
        chain.listing(*listing)
    expect(
        "store_name_suggestions",
        chain,
        (" alpha ", "ALPHA", 0),
        ("ALP", "ALPHA", 2),
        ("AL", None, None),
    )
    linked_stores = [(store, " alpha ", 3) for store in ("ALPHA", " alpha ", "ALP")]
    expect(
        "linked_store_groups",
        chain,
        *linked_stores,
        ("ALPHE", "ALPHE", 1),
        ("OMEGA", "OMEGA", 1),
        ("AL", "AL", 1),
    )


def test_hierarchy_totals_count_each_site_in_a_cycle_once(expect):
    chain = RetailChainBuilder("A", "B", "annex", "apart")
    for site, parent, amount in zip(chain.rows["sites"], [1, 0, 1, None], [1, 2, 4, 8]):
        site["parent_code"] = parent
        chain.tender(site["shrtname"], 1, amount)
    expect(
        "site_hierarchy_totals",
        chain,
        (0, 3, 3, 7),
        (1, 3, 3, 7),
        (2, 1, 1, 4),
        (3, 1, 1, 8),
    )


def test_matches_tenders_by_reference_and_by_amount(expect):
    chain = RetailChainBuilder("A", "B")
    for txn_ref in (None, "lost", "strayed", "short", "fine"):
        chain.tender("A", 1, 10, txn_ref)
    for terminal, amount, txn_ref, hour in [
        ("B", 10, "strayed", 12),
        ("A", 9, "short", 12),
        ("A", 10, "fine", 12),
    ]:
        chain.payment(terminal, 1, amount, txn_ref, hour)
    chain.payment("A", 1, 9, "fine", hour=13)
    expect(
        "match_tenders_by_reference",
        chain,
        (0, "A", "no_reference", None, None, None),
        (1, "A", "unsettled", None, None, None),
        (2, "A", "other_store", "card_net", "B", 10),
        (3, "A", "amount_differs", "card_net", "A", 9),
        (4, "A", "matched", "card_net", "A", 10),
    )
    open_items = [
        ("A", JANUARY_FIRST, 10, 5, 1, 40),
        ("A", JANUARY_FIRST, 9, 0, 2, -18),
        ("B", JANUARY_FIRST, 10, 0, 1, -10),
    ]
    expect("open_items_by_amount", chain, *open_items)


def test_detects_duplicate_mislabelled_and_mistyped_tenders(expect):
    chain = RetailChainBuilder("A")
    for txn_ref in ("twice", "twice", None, None):
        chain.tender("A", 1, 10, txn_ref, bill_id=7)
    mislabelled_id = chain.tender("A", 1, 20, "cash", mopdesc="Cash")
    mistyped_id = chain.tender("A", 1, 30, "123456")
    chain.tender("A", 1, 40, "111111")
    for amount, txn_ref in [(20, "cash"), (30, "124356"), (40, "111222")]:
        chain.payment("A", 1, amount - 1, txn_ref, gross=amount)
    expect(
        "double_posted_tenders",
        chain,
        (0, "A", 7, "Credit Card", "twice", 10, 0, 2, 10),
    )
    expect(
        "mislabelled_tenders",
        chain,
        (mislabelled_id, "A", "Cash", "cash", JANUARY_FIRST, 20, "card_net"),
    )
    expect("mistyped_references", chain, (mistyped_id, "123456", "124356", 2))


def test_row_received_exactly_at_publish_time_is_late(expect):
    chain = RetailChainBuilder("A", "B", "C")
    published_at = january_timestamp(2)
    chain.differs("A", {1: 10})
    chain.payment("A", 1, 4, received_at=published_at)
    chain.payment("B", 1, 5, received_at=january_timestamp(9))
    chain.payment("C", 1, 6, received_at=january_timestamp(2, seconds=-1))
    changes = [
        (JANUARY_FIRST, "A", "updated", 0, 4, 10, 6),
        (JANUARY_FIRST, "B", "inserted", None, 5, None, 0),
    ]
    expect(
        "late_data_restatement",
        chain,
        *changes,
        published_at=published_at,
        published_through=JANUARY_FIRST,
    )


def test_fee_fit_requires_at_least_ten_payments(spark, tmp_path):
    chain = RetailChainBuilder("ten", "nine")
    for terminal, count in {"ten": 10, "nine": 9}.items():
        for gross in range(100, 100 * count + 1, 100):
            chain.payment(terminal, 1, gross * Decimal("0.98") - 1, gross=gross)
    (fit,) = JOBS["terminal_fee_fit"](spark, chain.write(tmp_path)).collect()
    assert fit[:2] == ("ten", 10) and fit[2:] == pytest.approx((0.02, 1, 0), abs=1e-6)
