"""Tests for subset-sum matching on high-volume store days. All amounts are synthetic."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tests.support.tables import collect_multiset
from tests.support.traffic import shuffled
from tillproof.operators import sum_sets
from tillproof.operators.nearby_sums import ItemArrays, match_nearby_sums
from tillproof.operators.subset_search import search_subsets
from tillproof.operators.subset_sum import exact_sums
from tillproof.plans import vouchers


def test_finds_subset_requiring_distant_refund_within_memory_limit():
    rng = random.Random(3)
    amounts = [sign * rng.randrange(20_000, 200_000) for sign in [1] * 120 + [-1] * 40]
    tracemalloc.start()
    try:
        subset = [amounts[index] for _, index in search_subsets([-777], amounts)]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(subset) == -777 and peak_bytes < 50e6


def test_candidate_sums_are_not_shuffled(spark):
    amounts_df = spark.range(3000).selectExpr(
        "1 AS key", "100000 + 2 * id AS cents", "1L AS no", "id AS turn"
    )
    totals_df = spark.range(0, 3000, 100).selectExpr(
        "1 AS key", "500020 + 10 * id AS cents", "1L AS no"
    )
    with shuffled(spark) as baseline_shuffle:
        amounts_df.repartition("key").collect()
    with shuffled(spark) as actual_shuffle:
        matches = exact_sums(totals_df, amounts_df, ["key"]).collect()
    matched_cents_by_total = Counter()
    for row in matches:
        matched_cents_by_total[row.total.cents] += row.cents
    assert matched_cents_by_total == {
        row.cents: row.cents for row in totals_df.collect()
    }
    assert 0 < actual_shuffle.bytes < 2 * baseline_shuffle.bytes


def test_groups_are_not_split_across_batches(spark):
    amounts_df = spark.range(360_000).selectExpr(
        "id DIV 6 AS key", "1 + id % 6 AS cents", "1L AS no", "id AS turn"
    )
    totals_df = spark.range(60_000).selectExpr("id AS key", "21L AS cents", "1L AS no")
    assert exact_sums(totals_df, amounts_df, ["key"]).count() == 360_000


def test_int64_overflow_does_not_produce_false_match():
    def build_items(cents, count):
        return ItemArrays(
            np.zeros(count, np.int64), np.full(count, cents), np.arange(1, count + 1)
        )

    amount = 9 * 10**17
    assert (
        match_nearby_sums(build_items(22 * amount - 2**64, 1), build_items(amount, 22))
        == -1
    ).all()


@pytest.mark.parametrize("outliers", [[], [10**15, 3 - 10**15, 64, -128]])
def test_bitmaps_and_sorted_sums_select_same_subsets(monkeypatch, outliers):
    rng, cases = random.Random(4), []
    for max_amount in rng.choices([5, 60, 700, 5000], k=200):
        amounts = [
            rng.randint(-max_amount // 2, max_amount) or 1
            for _ in range(rng.randint(0, 22))
        ] + outliers
        subset_totals = (
            sum(amount for amount in amounts if rng.random() < 0.4) for _ in range(3)
        )
        cases.append(
            ([total + rng.choice([0, 0, 1]) or 1 for total in subset_totals], amounts)
        )
    results = []
    for bitmap_threshold in (2, 10**9):
        monkeypatch.setattr(sum_sets, "_FEWEST_IN_BITMAP", bitmap_threshold)
        results.append([list(search_subsets(*case)) for case in cases])
    assert results[0] == results[1]


def test_duplicate_amount_numbering_matches_with_and_without_bucketing(
    spark, messy_dir, monkeypatch
):
    expected = collect_multiset(vouchers.voucher_payment_allocation(spark, messy_dir))
    monkeypatch.setattr(vouchers, "_ROWS_PER_WINDOW", 1)
    assert (
        collect_multiset(vouchers.voucher_payment_allocation(spark, messy_dir))
        == expected
    )
