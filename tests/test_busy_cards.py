"""Tests that double charge detection shuffles each row once, regardless of how many duplicates it has."""

import pytest

from tests.support.chain import RetailChainBuilder, january_timestamp
from tests.support.tables import assert_matches_sql, collect_multiset
from tests.test_plans import get_physical_plan
from tillproof.operators import skew
from tillproof.plans.cards import double_charges


def test_charges_are_shuffled_once(spark, messy_dir):
    double_charges_df = double_charges(spark, messy_dir)
    assert get_physical_plan(double_charges_df).count("Exchange") == 1
    assert_matches_sql(double_charges_df, double_charges, messy_dir)


@pytest.mark.parametrize("hot_rows, merged_first", [(50_000, False), (4, True)])
def test_duplicate_and_incomplete_rows_are_not_counted_as_charges(
    spark, tmp_path, monkeypatch, hot_rows, merged_first
):
    monkeypatch.setattr(skew, "_HOT_ROWS", hot_rows)
    chain = RetailChainBuilder("A")
    # A time bucket boundary falls on the hour, between "a" and "b".
    for txn_ref, seconds, copies in [
        ("a", -10, 2),
        (None, -5, 2),
        ("b", 0, 4),
        ("c", 0, 2),
        ("", 5, 2),
        ("b", 9, 1),
    ]:
        for _ in range(copies):
            chain.payment("A", 1, 5, txn_ref, seconds=seconds, card_token="k")
    for terminal, card_token, amount in [
        (None, "k", 5),
        ("A", None, 5),
        ("A", "k", -5),
        ("A", "k", "-"),
    ]:
        for txn_ref in ("x", "y"):
            chain.payment(terminal, 1, amount, txn_ref, card_token=card_token)
    double_charges_df = double_charges(spark, chain.write(tmp_path))
    assert ("HashAggregate" in get_physical_plan(double_charges_df)) == merged_first
    assert collect_multiset(double_charges_df) == {
        ("A", "k", january_timestamp(1), 5, "b", "a", 10): 1,
        ("A", "k", january_timestamp(1), 5, "c", "b", 0): 1,
        ("A", "k", january_timestamp(1, seconds=9), 5, "b", "c", 9): 1,
    }


def test_empty_table_has_no_double_charges(spark, tmp_path):
    assert double_charges(spark, RetailChainBuilder().write(tmp_path)).isEmpty()
