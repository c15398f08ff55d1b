"""Tests that matching tenders by reference shuffles each payment once, even when the join key is skewed."""

import re

import pytest

from tests.support.chain import RetailChainBuilder
from tests.support.tables import assert_matches_sql, collect_multiset, write_tables
from tests.test_plans import NO_AUTO_BROADCAST_CONF, get_physical_plan
from tillproof.operators import skew
from tillproof.plans.matching import match_tenders_by_reference
from tillproof.session import using_settings


def test_tenders_and_payments_are_shuffled_by_reference_once_each(spark, messy_dir):
    with using_settings(spark, NO_AUTO_BROADCAST_CONF):
        matches_df = match_tenders_by_reference(spark, messy_dir)
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((\S*txn_ref)", get_physical_plan(matches_df)
        )
        assert sorted(shuffle_keys) == ["coalesce(txn_ref", "txn_ref"]
        assert_matches_sql(matches_df, match_tenders_by_reference, messy_dir)


def test_unmatched_tenders_are_spread_across_partitions(spark, tmp_path):
    chain = RetailChainBuilder("A")
    for i in range(600):
        chain.tender("A", 1, 10, f"ref-{i}" if i % 2 else None)
    chain.payment("A", 1, 10, "ref-1")
    with using_settings(
        spark,
        NO_AUTO_BROADCAST_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        matches_df = match_tenders_by_reference(spark, chain.write(tmp_path))
        rows_per_partition = collect_multiset(
            matches_df.selectExpr("spark_partition_id()", "paid_store").filter(
                "paid_store IS NULL"
            )
        )
    assert (
        sum(rows_per_partition.values()) == 599
        and max(rows_per_partition.values()) < 280
    )


@pytest.mark.parametrize("hot_rows, most_listed", [(50_000, 1000), (3, 1000), (1, 1)])
def test_edge_case_matches_are_independent_of_hot_keys(
    spark, tmp_path, monkeypatch, hot_rows, most_listed
):
    monkeypatch.setattr(skew, "_HOT_ROWS", hot_rows)
    monkeypatch.setattr(skew, "_MOST_LISTED", most_listed)
    chain = RetailChainBuilder("A", "B")
    for txn_ref in (None, "", "0", "0", "0", "unlisted"):
        chain.tender("A", 1, 10, txn_ref)
    chain.tender("A", 1, 10, "0", tender_id=2)
    chain.tender("A", 1, 10, "plain", admsite_code=None)
    chain.tender("A", 1, 10, "plain", baseamt=None)
    # The first two tenders have no payment, and their IDs collide with a reference and a terminal ID.
    chain.listing("1", "B")
    for terminal, txn_ref, hour in [
        ("B", "0", 13),
        ("A", "0", 12),
        ("A", "0", 12),
        ("A", "", 12),
        ("A", None, 12),
    ]:
        chain.payment(terminal, 1, 10, txn_ref, hour)
    chain.payment(None, 1, 10, "unlisted")
    chain.payment("A", 1, 10, "plain")
    assert collect_multiset(
        match_tenders_by_reference(spark, chain.write(tmp_path))
    ) == {
        (0, "A", "no_reference", None, None, None): 1,
        (1, "A", "unsettled", None, None, None): 1,
        (2, "A", "matched", "card_net", "A", 10): 2,
        (3, "A", "matched", "card_net", "A", 10): 1,
        (4, "A", "matched", "card_net", "A", 10): 1,
        (5, "A", "other_store", "card_net", None, 10): 1,
        (7, None, "other_store", "card_net", "A", 10): 1,
        (8, "A", "amount_differs", "card_net", "A", 10): 1,
    }


def test_hot_reference_tenders_are_spread_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_HOT_ROWS", 100)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    chain = RetailChainBuilder("A")
    chain.payment("A", 1, 10, "filler")
    for _ in range(1500):
        chain.tender("A", 1, 10, "filler")
    tenders = chain.rows.pop("pos_tender")
    data_dir = chain.write(tmp_path)
    for file_index in range(3):
        write_tables(data_dir, pos_tender=tenders[file_index::3])
    with using_settings(spark, skew_join_conf):
        matches = (
            match_tenders_by_reference(spark, data_dir)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert [row.status for row in matches] == ["matched"] * 1500
    assert len({row.task for row in matches}) > 1


def test_only_high_frequency_keys_are_hot(spark):
    df = spark.range(600_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'filler' WHEN 1 THEN string(id) END AS key"
    )
    is_hot = skew.is_hot_key(df, "key")
    assert collect_multiset(df.filter(is_hot).distinct()) == {("filler",): 1}
    assert df.filter(~is_hot).count() == 400_000


def test_empty_tables_produce_no_matches(spark, tmp_path):
    assert match_tenders_by_reference(
        spark, RetailChainBuilder().write(tmp_path)
    ).isEmpty()
