"""Tests for learned record linkage in normal and high-volume stores."""

import pytest

from tests.support.tables import collect_multiset
from tests.support.traffic import shuffled
from tillproof.ledger.bookings import get_card_tenders
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.models import linkage
from tillproof.operators.running import with_neighbours
from tillproof.sources.tables import read_tables


def test_tender_and_payment_shuffle_volume_is_bounded(spark, sample_dir):
    tables = read_tables(spark, sample_dir, *PROVIDERS, "pos_tender")
    with shuffled(spark) as baseline_shuffle:
        for df in (
            get_card_tenders(tables["pos_tender"]),
            payments(tables, "txn_ref", "charged"),
        ):
            df.repartition("txn_ref").toArrow()
    with shuffled(spark) as actual_shuffle:
        linkage.learned_tender_linkage(spark, sample_dir).toArrow()
    assert 0 < actual_shuffle.bytes < 3 * baseline_shuffle.bytes


@pytest.mark.parametrize(
    "tables, rows_per_task", [("messy_dir", 1), ("sample_dir", 500)]
)
def test_links_match_with_and_without_bucketing(
    request, spark, monkeypatch, tables, rows_per_task
):
    data_dir = request.getfixturevalue(tables)
    expected = collect_multiset(linkage.learned_tender_linkage(spark, data_dir))
    monkeypatch.setattr(linkage, "_ROWS_PER_TASK", rows_per_task)
    assert collect_multiset(linkage.learned_tender_linkage(spark, data_dir)) == expected


def test_neighbours_match_with_and_without_bucketing(spark):
    df = spark.range(-40, 200).selectExpr(
        "nullif(id, 7) AS at",
        "nullif(pmod(id, 3), 2) AS key",
        "if(id % 25 = 0, id, NULL) AS mark",
    )
    unbucketed_df, bucketed_df = (
        with_neighbours(df, {"mark": "mark"}, "at", bits, ["key"], "mark")
        for bits in (None, 3)
    )
    assert unbucketed_df.count() == 159 and collect_multiset(
        unbucketed_df
    ) == collect_multiset(bucketed_df.select(*unbucketed_df.columns))
