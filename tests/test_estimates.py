"""Validate approximate aggregates against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support.tables import collect_multiset, query_rows, write_tables
from tillproof.models import forecast, linkage, risk, segments
from tillproof.plans import monitoring
from tillproof.sources.tables import SCHEMAS

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["messy_dir", "sample_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def write_modified_copy(source_dir, target_dir, table, get_overrides):
    rows = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    return write_tables(
        target_dir, **rows | {table: [row | get_overrides(row) for row in rows[table]]}
    )


@parametrize_datasets
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sorted_amounts_sql = "SELECT feed, business_day, list(amount ORDER BY amount) FROM payments GROUP BY ALL"
    amounts_by_group = {
        row[:2]: row[2] for row in query_rows(data_dir, sorted_amounts_sql)
    }
    actual = monitoring.approx_payment_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*key, len(amounts)) for key, amounts in amounts_by_group.items()
    }
    for row in actual:
        amounts, tolerance = amounts_by_group[row[:2]], 0.005 * row.payments + 1
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.payments
                <= max_rank + tolerance
            )


@parametrize_datasets
def test_active_counts_are_within_five_percent(spark, data_dir, tmp_path):
    exact_counts_sql = """
        SELECT feed, grain,
               CASE grain WHEN 'day' THEN business_day WHEN 'week' THEN date_trunc('week', business_day)::DATE END,
               count(*), count(DISTINCT terminal), count(DISTINCT txn_ref)
        FROM payments, (VALUES ('day'), ('week'), ('all')) AS grains(grain) GROUP BY ALL"""
    expected = {
        row[:4]: tuple(pytest.approx(count, rel=0.05, abs=2) for count in row[4:])
        for row in query_rows(data_dir, exact_counts_sql)
    }
    counts_df = monitoring.approx_active_counts(spark, data_dir, str(tmp_path))
    assert {row[:4]: row[4:] for row in counts_df.collect()} == expected
    assert all("activity_sketches" in path for path in counts_df.inputFiles())


@parametrize_datasets
def test_busiest_terminals_include_heavy_hitters_and_exclude_low_volume(
    spark, data_dir
):
    counts = Counter(
        query_rows(
            data_dir, "SELECT feed, terminal FROM payments WHERE terminal IS NOT NULL"
        )
    )
    feed_counts = Counter(feed for feed, _ in counts.elements())
    actual = {
        row[:2]: row
        for row in monitoring.approx_busiest_terminals(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * feed_counts[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row.feed_payments == feed_counts[row.feed]
        assert (
            abs(row.payments - counts[key]) <= 0.005 * row.feed_payments <= counts[key]
        )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    daily_receipts_sql = "SELECT store, business_day, sum(amount) FROM payments WHERE store IS NOT NULL GROUP BY ALL"
    receipts = Counter(
        {row[:2]: row[2] for row in query_rows(sample_dir, daily_receipts_sql)}
    )
    predictions = forecast.receipts_forecast(spark, sample_dir).collect()
    stores = {
        store
        for store, day in receipts
        if date(2023, 12, 11) <= day <= date(2023, 12, 31)
    }
    forecast_days = [date(2024, 1, day) for day in range(1, 8)]
    assert sorted((*row[:2], row.actual) for row in predictions) == sorted(
        (store, day, receipts[store, day]) for store in stores for day in forecast_days
    )
    forecast_error = sum(abs(row.forecast - float(row.actual)) for row in predictions)
    baseline_error = sum(
        abs(receipts[row.store, row.business_day - timedelta(days=7)] - row.actual)
        for row in predictions
    )
    assert forecast_error < 0.85 * float(baseline_error)


def test_forecast_ignores_days_outside_training_window(spark, messy_dir, tmp_path):
    def inflate_non_training_amount(row):
        return (
            {}
            if date(2023, 12, 11) <= row["file_day"] <= date(2023, 12, 31)
            else {"domestic_amt": "777777"}
        )

    modified_dir = write_modified_copy(
        messy_dir, tmp_path, "card_split", inflate_non_training_amount
    )
    before, after = (
        collect_multiset(forecast.receipts_forecast(spark, input_dir).drop("actual"))
        for input_dir in (messy_dir, modified_dir)
    )
    assert before == after and np.isfinite([row[2] for row in before]).all()


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@parametrize_datasets
def test_risk_auc_meets_delay_baseline_within_tolerance(spark, data_dir, tmp_path):
    holdout_sql = """
        SELECT tender_id, epoch(received_at - billdate),
               txn_ref NOT IN (SELECT txn_ref FROM payments WHERE txn_ref IS NOT NULL)
        FROM tenders WHERE txn_ref IS NOT NULL AND business_day BETWEEN '2023-12-25' AND '2023-12-31'"""
    ids, delays, labels = zip(*sorted(query_rows(data_dir, holdout_sql)))
    predictions = sorted(
        risk.unsettled_tender_risk(spark, data_dir, str(tmp_path)).collect()
    )
    assert [(row.tender_id, row.unsettled) for row in predictions] == list(
        zip(ids, labels)
    )
    assert (
        all(0 <= row.risk <= 1 for row in predictions)
        and len(list(tmp_path.glob("model-*/metadata"))) == 1
    )
    assert (
        roc_auc([row.risk for row in predictions], labels)
        >= roc_auc(delays, labels) - 0.03
    )


@parametrize_datasets
def test_learned_linkage_meets_unique_amount_baseline(spark, data_dir):
    candidate_refs = defaultdict(set)
    for *key, txn_ref in query_rows(
        data_dir, "SELECT store, business_day, amount, txn_ref FROM payments"
    ):
        if key[0] is not None and txn_ref is not None:
            candidate_refs[tuple(key)].add(txn_ref)
    holdout_sql = "SELECT tender_id, txn_ref, store, business_day, amount FROM tenders WHERE business_day >= '2024-01-01'"
    tenders = query_rows(data_dir, holdout_sql)
    ground_truth = {row[0]: row[1] for row in tenders}
    predictions = linkage.learned_tender_linkage(spark, data_dir).collect()
    assert sorted(row.tender_id for row in predictions) == sorted(ground_truth)
    assert all(
        row.confidence is None if row.linked_ref is None else 0 <= row.confidence <= 1
        for row in predictions
    )
    labeled_links = [
        row for row in predictions if row.linked_ref and ground_truth[row.tender_id]
    ]
    correct_count = sum(
        row.linked_ref == ground_truth[row.tender_id] for row in labeled_links
    )
    assert correct_count >= sum(candidate_refs[row[2:]] == {row[1]} for row in tenders)
    if len(labeled_links) > 1000:
        assert correct_count / len(labeled_links) > 0.95
        assert correct_count / len(labeled_links) == pytest.approx(
            np.mean([row.confidence for row in labeled_links]), abs=0.02
        )


def test_holdout_references_do_not_leak_into_linkage(spark, messy_dir, tmp_path):
    def overwrite_holdout_ref(row):
        return (
            {"txn_ref": "r1"}
            if row["billdate"] and row["billdate"] >= datetime(2024, 1, 1)
            else {}
        )

    modified_dir = write_modified_copy(
        messy_dir, tmp_path, "pos_tender", overwrite_holdout_ref
    )
    assert collect_multiset(
        linkage.learned_tender_linkage(spark, messy_dir)
    ) == collect_multiset(linkage.learned_tender_linkage(spark, modified_dir))


@parametrize_datasets
def test_stores_are_assigned_to_nearest_segment_centroid(spark, data_dir):
    share_exprs = ", ".join(
        f"avg((feed || '_share' = '{name}')::INTEGER)"
        for name in segments.SHARE_COLUMNS
    )
    expected = sorted(
        query_rows(
            data_dir,
            f"SELECT store, {share_exprs} FROM payments WHERE store IS NOT NULL GROUP BY store",
        )
    )
    actual = sorted(segments.store_payment_segments(spark, data_dir).collect())
    features = np.array([row[1:5] for row in actual])
    labels = np.array([row.segment for row in actual])
    assert [row.store for row in actual] == [row[0] for row in expected]
    assert np.allclose(features, [row[1:] for row in expected]) and set(labels) == {
        0,
        1,
        2,
        3,
    }
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98


@pytest.mark.parametrize("mixes", [1, 3, 4])
def test_assigns_one_segment_per_payment_mix_up_to_cluster_count(spark, mixes):
    shares = [0.0] * 200 + [0.001, 0.002, 1.0][: mixes - 1]
    stores_df = spark.createDataFrame(
        [(share, 1 - share, 0.0, 0.0) for share in shares], segments.SHARE_COLUMNS
    )
    segments_df = segments.with_segments(stores_df, 4, seed=1).distinct()
    assert sorted(row.segment for row in segments_df.collect()) == list(range(mixes))
