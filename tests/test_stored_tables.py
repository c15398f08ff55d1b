"""Test that jobs that persist tables are idempotent, resumable and independent of input order."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.chain import RetailChainBuilder, january_date, january_timestamp
from tests.support.seven_stores import DAY, build_table_rows
from tests.support.tables import assert_matches_sql, collect_multiset, write_tables
from tests.support.traffic import scanned
from tillproof.errors import InputError
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.plans import history, payment_tables, quarantine
from tillproof.sinks.tables import write_table
from tillproof.sources.tables import read_tables


def list_files_by_partition(table_path):
    return {
        partition.name[-10:]: sorted(partition.glob("*.parquet"))
        for partition in Path(table_path).glob("business_day=*")
    }


def test_rerunning_a_day_overwrites_only_its_partition(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **build_table_rows())
    output_dir = str(tmp_path / "out")
    history.reconcile_all_days(spark, data_dir, output_dir)
    before = list_files_by_partition(f"{output_dir}/report")
    write_tables(data_dir, card_net=build_table_rows()["card_net"][:2])
    rerun_df = history.reconcile_all_days(
        spark, data_dir, output_dir, first_day=DAY, last_day=DAY
    )
    after = list_files_by_partition(f"{output_dir}/report")
    assert [day for day in sorted(after) if after[day] != before[day]] == [
        "2023-12-28"
    ] and len(after) == 3
    assert collect_multiset(
        rerun_df.filter("store = 'ALPHA'").select("business_day", "card_net_total")
    ) == {(DAY, 200): 1}


def test_partition_is_cleared_when_its_source_rows_are_removed(spark, tmp_path):
    rows = build_table_rows()
    output_dir = str(tmp_path / "out")
    history.reconcile_all_days(
        spark, write_tables(tmp_path / "first", **rows), output_dir
    )
    corrected_dir = write_tables(
        tmp_path / "second", **rows | {"card_net": [], "finance": []}
    )
    days_df = history.reconcile_all_days(spark, corrected_dir, output_dir).select(
        "business_day"
    )
    assert set(collect_multiset(days_df)) == {(DAY,), (date(2023, 12, 29),)}


def test_resumed_backfill_processes_only_remaining_days(spark, messy_dir, tmp_path):
    history.reconcile_all_days(spark, messy_dir, str(tmp_path), last_day=DAY)
    completed_partitions = list_files_by_partition(tmp_path / "report")
    resumed_df = history.reconcile_all_days(
        spark, messy_dir, str(tmp_path), resume=True
    )
    assert_matches_sql(resumed_df, history.reconcile_all_days, messy_dir)
    assert all(
        list_files_by_partition(tmp_path / "report")[day] == files
        for day, files in completed_partitions.items()
    )


def test_restatement_matches_backfill_and_is_idempotent(spark, messy_dir, tmp_path):
    history.late_data_restatement(spark, messy_dir, str(tmp_path))
    before = list_files_by_partition(tmp_path / "report")
    changes_df = history.late_data_restatement(spark, messy_dir, str(tmp_path))
    assert_matches_sql(changes_df, history.late_data_restatement, messy_dir)
    stored_df = spark.read.parquet(f"{tmp_path}/report").selectExpr(
        "business_day", "* EXCEPT (business_day)"
    )
    assert_matches_sql(stored_df, history.reconcile_all_days, messy_dir)
    unchanged_day = min(before)
    assert (
        list_files_by_partition(tmp_path / "report")[unchanged_day]
        == before[unchanged_day]
    )


def test_ledger_and_quarantine_row_counts_sum_to_input_after_rerun(
    spark, messy, messy_dir, tmp_path
):
    payment_tables.payment_ledger(spark, messy_dir, str(tmp_path))
    ledger_df = payment_tables.payment_ledger(spark, messy_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable_dates")
    combined_df = ledger_df.select("feed").union(quarantined_df.select("feed"))
    assert collect_multiset(combined_df) == {
        (feed,): len(messy[feed]) for feed in PROVIDERS
    }
    assert (
        not quarantined_df.isEmpty()
        and len(list_files_by_partition(tmp_path / "ledger")) > 13
    )


def test_upserts_are_order_independent_and_recover_from_failure(
    spark, messy_dir, tmp_path, monkeypatch
):
    payments_df = payments(
        read_tables(spark, messy_dir, *PROVIDERS), "txn_ref", "received_at"
    )
    rows = payments_df.collect()
    table = payment_tables.LatestPaymentsTable(spark, str(tmp_path))
    original_overwrite = payment_tables.overwrite_partitions

    def upsert_batch(batch_index):
        table.upsert(
            spark.createDataFrame(rows[batch_index::3], payments_df.schema),
            f"00{batch_index}",
        )

    def fail_on_latest_write(df, path, *columns):
        if path.endswith("/latest"):
            raise OSError("stopped")
        original_overwrite(df, path, *columns)

    upsert_batch(2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(payment_tables, "overwrite_partitions", fail_on_latest_write)
        upsert_batch(0)
    for batch_index in (1, 0, 2):
        upsert_batch(batch_index)
    assert_matches_sql(table.read(), payment_tables.merge_resent_payments, messy_dir)
    assert spark.read.parquet(f"{tmp_path}/unreferenced").count() == sum(
        row.txn_ref is None for row in rows
    )


def test_incremental_merge_processes_only_new_rows(spark, messy, tmp_path):
    def write_feeds(date_filter):
        feeds = {
            feed: [row for row in messy[feed] if date_filter(row["received_at"].date())]
            for feed in PROVIDERS
        }
        return write_tables(tmp_path / "in", **feeds)

    merge = payment_tables.merge_resent_payments
    output_dir = str(tmp_path / "out")
    merge(spark, write_feeds(lambda day: day.year < 2024), output_dir)
    data_dir = write_feeds(lambda day: day.year >= 2024)
    assert_matches_sql(merge(spark, data_dir, output_dir), merge, data_dir)
    assert_matches_sql(
        merge(spark, data_dir, output_dir, cutoff=datetime(2023, 12, 25)),
        merge,
        data_dir,
    )


def test_merge_includes_late_rows_with_earlier_or_equal_timestamps(
    spark, messy, tmp_path
):
    merge = payment_tables.merge_resent_payments
    shuffled = {
        feed: random.Random(8).sample(messy[feed], len(messy[feed]))
        for feed in PROVIDERS
    }
    for batch_index in (0, 1, 2, 1):
        data_dir = write_tables(
            tmp_path / "in",
            **{feed: rows[batch_index::3] for feed, rows in shuffled.items()},
        )
        merged_df = merge(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(merged_df, merge, data_dir)


def test_each_merge_step_scans_only_its_own_rows(spark, tmp_path):
    chain = RetailChainBuilder("A")
    for number in range(1000):
        chain.payment("A", 1 + number % 2, 5, f"ref-{number}" if number % 25 else None)
    data_dir = chain.write(tmp_path / "in")
    with scanned(spark) as scan_metrics:
        payment_tables.merge_resent_payments(
            spark, data_dir, str(tmp_path / "out"), cutoff=january_timestamp(2)
        )
    # The input, its staged copy and the summaries are scanned once; pre-cutoff rows are rescanned for their references.
    assert 1000 <= scan_metrics.rows <= 3500


def test_cohort_resent_in_the_same_batch_is_built_once(spark, tmp_path):
    chain = RetailChainBuilder("A")
    for number in range(1000):
        chain.payment("A", 1, 5, f"ref-{number}")
    chain.payment("A", 2, 6, "ref-0")
    data_dir = chain.write(tmp_path / "in")
    with scanned(spark) as scan_metrics:
        merged_df = payment_tables.merge_resent_payments(
            spark, data_dir, str(tmp_path / "out"), cutoff=january_timestamp(2)
        )
    # One scan each of the input, its staged copy, the stored references and the summaries.
    assert 1000 <= scan_metrics.rows < 4100
    assert_matches_sql(merged_df, payment_tables.merge_resent_payments, data_dir)


def test_cohorts_affected_only_by_pre_cutoff_rows_are_rebuilt_after_failure(
    spark, tmp_path, monkeypatch
):
    merge = payment_tables.merge_resent_payments
    output_dir = str(tmp_path / "out")
    first_batch = RetailChainBuilder("A")
    second_batch = RetailChainBuilder()
    first_batch.payment("A", 1, 5, "old")
    for day, amount, txn_ref in [
        (1, 6, "old"),
        (1, 6, "old"),
        (1, 7, "early"),
        (1, 8, None),
        (2, 9, "late"),
    ]:
        second_batch.payment(None, day, amount, txn_ref)

    def fail_write(*_):
        raise OSError("stopped")

    merge(spark, first_batch.write(tmp_path / "in"), output_dir, january_timestamp(2))
    data_dir = second_batch.write(tmp_path / "in")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(payment_tables, "overwrite_partitions", fail_write)
        merge(spark, data_dir, output_dir, january_timestamp(2))
    assert_matches_sql(
        merge(spark, data_dir, output_dir, january_timestamp(2)), merge, data_dir
    )
    assert spark.read.parquet(f"{output_dir}/latest").count() == 3
    assert spark.read.parquet(f"{output_dir}/unreferenced").count() == 1


@pytest.mark.parametrize("cutoff_day, parts", [(1, ["late"]), (2, ["early", "late"])])
def test_duplicates_and_rows_missing_reference_or_timestamp_go_to_correct_delivery(
    spark, tmp_path, cutoff_day, parts
):
    chain = RetailChainBuilder("A")
    for day, amount, txn_ref in [
        (1, 5, "a"),
        (1, 5, "a"),
        (2, 6, "a"),
        (1, 7, None),
        (1, 7, None),
        (2, 8, "N/A"),
    ]:
        chain.payment("A", day, amount, txn_ref)
    chain.payment(None, 1, 9, "untimed", received_at=None)
    output_dir = str(tmp_path / "out")
    merged_df = payment_tables.merge_resent_payments(
        spark, chain.write(tmp_path / "in"), output_dir, january_timestamp(cutoff_day)
    )
    assert collect_multiset(merged_df) == {
        ("card_net", "a", "A", january_date(2), 6, january_timestamp(2), 3, True): 1,
        ("card_net", "untimed", None, january_date(1), 9, None, 1, False): 1,
    }
    delivery_names = [f"batch-00000000-{part}" for part in parts]
    assert (
        payment_tables.LatestPaymentsTable(spark, output_dir).deliveries()
        == delivery_names
    )
    assert collect_multiset(spark.read.parquet(f"{output_dir}/unreferenced")) == {
        (
            "card_net",
            "A",
            january_date(1),
            january_timestamp(1),
            7,
            None,
            january_timestamp(1),
            delivery_names[0],
        ): 2,
        (
            "card_net",
            "A",
            january_date(2),
            january_timestamp(2),
            8,
            None,
            january_timestamp(2),
            delivery_names[-1],
        ): 1,
    }


def test_empty_files_do_not_create_a_delivery(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert payment_tables.merge_resent_payments(
        spark, write_tables(tmp_path / "in"), output_dir
    ).isEmpty()
    assert payment_tables.LatestPaymentsTable(spark, output_dir).deliveries() == []


def test_file_that_grew_after_merge_raises_input_error(spark, messy_dir, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    payment_tables.merge_resent_payments(spark, data_dir, output_dir)
    (merged_file,), (larger_file,) = (
        Path(directory, "wallet.parquet").iterdir()
        for directory in (data_dir, messy_dir)
    )
    merged_file.write_bytes(larger_file.read_bytes())
    with pytest.raises(InputError, match="has changed since it was merged"):
        payment_tables.merge_resent_payments(spark, data_dir, output_dir)


def test_accepted_and_quarantined_rows_together_equal_input(spark, messy_dir, tmp_path):
    quarantine.quarantine_bad_values(spark, messy_dir, str(tmp_path))
    for name, raw_df in read_tables(spark, messy_dir, *quarantine.CHECKS).items():
        written_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert collect_multiset(written_df.select(raw_df.columns)) == collect_multiset(
            raw_df
        )
        verdicts_df = written_df.selectExpr("verdict", "size(problems) > 0")
        assert set(collect_multiset(verdicts_df)) == {
            ("accepted", False),
            ("quarantined", True),
        }


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "settled.csv").write_text("not ours")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "settled.csv").read_text() == "not ours"
