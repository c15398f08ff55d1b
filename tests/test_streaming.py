"""Test that streaming results are independent of arrival order, batch size and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tests.support.seven_stores import DAY, build_landing_files, write_landing_files
from tests.support.tables import collect_multiset, write_tables
from tillproof.plans import deliveries
from tillproof.streaming import alerts, intake, live_totals, repeats

START = datetime(2024, 1, 1)


@pytest.fixture
def run_and_stop(monkeypatch):
    """Return a runner that makes a job fail after it writes a micro-batch but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, apply_batch):
        def apply_and_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise OSError("stopped on purpose")

        return original_foreach_batch(writer, apply_and_fail)

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job(*args)

    return run


def make_card_payment(hours, txn_ref=None):
    timestamp = START + timedelta(hours=hours)
    return {
        "tid": "1",
        "tran_date": str(timestamp),
        "txn_ref": txn_ref,
        "received_at": timestamp,
    }


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def write_tender():
        tender = {
            "admsite_code": 1,
            "mopdesc": "Credit Card",
            "baseamt": Decimal(5),
            "billdate": START,
        }
        write_tables(
            data_dir, pos_tender=[tender | {"received_at": START + timedelta(hours=2)}]
        )

    data_dir = write_tables(
        tmp_path / "in", sites=[{"site_code": 1, "shrtname": "ALPHA"}]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live_totals.stream_hourly_tenders,
            spark,
            data_dir,
            str(tmp_path / "out"),
            every_seconds=1,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for _ in range(2):
                write_tender()
                query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().collect() == [("ALPHA", START, 2, 10, 2)]


@pytest.mark.parametrize(
    "job",
    [
        live_totals.stream_reconciliation,
        repeats.stream_drop_repeated_payments,
        alerts.stream_unsettled_tenders,
        alerts.stream_terminal_silences,
    ],
)
def test_micro_batch_is_read_once(spark, tmp_path, monkeypatch, job):
    rows_read, original_stop = [], StreamingQuery.stop

    def count_and_stop(query):
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", count_and_stop)
    job(
        spark,
        write_tables(
            tmp_path,
            card_net=[make_card_payment(hour, f"r{hour}") for hour in range(10)],
        ),
    )
    assert rows_read == [10]


def test_alert_fires_only_after_deadline_and_can_be_retracted(spark, tmp_path):
    def ingest_and_get_alerts(**rows):
        data_dir = write_tables(tmp_path / "in", **rows)
        return alerts.stream_unsettled_tenders(
            spark, data_dir, str(tmp_path / "out")
        ).collect()

    tender = {
        "tender_id": 1,
        "mopdesc": "Credit Card",
        "baseamt": Decimal(5),
        "billdate": START,
        "txn_ref": "r",
    }
    assert (
        ingest_and_get_alerts(
            pos_tender=[tender],
            card_net=[make_card_payment(-1, "r"), make_card_payment(72)],
        )
        == []
    )
    assert ingest_and_get_alerts(card_net=[make_card_payment(500, "r")]) == [
        (1, None, "r", 5, START + timedelta(hours=72))
    ]
    assert ingest_and_get_alerts(card_net=[make_card_payment(72, "r")]) == []


def test_late_payments_split_and_remove_an_inactivity_gap(spark, tmp_path):
    def ingest_and_get_gaps(*hours):
        data_dir = write_tables(
            tmp_path / "in", card_net=[make_card_payment(hour) for hour in hours]
        )
        gaps = alerts.stream_terminal_silences(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
        return sorted(
            [(timestamp - START) / timedelta(hours=1) for timestamp in row[2:]]
            for row in gaps
        )

    assert ingest_and_get_gaps(0, 100, 148) == [[0, 100]]
    assert ingest_and_get_gaps(50) == [[0, 50], [50, 100]]
    assert ingest_and_get_gaps(2, 98) == []


def test_single_terminal_batch_rewrites_only_its_bucket(spark, tmp_path):
    def ingest_and_snapshot_output(payments):
        data_dir = write_tables(tmp_path / "in", card_net=payments)
        gap_count = alerts.stream_terminal_silences(
            spark, data_dir, str(tmp_path / "out")
        ).count()
        return gap_count, set((tmp_path / "out").rglob("*.parquet"))

    gaps_before, files_before = ingest_and_snapshot_output(
        [
            make_card_payment(hour) | {"tid": str(tid)}
            for tid in range(40)
            for hour in (0, 90)
        ]
    )
    gaps_after, files_after = ingest_and_snapshot_output([make_card_payment(45)])
    assert (gaps_before, gaps_after) == (40, 39)
    changed_buckets = {
        part
        for path in files_before ^ files_after
        for part in path.parts
        if part.startswith("bucket=")
    }
    assert len(changed_buckets) == 1 and len(files_before & files_after) > 20


@pytest.mark.parametrize("files_per_batch", [None, 4])
def test_batch_and_stream_discover_all_files_regardless_of_name_or_size(
    spark, tmp_path, files_per_batch
):
    content = b"TID,Tran Date,Net Amount\n1,2023-12-28,1\n"
    findings = dict.fromkeys(
        ["n/a.csv", "n/_b 1%+.csv", "n/_c=~.csv", "_old/.sub/d.csv"], "ok"
    )
    findings |= {
        "n/empty.csv": "missing_headers",
        "n/.empty.csv": "missing_headers",
        "n/e._COPYING_": "bad_extension",
    }
    files = {
        f"card_net/{name}": b"" if "empty" in name else content for name in findings
    }
    landing_dir = write_landing_files(tmp_path / "drop zone", files)
    output_dir = str(tmp_path / "out")
    assert intake.stream_file_intake(
        spark, landing_dir, output_dir, files_per_batch
    ).collect() == [("card_net", None, 7, 4, 4)]
    for audit_df in (
        deliveries.audit_feed_files(spark, landing_dir),
        spark.read.parquet(f"{output_dir}/files"),
    ):
        assert sorted(audit_df.select("file_path", "finding").collect()) == sorted(
            zip(files, findings.values())
        )


def test_running_intake_detects_hidden_file_with_no_other_new_files(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    list_files = intake.landed_files
    arrivals = [
        {},
        {"card_net/n/_a.csv": b"TID,Tran Date,Net Amount\n1,2023-12-28,1\n"},
        {},
    ]

    def write_and_list_files(*args, **kwargs):
        if not arrivals:
            raise OSError("stopped on purpose")
        write_landing_files(landing_dir, arrivals.pop(0))
        return list_files(*args, **kwargs)

    landing_dir.mkdir()
    monkeypatch.setattr(intake, "landed_files", write_and_list_files)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        intake.stream_file_intake(spark, str(landing_dir), output_dir, every_seconds=1)
    assert spark.read.parquet(f"{output_dir}/files").select(
        "file_path", "records"
    ).collect() == [("card_net/n/_a.csv", 1)]


def test_file_intake_returns_no_rows_for_empty_landing_dir(spark, tmp_path):
    assert intake.stream_file_intake(spark, str(tmp_path)).collect() == []


def test_file_intake_loads_each_file_once(spark, tmp_path, run_and_stop):
    files = build_landing_files()
    output_dir = str(tmp_path / "out")
    journal = files.pop("journal/north/ledger 28-12-23.csv")
    landing_dir = write_landing_files(tmp_path / "in", files)
    intake.stream_file_intake(spark, landing_dir, output_dir)
    write_landing_files(
        landing_dir,
        {
            f"journal/north/2023-12-28/{name}": journal
            for name in ("a.csv", "copy.csv", "wrong.txt")
        },
    )
    run_and_stop(intake.stream_file_intake, spark, landing_dir, output_dir)
    assert set(
        collect_multiset(intake.stream_file_intake(spark, landing_dir, output_dir))
    ) == {
        ("card_net", None, 1, 1, 7),
        ("card_split", DAY, 1, 1, 6),
        ("card_split", DAY - timedelta(days=1), 1, 1, 1),
        ("wallet", DAY, 1, 1, 9),
        ("journal", DAY, 3, 2, 12),
        ("finance", None, 1, 1, 3),
        ("master", None, 2, 2, 17),
    }
    assert spark.read.parquet(f"{output_dir}/journal").count() == 12
    rejected_df = spark.read.parquet(f"{output_dir}/files").filter("finding <> 'ok'")
    assert collect_multiset(rejected_df.select("file_path", "finding")) == {
        ("journal/north/2023-12-28/wrong.txt", "bad_extension"): 1
    }
