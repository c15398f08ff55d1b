"""Tests for the daily reconciliation report built from tables, landing files and POS data."""

import json
import logging
import uuid
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.seven_stores import (
    DAY,
    DISCREPANCIES_CSV,
    REPORT_CSV,
    build_landing_files,
    write_landing_files,
    build_table_rows,
)
from tests.support.tables import write_tables
from tests.support.workbooks import build_workbook
from tillproof.cli import build_parser, main
from tillproof.errors import InputError
from tillproof.jobs import JOBS
from tillproof.plans import controls, daily


@pytest.fixture(scope="module")
def day_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("day"), **build_table_rows())


def status(output_dir):
    return json.loads((output_dir / "status.json").read_text())


def read_report_csv(output_dir):
    return (output_dir / "report.csv").read_text(encoding="utf-8")


def test_cli_publishes_expected_report_idempotently(spark, day_dir, tmp_path):
    (tmp_path / "report.csv").write_text("an older and much longer report\n" * 100)
    (tmp_path / "notes.txt").write_text("not ours")
    for _ in range(2):
        assert (
            main(
                [
                    "daily_reconciliation",
                    day_dir,
                    "--output-dir",
                    str(tmp_path),
                    "--day",
                    "2023-12-28",
                ]
            )
            == 0
        )
        assert read_report_csv(tmp_path) == REPORT_CSV
    assert (tmp_path / "discrepancies.csv").read_text() == DISCREPANCIES_CSV
    assert status(tmp_path) == {
        "severity": "success",
        "message": "Report for 2023-12-28 written. 2 store(s) differ.",
    }
    output_names = {
        path.name for path in tmp_path.iterdir() if not path.name.endswith(".crc")
    }
    assert output_names == {
        "report.csv",
        "discrepancies.csv",
        "status.json",
        "unreadable_dates",
        "notes.txt",
    }


def test_every_job_has_cli_subcommand(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit):
            build_parser().parse_args([name, "--help"])
        assert f"tillproof {name}" in capsys.readouterr().out


def test_missing_ledger_can_be_treated_as_zero(spark, day_dir):
    discrepancies_df = daily.discrepancies(spark, day_dir, missing_ledger="zero")
    expected = {
        "0x2a": -5,
        "BRAVO": Decimal("30.25"),
        "CAFÉ": 15,
        "CHARLIE": -40,
        "DELTA": 20,
    }
    assert dict(discrepancies_df.select("store", "difference").collect()) == expected


def test_writes_report_and_status_for_day_without_discrepancies(
    spark, day_dir, tmp_path, caplog
):
    no_discrepancy_day = date(2023, 12, 1)
    report_df = daily.daily_reconciliation(
        spark, day_dir, str(tmp_path), no_discrepancy_day
    )
    assert {row.store for row in report_df.collect()} == {"ALPHA", "CHARLIE", "ECHO"}
    assert (
        tmp_path / "discrepancies.csv"
    ).read_text() == "store,difference,direction\n"
    assert status(tmp_path)["message"].endswith("No store differs.")
    caplog.clear()
    with caplog.at_level(logging.INFO, "tillproof"):
        assert daily.discrepancies(spark, day_dir, no_discrepancy_day).isEmpty()
    assert "No store differs." in caplog.text


def test_missing_columns_are_listed_in_error_and_no_report_is_written(
    spark, day_dir, tmp_path
):
    for table in build_table_rows().keys() - {"finance"}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{day_dir}/{table}.parquet")
    pq.write_table(
        pa.table({"invoice_date": ["28/12/2023"]}), tmp_path / "finance.parquet"
    )
    with pytest.raises(
        InputError, match="finance lacks required column.*supplier_id, invoice_amt"
    ):
        daily.daily_reconciliation(spark, str(tmp_path), str(tmp_path / "out"))
    assert status(tmp_path / "out")["severity"] == "error"
    assert not (tmp_path / "out" / "report.csv").exists()


def test_control_totals_track_wallet_amount_by_stage(spark, day_dir):
    wallet_totals_df = (
        controls.control_totals(spark, day_dir)
        .filter("feed = 'wallet'")
        .select("stage", "total")
    )
    assert dict(wallet_totals_df.collect()) == {
        "filtered": 358.25,
        "joined": 352.25,
        "grouped": 344.25,
    }


def test_landing_files_produce_same_report_as_tables(spark, day_dir, tmp_path):
    landing_dir = write_landing_files(tmp_path / "drop zone", build_landing_files())
    output_dir = tmp_path / "out"
    daily.reconcile_landed_files(
        spark, day_dir, landing_dir, str(output_dir), strict=True
    )
    assert read_report_csv(output_dir) == REPORT_CSV
    assert (output_dir / "discrepancies.csv").read_text() == DISCREPANCIES_CSV


def test_rejected_files_fail_strict_mode_and_are_otherwise_recorded(
    spark, day_dir, tmp_path
):
    invalid_files = {
        "card_net/south/x.txt": b"TID,Tran Date,Net Amount\n1001,2023-12-28,9",
        "wallet/south/empty.csv": b"",
    }
    landing_dir = write_landing_files(
        tmp_path / "landing", build_landing_files() | invalid_files
    )
    with pytest.raises(InputError, match="2 file.s. rejected"):
        daily.reconcile_landed_files(
            spark, day_dir, landing_dir, str(tmp_path), strict=True
        )
    assert not (tmp_path / "report.csv").exists()
    daily.reconcile_landed_files(spark, day_dir, landing_dir, str(tmp_path))
    assert read_report_csv(tmp_path) == REPORT_CSV
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files").select(
        "file_path", "finding"
    )
    assert dict(rejected_df.collect()) == dict(
        zip(invalid_files, ["bad_extension", "missing_headers"])
    )


def test_journal_is_reported_as_undated_until_file_name_has_date(
    spark, day_dir, tmp_path
):
    def write_landing_with_journal_name(name):
        files = {
            path.replace("ledger 28-12-23", name): content
            for path, content in build_landing_files().items()
        }
        return write_landing_files(tmp_path / name, files)

    undated_dir = write_landing_with_journal_name("ledger")
    output_dir = tmp_path / "out"
    with pytest.raises(
        InputError, match="1 without a day, such as journal/north/ledger.csv"
    ):
        daily.reconcile_landed_files(
            spark, day_dir, undated_dir, str(output_dir), strict=True
        )
    daily.reconcile_landed_files(spark, day_dir, undated_dir, str(output_dir))
    assert (
        "No store differs. Left out: 0 file(s) rejected and 1 without a day"
        in status(output_dir)["message"]
    )
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_files").select(
        "file_path", "finding"
    )
    assert rejected_df.collect() == [("journal/north/ledger.csv", "undated")]
    daily.reconcile_landed_files(
        spark,
        day_dir,
        write_landing_with_journal_name("ledger 28 DEC 23"),
        str(output_dir),
        strict=True,
    )
    assert read_report_csv(output_dir) == REPORT_CSV


def test_pos_export_can_replace_pos_database(spark, tmp_path):
    pos_sales = [
        ("ALPHA", "Credit Card", 300),
        ("ALPHA", "Paytm_EDC_1", 100),
        ("ALPHA", "Cash", 50),
    ]
    pos_sales += [
        (store, "Credit Card", amount)
        for store, amount in [("BRAVO", 250), ("CHARLIE", 30), ("DELTA", 90)]
    ]
    export = build_workbook(
        [[], [], [], ["Site Name", "MOP", "COLLECTION"], *pos_sales]
    )
    landing_dir = write_landing_files(
        tmp_path / "in",
        build_landing_files() | {"pos_export/north/2023-12-27/tills.xlsx": export},
    )
    with pytest.raises(
        InputError, match="No files for 2023-12-28 from feed.s.: pos_export"
    ):
        daily.reconcile_till_exports(spark, landing_dir, str(tmp_path), strict=True)
    write_landing_files(landing_dir, {"pos_export/north/2023-12-28/tills.xlsx": export})
    assert (
        main(
            [
                "reconcile_till_exports",
                landing_dir,
                "--output-dir",
                str(tmp_path),
                "--strict",
            ]
        )
        == 0
    )
    assert read_report_csv(tmp_path) == REPORT_CSV
    assert (tmp_path / "discrepancies.csv").read_text() == DISCREPANCIES_CSV

    rows = [
        dict(site_name=row[0], mop=row[1], collection_amt=str(row[2]), file_day=DAY)
        for row in pos_sales
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        **build_table_rows() | {"pos_export": rows, "pos_tender": [], "sites": []},
    )
    daily.daily_reconciliation(
        spark, data_dir, str(tmp_path / "from tables"), from_export=True
    )
    assert read_report_csv(tmp_path / "from tables") == REPORT_CSV


def test_missing_feed_fails_strict_mode(spark, day_dir, tmp_path):
    files = {
        name: content
        for name, content in build_landing_files().items()
        if "28122023" not in name
    }
    with pytest.raises(
        InputError, match="No files for 2023-12-28 from feed.s.: card_split"
    ):
        daily.reconcile_landed_files(
            spark,
            day_dir,
            write_landing_files(tmp_path / "landing", files),
            str(tmp_path),
            strict=True,
        )
