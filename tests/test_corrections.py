"""Tests for the correction jobs: file day assignment, terminal master rebuild and clearing entries."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.support.chain import RetailChainBuilder, january_date, january_timestamp
from tests.support.seven_stores import (
    DAY,
    REPORT_CSV,
    build_landing_files,
    write_landing_files,
    build_table_rows,
)
from tests.support.tables import assert_matches_sql, collect_multiset, write_tables
from tillproof.errors import InputError
from tillproof.functions import day_in_name
from tillproof.plans import clearing, daily
from tillproof.plans.corrected_lists import rebuild_terminal_master
from tillproof.plans.file_days import FileNameDateOffsets, assign_file_days

EVE = date(2023, 12, 27)
MORROW = date(2023, 12, 29)


def build_card_csv(*days):
    return "\n".join(
        ["TID,Tran Date,Net Amount", *(f"1,{day},1" for day in days)]
    ).encode()


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def test_day_in_name_extracts_leftmost_valid_date(spark):
    expected = {
        "a_20231228.csv": DAY,
        "118-28122023 v2.xlsb": DAY,
        "28-12-23": DAY,
        "ledger 28 dEc 23.csv": DAY,
        "27 DEC 23 and 20231228": EVE,
        "20230230 29 FEB 23 28 XYZ 23 27122023": EVE,
        "31-02-28-12-23": DAY,
        "x/2023-12-28/20231228/a.csv": None,
        "120231228 202312281 28-12-2023 19991228 28121999 28 DEC 2023": None,
    }
    names_df = spark.createDataFrame([(name,) for name in expected], "name STRING")
    assert dict(names_df.selectExpr("name", day_in_name("name")).collect()) == expected


def test_file_day_precedence_is_stated_then_content_then_name(spark, tmp_path):
    files = {
        "card_net/n/2023-12-27/a_20231229.csv": (
            build_card_csv(DAY),
            DAY,
            DAY,
            EVE,
            "stated",
            True,
        ),
        "card_net/n/tie_29122023.csv": (
            build_card_csv(EVE, DAY, "soon", "soon"),
            DAY,
            DAY,
            DAY,
            "content",
            False,
        ),
        "card_net/n/_most.csv": (
            build_card_csv(EVE, EVE, DAY),
            None,
            EVE,
            EVE,
            "content",
            False,
        ),
        "card_net/n/rejected_20231229.txt": (
            build_card_csv(EVE),
            DAY,
            None,
            DAY,
            "name",
            False,
        ),
        "journal/n/empty 29 DEC 23.csv": (b"", MORROW, None, MORROW, "name", False),
        "journal/n/told, at last.csv": (b"x", None, None, DAY, "stated", False),
        "pos_export/n/.lost.xlsx": (b"", None, None, None, "undated", False),
    }
    landing_dir = write_landing_files(
        tmp_path / "in",
        {path: row[0] for path, row in files.items()}
        | {"master/n/20231228.xlsx": b"x"},
    )
    overrides_dir = write_landing_files(
        tmp_path,
        {
            "days.csv": b'file_path,business_day\n"journal/n/told, at last.csv",2023-12-28\n'
        },
    )
    options = {
        "stated_days": f"{overrides_dir}/days.csv",
        "naming_lags": FileNameDateOffsets({"card_net": 1}),
    }
    registry_df = assign_file_days(spark, landing_dir, str(tmp_path / "out"), **options)
    assert set(collect_multiset(registry_df.drop("feed"))) == {
        (path, *row[1:]) for path, row in files.items()
    }
    status = json.loads((tmp_path / "out" / "status.json").read_text())
    assert status == {
        "severity": "success",
        "message": "1 file(s) have no day, and 1 have conflicting days.",
    }
    with pytest.raises(InputError, match="State one for pos_export/n/.lost.xlsx"):
        assign_file_days(
            spark, landing_dir, str(tmp_path / "out"), **options, strict=True
        )


def test_rejects_malformed_stated_day(spark, tmp_path):
    write_landing_files(
        tmp_path,
        {
            "in/journal/n/a.csv": b"x",
            "days.csv": b"file_path,business_day\njournal/n/a.csv,28.12.23\n",
        },
    )
    with pytest.raises(InputError, match="must state one day"):
        assign_file_days(spark, f"{tmp_path}/in", stated_days=f"{tmp_path}/days.csv")


def test_report_uses_assigned_day_for_file_named_with_next_day(spark, tmp_path):
    files = {
        path.replace("28122023", "29122023"): content
        for path, content in build_landing_files().items()
    }
    landing_dir = write_landing_files(tmp_path / "in", files)
    data_dir = write_tables(tmp_path / "tables", **build_table_rows())
    assign_file_days(
        spark,
        landing_dir,
        str(tmp_path),
        naming_lags=FileNameDateOffsets({"card_split": 1}),
    )
    daily.reconcile_landed_files(
        spark,
        data_dir,
        landing_dir,
        str(tmp_path),
        strict=True,
        file_days=f"{tmp_path}/file_days",
    )
    assert (tmp_path / "report.csv").read_text(encoding="utf-8") == REPORT_CSV


def test_terminal_master_precedence_is_evidence_then_listing_then_repaired_id(
    spark, tmp_path
):
    chain = RetailChainBuilder("ALPHA", "BRAVO")
    listings = [
        ("moved", "ALPHA"),
        ("tied", "ALPHA"),
        ("few", "ALPHA"),
        ("typo", "0x2a"),
        ("typo", "brvo"),
    ]
    for listing in [
        *listings,
        ("007", "ALPHA"),
        ("08", "ALPHA"),
        ("8.0", "BRAVO"),
        ("blank", "NA"),
    ]:
        chain.listing(*listing)
    for terminal, stores in {
        "moved": ["BRAVO"] * 3,
        "tied": ["ALPHA", "BRAVO"] * 3,
        "few": ["BRAVO"] * 2,
    }.items():
        for index, store in enumerate(stores):
            chain.tender(store, 1, 10, f"{terminal}{index}")
            chain.payment(terminal, 1, 10, f"{terminal}{index}")
    for terminal in ("7", "8", "typo"):
        chain.payment(terminal, 1, 5)
    data_dir = chain.write(tmp_path / "in")
    input_mtimes = get_parquet_mtimes(data_dir)
    corrected_lists = []
    for _ in range(2):
        assignments_df = rebuild_terminal_master(spark, data_dir, str(tmp_path))
        corrected_lists.append(
            collect_multiset(spark.read.parquet(f"{tmp_path}/corrected_list"))
        )
    review_rows = {
        ("moved", "BRAVO", "ALPHA", "evidence", True, 30),
        ("typo", "BRAVO", "0x2a", "listed", True, 5),
        ("7", "ALPHA", None, "repaired_id", True, 5),
        ("8", None, None, "unresolved", False, 0),
        ("blank", None, None, "unresolved", False, 0),
    }
    unchanged_mappings = dict.fromkeys(
        ["ALPHA", "tied", "few", "007", "08"], "ALPHA"
    ) | {"BRAVO": "BRAVO", "8.0": "BRAVO"}
    unchanged_rows = {
        (terminal, store, store, "listed", False, 0)
        for terminal, store in unchanged_mappings.items()
    }
    assert (
        set(collect_multiset(assignments_df.drop("feed")))
        == review_rows | unchanged_rows
    )
    assert (
        set(collect_multiset(spark.read.parquet(f"{tmp_path}/review").drop("feed")))
        == review_rows
    )
    assert (
        corrected_lists[0] == corrected_lists[1]
        and len(corrected_lists[0]) == 10
        and get_parquet_mtimes(data_dir) == input_mtimes
    )
    report_df = daily.daily_reconciliation(
        spark, data_dir, day=january_date(1), terminal_list=f"{tmp_path}/corrected_list"
    )
    assert dict(report_df.select("store", "card_net_total").collect()) == {
        "ALPHA": 85,
        "BRAVO": 35,
    }


def test_late_rows_append_entries_without_rewriting_earlier_posting_days(
    spark, tmp_path
):
    def post_entries(**options):
        entries = clearing.post_clearing_entries(
            spark, data_dir, str(tmp_path / "out"), **options
        ).collect()
        assert {(row.business_day, row.store) for row in entries} == {
            (january_date(1), "A")
        }
        return sorted((row.posting_day.day, row.account, row.amount) for row in entries)

    def append_payment(received_day, amount):
        late_batch = RetailChainBuilder()
        late_batch.payment("A", 1, amount, received_at=january_timestamp(received_day))
        late_batch.write(data_dir)

    chain = RetailChainBuilder("A")
    chain.tender("A", 1, 150)
    chain.voucher("A", 1, 30)
    chain.payment("A", 1, 98, gross=100)
    chain.payment("unlisted", 1, 7, gross=8)
    chain.invoice("dealer", 1, 10)
    for _ in range(2):
        chain.listing("dealer", "A", "finance")
    data_dir = chain.write(tmp_path / "in")
    initial_entries = [
        (1, "card_net", 98),
        (1, "fees", 2),
        (1, "finance", 20),
        (1, "receivable", -180),
        (1, "suspense", 60),
    ]
    assert post_entries() == initial_entries
    initial_mtimes = get_parquet_mtimes(tmp_path / "out")
    append_payment(3, 60)
    updated_entries = [*initial_entries, (3, "card_net", 60), (3, "suspense", -60)]
    assert post_entries() == updated_entries
    append_payment(1, 1000)
    assert post_entries(open_from=january_date(2)) == updated_entries
    assert get_parquet_mtimes(tmp_path / "out").items() > initial_mtimes.items()


def test_reposting_recovers_from_partial_write(spark, messy_dir, tmp_path):
    clearing.post_clearing_entries(spark, messy_dir, str(tmp_path))
    for path in sorted(get_parquet_mtimes(tmp_path))[::2]:
        path.unlink()
    rerun_df = clearing.post_clearing_entries(spark, messy_dir, str(tmp_path))
    assert_matches_sql(rerun_df, clearing.post_clearing_entries, messy_dir)


def test_rejects_unbalanced_entry(spark):
    lines = [(DAY, DAY, "A", 5), (DAY, DAY, "A", -5), (DAY, EVE, "B", 1)]
    with pytest.raises(InputError, match="for B on 2023-12-27 is off by 1"):
        clearing.require_balanced_entries(
            spark.createDataFrame(
                lines, ["posting_day", "business_day", "store", "amount"]
            )
        )
