"""Tests for auditing and loading landing files. The corrupt files used here are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from tests.support.brute_force import parse_file_records
from tests.support.seven_stores import DAY, build_landing_files, write_landing_files
from tests.support.tables import (
    assert_matches_sql,
    collect_multiset,
    query_rows,
    write_tables,
)
from tests.support.workbooks import (
    ERROR_CELL,
    RawCell,
    build_master_workbook,
    build_workbook,
)
from tillproof.filesystem import scratch_space
from tillproof.plans import daily, deliveries, file_days, loads
from tillproof.session import using_settings
from tillproof.sinks.tables import BatchPartitionedTable
from tillproof.sources.delimited import read_delimited
from tillproof.sources.landing import landed_files
from tillproof.sources.layouts import CELL_COLUMNS, LAYOUTS, TEXT_LAYOUTS
from tillproof.sources.records import (
    get_accepted_records,
    audit_files,
    get_file_findings,
    read_files,
)

CARD_HEADER = b"TID,Tran Date,Net Amount\n"
FINANCE_HEADER = ["Supplier ID", "Invoice Date", "Invoice Amt"]


def write_landing_table(data_dir, files, file_day=DAY):
    rows = [
        dict(
            zip(["feed", "sender"], path.split("/")),
            file_path=path,
            file_bytes=content,
            file_day=file_day,
        )
        for path, content in files.items()
    ]
    return write_tables(data_dir, landing_files=rows)


def run_load_job(job, spark, data_dir, files):
    return collect_multiset(
        job(spark, write_landing_table(data_dir, files)).drop("file_path", "file_day")
    )


def pad_record(path, cells):
    return (path, *cells, *[""] * (len(CELL_COLUMNS) - len(cells)))


def collect_raw_records(contents_df):
    return collect_multiset(
        get_accepted_records(contents_df).select("file_path", *CELL_COLUMNS).fillna("")
    )


def test_audit_reports_first_applicable_finding(spark, tmp_path):
    wrong_header_sheets = [[["TID"]]] * 15
    expected = {
        "card_net/n/ok.csv": (b'\xef\xbb\xbf"Net Amount",x,TID,Tran Date', "ok", None),
        "card_net/n/upper.CSV": (CARD_HEADER, "bad_extension", None),
        "unknown/n/a.csv": (CARD_HEADER, "bad_extension", None),
        "finance/n/junk.csv": (b"junk", "bad_extension", None),
        "card_net/n/empty.csv": (b"", "missing_headers", "Net Amount|TID|Tran Date"),
        "card_net/n/spaced.csv": (
            b"TID ,Tran Date,net amount\n1,2,3",
            "missing_headers",
            "Net Amount|TID",
        ),
        "wallet/n/marked.csv": (
            b"\xef\xbb\xbfamount,original_mid,transaction_date",
            "missing_headers",
            "amount",
        ),
        "journal/n/untitled.csv": (
            b"Source Short Name,Ledger,Entry type long,Balance SUM\n",
            "missing_headers",
            "Balance SUM|Entry type long|Ledger|Source Short Name",
        ),
        "finance/n/ok.xls": (
            build_workbook([FINANCE_HEADER], [["x"]], cut_sheet=2),
            "ok",
            None,
        ),
        "finance/n/empty.xlsx": (b"", "unreadable", None),
        "finance/n/cut.xlsx": (
            build_workbook([FINANCE_HEADER])[:-40],
            "unreadable",
            None,
        ),
        "finance/n/torn.xlsx": (
            build_workbook([FINANCE_HEADER, [1, 2, 3], [4, 5, 6]], cut_sheet=1),
            "unreadable",
            None,
        ),
        "finance/n/dangling.xlsx": (
            build_workbook([FINANCE_HEADER, [RawCell('t="s"><v>99</v>')]]),
            "unreadable",
            None,
        ),
        "pos_export/n/high.xlsx": (
            build_workbook(
                [["Site Name", "MOP", "COLLECTION"], [], [], ["MOP"], ["x"]]
            ),
            "missing_headers",
            "COLLECTION|Site Name",
        ),
        "master/n/short.xlsx": (
            build_master_workbook(wallet=[("M1", "ALPHA")], sheet_count=14),
            "unreadable",
            None,
        ),
        "master/n/renamed.xlsx": (
            build_workbook(*wrong_header_sheets),
            "missing_headers",
            "BFL\nDEALER CODE|HDFC TID|LOCATION|LOCATION NAME|Production Mid|Store Locations|Store name",
        ),
    }
    data_dir = write_landing_table(
        tmp_path, {path: case[0] for path, case in expected.items()}
    )
    findings = deliveries.audit_feed_files(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert {row.file_path: (row.finding, row.missing_headers) for row in findings} == {
        path: case[1:] for path, case in expected.items()
    }
    assert all(
        row.message and (row.severity == "success") == (row.finding == "ok")
        for row in findings
    )
    assert spark.read.parquet(f"{tmp_path}/out/findings").count() == len(expected)

    contents_df = read_files(landed_files(spark, data_dir))
    assert sorted(
        get_file_findings(contents_df).drop("sender", "file_day").collect()
    ) == sorted(findings)
    assert get_accepted_records(contents_df).isEmpty()


def generate_text_files(seed, count, longest):
    """Generate files with shuffled and duplicate headers and a random mix of delimiters, quotes and invalid UTF-8."""
    rng, files = random.Random(seed), {}
    tokens = [
        b"a",
        b"1",
        b"NA",
        b" ",
        b",",
        b",",
        b"\t",
        b"\t",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
    ]
    tokens += [b"\xe9", b"\xc3\xa9", b"\xe2\x82"]
    for index in range(count):
        layout = rng.choice(TEXT_LAYOUTS)
        headers = [
            *layout.sections[0].columns,
            "other",
            rng.choice(list(layout.sections[0].columns)),
        ]
        rng.shuffle(headers)
        title = rng.choice(["\n", '"a, b"\r\n', 'an "open title\n']) * (
            layout.sections[0].header_row - 1
        )
        header_bytes = f"{title}{layout.separator.join(headers)}\n".encode()
        body = b"".join(rng.choices(tokens, k=rng.randrange(longest)))
        files[f"{layout.feed}/n/{index}{layout.extensions[0]}"] = header_bytes + body
    return files


def expected_records(files):
    return Counter(
        pad_record(path, cells)
        for path in files
        for _, cells in parse_file_records(LAYOUTS[path.split("/")[0]], files[path])
    )


@pytest.mark.parametrize("records_per_block", [1, 3, 10_000])
def test_read_delimited_matches_csv_module_for_any_block_size(
    spark, tmp_path, records_per_block
):
    files = generate_text_files(seed=records_per_block, count=300, longest=120)
    contents_df = read_delimited(
        landed_files(spark, write_landing_table(tmp_path, files)),
        TEXT_LAYOUTS,
        records_per_block,
    )
    assert collect_raw_records(contents_df) == expected_records(files)


def test_splitting_large_files_does_not_change_results(spark, tmp_path, monkeypatch):
    files = generate_text_files(seed=0, count=12, longest=3000)
    rows = b"".join(b'%d,"two\nlines",1\n' % index for index in range(200))
    bom_csv = b"\xef\xbb\xbf" + CARD_HEADER + rows
    files |= {
        "card_net/n/a.csv": bom_csv,
        "card_net/s/a.csv": bom_csv,
        "card_net/s/b.csv": bom_csv.replace(b"77", b"78"),
    }
    files |= {"wallet/n/headless.csv": rows, "card_net/n/small.csv": CARD_HEADER + b"1"}
    landing_dir = write_landing_files(tmp_path, files)
    monkeypatch.setattr("tillproof.sources.landing.LARGE_FILE_BYTES", 100)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        files_df = landed_files(spark, landing_dir)
        duplicates = deliveries.duplicate_deliveries(spark, landing_dir).collect()
    assert files_df.filter("piece > 0").count() > 50
    with using_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        assert collect_raw_records(read_files(files_df)) == expected_records(files)
    for findings_df in (get_file_findings(read_files(files_df)), audit_files(files_df)):
        assert collect_multiset(findings_df.select("finding")) == {
            ("ok",): len(files) - 1,
            ("missing_headers",): 1,
        }
    assert duplicates == [
        ("card_net/s/a.csv", "card_net", "card_net/n/a.csv", len(bom_csv))
    ]


@pytest.fixture(scope="module")
def sample_records(sample_dir):
    """Return (file, section, cells) for each record in the sample landing files, ordered by file path."""
    files = sorted(
        pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist(),
        key=itemgetter("file_path"),
    )
    return [
        (file, section, cells)
        for file in files
        if file["file_path"].endswith(LAYOUTS[file["feed"]].extensions)
        for section, cells in parse_file_records(
            LAYOUTS[file["feed"]], file["file_bytes"]
        )
    ]


def test_reads_all_records_from_sample_files(spark, sample_dir, sample_records):
    expected = Counter(
        pad_record(file["file_path"], cells) for file, _, cells in sample_records
    )
    assert collect_raw_records(read_files(landed_files(spark, sample_dir))) == expected


def test_sample_file_reconciliation_matches_table_reconciliation(
    spark, sample_dir, sample_records, tmp_path
):
    tables = defaultdict(list)
    for row_no, (file, section, cells) in enumerate(sample_records):
        table = {"journal": "journal_export", "master": "terminal_master"}.get(
            file["feed"], file["feed"]
        )
        source_metadata = {
            "file_day": file["file_day"],
            "row_no": row_no,
            "feed": section.name.removesuffix("_list"),
        }
        tables[table].append(
            dict(zip(section.columns.values(), cells)) | source_metadata
        )
    for table in daily.TILL_TABLES:
        tables[table] = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    report_df = daily.reconcile_landed_files(spark, sample_dir)
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(report_df, daily.daily_reconciliation, data_dir)
    export_report_df = daily.reconcile_till_exports(spark, sample_dir)
    assert collect_multiset(export_report_df) == collect_multiset(
        daily.daily_reconciliation(spark, data_dir, from_export=True)
    )
    pos_totals_sql = "SELECT store, sum(amount) FROM takings WHERE business_day = '2023-12-28' GROUP BY store"
    assert set(query_rows(data_dir, pos_totals_sql)) <= set(
        collect_multiset(export_report_df.select("store", "pos_total"))
    )


def test_files_excluded_by_row_filter_are_only_validated(spark, tmp_path):
    files_df = landed_files(spark, write_landing_files(tmp_path, build_landing_files()))
    contents_df = read_files(files_df, rows_of="file_day = DATE'2023-12-27'")
    assert collect_multiset(get_accepted_records(contents_df).select("file_path")) == {
        ("card_split/north/2023-12-27/old.xlsb",): 1
    }
    assert collect_multiset(get_file_findings(contents_df).select("finding")) == {
        ("ok",): len(build_landing_files())
    }


def test_split_file_is_assigned_single_business_day(spark, tmp_path, monkeypatch):
    landing_dir = write_landing_files(
        tmp_path,
        {
            "card_net/n/a.csv": CARD_HEADER
            + b"1,2023-12-27,1\n" * 999
            + b"1,2023-12-28,1\n" * 1000
        },
    )
    monkeypatch.setattr("tillproof.sources.landing.LARGE_FILE_BYTES", 100)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert file_days.assign_file_days(spark, landing_dir).select(
            "business_day"
        ).collect() == [(DAY,)]


def test_large_file_with_long_fields_is_fully_loaded(spark, tmp_path):
    note = b'"' + b'a ""quoted"" line\n' * 20_000 + b'"'
    content = (
        b"Note,TID,Tran Date,Net Amount\n"
        + b",1,2023-12-28,1\n" * 35_000
        + note
        + b",2,2023-12-28,2"
    )
    midnight = datetime(2023, 12, 28)
    actual = run_load_job(
        loads.load_card_net_files, spark, tmp_path, {"card_net/n/large.csv": content}
    )
    assert actual == {("1", midnight, 1): 35_000, ("2", midnight, 2): 1}


def test_card_net_load_casts_columns(spark, tmp_path):
    content = (
        CARD_HEADER
        + b"' 007,1/2/2024 3:04:05,1.005,\n'',never,\"1,200.00\"\nNA,,N/A,surplus\n\n8"
    )
    assert run_load_job(
        loads.load_card_net_files, spark, tmp_path, {"card_net/n/a.csv": content}
    ) == {
        (" 007", datetime(2024, 1, 2, 3, 4, 5), Decimal("1.01")): 1,
        (None, None, None): 1,
        ("8", None, None): 1,
    }


def test_card_split_load_casts_columns(spark, tmp_path):
    content = b"INTNL AMT\tTERMINAL NUMBER\tDOMESTIC AMT\r\n" + b"-\t'007\t 5 \r\n" * 2
    actual = run_load_job(
        loads.load_card_split_files, spark, tmp_path, {"card_split/n/a.xlsb": content}
    )
    assert actual == {("'007", 5, None): 2}


def test_wallet_load_casts_columns(spark, tmp_path):
    content = b"amount,original_mid,transaction_date\n'\xa4 1.50 2.25','M1','2-1-2024 3:4:5'\nnan,'M2',''\n"
    assert run_load_job(
        loads.load_wallet_files, spark, tmp_path, {"wallet/n/a.csv": content}
    ) == {
        ("M1", datetime(2024, 1, 2, 3, 4, 5), "'¤ 1.50 2.25'", Decimal("3.75")): 1,
        ("M2", None, None, 0): 1,
    }


def test_journal_load_casts_columns(spark, tmp_path):
    content = b'Title\nSource Short Name,Note,Ledger,Entry type long,Balance SUM\n CAF\xc9,"a\nb",Cash,None,-3\n'
    actual = run_load_job(
        loads.load_journal_files, spark, tmp_path, {"journal/n/a.csv": content}
    )
    assert actual == {(" CAFÉ", "Cash", None, -3): 1}


@pytest.mark.parametrize("shared_strings", [True, False])
def test_finance_load_casts_columns(spark, tmp_path, shared_strings):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>0</t></r><r><t>7_x000D_</t></r><rPh><t>x</t></rPh></is>'
    )
    rows = [
        [*FINANCE_HEADER, "Supplier ID"],
        [3001.0, 45288.75, RawCell("><v>1.2345E3</v>"), "ignored"],
        ["0042", "'5/1/2024", "1,200.00"],
        [ERROR_CELL, "45288", 100],
        [None, None, 0.1 + 0.2],
        [],
        [None, ERROR_CELL, "N/A", "ignored"],
        [rich_text_cell, 1e30, RawCell('t="str"><f>A1</f><v>7.5</v>')],
        [
            RawCell("><v>4.1234567E7</v>"),
            RawCell('t="d"><v>2024-01-02T10:00:00</v>'),
            RawCell('t="b"><v>1</v>'),
        ],
    ]
    shifted_rows = [[None] * 25 + row if row else row for row in rows]
    content = build_workbook(
        shifted_rows, [FINANCE_HEADER, [1, 2, 3]], shared_strings=shared_strings
    )
    assert set(
        run_load_job(
            loads.load_finance_workbooks, spark, tmp_path, {"finance/n/a.xlsx": content}
        )
    ) == {
        ("3001", date(2023, 12, 28), Decimal("1234.50")),
        ("0042", date(2024, 1, 5), None),
        (None, None, 100),
        (None, None, Decimal("0.30")),
        ("07\r", None, Decimal("7.50")),
        ("41234567", date(2024, 1, 2), None),
    }


def test_pos_export_load_uses_fourth_row_as_header(spark, tmp_path):
    rows = [
        ["above", "the", 1],
        [],
        [],
        ["MOP", "Site Name", "COLLECTION"],
        ["Cash ", " A & B", 5],
        [ERROR_CELL, "C"],
    ]
    actual = run_load_job(
        loads.load_pos_export_workbooks,
        spark,
        tmp_path,
        {"pos_export/n/a.xlsx": build_workbook(rows)},
    )
    assert actual == {(" A & B", "Cash ", 5): 1, ("C", None, None): 1}


def test_master_load_preserves_sheet_row_numbers(spark, tmp_path):
    content = build_master_workbook(
        wallet=[("M1", "ALPHA"), (), ("M1", "BRAVO")],
        card_split=[(2001.0, ERROR_CELL)],
        finance=[("007", "0x2a")],
    )
    assert set(
        run_load_job(
            loads.load_master_workbooks, spark, tmp_path, {"master/n/a.xlsb": content}
        )
    ) == {
        ("wallet", 3, "M1", "ALPHA"),
        ("wallet", 5, "M1", "BRAVO"),
        ("card_split", 2, "2001", None),
        ("finance", 2, "007", "0x2a"),
    }


@pytest.mark.parametrize("few_files", [0, 10])
def test_incremental_load_adds_only_new_files_even_after_failure(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr("tillproof.sources.landing.FEW_FILES", few_files)

    def load():
        return collect_multiset(
            loads.load_card_net_files(spark, landing_dir, str(tmp_path / "out")).select(
                "terminal"
            )
        )

    landing_dir = write_landing_files(
        tmp_path / "in",
        {"card_net/n/a.csv": CARD_HEADER + b"1\n1\n", "card_net/n/bad.csv": b"TID\n9"},
    )
    assert load() == load() == {("1",): 2}

    original_add_batch = BatchPartitionedTable.add_batch

    def fail_on_registry_write(table, rows, batch_id):
        if table.path.endswith("/files"):
            raise OSError("stopped")
        original_add_batch(table, rows, batch_id)

    write_landing_files(landing_dir, {"card_net/n/b.csv": CARD_HEADER + b"2\n"})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchPartitionedTable, "add_batch", fail_on_registry_write)
        load()
    assert load() == {("1",): 2, ("2",): 1}
    registry_df = loads.FileStore(spark, f"{tmp_path}/out/card_net_load").register()
    assert collect_multiset(registry_df.select("finding", "records")) == {
        ("ok", 2): 1,
        ("ok", 1): 1,
        ("missing_headers", 0): 1,
    }


def test_load_does_not_open_other_feeds_or_processed_files(spark, tmp_path):
    long_content = CARD_HEADER + b"1\n" * 100
    output_dir = str(tmp_path / "out")
    landing_dir = write_landing_files(
        tmp_path / "in", {"card_net/n/a.csv": long_content}
    )
    loads.load_card_net_files(spark, landing_dir, output_dir)
    write_landing_files(
        landing_dir,
        {"wallet/n/a.csv": long_content, "card_net/n/b.csv": CARD_HEADER + b"2\n"},
    )
    # Spark raises on files larger than maxLength, so the load fails if it opens either long file.
    with using_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        assert loads.load_card_net_files(spark, landing_dir, output_dir).count() == 101


def test_parses_feed_sender_and_day_from_landing_path(spark, tmp_path):
    files_df = landed_files(
        spark, write_landing_files(tmp_path, build_landing_files())
    ).select("file_path", "feed", "sender", "file_day")
    actual = {row.file_path: tuple(row)[1:] for row in files_df.collect()}
    assert actual.keys() == build_landing_files().keys()
    assert actual["card_split/north/2023-12-27/old.xlsb"] == (
        "card_split",
        "north",
        date(2023, 12, 27),
    )
    assert actual["wallet/north/txns_20231228.csv"] == ("wallet", "north", DAY)
    assert actual["master/south/lists.xlsb"] == ("master", "south", None)


@pytest.mark.parametrize("more", [0, 300])
def test_reads_only_selected_hidden_files_in_place(spark, tmp_path, more):
    names = [
        "n/_a 1%+.csv",
        "_n/.é#?${x}[1].csv",
        *(f"_many/{index}.csv" for index in range(more)),
    ]
    expected_files = {f"card_net/{name}": name.encode() for name in names}
    landing_dir = write_landing_files(
        tmp_path / "drop zone",
        expected_files
        | {"card_net/n/_loaded.csv": b"old", "wallet/_n/a.csv": b"other"},
    )
    loaded_df = spark.createDataFrame([("card_net/n/_loaded.csv",)], "file_path STRING")
    # Temporary copies are deleted when scratch_space exits, so collecting afterwards verifies an in-place read.
    with scratch_space(spark):
        files_df = landed_files(spark, landing_dir, ["card_net"], skip=loaded_df)
    assert len(files_df.inputFiles()) == len(expected_files)
    assert sorted(files_df.select("file_path", "file_bytes").collect()) == sorted(
        expected_files.items()
    )


def test_large_hidden_and_visible_files_have_identical_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillproof.sources.landing.LARGE_FILE_BYTES", 100)
    paths = ["card_net/n/a.csv", "card_net/n/_a.csv"]
    landing_dir = write_landing_files(
        tmp_path, dict.fromkeys(paths, CARD_HEADER + b"1,2023-12-28,1\n" * 200)
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = landed_files(spark, landing_dir).collect()
    visible_splits, hidden_splits = (
        {row.piece: row.file_bytes for row in rows if row.file_path == path}
        for path in paths
    )
    assert hidden_splits == visible_splits and len(hidden_splits) > 1


def test_missing_deliveries_covers_every_sender_day_and_daily_feed(spark, tmp_path):
    previous_day = date(2023, 12, 27)
    delivered_files = {
        "card_net/n/ok.csv": CARD_HEADER,
        "card_net/n/bad.csv": b"",
        "wallet/n/a.txt": b"",
        "wallet/n/b.csv": b"",
    }
    write_landing_table(tmp_path, delivered_files)
    write_landing_table(tmp_path, {"pos_export/n/a.xlsx": b""}, previous_day)
    write_landing_table(
        tmp_path, {"master/s/a.xlsx": b"", "card_net/s/undated.csv": CARD_HEADER}, None
    )
    expected = dict.fromkeys(
        product("ns", (previous_day, DAY), deliveries.DAILY_FEEDS), ("absent", 0)
    )
    expected["n", DAY, "wallet"] = ("rejected", 2)
    del expected["n", DAY, "card_net"]
    assert collect_multiset(deliveries.missing_deliveries(spark, str(tmp_path))) == {
        (*key, *expected[key]): 1 for key in expected
    }
