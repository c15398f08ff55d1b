"""One day of synthetic data for seven stores, as tables and landing files, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from tests.support.workbooks import build_master_workbook, build_workbook

DAY = date(2023, 12, 28)

CARD_NET = [
    ("'1001", "2023-12-28 09:15:00", "100.00"),
    ("'1001", "2023-12-27 23:59:59", "999.00"),
    ("'1002", "12/28/2023 12:00:00", "60.00"),
    ("'1002", "2023-12-28 13:00:00", "-10.00"),
    ("'1003", "2023-12-28", "70.00"),
    ("'1004", "2023-12-28 15:00:00", "5.00"),
    ("'1999", "2023-12-28 16:00:00", "11.00"),
]
CARD_SPLIT = [
    ("2001", "200.00", "25.50"),
    ("2001", "-", ""),
    ("2002", "40.00", ""),
    ("2002", "1,200.00", "0"),
    ("2004", "33.00", "0"),
    ("2999", "44.00", "0"),
]
FINANCE = [
    ("3001", "'28/12/2023", "300.00"),
    ("3002", "'27/12/2023", "500.00"),
    ("3999", "'28/12/2023", "12.00"),
]
WALLET = [
    ("'M1'", "'28-12-2023 10:00:00'", "'74.50'"),
    ("'M1'", "'29-12-2023 00:00:00'", "'9.00'"),
    ("'M2'", "'28-12-2023 11:00:00'", "'-20.00'"),
    ("'M2'", "'28-12-2023 11:01:00'", "'1,234.50'"),
    ("'M2'", "'28-12-2023 11:02:00'", "'100'"),
    ("'M2'", "'28-12-2023 11:03:00'", "'10.00 5.25'"),
    ("'M2'", "'28-12-2023 11:04:00'", ""),
    ("'M3'", "'28-12-2023 12:00:00'", "'8.00'"),
    ("'M9'", "'28-12-2023 13:00:00'", "'6.00'"),
]
TERMINAL_MAPPINGS = {
    "card_net": [
        ("1001", "ALPHA"),
        ("1002", "BRAVO"),
        ("1001", "CHARLIE"),
        ("1003", "DELTA"),
        ("1004", "0x2a"),
    ],
    "card_split": [
        ("2001", "ALPHA"),
        ("2002", "CHARLIE"),
        ("2002", "CHARLIE"),
        ("2003", "ECHO"),
        ("2004", "0x2a"),
    ],
    "finance": [("3001", "ALPHA"), ("3002", "BRAVO"), ("3003", "FOXTROT")],
    "wallet": [("M1", "ALPHA"), ("M2", "BRAVO"), ("M1", "DELTA"), ("M3", None)],
}
TENDERS = [
    (1, "Credit Card", "300.00", "2023-12-28 00:00:00"),
    (11, "Paytm_EDC_1", "100.00", "2023-12-28 23:59:59.500"),
    (1, "Cash", "50.00", "2023-12-28 10:00:00"),
    (1, "Credit Card ", "41.00", "2023-12-28 10:00:00"),
    (1, "Credit Card", "77.00", "2023-12-29 00:00:00"),
    (2, "Credit Card", "250.00", "2023-12-28 10:00:00"),
    (3, "Credit Card", "30.00", "2023-12-28 10:00:00"),
    (4, "Credit Card", "90.00", "2023-12-28 10:00:00"),
    (9, "Credit Card", "13.00", "2023-12-28 10:00:00"),
]
SITES = [(1, "ALPHA"), (11, "ALPHA"), (2, "BRAVO"), (3, "CHARLIE"), (4, "DELTA")]
JOURNAL = [
    ("ALPHA", "Credit Card Receivable", "POS Journal", "300.00"),
    ("ALPHA", "Cash In Hand", "POS Journal", "55.00"),
    ("BRAVO", "Credit Card Receivable", "POS Journal", "100.00"),
    ("BRAVO", "Credit Card Receivable", "Manual", "66.00"),
    ("CHARLIE", "Credit Card Receivable", "POS Journal", "10.00"),
    ("CAFÉ", "Credit Card Receivable", "POS Journal", "15.00"),
]

# ALPHA reconciles. BRAVO's wallet refund is parsed as positive. CHARLIE has a duplicate terminal mapping.
# CAFÉ and DELTA are each missing from one ledger. ECHO is mapped but has no transactions, and '0x2a' is
# excluded from only one provider's mappings.
REPORT_CSV = """\
store,pos_total,journal_total,card_net_total,card_split_total,finance_total,wallet_total,received_total,difference
0x2a,0.00,0.00,5.00,0.00,0.00,0.00,5.00,0.00
ALPHA,400.00,300.00,100.00,225.50,300.00,74.50,700.00,0.00
BRAVO,250.00,100.00,50.00,0.00,0.00,269.75,319.75,30.25
CAFÉ,0.00,15.00,0.00,0.00,0.00,0.00,0.00,0.00
CHARLIE,30.00,10.00,0.00,80.00,0.00,0.00,80.00,-40.00
DELTA,90.00,0.00,70.00,0.00,0.00,0.00,70.00,0.00
ECHO,0.00,0.00,0.00,0.00,0.00,0.00,0.00,0.00
"""
DISCREPANCIES_CSV = (
    "store,difference,direction\nBRAVO,30.25,short\nCHARLIE,-40.00,over\n"
)


def build_table_rows():
    """Return the day's input rows, keyed by table name."""

    def build_rows(columns, values):
        ingestion_metadata = {"file_day": DAY, "received_at": datetime(2023, 12, 29, 6)}
        return [dict(zip(columns.split(), row)) | ingestion_metadata for row in values]

    master_rows = [
        (feed, *mapping)
        for feed, mappings in TERMINAL_MAPPINGS.items()
        for mapping in mappings
    ]
    tenders = [
        (
            tender_id,
            site_code,
            tender_type,
            Decimal(amount),
            datetime.fromisoformat(billed_at),
        )
        for tender_id, (site_code, tender_type, amount, billed_at) in enumerate(TENDERS)
    ]
    return {
        "card_net": build_rows("tid tran_date net_amount", CARD_NET),
        "card_split": build_rows("terminal_number domestic_amt intnl_amt", CARD_SPLIT),
        "finance": build_rows("supplier_id invoice_date invoice_amt", FINANCE),
        "wallet": build_rows("original_mid transaction_date amount", WALLET),
        "terminal_master": build_rows(
            "row_no feed terminal store",
            [(row_no, *row) for row_no, row in enumerate(master_rows)],
        ),
        "pos_tender": build_rows(
            "tender_id admsite_code mopdesc baseamt billdate", tenders
        ),
        "sites": build_rows("site_code shrtname", SITES),
        "journal_export": build_rows(
            "source_short_name ledger entry_type_long balance_sum", JOURNAL
        ),
    }


def build_landing_files():
    """Return the day's file contents, keyed by path relative to the landing directory."""

    def to_csv(header, rows, separator=",", line_suffix=""):
        lines = (
            separator.join(f'"{cell}"' if separator in cell else cell for cell in row)
            + line_suffix
            for row in rows
        )
        return "\r\n".join([header, *lines])

    card_split_header = "TERMINAL NUMBER\tDOMESTIC AMT\tINTNL AMT"
    journal_header = "Résumé\nSource Short Name,Ledger,Entry type long,Balance SUM"
    north_mappings = {
        feed: mappings[:2] for feed, mappings in TERMINAL_MAPPINGS.items()
    }
    south_mappings = {
        feed: mappings[2:] for feed, mappings in TERMINAL_MAPPINGS.items()
    }
    return {
        "card_net/north/settled 100%+.csv": to_csv(
            "TID,Tran Date,Net Amount", CARD_NET, line_suffix=","
        ).encode("utf-8-sig"),
        "card_split/north/100-28122023.xlsb": to_csv(
            card_split_header, CARD_SPLIT, "\t"
        ).encode(),
        "card_split/north/2023-12-27/old.xlsb": b"TERMINAL NUMBER\tDOMESTIC AMT\tINTNL AMT\n2001\t1\t1\n",
        "wallet/north/txns_20231228.csv": to_csv(
            "original_mid,transaction_date,amount", WALLET
        ).encode("latin-1"),
        "journal/north/ledger 28-12-23.csv": to_csv(journal_header, JOURNAL).encode(
            "latin-1"
        ),
        "finance/north/invoices (28).xlsx": build_workbook(
            [["Supplier ID", "Invoice Date", "Invoice Amt"], *FINANCE]
        ),
        "master/north/lists.xlsx": build_master_workbook(**north_mappings),
        "master/south/lists.xlsb": build_master_workbook(**south_mappings),
    }


def write_landing_files(landing_dir, files):
    """Write files to the landing directory and return its path."""
    for relative_path, content in files.items():
        path = Path(landing_dir) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(landing_dir)
