"""File format definitions for the feeds delivered by the regional offices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Section:
    """One table within a file.

    Attributes:
        name: Unique section name, used to tag its records.
        columns: Mapping from each required header (exact match) to its raw column name.
        header_row: 1-based line or sheet row of the header. Rows above it are not records.
        sheet: 1-based position of the sheet in tab order.
        date_header: Header of the column whose numeric cells are spreadsheet serial dates.
    """

    name: str
    columns: dict[str, str]
    header_row: int = 1
    sheet: int = 1
    date_header: str | None = None


@dataclass(frozen=True)
class Layout:
    """The file format of one feed: delimited text if ``separator`` is set, otherwise xlsx."""

    feed: str
    extensions: tuple[str, ...]
    sections: tuple[Section, ...]
    separator: str | None = None
    encoding: str = "UTF-8"


# Accepted workbook extensions. The content must be xlsx regardless of the extension.
WORKBOOK_EXTENSIONS = (".xlsx", ".xlsb", ".xls")

# A terminal list's section is named after its provider's feed, with this suffix.
LIST_SUFFIX = "_list"

# Extensions, sheet positions and headers match the source files as delivered.
_LAYOUTS = (
    Layout(
        "card_net",
        (".csv",),
        (
            Section(
                "card_net",
                {"TID": "tid", "Tran Date": "tran_date", "Net Amount": "net_amount"},
            ),
        ),
        separator=",",
    ),
    Layout(
        "card_split",
        (".xlsb",),
        (
            Section(
                "card_split",
                {
                    "TERMINAL NUMBER": "terminal_number",
                    "DOMESTIC AMT": "domestic_amt",
                    "INTNL AMT": "intnl_amt",
                },
            ),
        ),
        separator="\t",
    ),
    Layout(
        "wallet",
        (".csv",),
        (
            Section(
                "wallet",
                {
                    "original_mid": "original_mid",
                    "transaction_date": "transaction_date",
                    "amount": "amount",
                },
            ),
        ),
        separator=",",
        encoding="ISO-8859-1",
    ),
    Layout(
        "journal",
        (".csv",),
        (
            Section(
                "journal",
                {
                    "Source Short Name": "source_short_name",
                    "Ledger": "ledger",
                    "Entry type long": "entry_type_long",
                    "Balance SUM": "balance_sum",
                },
                header_row=2,
            ),
        ),
        separator=",",
        encoding="ISO-8859-1",
    ),
    Layout(
        "finance",
        WORKBOOK_EXTENSIONS,
        (
            Section(
                "finance",
                {
                    "Supplier ID": "supplier_id",
                    "Invoice Date": "invoice_date",
                    "Invoice Amt": "invoice_amt",
                },
                date_header="Invoice Date",
            ),
        ),
    ),
    Layout(
        "pos_export",
        WORKBOOK_EXTENSIONS,
        (
            Section(
                "pos_export",
                {
                    "Site Name": "site_name",
                    "MOP": "mop",
                    "COLLECTION": "collection_amt",
                },
                header_row=4,
            ),
        ),
    ),
    Layout(
        "master",
        WORKBOOK_EXTENSIONS,
        (
            Section(
                "wallet_list",
                {"Production Mid": "terminal", "LOCATION": "store"},
                2,
                sheet=4,
            ),
            Section(
                "card_split_list",
                {"HDFC TID": "terminal", "Store Locations": "store"},
                sheet=5,
            ),
            Section(
                "card_net_list", {"TID": "terminal", "LOCATION NAME": "store"}, sheet=12
            ),
            Section(
                "finance_list",
                {"BFL\nDEALER CODE": "terminal", "Store name": "store"},
                sheet=15,
            ),
        ),
    ),
)

LAYOUTS = {layout.feed: layout for layout in _LAYOUTS}
TEXT_LAYOUTS = tuple(layout for layout in _LAYOUTS if layout.separator)

# These feeds have no date column, so their records are dated by the file's business day.
UNDATED_FEEDS = ("card_split", "journal", "pos_export")

# Positional column names that the readers use for each section's required fields, in section order.
_MAX_COLUMNS = max(
    len(section.columns) for layout in _LAYOUTS for section in layout.sections
)
CELL_COLUMNS = tuple(f"cell_{position}" for position in range(_MAX_COLUMNS))

# Source file metadata that the readers attach to every row.
FILE_COLUMNS = ("file_path", "feed", "sender", "file_day")
