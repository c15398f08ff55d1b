"""Incrementally load landed files into typed tables, processing each file once.

Each job reads a landing folder or table, skips files that were already processed, and returns the feed's
full table. See ``FileStore`` for the output layout.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillproof.filesystem import staging_folder
from tillproof.functions import blank_to_null, named, number
from tillproof.functions.money import MONEY
from tillproof.ledger.providers import CARD_NET, CARD_SPLIT, FINANCE, WALLET
from tillproof.session import run_concurrently, new_shared_dir
from tillproof.sinks.tables import BatchPartitionedTable, write_table
from tillproof.sources.landing import landed_files
from tillproof.sources.records import (
    get_accepted_records,
    get_file_findings,
    read_files,
    records,
)

# The data type and SQL expression of each column after ``file_path``, keyed by feed.
_TYPED_COLUMNS = {
    "card_net": {
        "terminal": ("STRING", CARD_NET.terminal()),
        "paid_at": ("TIMESTAMP_NTZ", CARD_NET.time()),
        "amount": (MONEY, number("net_amount")),
    },
    "card_split": {
        "file_day": ("DATE", "file_day"),
        "terminal": ("STRING", CARD_SPLIT.terminal()),
        "domestic": (MONEY, number("domestic_amt")),
        "international": (MONEY, number("intnl_amt")),
    },
    "wallet": {
        "terminal": ("STRING", WALLET.terminal()),
        "paid_at": ("TIMESTAMP_NTZ", WALLET.time()),
        "amount_text": ("STRING", blank_to_null("amount")),
        "amount": (MONEY, WALLET.amount()),
    },
    "journal": {
        "file_day": ("DATE", "file_day"),
        "store": ("STRING", blank_to_null("source_short_name")),
        "ledger": ("STRING", blank_to_null("ledger")),
        "entry_type": ("STRING", blank_to_null("entry_type_long")),
        "amount": (MONEY, number("balance_sum")),
    },
    "finance": {
        "terminal": ("STRING", FINANCE.terminal()),
        "invoice_day": ("DATE", FINANCE.time()),
        "amount": (MONEY, number("invoice_amt")),
    },
    "pos_export": {
        "file_day": ("DATE", "file_day"),
        "store": ("STRING", blank_to_null("site_name")),
        "tender": ("STRING", blank_to_null("mop")),
        "amount": (MONEY, number("collection_amt")),
    },
    "master": {
        "feed": ("STRING", "feed"),
        "sheet_row": ("BIGINT", "row_no"),
        "terminal": ("STRING", blank_to_null("terminal")),
        "store": ("STRING", blank_to_null("store")),
    },
}

_REGISTRY_SCHEMA = """file_path STRING, feed STRING, sender STRING, file_day DATE, severity STRING, finding STRING,
    missing_headers STRING, message STRING, records BIGINT"""


def cast_records(contents: DataFrame, feed: str) -> DataFrame:
    """Cast a feed's records to their declared types. Unparseable values become null."""
    columns = (
        f"CAST({expr} AS {data_type}) AS {name}"
        for name, (data_type, expr) in _TYPED_COLUMNS[feed].items()
    )
    return records(contents, feed).selectExpr("file_path", *columns)


@dataclass(frozen=True)
class FileStore:
    """One typed table per feed, plus a ``files`` registry with each processed file's validation result.

    The registry is written last. A load that fails before then is rerun with the same batch ID and
    overwrites its partial output. Concurrent loads are not supported.
    """

    spark: SparkSession
    path: str

    def load(
        self,
        files: DataFrame,
        feeds: Sequence[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Load the files for ``feeds`` (default: all feeds) under ``batch_id`` (default: the next ID)."""
        registry = self._table("files")
        if batch_id is None:
            batch_id = max(registry.batches(), default=-1) + 1
        with staging_folder(self.spark) as staging_dir:
            # Parse the files once and partition by section, so each feed reads only its own sections.
            contents = write_table(read_files(files, feeds), staging_dir, "section")
            write_tasks = (
                partial(self._add_records, contents, feed, batch_id)
                for feed in feeds or _TYPED_COLUMNS
            )
            run_concurrently(self.spark, *write_tasks)
            record_counts = (
                get_accepted_records(contents)
                .groupBy("file_path")
                .agg(*named(records="count(*)"))
            )
            registry.add_batch(
                get_file_findings(contents)
                .join(record_counts, "file_path", "left")
                .fillna({"records": 0}),
                batch_id,
            )

    def records(self, feed: str) -> DataFrame:
        """Return all loaded records for a feed."""
        columns_ddl = ", ".join(
            f"{name} {data_type}"
            for name, (data_type, _) in _TYPED_COLUMNS[feed].items()
        )
        return self._table(feed).read(
            StructType.fromDDL(f"file_path STRING, {columns_ddl}")
        )

    def register(self, before: int | None = None) -> DataFrame:
        """Return each file's validation result and record count, optionally for batches ``before`` an ID."""
        return self._table("files").read(StructType.fromDDL(_REGISTRY_SCHEMA), before)

    def _add_records(self, contents: DataFrame, feed: str, batch_id: int) -> None:
        self._table(feed).add_batch(cast_records(contents, feed), batch_id)

    def _table(self, name: str) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self.path}/{name}")


def _load_feed(
    feed: str, spark: SparkSession, landing_dir: str, output_dir: str | None
) -> DataFrame:
    # Use a separate FileStore per feed so that loads can run and fail independently.
    file_store = FileStore(
        spark, f"{output_dir or new_shared_dir(spark, 'loads')}/{feed}_load"
    )
    file_store.load(
        landed_files(spark, landing_dir, [feed], skip=file_store.register()), [feed]
    )
    return file_store.records(feed)


def load_card_net_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the UTF-8 CSV files of net card settlements, regardless of column order."""
    return _load_feed("card_net", spark, landing_dir, output_dir)


def load_card_split_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the domestic and international card files, which are tab-separated text despite their file names."""
    return _load_feed("card_split", spark, landing_dir, output_dir)


def load_wallet_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ISO-8859-1 wallet CSV files, keeping both the raw amount text and the parsed amount."""
    return _load_feed("wallet", spark, landing_dir, output_dir)


def load_journal_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ISO-8859-1 ledger CSV files, whose header follows a title line."""
    return _load_feed("journal", spark, landing_dir, output_dir)


def load_finance_workbooks(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dealer invoice workbooks, whose dates are text in some cells and numbers in others."""
    return _load_feed("finance", spark, landing_dir, output_dir)


def load_pos_export_workbooks(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the POS export workbooks, whose header is on the fourth row."""
    return _load_feed("pos_export", spark, landing_dir, output_dir)


def load_master_workbooks(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four terminal lists in each master workbook, keeping sheet row numbers for ordering."""
    return _load_feed("master", spark, landing_dir, output_dir)
