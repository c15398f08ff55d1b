"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or folder in the data directory."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillproof.errors import InputError
from tillproof.session import run_concurrently

Tables = Mapping[str, DataFrame]

SCHEMAS = {
    "pos_tender": """tender_id BIGINT, admsite_code BIGINT, mopdesc STRING, baseamt DECIMAL(18,2),
        billdate TIMESTAMP_NTZ, bill_id BIGINT, txn_ref STRING, received_at TIMESTAMP_NTZ""",
    "sites": "site_code BIGINT, shrtname STRING, parent_code BIGINT",
    "card_net": """tid STRING, tran_date STRING, net_amount STRING, gross_amount STRING, card_token STRING,
        txn_ref STRING, received_at TIMESTAMP_NTZ""",
    "card_split": """terminal_number STRING, domestic_amt STRING, intnl_amt STRING, txn_ref STRING,
        file_day DATE, received_at TIMESTAMP_NTZ""",
    "finance": """supplier_id STRING, invoice_date STRING, invoice_amt STRING, txn_ref STRING,
        received_at TIMESTAMP_NTZ""",
    "wallet": """original_mid STRING, transaction_date STRING, amount STRING, txn_ref STRING,
        received_at TIMESTAMP_NTZ""",
    "journal_export": """source_short_name STRING, ledger STRING, entry_type_long STRING, balance_sum STRING,
        narration STRING, file_day DATE, received_at TIMESTAMP_NTZ""",
    "pos_export": "site_name STRING, mop STRING, collection_amt STRING, file_day DATE",
    "terminal_master": "row_no BIGINT, feed STRING, terminal STRING, store STRING",
    "landing_files": """file_path STRING, feed STRING, sender STRING, file_day DATE,
        received_at TIMESTAMP_NTZ, file_bytes BINARY""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables by name, listing their files concurrently."""
    dfs = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
    return dict(zip(names, dfs))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one input table as a file stream, using its declared schema."""
    # A glob pattern allows the path to be either a single file or a directory.
    path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**stream_options(files_per_batch))
        .parquet(path)
    )


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return the common file stream options. By default Spark would skip files a week older than the newest."""
    batch_options = (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )
    return {"maxFileAge": "36500d"} | batch_options


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` listing every required column that is missing."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise InputError(
            f"Table {table} lacks required column(s): {', '.join(missing)}"
        )
    return df
