"""Persisted tables of cleaned payments: the full ledger and the latest version of each payment."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillproof.defaults import PUBLISHED_AT
from tillproof.errors import InputError
from tillproof.filesystem import exists
from tillproof.functions import literal, named, one_of, with_columns
from tillproof.ledger.payments import payments, get_provider_rows, get_invalid_date_rows
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.terminals import with_home_store
from tillproof.plans.quarantine import quarantine_unparseable_dates
from tillproof.session import (
    run_concurrently,
    new_shared_dir,
    new_scratch_dir,
    staged,
    using_settings,
)
from tillproof.sinks.tables import (
    BatchPartitionedTable,
    DayPartitionedTable,
    overwrite_partitions,
    list_partition_values,
    read_partitions,
    write_table,
)
from tillproof.sources.tables import read_tables
from tillproof.streaming.runner import run_stream, stream_tables

_PAYMENT_KEYS = ["txn_ref", "feed"]

_VERSION_SCHEMA = """feed STRING, txn_ref STRING, terminal STRING, business_day DATE, amount DECIMAL(18,2),
    received_at TIMESTAMP_NTZ"""
_SUMMARY_SCHEMA = f"{_VERSION_SCHEMA}, versions BIGINT, lowest DECIMAL(18,2), highest DECIMAL(18,2), delivery STRING, cohort STRING"
_LATEST_SCHEMA = f"{_VERSION_SCHEMA}, versions BIGINT, corrected BOOLEAN"

# min() over this key selects by latest received_at, highest amount, latest day, then lowest terminal (nulls last).
_VERSION_SORT_KEY = """struct(TIMESTAMP_NTZ'1970-01-01 00:00:00' - received_at, -amount, -unix_date(business_day),
    terminal IS NULL, terminal, business_day, amount, received_at)"""
_LATEST_VERSION_COLUMNS = [
    "best.terminal",
    "best.business_day",
    "best.amount",
    "best.received_at",
]

# Tasks writing fewer partitions than this can skip sorting by partition column. A batch has up to four.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "5"}


def payment_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the four provider feeds into one typed table of payments with their home stores.

    The ledger is written to ``<output_dir>/ledger``, partitioned by business day. The only rows excluded are
    those with unparseable dates, which are quarantined in raw form in ``<output_dir>/unreadable_dates``.
    """
    output_dir = output_dir or new_shared_dir(spark, "payments")
    tables = read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    ledger = with_home_store(
        payments(tables, "txn_ref", "received_at"), tables["terminal_master"]
    ).select(
        "feed",
        "terminal",
        "store",
        "business_day",
        "paid_at",
        "amount",
        "txn_ref",
        "received_at",
    )
    ledger_table = DayPartitionedTable(spark, f"{output_dir}/ledger")
    run_concurrently(
        spark,
        lambda: ledger_table.replace(ledger, ledger_table.days()),
        lambda: quarantine_unparseable_dates(
            get_invalid_date_rows(get_provider_rows(tables)), output_dir
        ),
    )
    return ledger_table.read(ledger.schema)


@dataclass(frozen=True)
class LatestPaymentsTable:
    """A table with the latest version of each payment, updated incrementally with each delivery.

    A payment's ``cohort`` partition is the delivery it first appeared in and never changes, so an upsert
    rewrites only the affected cohorts. ``latest`` is rebuilt from the summaries in ``deliveries``, never
    from itself, so upserts are idempotent and safe to retry after an interruption.
    """

    spark: SparkSession
    path: str

    def upsert(
        self,
        delivery_df: DataFrame,
        delivery_id: str,
        pending_deliveries: Iterable[str] = (),
    ) -> None:
        """Upsert a delivery of ``payments`` with ``txn_ref`` and ``received_at`` under a unique ``delivery_id``.

        Already stored ``pending_deliveries`` are merged into ``latest`` in the same pass, so no cohort is built twice.
        """
        self.store(delivery_df, delivery_id)
        delivery_paths = [
            f"{self.path}/deliveries/delivery={name}"
            for name in [*pending_deliveries, delivery_id]
        ]
        cohorts = {
            cohort
            for path in delivery_paths
            for cohort in list_partition_values(self.spark, path, "cohort")
        }
        self._rebuild(sorted(cohorts))

    def store(self, delivery_df: DataFrame, delivery_id: str) -> None:
        """Persist a delivery without updating ``latest``. List it in a later upsert's ``pending_deliveries``."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", delivery_id):
            raise ValueError(
                f"A delivery's name takes letters, digits, '_' and '-', not {delivery_id!r}"
            )

        def record_if_new() -> None:
            if delivery_id not in self.deliveries():
                self._record(delivery_df.filter("txn_ref IS NOT NULL"), delivery_id)

        unreferenced_path = f"{self.path}/unreferenced/delivery={delivery_id}"
        run_concurrently(
            self.spark,
            record_if_new,
            lambda: write_table(
                delivery_df.filter("txn_ref IS NULL"), unreferenced_path
            ),
        )

    def read(self) -> DataFrame:
        """Return the latest version per feed and reference, with the version count and whether amounts differed."""
        path = f"{self.path}/latest"
        cohorts = list_partition_values(self.spark, path, "cohort")
        return read_partitions(
            self.spark, path, StructType.fromDDL(_LATEST_SCHEMA), "cohort", cohorts
        )

    def deliveries(self) -> list[str]:
        """Return the sorted IDs of fully committed deliveries."""
        path = f"{self.path}/deliveries"
        names = list_partition_values(self.spark, path, "delivery")
        return [
            name
            for name in names
            if exists(self.spark, f"{path}/delivery={name}/_SUCCESS")
        ]

    def _record(self, referenced: DataFrame, delivery_id: str) -> None:
        """Write one summary row per payment in a delivery, partitioned by cohort."""
        row_summaries = with_columns(
            referenced, versions="1L", lowest="amount", highest="amount"
        )
        delivery_summaries = _merge_version_summaries(row_summaries).select(
            *_PAYMENT_KEYS, *_LATEST_VERSION_COLUMNS, "versions", "lowest", "highest"
        )
        existing_cohorts = (
            self._summaries()
            .filter("delivery = cohort")
            .select(*_PAYMENT_KEYS, "cohort")
        )
        summaries_with_cohort = delivery_summaries.join(
            existing_cohorts, _PAYMENT_KEYS, "left"
        ).fillna({"cohort": delivery_id})
        write_table(
            summaries_with_cohort,
            f"{self.path}/deliveries/delivery={delivery_id}",
            "cohort",
        )

    def _rebuild(self, cohorts: list[str]) -> None:
        """Rebuild cohorts by merging the few resent payments into the initial versions, which need no reaggregation."""
        summaries = self._summaries().filter(one_of("cohort", cohorts))
        initial_versions = with_columns(
            summaries.filter("delivery = cohort"), best=_VERSION_SORT_KEY
        )
        resent_versions = _merge_version_summaries(
            summaries.filter("delivery <> cohort")
        ).selectExpr(*_PAYMENT_KEYS, "struct(*) AS again")
        # Staging the resent rows gives Spark their actual size, so it can avoid shuffling the cohorts if few were resent.
        merged = with_columns(
            initial_versions.join(staged(resent_versions), _PAYMENT_KEYS, "left"),
            best="least(best, again.best)",
        ).selectExpr(
            *_PAYMENT_KEYS,
            *_LATEST_VERSION_COLUMNS,
            "versions + coalesce(again.versions, 0) AS versions",
            "least(lowest, again.lowest) <> greatest(highest, again.highest) AS corrected",
            "cohort",
        )
        overwrite_partitions(merged, f"{self.path}/latest", "cohort")

    def _summaries(self) -> DataFrame:
        schema = StructType.fromDDL(_SUMMARY_SCHEMA)
        return read_partitions(
            self.spark, f"{self.path}/deliveries", schema, "delivery", self.deliveries()
        )


def _merge_version_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_PAYMENT_KEYS).agg(
        *named(
            best=f"min({_VERSION_SORT_KEY})",
            versions="sum(versions)",
            lowest="min(lowest)",
            highest="max(highest)",
        )
    )


def merge_resent_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Deduplicate resent provider payments, keeping the latest version of each.

    A file stream tracks processed input files, so later runs read only new files, regardless of their rows'
    ``received_at``. Input tables must therefore be append-only; a modified file fails the run. Rows received
    before ``cutoff`` are stored in ``LatestPaymentsTable`` as one delivery, then the rest are upserted as another.
    Payments without a reference cannot be deduplicated and are written separately to ``unreferenced``.
    """
    output_dir = output_dir or new_shared_dir(spark, "latest-payments")
    before_cutoff = f"received_at < {literal(cutoff)}"

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        table = LatestPaymentsTable(session, output_dir)
        staging_dir = new_scratch_dir(session, "arrived")
        # Partition by delivery and by presence of a reference, so each later step can prune files it does not need.
        labelled = with_columns(
            batch_df,
            part=f"if({before_cutoff}, 'early', 'late')",
            referenced="txn_ref IS NOT NULL",
        )
        with using_settings(session, _CONCURRENT_WRITER_CONF):
            staged_df = write_table(labelled, staging_dir, "part", "referenced")
            partitions = list_partition_values(session, staging_dir, "part")
            pending_deliveries = []
            for partition in partitions:
                delivery_df = staged_df.filter(f"part = {literal(partition)}").select(
                    *batch_df.columns
                )
                delivery_id = f"batch-{batch_id:08}-{partition}"
                if partition == partitions[-1]:
                    table.upsert(delivery_df, delivery_id, pending_deliveries)
                else:
                    table.store(delivery_df, delivery_id)
                    pending_deliveries.append(delivery_id)

    _require_unchanged_files(
        spark, data_dir, BatchPartitionedTable(spark, f"{output_dir}/input_files")
    )
    payment_stream = payments(
        stream_tables(spark, data_dir, None, *PROVIDERS), "txn_ref", "received_at"
    )
    run_stream(payment_stream, upsert_batch, output_dir, every_seconds=None)
    return LatestPaymentsTable(spark, output_dir).read()


def _require_unchanged_files(
    spark: SparkSession, data_dir: str, seen: BatchPartitionedTable
) -> None:
    """Record the size of each new input file. Raise ``InputError`` if a known file's size has changed."""
    table_paths = [f"{data_dir}/{feed}.parquet" for feed in PROVIDERS]
    files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )
    known_files = seen.read(files.schema).withColumnRenamed("length", "known_length")
    if (
        changed_file := files.join(known_files, "path")
        .filter("length <> known_length")
        .first()
    ):
        raise InputError(
            f"{changed_file.path} has changed since it was merged. Merge the tables into a new output folder."
        )
    seen.add_batch(
        files.join(known_files, "path", "left_anti"),
        max(seen.batches(), default=-1) + 1,
    )
