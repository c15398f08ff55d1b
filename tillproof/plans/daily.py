"""Daily reconciliation of each store's booked card amounts against the amounts reported by providers."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillproof.defaults import BUSINESS_DAY
from tillproof.errors import InputError
from tillproof.filesystem import staging_folder
from tillproof.functions import literal, named, one_of, with_columns
from tillproof.ledger.bookings import CARD_LABELS, CardLabels
from tillproof.ledger.payments import aggregate_and_split_invalid
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.report import (
    REPORT_TABLES,
    MissingLedgerPolicy,
    build_daily_report,
    build_report_from_movements,
    get_movements_with_invalid_dates,
    get_unbalanced_stores,
)
from tillproof.plans.quarantine import quarantine_unparseable_dates
from tillproof.session import checkpoint, run_concurrently, new_shared_dir
from tillproof.sinks.csv_file import read_csv_file, write_csv_file
from tillproof.sinks.status import recorded_run
from tillproof.sinks.tables import write_table
from tillproof.sources.database import TillDatabase
from tillproof.sources.landing import landed_files
from tillproof.sources.layouts import UNDATED_FEEDS
from tillproof.sources.records import get_file_findings, read_files, records
from tillproof.sources.tables import Tables, read_tables

logger = logging.getLogger(__name__)

TILL_TABLES = ("pos_tender", "sites")
REPORT_FEEDS = (*PROVIDERS, "journal", "master")

ALL_BALANCED_MESSAGE = "No store differs."


def daily_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = BUSINESS_DAY,
    strict: bool = False,
    missing_ledger: MissingLedgerPolicy = "mask",
    labels: CardLabels = CARD_LABELS,
    tills: TillDatabase | None = None,
    from_export: bool = False,
    terminal_list: str | None = None,
) -> DataFrame:
    """Reconcile one business day from the input tables and publish the report.

    Writes ``report.csv``, ``discrepancies.csv``, the quarantined ``unreadable_dates`` rows and ``status.json`` to
    ``output_dir``. If any feed fails, an existing report is left unchanged and the status records the error. With
    ``strict``, a non-blank unparseable date counts as a failure. With ``tills``, tenders and sites are read from
    the till database instead of the tables; with ``from_export``, ``pos_export`` replaces them.
    ``terminal_list`` is the path of a table to use instead of ``terminal_master``.
    """
    run = _ReportRun(
        spark,
        output_dir or new_shared_dir(spark, "report"),
        day,
        strict,
        missing_ledger,
        labels,
    )
    with recorded_run(spark, run.output_dir) as status:
        if tills and from_export:
            raise InputError(
                "Take the tills from their database or from their export, not from both."
            )
        overrides = run.database_tables(tills) if tills else {}
        if terminal_list:
            overrides["terminal_master"] = spark.read.parquet(terminal_list)
        required_tables = (
            *PROVIDERS,
            "journal_export",
            "terminal_master",
            *(["pos_export"] if from_export else TILL_TABLES),
        )
        report = run.compute(
            read_tables(
                spark,
                data_dir,
                *(name for name in required_tables if name not in overrides),
            )
            | overrides
        )
        status.message = run.publish(report)
    return report


def reconcile_landed_files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    day: date = BUSINESS_DAY,
    strict: bool = False,
    missing_ledger: MissingLedgerPolicy = "mask",
    labels: CardLabels = CARD_LABELS,
    tills: TillDatabase | None = None,
    file_days: str | None = None,
) -> DataFrame:
    """Reconcile one business day directly from the delivered files and publish the report.

    Provider rows, journal rows and terminal lists are read from the accepted files in ``landing_dir``, which
    defaults to ``data_dir``. ``file_days`` maps files to business days, either as a CSV file of ``file_path`` and
    ``business_day`` or as the table written by ``assign_file_days``. Writes the ``daily_reconciliation`` outputs
    plus ``rejected_files``, which also lists files skipped as undated; the status reports both counts. With
    ``strict``, a rejected or undated file, or a feed with no files, also fails the run.
    """
    run = _ReportRun(
        spark,
        output_dir or new_shared_dir(spark, "report"),
        day,
        strict,
        missing_ledger,
        labels,
    )

    def load_till_tables() -> Tables:
        return (
            run.database_tables(tills)
            if tills
            else read_tables(spark, data_dir, *TILL_TABLES)
        )

    return run.from_files(
        landing_dir or data_dir, REPORT_FEEDS, file_days, load_till_tables
    )


def reconcile_till_exports(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    day: date = BUSINESS_DAY,
    strict: bool = False,
    missing_ledger: MissingLedgerPolicy = "mask",
    labels: CardLabels = CARD_LABELS,
    file_days: str | None = None,
) -> DataFrame:
    """Reconcile one business day from delivered files only, using the till export instead of the till database.

    Store names come directly from the export, so a misspelled name is treated as a separate store. Options and
    outputs are the same as for ``reconcile_landed_files``.
    """
    run = _ReportRun(
        spark,
        output_dir or new_shared_dir(spark, "report"),
        day,
        strict,
        missing_ledger,
        labels,
    )
    return run.from_files(
        landing_dir, (*REPORT_FEEDS, "pos_export"), file_days, other_tables=dict
    )


def discrepancies(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DAY,
    missing_ledger: MissingLedgerPolicy = "mask",
) -> DataFrame:
    """Return the stores that are short or over by at least a cent on ``day``. Log a message if there are none."""
    tables = read_tables(spark, data_dir, *REPORT_TABLES)
    unbalanced_stores = checkpoint(
        get_unbalanced_stores(build_daily_report(tables, day, missing_ledger))
    )
    if unbalanced_stores.isEmpty():
        logger.info(ALL_BALANCED_MESSAGE)
    return unbalanced_stores


def report_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = BUSINESS_DAY,
) -> DataFrame:
    """Write a day's report to ``report.csv``, sorted by store, and return the records read back from the file."""
    path = f"{output_dir or new_shared_dir(spark, 'report')}/report.csv"
    report = checkpoint(
        build_daily_report(read_tables(spark, data_dir, *REPORT_TABLES), day)
    )
    write_csv_file(report, path, order_by="store")
    return read_csv_file(spark, path, report.schema).select(
        "store", "record_no", *report.columns[1:]
    )


@dataclass(frozen=True)
class _ReportRun:
    """Configuration and steps shared by the reconciliation entry points."""

    spark: SparkSession
    output_dir: str
    day: date
    strict: bool
    missing_ledger: MissingLedgerPolicy
    labels: CardLabels

    def database_tables(self, tills: TillDatabase) -> dict[str, DataFrame]:
        tenders = tills.tender_totals(self.spark, self.day, self.labels.tender_types)
        return {"pos_tender": tenders, "sites": tills.sites(self.spark)}

    def compute(self, tables: Tables) -> DataFrame:
        """Compute the report and quarantine rows with unparseable dates, scanning each feed once."""
        movements, invalid_rows = aggregate_and_split_invalid(
            get_movements_with_invalid_dates(tables, self.day, self.labels), "account"
        )
        report, _ = run_concurrently(
            self.spark,
            lambda: checkpoint(
                build_report_from_movements(movements, tables, self.missing_ledger)
            ),
            lambda: quarantine_unparseable_dates(
                invalid_rows, self.output_dir, self.strict
            ),
        )
        return report

    def publish(self, report: DataFrame) -> str:
        """Write the output files for a computed and validated report, and return the status message."""
        unbalanced_stores = get_unbalanced_stores(report)
        *_, unbalanced_count = run_concurrently(
            self.spark,
            lambda: write_csv_file(
                report, f"{self.output_dir}/report.csv", order_by="store"
            ),
            lambda: write_csv_file(
                unbalanced_stores,
                f"{self.output_dir}/discrepancies.csv",
                order_by="store",
            ),
            unbalanced_stores.count,
        )
        return f"Report for {self.day} written. " + (
            f"{unbalanced_count} store(s) differ."
            if unbalanced_count
            else ALL_BALANCED_MESSAGE
        )

    def from_files(
        self,
        landing_dir: str,
        feeds: Sequence[str],
        file_days: str | None,
        other_tables: Callable[[], Tables],
    ) -> DataFrame:
        """Run the full reconciliation on the files for ``feeds`` and the tables returned by ``other_tables``."""
        day_filter = (
            f"NOT {one_of('feed', UNDATED_FEEDS)} OR file_day = {literal(self.day)}"
        )
        with recorded_run(self.spark, self.output_dir) as status, staging_folder(
            self.spark
        ) as staging_dir:
            parsed_files = read_files(
                landed_files(self.spark, landing_dir, feeds, file_days=file_days),
                feeds,
                day_filter,
            )
            # Stage the parsed files so they are opened only once; each feed then reads only its own partition.
            contents, extra_tables = run_concurrently(
                self.spark,
                lambda: write_table(parsed_files, staging_dir, "section"),
                other_tables,
            )
            report, skipped_message = run_concurrently(
                self.spark,
                lambda: self.compute(
                    _tables_from_files(contents, feeds) | extra_tables
                ),
                lambda: self._record_left_out(get_file_findings(contents)),
            )
            if self.strict:
                self._require_feeds(
                    get_file_findings(contents).filter(day_filter), feeds
                )
            status.message = f"{self.publish(report)} {skipped_message}".strip()
        return report

    def _record_left_out(self, findings: DataFrame) -> str:
        """Write the findings for rejected and undated files and return a summary. With ``strict``, raise it instead."""
        is_undated = (
            f"finding = 'ok' AND file_day IS NULL AND {one_of('feed', UNDATED_FEEDS)}"
        )
        skipped_files = with_columns(
            findings.filter(f"finding <> 'ok' OR {is_undated}"),
            severity="'error'",
            finding=f"if({is_undated}, 'undated', finding)",
            message=f"if({is_undated}, 'Its business day is not known.', message)",
        )
        skipped_count, undated_count, example = (
            write_table(skipped_files, f"{self.output_dir}/rejected_files")
            .selectExpr(
                "count(*)",
                "count_if(finding = 'undated')",
                "min(concat(file_path, ': ', message))",
            )
            .first()
        )
        if not skipped_count:
            return ""
        summary = f"{skipped_count - undated_count} file(s) rejected and {undated_count} without a day, such as {example}"
        if self.strict:
            raise InputError(summary)
        return f"Left out: {summary}"

    def _require_feeds(self, findings: DataFrame, feeds: Sequence[str]) -> None:
        delivered_feeds = findings.agg(*named(feeds="collect_set(feed)")).first().feeds
        if missing_feeds := [feed for feed in feeds if feed not in delivered_feeds]:
            raise InputError(
                f"No files for {self.day} from feed(s): {', '.join(missing_feeds)}"
            )


def _tables_from_files(
    contents: DataFrame, feeds: Sequence[str]
) -> dict[str, DataFrame]:
    tables = {feed: records(contents, feed) for feed in feeds}
    # Treat all master workbooks as a single list, ordered by file path and then row number.
    master = with_columns(tables.pop("master"), row_no="struct(file_path, row_no)")
    journal = tables.pop("journal")
    return tables | {"journal_export": journal, "terminal_master": master}
