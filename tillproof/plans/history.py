"""Backfill the stored reconciliation report and restate it for late-arriving data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillproof.defaults import BUSINESS_DAY, PUBLISHED_AT
from tillproof.functions import literal, may_be_on, named, one_of, with_columns
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.report import (
    REPORT_TABLES,
    STORE_DAY_KEYS,
    build_full_report,
    get_movements,
    aggregate_by_store_day,
)
from tillproof.session import checkpoint, new_shared_dir
from tillproof.sinks.tables import DayPartitionedTable
from tillproof.sources.tables import Tables, read_tables

# For ranges up to this many days, matching date prefixes is cheaper than parsing the dates.
_SHORT_RANGE_DAYS = 14


def reconcile_all_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    resume: bool = False,
) -> DataFrame:
    """Backfill the report for all business days, or a date range, into ``<output_dir>/report``.

    All days are computed in one pass. Each day overwrites its own partition, so other days are unaffected
    and reruns are idempotent. With ``resume``, days that are already stored are skipped.
    """
    report_table = DayPartitionedTable(
        spark, f"{output_dir or new_shared_dir(spark, 'history')}/report"
    )
    first_day, last_day = first_day or date.min, last_day or date.max
    in_range = f"business_day BETWEEN {literal(first_day)} AND {literal(last_day)}"
    stored_days = [day for day in report_table.days() if first_day <= day <= last_day]
    days_to_skip, days_to_replace = (stored_days, []) if resume else ([], stored_days)

    tables = read_tables(spark, data_dir, *REPORT_TABLES)
    movements = get_movements(_prefilter_by_date_range(tables, first_day, last_day))
    pending_movements = movements.filter(
        f"{in_range} AND NOT {one_of('business_day', days_to_skip)}"
    )
    report = build_full_report(
        checkpoint(aggregate_by_store_day(pending_movements, tables)),
        tables["terminal_master"],
    )
    report_table.replace(report, days_to_replace)
    return report_table.read(report.schema).filter(in_range)


def _prefilter_by_date_range(tables: Tables, first_day: date, last_day: date) -> Tables:
    """For a short date range, drop provider rows that cannot fall within it before parsing their dates."""
    if not 0 <= (last_day - first_day).days < _SHORT_RANGE_DAYS:
        return tables
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    dated_providers = (
        provider for provider in PROVIDERS.values() if provider.date_forms
    )
    filtered_tables = {
        p.name: tables[p.name].filter(may_be_on(p.date_text(), p.date_forms, *days))
        for p in dated_providers
    }
    return {**tables, **filtered_tables}


def late_data_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_at: datetime = PUBLISHED_AT,
    published_through: date = BUSINESS_DAY,
) -> DataFrame:
    """Restate ``<output_dir>/report`` with late-arriving rows and return the changes to published figures.

    Days missing from the table are first backfilled as of ``published_at``. Then only the days affected by
    late rows are overwritten. They are recomputed from the inputs rather than updated incrementally, so the
    restatement is idempotent. The result covers the days up to and including ``published_through``.
    """
    report_table = DayPartitionedTable(
        spark, f"{output_dir or new_shared_dir(spark, 'history')}/report"
    )
    tables = read_tables(spark, data_dir, *REPORT_TABLES)
    terminal_master = tables["terminal_master"]
    movements = with_columns(
        get_movements(tables, "received_at"),
        late=f"received_at >= {literal(published_at)}",
    )
    totals = checkpoint(aggregate_by_store_day(movements, tables, split_by=["late"]))
    day_sets = totals.agg(
        *named(
            published="collect_set(business_day) FILTER (WHERE NOT late)",
            touched="collect_set(business_day) FILTER (WHERE late)",
        )
    ).first()

    def build_report_for_days(days: set[date], condition: str = "true") -> DataFrame:
        return build_full_report(
            totals.filter(f"{one_of('business_day', sorted(days))} AND {condition}"),
            terminal_master,
        )

    if missing_days := set(day_sets.published) - report_table.days():
        report_table.replace(build_report_for_days(missing_days, "NOT late"))
    restated = build_report_for_days(set(day_sets.touched))
    report_table.replace(restated)
    days_to_compare = {day for day in day_sets.touched if day <= published_through}
    return find_changed_store_days(
        build_report_for_days(days_to_compare, "NOT late"),
        report_table.read(restated.schema, days_to_compare),
    )


def find_changed_store_days(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the store days inserted or updated in ``new_report`` relative to ``old_report``."""
    metrics_expr = f"struct({', '.join(name for name in new_report.columns if name not in STORE_DAY_KEYS)})"
    joined = new_report.selectExpr(*STORE_DAY_KEYS, f"{metrics_expr} AS new").join(
        old_report.selectExpr(*STORE_DAY_KEYS, f"{metrics_expr} AS old"),
        STORE_DAY_KEYS,
        "left",
    )
    return joined.filter("new IS DISTINCT FROM old").selectExpr(
        *STORE_DAY_KEYS,
        "if(old IS NULL, 'inserted', 'updated') AS change_kind",
        "old.received_total AS old_received",
        "new.received_total AS new_received",
        "old.difference AS old_difference",
        "new.difference AS new_difference",
    )
