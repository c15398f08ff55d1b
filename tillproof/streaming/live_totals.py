"""Aggregates that are updated incrementally from streaming input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillproof.functions import named, total
from tillproof.ledger.bookings import get_card_tenders, get_site_store_lookup
from tillproof.ledger.payments import aggregate_and_split_invalid
from tillproof.ledger.report import (
    FEED_TOTAL_COLUMNS,
    LOOKUP_TABLES,
    MOVEMENT_TABLES,
    build_full_report,
    get_movements_with_invalid_dates,
    aggregate_by_store_day,
)
from tillproof.operators.days import distinct_days
from tillproof.session import checkpoint, run_concurrently, new_shared_dir
from tillproof.sinks.tables import BatchPartitionedTable, DayPartitionedTable
from tillproof.sources.tables import read_table, read_tables, stream_table
from tillproof.streaming.runner import run_stream, stream_tables

_REPORT_SCHEMA = "business_day DATE, store STRING, " + ", ".join(
    f"{name} DECIMAL(18,2)"
    for name in (*FEED_TOTAL_COLUMNS, "received_total", "difference")
)
_HOURLY_SCHEMA = "store STRING, hour_start TIMESTAMP_NTZ, tenders BIGINT, amount DECIMAL(18,2), late_tenders BIGINT"


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update each business day's reconciliation report as tenders, postings and provider rows arrive.

    ``<output_dir>/report`` always converges to the result of a backfill over the same rows. Sites and terminal
    lists are read at job startup. Rows with unparseable dates are quarantined in ``<output_dir>/unreadable_dates``.
    """
    output_dir = output_dir or new_shared_dir(spark, "live-report")
    report_table = DayPartitionedTable(spark, f"{output_dir}/report")
    subtotals_table = DayPartitionedTable(spark, f"{output_dir}/subtotals")
    quarantine_table = BatchPartitionedTable(spark, f"{output_dir}/unreadable_dates")
    lookups = read_tables(spark, data_dir, *LOOKUP_TABLES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        movements_df, invalid_df = aggregate_and_split_invalid(batch_df, "account")
        totals_df, _ = run_concurrently(
            spark,
            lambda: checkpoint(aggregate_by_store_day(movements_df, lookups)),
            lambda: quarantine_table.add_batch(invalid_df, batch_id),
        )
        all_subtotals_df = totals_df.unionByName(
            subtotals_table.read_before(
                totals_df.schema, distinct_days(totals_df), batch_id
            )
        )
        run_concurrently(
            spark,
            lambda: subtotals_table.add_batch(totals_df, batch_id),
            lambda: report_table.replace(
                build_full_report(all_subtotals_df, lookups["terminal_master"])
            ),
        )

    streams = stream_tables(spark, data_dir, files_per_batch, *MOVEMENT_TABLES)
    run_stream(
        get_movements_with_invalid_dates(streams),
        process_batch,
        output_dir,
        every_seconds,
    )
    return report_table.read(StructType.fromDDL(_REPORT_SCHEMA))


def stream_hourly_tenders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    late_after_minutes: int = 60,
) -> DataFrame:
    """Maintain card tender totals per store and clock hour in ``<output_dir>/hourly``.

    Tenders are grouped by event time (``billdate``), regardless of how late they arrive.
    """
    output_dir = output_dir or new_shared_dir(spark, "hourly-tenders")
    hourly_table = DayPartitionedTable(spark, f"{output_dir}/hourly")
    subtotals_table = DayPartitionedTable(spark, f"{output_dir}/subtotals")
    stores_df = get_site_store_lookup(read_table(spark, data_dir, "sites"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        site_totals_df = batch_df.groupBy("admsite_code", "business_day", "hour").agg(
            *named(
                tenders="count(*)", amount="sum(amount)", late_tenders="count_if(late)"
            )
        )
        totals_df = checkpoint(
            site_totals_df.join(stores_df, "admsite_code").drop("admsite_code")
        )
        all_subtotals_df = totals_df.unionByName(
            subtotals_table.read_before(
                totals_df.schema, distinct_days(totals_df), batch_id
            )
        )
        hour_start = "CAST(business_day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour)"
        hourly_df = all_subtotals_df.groupBy(
            "business_day", "store", *named(hour_start=hour_start)
        ).agg(
            *named(
                tenders="sum(tenders)",
                amount=total("amount"),
                late_tenders="sum(late_tenders)",
            )
        )
        run_concurrently(
            spark,
            lambda: subtotals_table.add_batch(totals_df, batch_id),
            lambda: hourly_table.replace(hourly_df),
        )

    stream_df = get_card_tenders(
        stream_table(spark, data_dir, "pos_tender", files_per_batch)
    ).selectExpr(
        "admsite_code",
        "business_day",
        "hour(billdate) AS hour",
        "amount",
        f"received_at - billdate > INTERVAL {late_after_minutes} MINUTES AS late",
    )
    run_stream(stream_df, process_batch, output_dir, every_seconds)
    return hourly_table.read(StructType.fromDDL(_HOURLY_SCHEMA))
