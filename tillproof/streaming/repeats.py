"""Streaming deduplication of provider payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.functions import named, total
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.operators.days import distinct_days
from tillproof.session import new_shared_dir, staged
from tillproof.sinks.tables import DayPartitionedTable
from tillproof.streaming.runner import run_stream, stream_tables

# Payments are duplicates if they match on all of these columns and have a non-null txn_ref.
_DEDUP_KEYS = ["txn_ref", "feed", "business_day", "terminal", "amount"]


def deduplicate_payments(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate payments within ``incoming_df`` and against ``existing_df``."""
    distinct_df = (
        incoming_df.filter("txn_ref IS NOT NULL")
        .groupBy(*_DEDUP_KEYS)
        .agg(*named(paid_at="min(paid_at)", received_at="min(received_at)"))
    )
    # Use a left join: the optimizer would push an anti join below the aggregation, onto the duplicate rows.
    existing_keys_df = existing_df.filter("txn_ref IS NOT NULL").selectExpr(
        f"struct({', '.join(_DEDUP_KEYS)}) AS earlier"
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> earlier.{name}" for name in _DEDUP_KEYS)
    )
    new_df = (
        distinct_df.join(existing_keys_df, join_condition, "left")
        .filter("earlier IS NULL")
        .drop("earlier")
    )
    return incoming_df.filter("txn_ref IS NULL").unionByName(new_df)


def stream_drop_repeated_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append deduplicated payments to ``<output_dir>/payments`` and return their totals per feed and day.

    Duplicates share a business day however late they arrive, so only the batch's day partitions are scanned.
    Payments without a reference are always kept, and a payment resent with a different amount counts as new.
    """
    output_dir = output_dir or new_shared_dir(spark, "distinct-payments")
    payments_table = DayPartitionedTable(spark, f"{output_dir}/payments")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = staged(batch_df)
        days = distinct_days(batch_df) if batch_id else []
        payments_table.add_batch(
            deduplicate_payments(
                batch_df, payments_table.read_before(batch_df.schema, days, batch_id)
            ),
            batch_id,
        )

    stream_df = payments(
        stream_tables(spark, data_dir, files_per_batch, *PROVIDERS),
        "txn_ref",
        "received_at",
    )
    run_stream(stream_df, process_batch, output_dir, every_seconds)
    aggregations = named(payments="count(*)", amount=total("amount"))
    return (
        payments_table.read(stream_df.schema)
        .groupBy("feed", "business_day")
        .agg(*aggregations)
    )
