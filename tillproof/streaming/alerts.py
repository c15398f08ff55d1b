"""Streaming alerts for unconfirmed tenders and inactive terminals."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillproof.filesystem import read_text, write_file
from tillproof.functions import epoch_seconds, literal, named, union_all, with_columns
from tillproof.ledger.bookings import get_card_tenders
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS, TIMED_FEEDS
from tillproof.ledger.terminals import TERMINAL_KEYS
from tillproof.operators.slices import bucket_start
from tillproof.session import run_concurrently, new_shared_dir, staged
from tillproof.sinks.tables import (
    DayPartitionedTable,
    write_partitioned_batch,
    list_partition_values,
    read_partitions,
    replace_partitions,
)
from tillproof.streaming.runner import run_stream, stream_tables

_ALERT_COLUMNS = ["tender_id", "admsite_code", "txn_ref", "amount", "due_at"]
_INACTIVITY_SCHEMA = "feed STRING, terminal STRING, silent_from TIMESTAMP_NTZ, silent_until TIMESTAMP_NTZ"
_TERMINAL_WINDOW = "PARTITION BY feed, terminal ORDER BY first_at"

# Part of the storage layout. Each bucket is a partition directory that any number of tasks can write to.
_TERMINAL_BUCKETS = 32


def find_unconfirmed_tenders(
    tenders_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Return tenders with no payment of the same ``txn_ref`` received between ``billdate`` and ``due_at``.

    That interval is at least a day long, so it cannot fall strictly between two arrivals on the same day.
    Each day's first and last arrival are therefore sufficient, however often a placeholder reference occurs.
    """
    daily_arrivals_df = arrivals_df.groupBy(
        *named(arrived_ref="txn_ref"), "received_day"
    ).agg(*named(first_at="min(received_at)", last_at="max(received_at)"))
    join_condition = (
        "txn_ref = arrived_ref AND first_at <= due_at AND last_at >= billdate"
    )
    return tenders_df.join(daily_arrivals_df, F.expr(join_condition), "left_anti")


@dataclass(frozen=True)
class _SettlementMonitor:
    """State tables for ``stream_unsettled_tenders``. The clock is the latest ``received_at`` of any payment."""

    spark: SparkSession
    path: str
    due_days: int

    @property
    def alerts(self) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.path}/alerts", "due_day")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch and rebuild the ``due_day`` partitions affected by its rows or the advancing clock."""
        tenders_table = DayPartitionedTable(
            self.spark, f"{self.path}/tenders", "due_day"
        )
        arrivals_table = DayPartitionedTable(
            self.spark, f"{self.path}/arrivals", "received_day"
        )
        batch_df = staged(batch_df)
        tenders_df = batch_df.filter("due_day IS NOT NULL").select(
            *_ALERT_COLUMNS, "billdate", "due_day"
        )
        arrivals_df = batch_df.select("txn_ref", "received_at", "received_day").dropna()
        summary_df = batch_df.selectExpr(
            "collect_set(due_day)", "collect_set(received_day)", "max(received_at)"
        )
        due_days, received_days, max_received_at = summary_df.first()

        previous_clock, current_clock = self._advance_clock(max_received_at, batch_id)
        affected_days = {*due_days, *self._days_from(received_days, +1)}
        known_days = tenders_table.days().union(due_days)
        rebuild_days = {
            day
            for day in known_days
            if day <= current_clock.date()
            and (day in affected_days or day >= previous_clock.date())
        }
        due_df = tenders_df.unionByName(
            tenders_table.read_before(tenders_df.schema, rebuild_days, batch_id)
        )
        prior_arrivals_df = arrivals_table.read_before(
            arrivals_df.schema, self._days_from(rebuild_days, -1), batch_id
        )
        overdue_df = find_unconfirmed_tenders(
            due_df.filter(f"due_at < {literal(current_clock)}"),
            arrivals_df.unionByName(prior_arrivals_df),
        )
        run_concurrently(
            self.spark,
            lambda: tenders_table.add_batch(tenders_df, batch_id),
            lambda: arrivals_table.add_batch(arrivals_df, batch_id),
            lambda: self.alerts.replace(
                overdue_df.select(*_ALERT_COLUMNS, "due_day"), rebuild_days
            ),
        )

    def _advance_clock(
        self, max_received_at: datetime | None, batch_id: int
    ) -> tuple[datetime, datetime]:
        """Advance the clock and return its old and new values. It is stored per batch for deterministic replay."""
        previous_clock = datetime.min
        if batch_id:
            previous_clock = datetime.fromisoformat(
                read_text(self.spark, f"{self.path}/clock/{batch_id - 1}")
            )
        current_clock = max(previous_clock, max_received_at or previous_clock)
        write_file(
            self.spark, f"{self.path}/clock/{batch_id}", current_clock.isoformat()
        )
        return previous_clock, current_clock

    def _days_from(self, days: Iterable[date], direction: int) -> set[date]:
        """Expand ``days`` to include dates up to ``due_days`` later (+1) or earlier (-1)."""
        ordinals = {
            day.toordinal() + direction * offset
            for day in days
            for offset in range(self.due_days + 1)
        }
        return {
            date.fromordinal(ordinal)
            for ordinal in ordinals
            if 1 <= ordinal <= date.max.toordinal()
        }


def stream_unsettled_tenders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    due_days: int = 3,
) -> DataFrame:
    """Maintain an alert in ``<output_dir>/alerts`` for each tender that no provider confirms within ``due_days``.

    A tender is pending until any payment has been received after its due time. An alert is retracted if a
    confirmation that head office received on time reaches the stream late.
    """
    if due_days < 1:
        raise ValueError("due_days must be at least 1")
    monitor = _SettlementMonitor(
        spark, output_dir or new_shared_dir(spark, "unsettled-tenders"), due_days
    )
    streams = stream_tables(spark, data_dir, files_per_batch, *PROVIDERS, "pos_tender")
    tenders_df = (
        get_card_tenders(streams["pos_tender"])
        .filter("txn_ref IS NOT NULL")
        .selectExpr("*", f"billdate + INTERVAL {due_days} DAYS AS due_at")
        .selectExpr(*_ALERT_COLUMNS, "billdate", "CAST(due_at AS DATE) AS due_day")
    )
    arrivals_df = payments(streams, "txn_ref", "received_at").selectExpr(
        "txn_ref", "received_at", "CAST(received_at AS DATE) AS received_day"
    )
    run_stream(
        union_all([tenders_df, arrivals_df]),
        monitor.update,
        monitor.path,
        every_seconds,
    )
    return monitor.alerts.read(tenders_df.select(*_ALERT_COLUMNS).schema)


@dataclass(frozen=True)
class _InactivityMonitor:
    """State tables for ``stream_terminal_silences``, partitioned by terminal hash bucket.

    The state has one row per activity session, regardless of its length. Each batch reads the previous version of
    the affected buckets and writes a new one, so a replay starts from the same state.
    """

    spark: SparkSession
    path: str
    silent_hours: int

    def update(self, payments_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into its buckets' activity sessions and write the inactivity gaps between them."""
        # An inactivity gap cannot fit inside one time bucket, so each bucket's first and last payment suffice.
        time_bucket = named(
            slice=bucket_start(epoch_seconds("paid_at"), 3600 * self.silent_hours)
        )
        activity_df = payments_df.groupBy("bucket", *TERMINAL_KEYS, *time_bucket).agg(
            *named(first_at="min(paid_at)", last_at="max(paid_at)")
        )
        activity_df = staged(activity_df.drop("slice"))
        buckets = activity_df.selectExpr("collect_set(bucket)").first()[0]
        sessions_df = staged(
            self._merged(
                activity_df.unionByName(
                    self._spells(activity_df.schema, buckets, batch_id)
                )
            )
        )
        gaps_df = sessions_df.selectExpr(
            "bucket",
            *TERMINAL_KEYS,
            f"lag(last_at) OVER ({_TERMINAL_WINDOW}) AS silent_from",
            "first_at AS silent_until",
        )
        run_concurrently(
            self.spark,
            lambda: write_partitioned_batch(
                sessions_df, f"{self.path}/spells", "bucket", batch_id
            ),
            lambda: replace_partitions(
                gaps_df.dropna(), f"{self.path}/silences", "bucket", buckets
            ),
        )

    def silences(self) -> DataFrame:
        path = f"{self.path}/silences"
        buckets = list_partition_values(self.spark, path, "bucket")
        return read_partitions(
            self.spark, path, StructType.fromDDL(_INACTIVITY_SCHEMA), "bucket", buckets
        )

    def _spells(
        self, schema: StructType, buckets: Iterable[int], before_batch_id: int
    ) -> DataFrame:
        path = f"{self.path}/spells"
        latest_partitions = []
        for bucket in buckets:
            versions = map(
                int,
                list_partition_values(
                    self.spark, f"{path}/bucket={bucket}", "batch_id"
                ),
            )
            if prior_versions := [
                version for version in versions if version < before_batch_id
            ]:
                latest_partitions.append(f"{bucket}/batch_id={max(prior_versions)}")
        return read_partitions(self.spark, path, schema, "bucket", latest_partitions)

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most ``silent_hours`` apart."""
        active_until = f"max(last_at) OVER ({_TERMINAL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        flagged_df = with_columns(
            sessions_df,
            resumes=f"first_at - {active_until} > INTERVAL {self.silent_hours} HOURS",
        )
        return (
            with_columns(
                flagged_df, spell=f"count_if(resumes) OVER ({_TERMINAL_WINDOW})"
            )
            .groupBy("bucket", *TERMINAL_KEYS, "spell")
            .agg(*named(first_at="min(first_at)", last_at="max(last_at)"))
            .drop("spell")
        )


def stream_terminal_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    silent_hours: int = 48,
) -> DataFrame:
    """Track terminal inactivity gaps longer than ``silent_hours`` in ``<output_dir>/silences``.

    Gaps are measured between consecutive activity sessions. A late payment can extend, add or merge sessions,
    which shortens, splits or removes the surrounding gap. Only the buckets of a batch's terminals are rewritten.
    """
    if silent_hours < 1:
        raise ValueError("silent_hours must be at least 1")
    monitor = _InactivityMonitor(
        spark, output_dir or new_shared_dir(spark, "terminal-silences"), silent_hours
    )
    payments_df = payments(
        stream_tables(spark, data_dir, files_per_batch, *TIMED_FEEDS)
    ).filter("terminal IS NOT NULL")
    bucket_expr = f"int(crc32(concat(feed, terminal)) % {_TERMINAL_BUCKETS}) AS bucket"
    run_stream(
        payments_df.selectExpr(*TERMINAL_KEYS, "paid_at", bucket_expr),
        monitor.update,
        monitor.path,
        every_seconds,
    )
    return monitor.silences()
