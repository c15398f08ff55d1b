"""Post reconciliation results to the ledger as clearing entries."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillproof.errors import InputError
from tillproof.filesystem import scratch_space
from tillproof.functions import from_cents, literal, named, one_of, union_all
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.report import (
    REPORT_TABLES,
    STORE_DAY_KEYS,
    get_ledger_movements,
    map_accounts_to_stores,
)
from tillproof.operators.days import distinct_days
from tillproof.session import new_shared_dir, staged
from tillproof.sinks.tables import DayPartitionedTable
from tillproof.sources.tables import Tables, read_tables

_ENTRY_KEYS = ["posting_day", *STORE_DAY_KEYS]


def post_clearing_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    open_from: date = date.min,
) -> DataFrame:
    """Clear the card receivable against receipts, fees and suspense, in one balanced entry per store and day.

    Every amount in the report is posted on the day that head office received it, and debits are positive.
    ``<output_dir>/entries`` is partitioned by that day, and only partitions whose entries have changed are
    overwritten. Late-arriving rows therefore add partitions, and reruns are idempotent. Posting days before
    ``open_from`` are closed: they are neither read from the inputs nor modified.
    """
    target_table = DayPartitionedTable(
        spark,
        f"{output_dir or new_shared_dir(spark, 'clearing')}/entries",
        "posting_day",
    )
    with scratch_space(spark):
        entries = staged(
            build_clearing_entries(
                read_tables(spark, data_dir, *REPORT_TABLES), open_from
            )
        )
        require_balanced_entries(entries)
        if open_days := [day for day in target_table.days() if day >= open_from]:
            combined = entries.union(target_table.read(entries.schema, open_days))
            changed_days = distinct_days(
                combined.groupBy(*combined.columns).count().filter("count <> 2"),
                "posting_day",
            )
            target_table.replace(
                entries.filter(one_of("posting_day", changed_days)), changed_days
            )
        else:
            target_table.replace(entries)
    return target_table.read(entries.schema)


def build_clearing_entries(tables: Tables, start_date: date = date.min) -> DataFrame:
    """Build the non-zero lines of the clearing entries posted on or after ``start_date``."""
    payment_lines = payments(tables, "received_at", "fee").selectExpr(
        "feed",
        "terminal AS account",
        "business_day",
        "received_at",
        "stack(2, feed, amount, 'fees', fee) AS (line, amount)",
    )
    receivable_lines = get_ledger_movements(tables, "received_at").selectExpr(
        "* EXCEPT (amount)", "'receivable' AS line", "-amount AS amount"
    )
    movements = (
        union_all([payment_lines, receivable_lines])
        .filter(
            f"amount <> 0 AND received_at >= {literal(datetime.combine(start_date, time()))}"
        )
        .selectExpr("*", "CAST(received_at AS DATE) AS posting_day")
    )
    line_exprs = {
        line: f"sum(if(line = '{line}', cents * times, 0))"
        for line in (*PROVIDERS, "receivable", "fees")
    }
    line_exprs["suspense"] = "-sum(cents * times)"
    stack_args = ", ".join(f"'{line}', {from_cents(line)}" for line in line_exprs)
    return (
        map_accounts_to_stores(movements, tables, ["posting_day", "line"])
        .filter("store IS NOT NULL")
        .groupBy(*_ENTRY_KEYS)
        .agg(*named(**line_exprs))
        .selectExpr(
            *_ENTRY_KEYS, f"stack({len(line_exprs)}, {stack_args}) AS (account, amount)"
        )
        .filter("amount <> 0")
    )


def require_balanced_entries(entries: DataFrame) -> None:
    """Raise ``InputError`` if the lines of any entry do not sum to zero."""
    if (
        unbalanced := entries.groupBy(*_ENTRY_KEYS)
        .agg(*named(excess="sum(amount)"))
        .filter("excess <> 0")
        .first()
    ):
        raise InputError(
            f"The entry of {unbalanced.posting_day} for {unbalanced.store} on {unbalanced.business_day} is off by {unbalanced.excess}"
        )
