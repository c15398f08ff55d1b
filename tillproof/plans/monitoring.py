"""Monitor feeds for changes in payment amounts, volume and concentration."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import literal, named, total, with_columns
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.terminals import TERMINAL_KEYS, get_home_stores
from tillproof.session import new_shared_dir
from tillproof.sinks.tables import write_table
from tillproof.sources.tables import Tables, read_tables

# A sketch of 2^14 registers takes about 8 KB and has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def approx_payment_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of payment amounts per feed and day.

    A sudden shift indicates a change of unit or format. Each estimate is an observed amount with a relative
    rank error of at most ``1 / accuracy``.
    """
    quantiles_expr = f"percentile_approx(amount, array(0.5, 0.9, 0.99), {accuracy})"
    return (
        payments(read_tables(spark, data_dir, *PROVIDERS))
        .groupBy("feed", "business_day")
        .agg(
            *named(
                payments="count(*)",
                p50=f"{quantiles_expr}[0]",
                p90=f"{quantiles_expr}[1]",
                p99=f"{quantiles_expr}[2]",
            )
        )
    )


def approx_active_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each feed's distinct terminal and reference counts per day, per week and over all time.

    One pair of HyperLogLog sketches per feed and day is stored in ``<output_dir>/activity_sketches``. All
    periods are rolled up from those sketches without rescanning the payments.
    """
    sketch_aggs = named(
        payments="count(*)",
        terminals=f"hll_sketch_agg(terminal, {_SKETCH_BITS})",
        txn_refs=f"hll_sketch_agg(txn_ref, {_SKETCH_BITS})",
    )
    by_feed_day = payments(read_tables(spark, data_dir, *PROVIDERS), "txn_ref").groupBy(
        "feed", "business_day"
    )
    path = f"{output_dir or new_shared_dir(spark, 'monitoring')}/activity_sketches"
    return estimate_active_counts(write_table(by_feed_day.agg(*sketch_aggs), path))


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Merge stored daily sketches into daily, weekly (starting Monday) and all-time estimates."""
    periods_expr = "stack(3, 'day', business_day, 'week', trunc(business_day, 'WEEK'), 'all', NULL)"
    estimate_aggs = named(
        payments="sum(payments)",
        terminals="hll_sketch_estimate(hll_union_agg(terminals))",
        txn_refs="hll_sketch_estimate(hll_union_agg(txn_refs))",
    )
    by_period = sketches.selectExpr("*", f"{periods_expr} AS (grain, period_start)")
    return by_period.groupBy("feed", "grain", "period_start").agg(*estimate_aggs)


def approx_busiest_terminals(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the terminals that account for at least ``min_share`` of a feed's payments.

    Only each task's frequent-items sketches are shuffled. Terminals with as little as half that share may appear.
    """
    # The sketch's error is below 4 / max_items_tracked of all payments, which here is a tenth of min_share.
    max_items_tracked = ceil(40 / min_share)
    top_k = ceil(2 / min_share)
    return (
        payments(read_tables(spark, data_dir, *PROVIDERS))
        .filter("terminal IS NOT NULL")
        .groupBy("feed")
        .agg(
            *named(
                busiest=f"approx_top_k(terminal, {top_k}, {max_items_tracked})",
                feed_payments="count(*)",
            )
        )
        .selectExpr("feed", "inline(busiest) AS (terminal, payments)", "feed_payments")
        .filter(f"payments >= {0.75 * min_share} * feed_payments")
    )


def aggregate_store_receipts(tables: Tables) -> DataFrame:
    """Return the ``payments`` count and ``received`` total for each home store and day with payments."""
    terminal_totals = (
        payments(tables)
        .groupBy(*TERMINAL_KEYS, "business_day")
        .agg(*named(payments="count(*)", amount="sum(amount)"))
    )
    return (
        terminal_totals.join(
            get_home_stores(tables["terminal_master"]).filter("store IS NOT NULL"),
            TERMINAL_KEYS,
        )
        .groupBy("store", "business_day")
        .agg(*named(payments="sum(payments)", received=total("amount")))
    )


def unusual_store_days(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 7,
    deviations: Decimal = Decimal(5),
) -> DataFrame:
    """Flag days whose receipts are outliers for the store, whether or not they reconcile.

    An outlier is more than ``deviations`` times the median absolute deviation (MAD) from the store's median.
    Medians are used because the outliers themselves would distort a mean.
    """
    daily_receipts = aggregate_store_receipts(
        read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    ).selectExpr(
        "store",
        "business_day",
        "received",
        "count(*) OVER (PARTITION BY store) AS days",
    )
    receipts_with_median = _with_store_median(
        daily_receipts.filter(f"days >= {min_days}"), "received", "median_received"
    )
    deviation_expr = "abs(received - median_received)"
    return (
        _with_store_median(receipts_with_median, deviation_expr, "typical_deviation")
        .filter(
            f"typical_deviation > 0 AND {deviation_expr} > {literal(deviations)} * typical_deviation"
        )
        .drop("days")
    )


def _with_store_median(
    store_days: DataFrame, value_expr: str, output_column: str
) -> DataFrame:
    """Add the exact per-store median of ``value_expr``. The built-in median would convert to floating point."""
    ranked = with_columns(
        store_days,
        place=f"row_number() OVER (PARTITION BY store ORDER BY {value_expr})",
    )
    middle_value_expr = f"if(2 * place BETWEEN days AND days + 2, {value_expr}, NULL)"
    median_expr = (
        f"CAST(avg({middle_value_expr}) OVER (PARTITION BY store) AS DECIMAL(20,4))"
    )
    return with_columns(ranked, **{output_column: median_expr}).drop("place")
