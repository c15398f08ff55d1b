"""Data quality checks on file deliveries: validity, completeness, duplicates and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import literal, named, total
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.operators.days import cross_join_days
from tillproof.operators.skew import lookup
from tillproof.session import checkpoint, new_shared_dir
from tillproof.sinks.tables import write_table
from tillproof.sources.landing import landed_files
from tillproof.sources.records import audit_files
from tillproof.sources.tables import read_tables

# Feeds for which every regional office is expected to deliver one file per day.
DAILY_FEEDS = (*PROVIDERS, "journal")


def audit_feed_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the extension, readability and required headers of every delivered file.

    An invalid file is reported as a finding and never fails the run. One status record per file is written to
    ``<output_dir>/findings``.
    """
    findings = audit_files(landed_files(spark, landing_dir)).drop("sender", "file_day")
    return write_table(
        findings.hint("rebalance"),
        f"{output_dir or new_shared_dir(spark, 'audit')}/findings",
    )


def missing_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each office's expected daily deliveries for which no file arrived or all files were rejected."""
    files = landed_files(spark, landing_dir)
    delivery_keys = ["sender", "file_day", "feed"]
    expected = cross_join_days(
        files.select("sender").distinct(), files, "file_day"
    ).selectExpr("*", f"explode(array({', '.join(map(literal, DAILY_FEEDS))})) AS feed")
    received = (
        audit_files(files, DAILY_FEEDS)
        .groupBy(*delivery_keys)
        .agg(*named(files="count(*)", met="any(finding = 'ok')"))
    )
    return (
        expected.join(received, delivery_keys, "left")
        .filter("met IS NOT TRUE")
        .selectExpr(
            *delivery_keys,
            "if(files IS NULL, 'absent', 'rejected') AS status",
            "coalesce(files, 0) AS rejected_files",
        )
    )


def duplicate_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery under another name and could be double-counted.

    Contents are compared by length and SHA-256, so the bytes themselves are never shuffled.
    """
    content_keys = ["feed", "size_bytes", "digest"]
    # Hash each chunk together with its index, so the digests of a large file can be combined in any order.
    digest_words = (
        f"bit_xor(bigint(conv(substr(piece_digest, {start}, 15), 16, 10)))"
        for start in range(1, 65, 15)
    )
    digests = (
        landed_files(spark, landing_dir)
        .selectExpr(
            "*", "sha2(concat(piece, ':', sha2(file_bytes, 256)), 256) AS piece_digest"
        )
        .groupBy("file_path", "feed", "received_at", "size_bytes")
        .agg(*named(digest=f"array({', '.join(digest_words)})"))
    )
    files = checkpoint(digests.filter("size_bytes > 0"))
    originals = files.groupBy(*content_keys).agg(
        *named(
            original_path="min(struct(received_at, file_path)).file_path",
            copies="count(*)",
        )
    )
    return (
        lookup(files, originals.filter("copies > 1"), content_keys, "inner")
        .filter("file_path <> original_path")
        .select("file_path", "feed", "original_path", "size_bytes")
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each provider's reporting lag in days, to show when a day can be closed."""
    lags = (
        payments(read_tables(spark, data_dir, *PROVIDERS), "received_at")
        .groupBy(
            "feed", *named(lag_days="datediff(CAST(received_at AS DATE), business_day)")
        )
        .agg(*named(payments="count(*)", amount=total("amount")))
    )
    return lags.selectExpr(
        "*",
        """sum(payments) OVER (PARTITION BY feed ORDER BY lag_days) / sum(payments) OVER (PARTITION BY feed)
           AS cumulative_share""",
    )
