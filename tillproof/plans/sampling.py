"""Monetary unit sampling of card tenders for audits."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import cents, from_cents, named
from tillproof.ledger.bookings import get_card_tenders
from tillproof.operators.running import with_running_aggregate
from tillproof.sources.tables import read_table


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    first_mark: Decimal = Decimal("25000.00"),
    interval: Decimal = Decimal("50000.00"),
) -> DataFrame:
    """Sample card tenders with probability proportional to size.

    Absolute amounts are accumulated in tender ID order. A tender is selected if its range of the running
    total contains a selection point. Points start at ``first_mark`` and repeat every ``interval``.
    """
    start_cents = int(first_mark * 100)
    interval_cents = int(interval * 100)
    if (
        start_cents <= 0
        or interval_cents <= 0
        or (start_cents, interval_cents) != (first_mark * 100, interval * 100)
    ):
        raise ValueError(
            "first_mark and interval must be positive amounts in whole cents"
        )
    tenders = get_card_tenders(read_table(spark, data_dir, "pos_tender")).select(
        "tender_id", *named(cents=cents("amount"))
    )
    # IDs are unique 64-bit integers, so no window partition at any level exceeds 65,536 rows.
    running_totals = with_running_aggregate(
        tenders,
        "sum",
        {"reached": "abs(cents)"},
        position="tender_id",
        slice_bits=[16, 16, 16],
    )

    def count_points_up_to(total_expr: str) -> str:
        return f"if({total_expr} < {start_cents}, 0, ({total_expr} - {start_cents}) DIV {interval_cents} + 1)"

    point_count_expr = f"{count_points_up_to('reached')} - {count_points_up_to('reached - abs(cents)')}"
    output_columns = named(
        amount=from_cents("cents"),
        running_amount=from_cents("reached"),
        marks=point_count_expr,
    )
    return running_totals.select("tender_id", *output_columns).filter("marks > 0")
