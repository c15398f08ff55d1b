"""Estimate the card provider's effective fee schedule."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import computed_once, named, number
from tillproof.ledger.payments import get_provider_payments
from tillproof.ledger.providers import CARD_NET
from tillproof.operators.skew import lookup
from tillproof.sources.tables import read_table


def terminal_fee_fit(
    spark: SparkSession, data_dir: str, min_payments: int = 10
) -> DataFrame:
    """Fit each terminal's fee as a rate plus a flat amount, and report the largest overcharge (maximum residual).

    Uses a least squares regression of the fee (gross minus net) on gross. Terminals need at least ``min_payments``
    sales and at least two distinct amounts.
    """
    amounts_expr = (
        f"struct({number('gross_amount')} AS gross, {number('net_amount')} AS net)"
    )
    raw_df = computed_once(
        read_table(spark, data_dir, "card_net"), "sale", amounts_expr
    )
    sales_df = get_provider_payments(
        CARD_NET,
        raw_df,
        gross="double(sale.gross)",
        fee="double(sale.gross - sale.net)",
    ).filter("terminal IS NOT NULL AND gross > 0 AND fee IS NOT NULL")
    fit_exprs = {
        "payments": "count(*)",
        "fee_rate": "regr_slope(fee, gross)",
        "flat_fee": "regr_intercept(fee, gross)",
    }
    coefficients_df = (
        sales_df.groupBy("terminal")
        .agg(*named(**fit_exprs, varied="min(gross) < max(gross)"))
        .filter(f"payments >= {min_payments} AND varied")
    )
    return (
        lookup(sales_df, coefficients_df, ["terminal"], "inner")
        .groupBy("terminal", *fit_exprs)
        .agg(*named(max_overcharge="max(fee - (fee_rate * gross + flat_fee))"))
    )
