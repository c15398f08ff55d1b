"""Model the risk that a card tender is never settled by any provider."""

from datetime import UTC, date, datetime
from math import sqrt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.functions import literal, named
from tillproof.ledger.bookings import CARD_LABELS, get_card_tenders
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.operators.skew import lookup
from tillproof.session import checkpoint, new_shared_dir
from tillproof.sources.tables import read_tables

_DELAY_EXPR = "double(CAST(received_at - billdate AS DECIMAL(20,6)))"

# Binary features for the model. All are available as soon as the till reports the tender.
RISK_INDICATORS = {
    "reported after ten minutes": f"{_DELAY_EXPR} > 600",
    "reported after six hours": f"{_DELAY_EXPR} > 6 * 3600",
    "reported after a day": f"{_DELAY_EXPR} > 24 * 3600",
    "billed around closing time": "hour(billdate) >= 21",
    "billed before opening time": "hour(billdate) < 9",
    "billed on a weekend": "weekday(billdate) >= 5",
    "not a plain card tender": f"mopdesc <> {literal(CARD_LABELS.tender_types[0])}",
    "refund or no amount": "amount <= 0",
    "large amount": "amount >= 5000",
    "no site": "admsite_code IS NULL",
}

# An indicator gets a non-zero coefficient only if its effect exceeds about this many standard errors.
_EVIDENCE = 3.0


def unsettled_tender_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2023, 12, 25),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Score the referenced card tenders in a date range by their probability of remaining unsettled.

    The model is trained on all earlier tenders, saved to ``<output_dir>/model-<time>`` and reloaded for scoring.
    ``unsettled`` is the actual outcome to date, included for evaluation.
    """
    tables = read_tables(spark, data_dir, *PROVIDERS, "pos_tender")
    tenders = get_card_tenders(tables["pos_tender"]).filter(
        f"txn_ref IS NOT NULL AND business_day <= {literal(last_day)}"
    )
    settled_refs = (
        payments(tables, "txn_ref")
        .selectExpr("txn_ref", "true AS settled")
        .dropna()
        .distinct()
    )
    labelled = checkpoint(
        lookup(with_risk_indicators(tenders), settled_refs, ["txn_ref"]).selectExpr(
            "tender_id",
            "business_day",
            "signs",
            "delay",
            "settled IS NULL AS unsettled",
        )
    )
    model_path = f"{output_dir or new_shared_dir(spark, 'tender-risk')}/model-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    train(labelled.filter(f"business_day < {literal(first_day)}")).save(model_path)
    scored = score(
        LogisticRegressionModel.load(model_path),
        labelled.filter(f"business_day >= {literal(first_day)}"),
    )
    return scored.select("tender_id", "risk", "unsettled")


def with_risk_indicators(tenders: DataFrame) -> DataFrame:
    """Add ``signs``, a bitmask of ``RISK_INDICATORS``, and the reporting ``delay`` in seconds."""
    bitmask_expr = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(RISK_INDICATORS.values())
    )
    return tenders.selectExpr(
        "*", f"{bitmask_expr} AS signs", f"{_DELAY_EXPR} AS delay"
    )


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit an L1-regularised logistic regression of ``unsettled`` on ``signs``.

    Tenders are pre-aggregated by indicator combination, so each solver iteration reads at most a few thousand
    rows. A pseudocount of 0.5 is added per class so that the model can be fitted without positive examples.
    """
    prior = labelled.sparkSession.sql(
        "SELECT 0 AS signs, explode(array(0, 1)) AS label, 0.5D AS weight"
    )
    examples = labelled.selectExpr(
        "signs", "int(unsettled) AS label", "1D AS weight"
    ).union(prior)
    # Sort so that the same input always produces exactly the same model.
    aggregated = checkpoint(
        examples.groupBy("signs", "label")
        .agg(*named(weight="sum(weight)"))
        .orderBy("signs", "label")
    )
    total_weight, base_rate = aggregated.selectExpr(
        "sum(weight)", "sum(weight * label) / sum(weight)"
    ).first()
    reg_param = _EVIDENCE * sqrt(base_rate * (1 - base_rate) / total_weight)
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, elasticNetParam=1.0, tol=1e-4
    )
    return estimator.fit(_with_feature_vector(aggregated))


def score(model: LogisticRegressionModel, tenders: DataFrame) -> DataFrame:
    """Add a ``risk`` score from 0 to 1. Among tenders with equal indicators, a longer reporting delay ranks higher."""
    scored = model.transform(_with_feature_vector(tenders)).withColumn(
        "chances", vector_to_array("probability")
    )
    tiebreak_expr = "0.5 + atan(asinh(delay) / 10) / pi()"
    return scored.selectExpr(
        *tenders.columns, f"0.9999 * chances[1] + 0.0001 * ({tiebreak_expr}) AS risk"
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    feature_exprs = ", ".join(
        f"double(getbit(signs, {bit}))" for bit in range(len(RISK_INDICATORS))
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({feature_exprs})")))
