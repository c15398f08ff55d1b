"""Rule-based URL filtering with a fallback to logistic regression on hashed character n-grams.

Features, gradients and scores are all Spark SQL expressions. The weights are embedded in the query plan as a
fixed-length constant array, so classifying URLs needs no join, no shuffle and no Python on the executors.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.llm.columns import column, sigmoid, sanitize_text, with_struct_fields
from tillproof.session import staged

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_LENGTHS = (3, 4, 5)

# Gradient descent with momentum, scaled per weight as in AdaGrad. Damping prevents overfitting to rare n-grams.
_STEP, _MOMENTUM, _DAMPING = 0.5, 0.7, 0.003


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and all its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """The intercept, followed by one weight per hash bucket. Positive weights increase the block score."""

    weights: tuple[float, ...]


def train_url_model(
    labelled_df: DataFrame,
    num_buckets: int = 1 << 15,
    epochs: int = 20,
    l2: float = 1e-5,
    label_col: str = "blocked",
) -> UrlModel:
    """Fit a logistic regression on ``url`` and a boolean or 0/1 label, using balanced class weights.

    Each epoch is one aggregation that returns at most one gradient per bucket, regardless of input size. Rows with a
    null label are ignored, a null URL has an empty host and path, and rows are not deduplicated. With no labelled
    rows, all weights are 0 and every score is 0.5.
    """
    valid_df = labelled_df.select(
        "url", column(label_col).cast("boolean").alias("blocked")
    ).dropna(subset="blocked")
    examples_df = staged(
        _with_host_and_path(valid_df, "url").select(
            "blocked", _hash_ngram_features(num_buckets).alias("features")
        )
    )
    num_blocked, num_allowed = examples_df.selectExpr(
        "count_if(blocked)", "count_if(NOT blocked)"
    ).first()
    class_weight = F.when(F.col("blocked"), 0.5 / max(num_blocked, 1)).otherwise(
        0.5 / max(num_allowed, 1)
    )

    weights = [0.0] * (num_buckets + 1)
    velocity = defaultdict(float)
    squared_gradient_sums = defaultdict(float)
    for _ in range(epochs if num_blocked + num_allowed else 0):
        for feature, gradient in _compute_gradient(
            examples_df, class_weight, weights
        ).collect():
            gradient += l2 * weights[feature]
            squared_gradient_sums[feature] += gradient**2
            velocity[feature] = _MOMENTUM * velocity[feature] + gradient / (
                math.sqrt(squared_gradient_sums[feature]) + _DAMPING
            )
            weights[feature] -= _STEP * velocity[feature]
    return UrlModel(tuple(weights))


def with_url_verdict(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, ``block_score`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    ``?`` or ``#``. The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    the URL is blocked when its score exceeds ``threshold``.

    URLs that are null or lack ``://`` are scored with an empty host and path. Duplicate rows get identical results,
    and empty input returns no rows. Output columns are overwritten if present; others pass through, including nulls.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    )
    matched_rule = F.coalesce(
        *map(_match_rule, sorted_rules),
        F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>"),
    )
    score = sigmoid(
        _compute_log_odds(_hash_ngram_features(len(model.weights) - 1), model.weights)
    )
    result = F.struct(
        matched_rule["rule"].alias("rule"),
        score.alias("block_score"),
        matched_rule["verdict"].alias("verdict"),
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return with_struct_fields(_with_host_and_path(pages, url_col), result).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def extract_host(url: Column) -> Column:
    """Extract the URL's host as parsed by ``with_url_verdict``, including any user info and port."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )


def _with_host_and_path(df: DataFrame, url_col: str) -> DataFrame:
    path = F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, 2)
    return with_struct_fields(
        df,
        F.struct(
            extract_host(sanitize_text(url_col)).alias("host"), path.alias("path")
        ),
    )


def _match_rule(rule: Rule) -> Column:
    is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
        "path"
    ).startswith(rule.path)
    return F.when(
        is_match,
        F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        ),
    )


def _hash_ngram_features(num_buckets: int) -> Column:
    """Hash host and path n-grams to 1-based buckets. Boundary padding ensures even empty strings have features."""

    def hash_ngrams(col_name: str, length: int) -> Column:
        padded = F.concat(F.lit("^^"), F.lower(col_name), F.lit("$$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(col_name), ngram), F.lit(num_buckets))
            + 1,
        )

    return F.concat(
        *(
            hash_ngrams(col_name, length)
            for col_name in ("host", "path")
            for length in _NGRAM_LENGTHS
        )
    )


def _compute_log_odds(features: Column, weights: Sequence[float]) -> Column:
    """Return the intercept plus the sum of n-gram weights, normalized by sqrt(n-gram count) to avoid length bias."""
    weight_array = F.split(
        F.lit(",".join(f"{weight:.7g}" for weight in weights)), ","
    ).cast("ARRAY<DOUBLE>")
    return F.aggregate(
        features,
        F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("size")),
        lambda acc, bucket: F.struct(
            (acc.total + weight_array[bucket]).alias("total"),
            (acc.size + 1).alias("size"),
        ),
        lambda acc: weights[0] + acc.total / F.sqrt(acc.size),
    )


def _compute_gradient(
    examples_df: DataFrame, class_weight: Column, weights: Sequence[float]
) -> DataFrame:
    """Compute the log loss gradient for the intercept and each bucket in use."""
    error = class_weight * (
        sigmoid(_compute_log_odds(F.col("features"), weights))
        - F.col("blocked").cast("double")
    )
    errors_df = with_struct_fields(
        examples_df,
        F.struct(error.alias("error"), F.sqrt(F.size("features")).alias("norm")),
    )
    terms_df = errors_df.select(
        "error", "norm", F.explode(F.array_append("features", 0)).alias("feature")
    )
    return terms_df.groupBy("feature").agg(
        F.expr("sum(if(feature = 0, error, error / norm))")
    )
