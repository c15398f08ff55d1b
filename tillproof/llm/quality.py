"""A quality classifier: regularised quadratic discriminant analysis over full-text features.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and towards a diagonal (Friedman,
"Regularized discriminant analysis", 1989). Prose forms a low-variance class and low-quality text a high-variance
one, so unseen kinds of low-quality text also score low. Fitting is one aggregation over all labelled rows that
returns two rows of moments; scoring is a SQL expression built from the Cholesky factors stored in the model.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.llm.batches import (
    to_list_array,
    offsets_to_parent_indices,
    split_words,
    sums,
)
from tillproof.llm.columns import (
    apply_chunked_udf,
    sigmoid,
    sanitize_text,
    with_struct_fields,
)
from tillproof.operators.skew import lookup

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "short_words",
    "capital_words",
    "bare_symbols",
    "symbol_endings",
    "stutters",
    "repeated_pairs",
)

# Additive smoothing: this pseudo-count of ordinary words is added to every text to stabilise ratios for very short ones.
_PRIOR_WORDS = 8
_PRIOR_WORD_LENGTH = 5
_PRIOR_SHORT_WORD_RATIO = 0.3
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its log prior, its mean, and the lower Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self) -> Column:
        """Return the log prior plus the log density at a row's ``statistics``, up to a constant."""
        centred = [
            f"(statistics[{i}] - {mean!r}D)"
            for i, mean in enumerate(self.mean.tolist())
        ]
        whitened = [
            " + ".join(
                f"{weight!r}D * {deviation}"
                for weight, deviation in zip(row[: i + 1], centred)
            )
            for i, row in enumerate(np.linalg.inv(self.cholesky).tolist())
        ]
        squared_mahalanobis = F.expr(
            " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)
        )
        return (
            float(self.log_prior - np.log(np.diag(self.cholesky)).sum())
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Class distributions for high- and low-quality documents. A class with no training examples is None."""

    good: Gaussian | None
    poor: Gaussian | None


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``statistics``: the feature vector of each full text, in ``FEATURE_NAMES`` order.

    Null text is treated as empty, and all values are finite. Rows and other columns pass through.
    """
    return with_struct_fields(
        docs,
        F.struct(
            apply_chunked_udf(
                statistics, "ARRAY<DOUBLE>", sanitize_text(text_col)
            ).alias("statistics")
        ),
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.02,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit both classes on all ``with_statistics`` rows that have a label from ``get_training_labels``.

    ``pooling`` is the weight of the pooled covariance in each class covariance. ``shrinkage`` must be positive and
    weights the overall feature variances, which keeps the result invertible even for one example or a constant
    feature. Rows with a null id are unlabelled, duplicate rows each count, and other columns are ignored.
    """
    feature_indices = range(len(FEATURE_NAMES))
    triu_rows, triu_cols = np.triu_indices(len(feature_indices))
    moment_exprs = (
        f"avg(statistics[{i}] * statistics[{j}])" for i, j in zip(triu_rows, triu_cols)
    )
    class_stats = (
        lookup(features_df.select("doc_id", "statistics"), labels, ["doc_id"], "inner")
        .groupBy("label")
        .agg(
            F.count("*").alias("size"),
            F.array(
                *(F.avg(F.col("statistics")[idx]) for idx in feature_indices)
            ).alias("mean"),
            F.expr(f"array({', '.join(moment_exprs)})").alias("products"),
        )
        .collect()
    )
    if not class_stats:
        return QualityModel(None, None)
    priors = np.array([row.size for row in class_stats]) / sum(
        row.size for row in class_stats
    )
    means = np.array([row.mean for row in class_stats])
    moments = np.zeros((len(class_stats), len(feature_indices), len(feature_indices)))
    moments[:, triu_rows, triu_cols] = moments[:, triu_cols, triu_rows] = [
        row.products for row in class_stats
    ]

    covariances = moments - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(priors, covariances, 1)
    variances = np.maximum(
        np.diag(pooled) + priors @ (means - priors @ means) ** 2, _MIN_VARIANCE
    )
    regularised = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + shrinkage * np.diag(variances)
    gaussians = {
        row.label: Gaussian(math.log(prior), mean, cholesky)
        for row, prior, mean, cholesky in zip(
            class_stats, priors, means, np.linalg.cholesky(regularised)
        )
    }
    return QualityModel(gaussians.get(True), gaussians.get(False))


def with_quality_score(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` to the output of ``with_statistics``: the probability, from 0 to 1, that a text is high quality.

    Null and empty texts are scored normally, and identical texts get identical scores. A model trained on one class
    predicts that class for every row, and one with no training data returns 0.5. Rows and other columns pass
    through; an existing ``score`` column is overwritten.
    """
    if model.good and model.poor:
        score = sigmoid(model.good.log_density() - model.poor.log_density())
    else:
        score = F.lit(1.0 if model.good else 0.0 if model.poor else 0.5)
    return with_struct_fields(features_df, F.struct(score.alias("score")))


def statistics(texts: pa.Array) -> pa.Array:
    """Compute ``FEATURE_NAMES`` per text, using logs of sizes and square roots of ratios to approximate normality."""
    words, offsets = split_words(texts)
    doc_indices = offsets_to_parent_indices(offsets)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    word_lengths = pc.utf8_length(unique_words).to_numpy()
    stripped_lengths = pc.utf8_length(
        pc.ascii_rtrim(unique_words, string.punctuation)
    ).to_numpy()
    is_uppercase = pc.utf8_is_upper(unique_words).to_numpy(zero_copy_only=False) & (
        stripped_lengths > 1
    )
    smoothed_counts = np.diff(offsets) + _PRIOR_WORDS

    def compute_sqrt_ratio(
        matched_doc_indices: np.ndarray, prior: float = 0
    ) -> np.ndarray:
        return np.sqrt(
            (
                np.bincount(matched_doc_indices, minlength=len(texts))
                + prior * _PRIOR_WORDS
            )
            / smoothed_counts
        )

    # Assign word ids per document so that bigrams from different documents never match.
    doc_word_ids = (
        pa.array(doc_indices * len(unique_words) + word_ids)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    bigram_ids = (
        pa.array(doc_word_ids[:-1] * len(word_ids) + doc_word_ids[1:])
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated_bigram = np.diff(np.maximum.accumulate(bigram_ids), prepend=-1) == 0

    features = np.column_stack(
        [
            np.log(smoothed_counts),
            np.log(
                (
                    sums(word_lengths[word_ids], offsets)
                    + _PRIOR_WORD_LENGTH * _PRIOR_WORDS
                )
                / smoothed_counts
            ),
            compute_sqrt_ratio(
                doc_indices[(stripped_lengths <= 3)[word_ids]], _PRIOR_SHORT_WORD_RATIO
            ),
            compute_sqrt_ratio(doc_indices[is_uppercase[word_ids]]),
            compute_sqrt_ratio(doc_indices[(stripped_lengths == 0)[word_ids]]),
            compute_sqrt_ratio(
                doc_indices[(word_lengths - stripped_lengths > 1)[word_ids]]
            ),
            compute_sqrt_ratio(doc_indices[1:][doc_word_ids[1:] == doc_word_ids[:-1]]),
            compute_sqrt_ratio(doc_indices[1:][is_repeated_bigram]),
        ]
    )
    return to_list_array(
        features.ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
    )
