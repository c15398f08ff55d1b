"""Test the quality classifier against the QDA formula and on held-out documents. Low-quality texts are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    create_dataframe,
    generate_text,
)
from tillproof.llm.labels import HoldOut, get_training_labels
from tillproof.llm.quality import (
    fit_quality_model,
    statistics,
    with_quality_score,
    with_statistics,
)

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(word for word in text.split() for _ in range(4)),
)


def create_quality_labels(spark, pairs):
    return create_dataframe(
        spark,
        LABELS,
        ({"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(15, 300)) for _ in range(400)]
    is_good = np.arange(len(texts)) % 5 > 0
    return [
        text if good else rng.choice(TEXT_CORRUPTIONS)(text)
        for text, good in zip(texts, is_good)
    ], is_good


def test_statistics_match_hand_computed_values():
    smoothed_word_count = 8 + 8
    ratios = np.array([7 + 0.3 * 8, 1, 1, 1, 1, 1]) / smoothed_word_count
    expected = [
        np.log(smoothed_word_count),
        np.log((17 + 40) / smoothed_word_count),
        *np.sqrt(ratios),
    ]
    assert statistics(pa.array(["a b a b b | AB!! longer."]))[
        0
    ].as_py() == pytest.approx(expected)


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = ["x a", "a b a b x", "", "a", "a", "a b"]
    assert statistics(pa.array(texts)).to_pylist() == [
        statistics(pa.array([text]))[0].as_py() for text in texts
    ]


def test_scores_match_formula_and_are_accurate_on_held_out_documents(spark, corpus):
    texts, is_good = corpus
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(len(texts))]
    )
    # Flip the held-out labels so that any leakage into training is detected.
    labels = get_training_labels(
        create_quality_labels(spark, enumerate(map(int, is_good ^ held_out))),
        "quality",
        HoldOut(3, 1),
    )
    features_df = with_statistics(
        create_documents(
            spark, [*texts, *EDGE_CASE_TEXTS, generate_text(Random(2), 400_000)]
        )
    )
    rows = collect_by_doc_id(
        with_quality_score(
            features_df, fit_quality_model(features_df, labels, 0.1, 0.2)
        ).drop("text")
    )
    features, scores = (
        np.array([rows[doc_id][name] for doc_id in sorted(rows)])
        for name in ("statistics", "score")
    )

    x_train = features[: len(texts)][~held_out]
    class_samples = [x_train[is_good[~held_out] == label] for label in (False, True)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ) / len(x_train)
    log_densities = []
    for samples in class_samples:
        covariance = 0.8 * (
            0.9 * np.cov(samples.T, bias=True) + 0.1 * pooled_cov
        ) + 0.2 * np.diag(x_train.var(axis=0))
        centered = features - samples.mean(axis=0)
        mahalanobis = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        log_densities.append(
            np.log(len(samples)) - (np.linalg.slogdet(covariance)[1] + mahalanobis) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), rel=1e-5, abs=1e-300
    )
    assert ((scores[: len(texts)] >= 0.5) == is_good)[held_out].mean() > 0.98


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], [0.5, 0.5]),
        ([(0, 1)], [1, 1]),
        ([(1, 0)], [0, 0]),
        ([(0, 1), (1, 0)], [1, 0]),
        ([(0, 1), (2, 0)], [0.5, 0.5]),
    ],
)
def test_scores_with_few_or_no_training_examples(spark, pairs, expected):
    features_df = with_statistics(
        create_documents(
            spark, ["some plain words", "A!! B!! C!! | |", "some plain words"]
        )
    )
    model = fit_quality_model(
        features_df, get_training_labels(create_quality_labels(spark, pairs), "quality")
    )
    scored = collect_by_doc_id(with_quality_score(features_df, model))
    assert [scored[0].score, scored[1].score] == pytest.approx(expected, abs=1e-6)


def test_excludes_null_and_conflicting_labels(spark):
    pairs = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, None), (None, 1)]
    assert sorted(
        get_training_labels(create_quality_labels(spark, pairs), "quality").collect()
    ) == [(1, True), (2, False)]
