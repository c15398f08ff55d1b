"""Test the toxicity model's gradients, held-out accuracy and threshold tuning. The insults are invented words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    create_dataframe,
    generate_text,
)
from tillproof.llm import convnet, toxicity
from tillproof.llm.convnet import Network, NetworkSettings, train_network
from tillproof.llm.labels import HoldOut, get_training_labels
from tillproof.llm.toxicity import (
    SampleLimits,
    train_toxicity_model,
    with_toxicity_score,
)

INSULTS = ("grobnik", "Snarfle!", "blurtwad,", "ÜBELZAP")
SMALL_NETWORK_SETTINGS = NetworkSettings(buckets=1 << 16, steps=200)


def generate_text_with_phrase(rng, phrase):
    return f"{generate_text(rng, rng.randint(0, 60))} {phrase} {generate_text(rng, rng.randint(0, 60))}"


def create_toxicity_labels(spark, flags, hold_out=None):
    rows = ({"doc_id": doc_id, "toxic": int(flag)} for doc_id, flag in enumerate(flags))
    return get_training_labels(create_dataframe(spark, LABELS, rows), "toxic", hold_out)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.4, shape) for shape in [(1, 4), (3, 5, 4), 5, 5, 1])
    )
    embeddings = np.vstack([np.zeros((3, 4)), rng.normal(size=(27, 4))])
    offsets = np.array([0, 12, 20, 30])
    labels = np.array([True, False, True])

    def compute_loss():
        pooled = network.activated(
            np.maximum.reduceat(network.responses(embeddings), offsets[:-1], axis=1).T
        )
        return np.logaddexp(
            0, (pooled @ network.output + network.output_bias) * np.where(labels, -1, 1)
        ).mean()

    dense_grads, positions, sparse_grads = convnet._compute_gradients(
        network, embeddings, offsets, labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, positions, sparse_grads)
    parameters = (
        network.kernels,
        network.filter_bias,
        network.output,
        network.output_bias,
        embeddings[3:],
    )
    for parameter, grad in zip(parameters, (*dense_grads, embedding_grads[3:])):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_wide_filters_learn_word_order():
    rng = Random(1)
    labels = np.arange(900) % 5 == 0
    non_toxic = ("zorp vex", "", "", "", "", "")
    texts = pa.array(
        [
            generate_text_with_phrase(
                rng, "vex zorp" if toxic else rng.choice(non_toxic)
            )
            for toxic in labels
        ]
    )
    network = train_network(texts[:600], labels[:600], SMALL_NETWORK_SETTINGS)
    assert (
        (network.log_odds(texts[600:]).to_numpy() > 0) == labels[600:]
    ).mean() > 0.97
    batch_logits = network.log_odds(pa.array(["vex", "zorp", ""])).to_pylist()
    assert batch_logits == pytest.approx(
        [network.log_odds(pa.array([text]))[0].as_py() for text in ("vex", "zorp", "")],
        1e-4,
    )


def test_classifies_held_out_documents_using_full_text(spark):
    rng = Random(2)
    flags = [doc_id % 6 == 0 for doc_id in range(600)]
    texts = [
        generate_text_with_phrase(rng, rng.choice(INSULTS) if toxic else "")
        for toxic in flags
    ]
    long_text = generate_text(rng, 400_000)
    docs = create_documents(
        spark, [*texts, *EDGE_CASE_TEXTS, long_text, f"{long_text} Grobnik."]
    )
    hold_out = HoldOut(4, 2)
    network = train_toxicity_model(
        docs,
        create_toxicity_labels(spark, flags, hold_out),
        settings=SMALL_NETWORK_SETTINGS,
    )
    scored = collect_by_doc_id(
        with_toxicity_score(docs, network).select(
            "doc_id", "score", hold_out.holds().alias("held_out")
        )
    )
    correct = [
        (scored[doc_id].score >= 0.3) == toxic
        for doc_id, toxic in enumerate(flags)
        if scored[doc_id].held_out
    ]
    assert len(correct) > 100 and np.mean(correct) > 0.98
    unlabeled_predictions = [
        scored[doc_id].score >= 0.3 for doc_id in range(len(flags), len(scored))
    ]
    assert unlabeled_predictions == [False] * len(EDGE_CASE_TEXTS) + [False, True]


def test_training_sample_contains_distinct_untruncated_texts_within_limits(
    spark, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        toxicity,
        "train_network",
        lambda *args: calls.append(args) or train_network(*args),
    )
    texts = [
        *(f"clean {number}" for number in range(40)),
        *["copy"] * 50,
        "bad",
        "long " * 100,
    ]
    labels = create_toxicity_labels(
        spark, [doc_id >= 40 for doc_id in range(len(texts))]
    )
    for docs in (
        create_documents(spark, texts),
        create_documents(spark, texts).repartition(4),
    ):
        train_toxicity_model(
            docs,
            labels,
            SampleLimits(texts=10, text_bytes=400),
            NetworkSettings(64, steps=1),
        )
    (sample, is_toxic, _), (repartitioned_sample, _, _) = calls
    assert sample == repartitioned_sample
    assert (
        sorted(sample.filter(is_toxic).to_pylist()) == ["bad", "copy"]
        and (~is_toxic).sum() == 10
    )


@pytest.mark.parametrize(
    ("flags", "expected"), [([], 0.5), ([False] * 3, 0.2), ([True], 2 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, flags, expected):
    docs = create_documents(spark, ["a", "b", None])
    network = train_toxicity_model(
        docs, create_toxicity_labels(spark, flags), settings=SMALL_NETWORK_SETTINGS
    )
    assert [
        row.score for row in with_toxicity_score(docs, network).collect()
    ] == pytest.approx([expected] * 3)


def test_selects_optimal_threshold_closest_to_default_per_language(spark):
    scores_by_lang = {
        "shy": (0.035, 0.125),
        "bold": (0.625, 1.0),
        "plain": (0.0, 0.9),
        None: (0.625, 0.875),
    }
    rows = [
        (lang, score, toxic)
        for lang, pair in scores_by_lang.items()
        for toxic, score in enumerate(pair)
    ] * 2
    rows += [("rare", 0.3, 0), ("rare", 0.9, 1), ("shy", None, 1)]
    rows_with_ids = [
        (doc_id, lang, score) for doc_id, (lang, score, _) in enumerate(rows)
    ]
    scored_df = spark.createDataFrame(
        rows_with_ids, "doc_id LONG, lang STRING, score DOUBLE"
    )
    thresholds = toxicity.tune_language_thresholds(
        scored_df,
        create_toxicity_labels(spark, [row[2] for row in rows]),
        min_examples=2,
    )
    flagged = toxicity.with_toxicity_flag(
        scored_df.withColumn("threshold", F.lit("clash")), thresholds
    ).collect()
    assert len(flagged) == len(rows)
    expected = {"shy": 0.12, "bold": 0.63, "plain": 0.3, None: 0.3, "rare": 0.3}
    assert {row.lang: row.threshold for row in flagged} == expected
    assert {row.score for row in flagged if row.flagged and row.lang} == {
        0.125,
        1.0,
        0.9,
        0.3,
    }
