"""Toxicity scoring with a convolutional network, and flagging with per-language thresholds.

The network is trained on a bounded sample. Its size is fixed by its settings (17 MB by default), and it is shipped
with the tasks so texts are scored without a shuffle. Thresholds are tuned on all labelled rows using a score
histogram that is aggregated map-side, so skew towards one language adds no cost.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillproof.llm.columns import (
    apply_chunked_udf,
    sigmoid,
    sanitize_text,
    with_struct_fields,
)
from tillproof.llm.convnet import Network, NetworkSettings, train_network
from tillproof.operators.skew import lookup
from tillproof.session import staged

# Thresholds are multiples of 0.01.
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the number of distinct texts and their total bytes in the training sample."""

    texts: int = 4000
    text_bytes: int = 16 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> Network:
    """Train on documents with a label from ``get_training_labels``, using ``text`` as the only feature.

    Full texts are sampled per class in hash order, up to ``limits``, so the model is independent of row order and
    duplicate texts and rows count once. The output bias is then corrected to the true class ratio. Null text is
    treated as empty, and rows with a null id are unlabelled. With no labelled rows, every score is 0.5.
    """
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    sizes_df = texts_df.select("doc_id", "digest", F.octet_length("text").alias("size"))
    candidates_df = staged(
        lookup(sizes_df, labels, ["doc_id"], "inner")
        .select("label", "digest", "size")
        .distinct()
    )
    class_counts = candidates_df.selectExpr(
        "count_if(NOT label)", "count_if(label)"
    ).first()
    clean_digests, toxic_digests = (
        _sample_digests(candidates_df.filter(F.col("label") == label), limits)
        for label in (False, True)
    )

    sample_keys = pa.table(
        {
            "digest": pa.array(clean_digests + toxic_digests, pa.int64()),
            "turn": np.arange(len(clean_digests) + len(toxic_digests)),
        }
    )
    sample_keys_df = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = (
        texts_df.join(sample_keys_df, "digest")
        .select("turn", "text")
        .distinct()
        .toArrow()
        .sort_by("turn")
    )
    network = train_network(
        sample["text"].combine_chunks(),
        sample["turn"].to_numpy() >= len(clean_digests),
        settings,
    )
    if clean_digests and toxic_digests:
        network.output_bias += math.log(
            class_counts[1] / len(toxic_digests) * len(clean_digests) / class_counts[0]
        )
    return network


def with_toxicity_score(
    docs: DataFrame, network: Network, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the full text is toxic.

    Null text is scored as empty. Duplicate rows get identical scores, and empty input returns no rows. An existing
    ``score`` column is overwritten; other columns pass through unchanged, including nulls.
    """
    score = sigmoid(apply_chunked_udf(network.log_odds, "DOUBLE", sanitize_text(text)))
    return with_struct_fields(docs, F.struct(score.alias("score")))


def tune_language_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.3,
    min_examples: int = 10,
) -> DataFrame:
    """Find the ``score`` cutoff (``threshold``) that maximizes F1 over all labelled rows of each ``lang``.

    Ties are broken by distance to ``default_threshold``, then by the lower value. Null languages and those with
    fewer than ``min_examples`` of either class are omitted. Rows without a score or label are ignored.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("level")
    binned_df = scored_df.dropna(subset=["lang", "score"]).select(
        "doc_id", "lang", score_bin
    )
    histogram = (
        lookup(binned_df, labels, ["doc_id"], "inner")
        .groupBy("lang", "label", "level")
        .count()
    )
    metrics_df = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.expr("sum(if(label, count, 0)) AS toxic"),
            F.expr("sum(if(label, 0, count)) AS clean"),
            F.expr("sum(if(level >= cut, count, 0)) AS flagged"),
            F.expr("sum(if(level >= cut AND label, count, 0)) AS caught"),
        )
        .filter(F.least("toxic", "clean") >= max(min_examples, 1))
        .selectExpr(
            "lang",
            f"cut / {_THRESHOLD_STEPS} AS threshold",
            "2 * caught / (flagged + toxic) AS f1",
        )
    )
    ranking_window = Window.partitionBy("lang").orderBy(
        F.desc("f1"), F.abs(F.col("threshold") - default_threshold), "threshold"
    )
    return (
        metrics_df.withColumn("place", F.row_number().over(ranking_window))
        .filter("place = 1")
        .drop("place")
    )


def with_toxicity_flag(
    scored_df: DataFrame, thresholds_df: DataFrame, default_threshold: float = 0.3
) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang``, falling back to ``default_threshold``, and a ``flagged`` column.

    Scores at or above the threshold are flagged. Both columns are overwritten if present; all other data is preserved.
    """
    joined_df = lookup(
        scored_df.drop("threshold"), thresholds_df.select("lang", "threshold"), ["lang"]
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return joined_df.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )


def _sample_digests(candidates_df: DataFrame, limits: SampleLimits) -> list[int]:
    """Return the sampled digests for one class, skipping texts that exceed the remaining byte budget."""
    digests, remaining_bytes = [], limits.text_bytes
    for row in candidates_df.orderBy("digest").limit(limits.texts).collect():
        if row.size <= remaining_bytes:
            digests.append(row.digest)
            remaining_bytes -= row.size
    return digests
