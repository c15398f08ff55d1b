"""Corpus-level queries over a data directory containing the ``documents`` and ``labels`` tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has 0/1 ``quality`` and
``toxic`` labels for a subset, keyed by ``doc_id``. Long outputs are returned as digests for comparing runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.llm.bpe import with_decoded_bytes, with_token_count, with_token_ids
from tillproof.llm.credentials import with_secret_spans
from tillproof.llm.labels import HoldOut, get_training_labels
from tillproof.llm.packing import pack_texts
from tillproof.llm.quality import fit_quality_model, with_quality_score, with_statistics
from tillproof.llm.repetition import with_repetition_verdict
from tillproof.llm.simhash import group_near_duplicates
from tillproof.llm.token_counts import (
    compute_truncation_totals,
    compute_length_histogram,
)
from tillproof.llm.toxicity import (
    tune_language_thresholds,
    train_toxicity_model,
    with_toxicity_flag,
    with_toxicity_score,
)
from tillproof.llm.vocabulary import read_vocabulary
from tillproof.session import staged
from tillproof.sources.tables import read_table

QUALITY_HOLD_OUT = HoldOut(folds=3, fold=1)
QUALITY_THRESHOLD = 0.5
TOXICITY_HOLD_OUT = HoldOut(folds=4, fold=2)
TOXICITY_THRESHOLD = 0.3


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    detail_cols = ("repeat_chars", "longest_repeat", "n_maximal_repeats")
    metrics_df = with_repetition_verdict(read_table(spark, data_dir, "documents"))
    return metrics_df.select("doc_id", *count_cols, "base_failed", "kept", *detail_cols)


def packed_sequences(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Build a packing plan in which no training sequence has duplicate texts or two pieces from the same source."""
    return pack_texts(
        read_table(spark, data_dir, "documents"), read_vocabulary(spark, rank_file)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``predicted`` uses a global threshold, ``flagged`` a per-language one."""
    docs = read_table(spark, data_dir, "documents")
    labels = get_training_labels(
        read_table(spark, data_dir, "labels"), "toxic", TOXICITY_HOLD_OUT
    )
    scored_df = staged(
        with_toxicity_score(docs, train_toxicity_model(docs, labels)).select(
            "doc_id", "lang", "score"
        )
    )
    flagged_df = with_toxicity_flag(
        scored_df,
        tune_language_thresholds(scored_df, labels, TOXICITY_THRESHOLD),
        TOXICITY_THRESHOLD,
    )
    return flagged_df.select(
        *_prediction_columns(TOXICITY_HOLD_OUT, TOXICITY_THRESHOLD),
        "lang",
        "threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and mark those held out from training."""
    features_df = staged(
        with_statistics(read_table(spark, data_dir, "documents")).select(
            "doc_id", "statistics"
        )
    )
    labels = get_training_labels(
        read_table(spark, data_dir, "labels"), "quality", QUALITY_HOLD_OUT
    )
    scored_df = with_quality_score(features_df, fit_quality_model(features_df, labels))
    return scored_df.select(*_prediction_columns(QUALITY_HOLD_OUT, QUALITY_THRESHOLD))


def token_round_trips(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    vocabulary = read_vocabulary(spark, rank_file)
    encoded_df = with_token_ids(read_table(spark, data_dir, "documents"), vocabulary)
    return with_decoded_bytes(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document as ``kind:start:end``. The counts and digest cover only strong matches."""
    spans = F.col("secret_spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(selected_spans: Column) -> Column:
        return F.array_join(
            F.transform(
                selected_spans,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return with_secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter(spans, lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def token_length_totals(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count the tokens in the corpus, and the documents and tokens that fit within each context length."""
    token_counts_df = with_token_count(
        read_table(spark, data_dir, "documents"), read_vocabulary(spark, rank_file)
    )
    return compute_truncation_totals(compute_length_histogram(token_counts_df))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near duplicates."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _prediction_columns(hold_out: HoldOut, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        hold_out.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
