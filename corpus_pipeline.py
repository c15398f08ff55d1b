"""Filter, deduplicate, redact and pack raw documents into a plan of training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is written as
Parquet to shared storage and read back, so losing an executor recomputes at most part of one stage.

All stages except the last preserve their input columns, even if an intermediate column has the same name. Empty
input produces empty output. Documents are never dropped for having a null id, language or source.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.cli import main
from tillproof.filesystem import scratch_space
from tillproof.llm.credentials import redact_secrets
from tillproof.llm.labels import get_training_labels
from tillproof.llm.packing import pack_texts
from tillproof.llm.quality import fit_quality_model, with_quality_score, with_statistics
from tillproof.llm.queries import QUALITY_HOLD_OUT, QUALITY_THRESHOLD
from tillproof.llm.repetition import with_repetition_verdict
from tillproof.llm.simhash import drop_near_duplicates
from tillproof.llm.vocabulary import read_vocabulary
from tillproof.session import new_shared_dir
from tillproof.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are repetitive or too short, including null and empty ones. Duplicates get the same verdict."""
    return (
        with_repetition_verdict(_nest_as_document(docs))
        .filter("kept")
        .select("document.*")
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop texts classified as low quality.

    Ties are kept, and all rows are kept if there are no labels. Null texts are scored as empty strings, and
    duplicate rows get the same score.
    """
    labels = get_training_labels(
        read_table(spark, sf_dir, "labels"), "quality", QUALITY_HOLD_OUT
    )
    model = fit_quality_model(with_statistics(docs.select("doc_id", "text")), labels)
    scored_df = with_quality_score(with_statistics(_nest_as_document(docs)), model)
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept; null texts stay null and get a null count."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def plan_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into bins, splitting texts that exceed bin capacity. Null and empty texts get no bin."""
    return pack_texts(docs, read_vocabulary(spark))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_repetitive),
    ("quality_classifier", drop_poor),
    ("simhash_near_dedup", drop_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", plan_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packing plan.

    Each stage's output is persisted to a new directory, ``<output_dir>/<stage>``. The plan references the texts in
    the ``secret_scan`` output.
    """
    output_dir = output_dir or new_shared_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _nest_as_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so that derived columns cannot overwrite the input columns."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
