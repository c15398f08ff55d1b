"""Exact token statistics from a histogram of document lengths.

Counts per length are aggregated map-side before the shuffle. A corpus of T tokens has fewer than sqrt(2T) + 1
distinct lengths, and all other statistics are derived from suffix sums over that histogram.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.llm.columns import column
from tillproof.operators.running import with_running_aggregate
from tillproof.session import staged

# Suffix sums run over slices of 256 lengths, then groups of 256 slices, so no window holds the whole histogram.
_SLICE_BITS = (8, 8)


def compute_length_histogram(df: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Count ``n_documents`` per length ``n_tokens`` and materialize the small result for reuse.

    Null and negative lengths count as 0, like an empty text. Duplicate rows are counted, other columns are ignored,
    and empty input returns no rows. Histograms of several corpora can be unioned to represent the combined corpus.
    """
    lengths_df = df.select(
        F.greatest(column(length_col), F.lit(0)).cast("long").alias("n_tokens")
    )
    return staged(lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_documents")))


def compute_truncation_totals(histogram: DataFrame) -> DataFrame:
    """Compute truncation statistics for every ``context_limit`` from 0 to the maximum document length.

    ``n_documents`` counts documents of exactly that length and ``longer_documents`` those exceeding it. Truncation
    retains ``kept_tokens`` of ``total_tokens`` and drops ``lost_tokens``. ``quantile`` is the fraction of
    ``total_documents`` within the limit. Higher limits truncate nothing, and an empty histogram returns no rows.
    """
    total_documents, total_tokens, max_length = _summarize_histogram(histogram)
    all_lengths_df = histogram.sparkSession.range(max_length + 1).selectExpr(
        "id AS n_tokens", "0L AS n_documents"
    )
    counts_df = all_lengths_df.unionByName(histogram.select("n_tokens", "n_documents"))
    dense_df = counts_df.groupBy("n_tokens").agg(
        F.sum("n_documents").alias("n_documents")
    )
    lost_tokens = F.col("tokens_from_here") - F.col("n_tokens") * F.col(
        "documents_from_here"
    )
    longer_documents = F.col("documents_from_here") - F.col("n_documents")
    return _with_suffix_sums(dense_df).select(
        F.col("n_tokens").alias("context_limit"),
        "n_documents",
        longer_documents.alias("longer_documents"),
        (total_tokens - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        ((total_documents - longer_documents) / total_documents).alias("quantile"),
        F.lit(total_documents).cast("long").alias("total_documents"),
        F.lit(total_tokens).cast("long").alias("total_tokens"),
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Return the document length ``n_tokens`` at each ``quantile``, using the nearest-rank method.

    Quantile 0 is the minimum length and 1 the maximum. An empty histogram returns no rows.
    """
    if not quantiles or not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("give at least one quantile, each from 0 to 1")
    total_documents, _, _ = _summarize_histogram(histogram)
    ranks = {
        quantile: max(1, math.ceil(Fraction(str(quantile)) * total_documents))
        for quantile in quantiles
    }
    quantile_targets = [
        F.struct(
            F.lit(float(quantile)).alias("quantile"),
            F.lit(total_documents - rank).alias("documents_above"),
        )
        for quantile, rank in ranks.items()
    ]
    merged_df = histogram.groupBy("n_tokens").agg(
        F.sum("n_documents").alias("n_documents")
    )
    return (
        _with_suffix_sums(merged_df)
        .select("*", F.inline(F.array(*quantile_targets)))
        .filter(
            "documents_above BETWEEN documents_from_here - n_documents AND documents_from_here - 1"
        )
        .select("quantile", "n_tokens")
    )


def _with_suffix_sums(histogram: DataFrame) -> DataFrame:
    sum_exprs = {
        "documents_from_here": "n_documents",
        "tokens_from_here": "n_documents * n_tokens",
    }
    return with_running_aggregate(
        histogram.withColumn("descending", -F.col("n_tokens")),
        "sum",
        sum_exprs,
        "descending",
        _SLICE_BITS,
    )


def _summarize_histogram(histogram: DataFrame) -> tuple[int, int, int]:
    """Return the document count, token count and maximum length (-1 if the histogram is empty)."""
    return histogram.selectExpr(
        "coalesce(sum(n_documents), 0)",
        "coalesce(sum(n_documents * n_tokens), 0)",
        "coalesce(max(n_tokens), -1)",
    ).first()
