"""Test histogram-based token statistics against values computed directly from the document lengths."""

import pytest

from tillproof.llm.token_counts import (
    compute_truncation_totals,
    compute_length_histogram,
    compute_length_quantiles,
)


def build_histogram(spark, lengths):
    df = spark.createDataFrame(
        [(length, "clash") for length in lengths], "n_tokens LONG, n_documents STRING"
    )
    return compute_length_histogram(df)


def test_truncation_totals_are_exact_for_every_limit_across_slices(spark):
    raw_lengths = [None, -4, 0, 1, 7, 7, 7, 16_383, 16_384, 16_385, 40_000]
    lengths = [max(length or 0, 0) for length in raw_lengths]
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in range(40_001)
    ]
    assert (
        sorted(
            map(
                tuple,
                compute_truncation_totals(
                    build_histogram(spark, raw_lengths)
                ).collect(),
            )
        )
        == expected
    )


def test_quantiles_are_observed_lengths_and_histograms_are_mergeable(spark):
    merged_df = build_histogram(spark, range(1, 51)).unionByName(
        build_histogram(spark, [50] * 49 + [10**12])
    )
    quantiles_df = compute_length_quantiles(
        merged_df, [0, 0.07, 0.071, 0.5, 0.99, 0.991, 1]
    )
    assert dict(quantiles_df.collect()) == {
        0: 1,
        0.07: 7,
        0.071: 8,
        0.5: 50,
        0.99: 50,
        0.991: 10**12,
        1: 10**12,
    }


def test_empty_input_produces_no_rows_and_invalid_quantile_raises(spark):
    empty_df = build_histogram(spark, [])
    assert (
        compute_truncation_totals(empty_df).collect()
        == compute_length_quantiles(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_length_quantiles(empty_df, [50])
