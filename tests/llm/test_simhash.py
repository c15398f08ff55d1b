"""Test SimHash fingerprints, similar pairs and near-duplicate groups against brute-force references."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    tokenize_words,
)
from tests.support.tables import collect_multiset
from tillproof.llm import simhash
from tillproof.llm.simhash import (
    SimHashSettings,
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillproof.session import using_settings


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text, shingle_size=3):
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_groups(fingerprints):
    groups = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            groups[i] != groups[j]
            and hamming_distance(fingerprints[i], fingerprints[j]) <= 2
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return groups


def generate_dense_fingerprints():
    """Generate a dense cluster of fingerprints, a chain at increasing distance from its center, and random outliers."""
    rng = Random(5)
    center = rng.getrandbits(64)
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(250)
    }
    chain = {center ^ (2**bits - 1) for bits in range(0, 65, 2)}
    return sorted(
        map(signed, cluster | chain | {rng.getrandbits(64) for _ in range(50)})
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉ \n\u00a0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_fingerprints_match_bitwise_majority_vote(texts, shingle_size):
    assert simhash.fingerprints(pa.array(texts), shingle_size).to_pylist() == [
        reference_fingerprint(t, shingle_size) for t in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(2, 512), (2, 12), (1, 2), (3, 40)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_splits(
    spark, max_distance, cell_size
):
    fingerprints = generate_dense_fingerprints()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    pairs_df = find_similar_pairs(
        fingerprints_df, SimHashSettings(max_distance=max_distance, cell_size=cell_size)
    ).distinct()
    assert set(collect_multiset(pairs_df)) == {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_bucket_size_is_bounded_for_dense_clusters(spark):
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": generate_dense_fingerprints()})
    )
    buckets_df = (
        simhash._assign_lsh_buckets(fingerprints_df, SimHashSettings(cell_size=12))
        .groupBy("mask", "bits")
        .count()
    )
    assert buckets_df.agg(F.max("count")).first()[0] <= 12


def test_groups_match_brute_force_when_a_third_of_rows_are_duplicates(spark):
    rng = Random(2)
    original = generate_text(rng, 300).split(" ")
    variants = [
        " ".join([*original[:pos], "changed", *original[pos + 1 :]])
        for pos in range(0, 280, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *(generate_text(rng, 40) for _ in range(50)),
        *["Same TEXT", "same\ntext"] * 25,
    ]
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = reference_groups(fingerprints)
    assert len(set(groups)) < len(set(fingerprints))
    docs = create_documents(spark, texts)
    assert sorted(group_near_duplicates(docs).collect()) == list(
        zip(range(len(texts)), fingerprints, groups)
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == sorted(
        set(groups)
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    long_text = generate_text(Random(4), 400_000)
    rows = [
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (7, "b"),
        (None, "c"),
        (None, "c"),
        (8, long_text),
        (9, long_text + " x"),
    ]
    ids, texts = zip(*rows)
    colliding_cols = {
        name: F.lit(name)
        for name in ("fingerprint", "leader", "place", "document", "row")
    }
    docs = create_documents(spark, texts, ids).withColumns(colliding_cols)
    grouped = collect_multiset(group_near_duplicates(docs).drop("fingerprint"))
    assert grouped == {(None, 7): 1, (7, 7): 3, (None, None): 2, (8, 8): 1, (9, 8): 1}
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df.select("doc_id", "text")) == {
        (7, "a"): 1,
        (7, "b"): 1,
        (None, "c"): 1,
        (8, long_text): 1,
    }


def test_texts_are_shuffled_only_once(spark):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            drop_near_duplicates(create_documents(spark, ["a", "b"]))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.partition("LocalTableScan")[0].count("Exchange") == 1


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(create_documents(spark, [])).collect() == []
