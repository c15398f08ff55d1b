"""Test best-fit packing against a brute-force search, and check the invariants of packing plans."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents, generate_text
from tests.support.tables import collect_multiset
from tillproof.llm.packing import (
    PackingSettings,
    best_fit,
    materialize_bins,
    pack,
    pack_texts,
)

SCHEMA = "doc_id LONG, source STRING, cluster_id LONG, n_tokens LONG"


def reference_best_fit(items, capacity, max_per_source):
    bins, placements = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_index)
            for bin_index, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= capacity
            and (
                not source
                or sum(item[1] == source for item in bin_items) < max_per_source
            )
            and (not cluster or all(item[2] != cluster for item in bin_items))
        ]
        neg_used, bin_index = min(candidates)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))
        placements.append((bin_index, -neg_used))
    return placements


bitmask_strategy = st.sampled_from([0, 1, 2, 4, 1 << 80])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), bitmask_strategy, bitmask_strategy), max_size=40
    ),
    st.integers(1, 3),
)
def test_best_fit_selects_tightest_compatible_bin(items, max_per_source):
    assert list(best_fit(items, 10, max_per_source)) == reference_best_fit(
        items, 10, max_per_source
    )


def test_best_fit_skips_tighter_bins_with_conflicts():
    items = [(8, 1, 1), (7, 2, 2), (6, 4, 4), (5, 8, 8), (2, 1, 2)]
    assert list(best_fit(items, 10, 1))[-1] == (2, 6)


@pytest.mark.parametrize("max_per_source", [1, 2])
def test_packs_every_token_once_without_bin_conflicts(spark, max_per_source):
    rng = Random(1)
    rows = [
        (
            doc_id,
            "hot" if doc_id % 3 == 0 else f"s{doc_id % 17}",
            doc_id if doc_id % 3 < 2 else -1,
            length,
        )
        for doc_id, length in enumerate(
            [*(rng.randint(1, 150) for _ in range(2000)), 100, 200, 50_001]
        )
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    config = PackingSettings(100, max_per_source, shard_pieces=500)
    plan = pack(docs, config).collect()
    pieces_by_bin = defaultdict(list)
    pieces_by_doc = defaultdict(list)
    for piece in sorted(plan, key=lambda piece: piece.bin_offset):
        pieces_by_bin[piece.bin_id].append(piece)
        pieces_by_doc[piece.doc_id].append((piece.token_start, piece.n_tokens))

    for doc_id, _, _, length in rows:
        assert sorted(pieces_by_doc[doc_id]) == [
            (start, min(100, length - start)) for start in range(0, length, 100)
        ]
    for bin_pieces in pieces_by_bin.values():
        *offsets, used_tokens = accumulate(
            (piece.n_tokens for piece in bin_pieces), initial=0
        )
        assert [
            piece.bin_offset for piece in bin_pieces
        ] == offsets and used_tokens <= 100
        assert len({piece.cluster_id for piece in bin_pieces}) == len(bin_pieces)
        assert (
            max(Counter(piece.source for piece in bin_pieces).values())
            <= max_per_source
        )
    assert sum(row[3] for row in rows) / (100 * len(pieces_by_bin)) > 0.95
    assert max(Counter(piece.bin_id >> 32 for piece in plan).values()) < 600
    assert sorted(pack(docs.repartition(5), config).collect()) == sorted(plan)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, "a", 1, None),
        (2, "a", 2, 0),
        (3, "a", 3, -5),
        (None, None, None, 3),
        (None, None, None, 3),
    ]
    rows += [(4, "b", 4, 9), (4, "b", 4, 9)]
    colliding_cols = {
        name: F.lit(name)
        for name in ("bin_id", "count", "shard", "lot", "piece", "length")
    }
    plan = pack(
        spark.createDataFrame(rows, SCHEMA).withColumns(colliding_cols),
        PackingSettings(10),
    )
    unassigned = [(doc_id, 0, None, None) for doc_id in (1, 2, 3)]
    assigned = [(4, 9, 0, 0), (4, 9, 1, 0), (None, 3, 2, 0), (None, 3, 2, 3)]
    assert collect_multiset(
        plan.select("doc_id", "n_tokens", "bin_id", "bin_offset")
    ) == Counter(unassigned + assigned)


def test_materialized_bins_contain_planned_token_slices(spark, vocabulary, tokenizer):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    generate_text(Random(n_words), n_words)
                    for n_words in range(1, 90, 4)
                ),
            ]
        )
    ) | {None: "no id"}
    docs = create_documents(spark, [*texts.values(), texts[9]], [*texts, 9])
    plan = pack_texts(docs, vocabulary, PackingSettings(64))
    expected = defaultdict(lambda: ([], []))
    for piece in plan.dropna(subset="bin_id").orderBy("bin_offset").collect():
        token_ids, offsets = expected[piece.bin_id]
        offsets.append(len(token_ids))
        token_ids += tokenizer.encode_ordinary(texts[piece.doc_id])[
            piece.token_start :
        ][: piece.n_tokens]
    assert {
        row.bin_id: row[1:]
        for row in materialize_bins(plan, docs, vocabulary).collect()
    } == expected


def test_empty_input_produces_no_bins(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).collect() == []
