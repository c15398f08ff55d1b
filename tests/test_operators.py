"""Test the generic operators against brute-force reference results on small random inputs."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.brute_force import edit_distance, match_pairs_greedily
from tests.support.tables import collect_multiset
from tillproof.operators.closest_pairs import (
    _rebatch_by_chain,
    match_closest_pairs,
    match_chain,
)
from tillproof.operators.components import connected_components
from tillproof.operators.edit_distance import fuzzy_join
from tillproof.operators.hierarchy import subtree_sums
from tillproof.operators.running import (
    with_row_number,
    with_running_aggregate,
    with_neighbours,
)
from tillproof.operators.skew import salted_join
from tillproof.operators.slices import explode_range
from tillproof.operators.subset_search import search_subsets
from tillproof.operators.subset_sum import REACH, exact_sums
from tillproof.session import using_settings

TIMES_STRATEGY = st.lists(st.integers(0, 30), max_size=14)


@pytest.mark.parametrize(
    "aggregate, combine", [("sum", int.__add__), ("min", min), ("max", max)]
)
def test_running_aggregates_carry_across_slices(spark, aggregate, combine):
    rng = random.Random(1)
    rows = sorted(
        (
            rng.choice("aab"),
            rng.randrange(-300, 300),
            tiebreaker,
            rng.randrange(-99, 99),
        )
        for tiebreaker in range(300)
    )
    df = spark.createDataFrame(rows, "key STRING, at BIGINT, tie INT, value BIGINT")
    result_df = with_running_aggregate(
        df, aggregate, {"so_far": "value"}, "at", [2, 3], keys=["key"], ties=["tie"]
    )
    expected = [
        total
        for key in "ab"
        for total in accumulate((row[3] for row in rows if row[0] == key), combine)
    ]
    assert [
        row.so_far for row in result_df.orderBy("key", "at", "tie").collect()
    ] == expected


def test_neighbours_are_found_across_empty_and_unmarked_slices(spark):
    df = spark.range(-40, 200, 3).selectExpr(
        "id", "pmod(id, 2) AS key", "if(id % 25 = 0, id, NULL) AS mark"
    )
    rows = with_neighbours(df, {"mark": "mark"}, "id", 3, ["key"], "mark").collect()
    assert len(rows) == 80
    for row in rows:
        marks = [
            other.mark
            for other in rows
            if other.key == row.key and other.mark is not None
        ]
        assert row.mark_before == max(
            (mark for mark in marks if mark < row.id), default=None
        )
        assert row.mark_after == min(
            (mark for mark in marks if mark > row.id), default=None
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_row_number(spark.range(500), "place", F.desc("id"))
        assert collect_multiset(result_df) == {
            (value, 500 - value): 1 for value in range(500)
        }


def test_salted_join_matches_unsalted_join(spark):
    left, right = (
        spark.range(size).selectExpr("id % 2 AS key", f"id AS of_{size}")
        for size in (40, 7)
    )
    assert collect_multiset(
        salted_join(left, right, ["key"], salts=5)
    ) == collect_multiset(left.join(right, "key"))


def test_explode_range_emits_one_row_per_value(spark):
    result_df = explode_range(
        spark.range(1, 4), "1 - id", "id * id - 1", "number", width=4
    )
    assert collect_multiset(result_df) == {
        (row_id, number): 1
        for row_id in (1, 2, 3)
        for number in range(1 - row_id, row_id * row_id)
    }


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    cycle = nodes[600:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges + edges[:50], "a INT, b INT")
    )
    assert collect_multiset(result_df) == {
        (node, min(group)): 1
        for group in (chain, star, cycle)
        for node in sorted(group)[1:]
    }


@pytest.mark.parametrize("shape", ["chain", "circle", "random"])
def test_subtree_sums_match_brute_force_ancestor_traversal(spark, shape):
    rng = random.Random(3)
    node_ids = rng.sample(range(-500, 500), 70)
    parents = {
        "chain": dict(zip(node_ids, [*node_ids[1:], None])),
        "circle": dict(zip(node_ids, [*node_ids[1:], node_ids[5]])),
        "random": {
            node_id: rng.choice([*node_ids, node_id, None, 9999])
            for node_id in node_ids
        },
    }[shape]
    subtree_sizes, weights = Counter(), Counter()
    for start in node_ids:
        node, visited = start, set()
        while node in parents and node not in visited:
            visited.add(node)
            subtree_sizes[node] += 1
            weights[node] += start
            node = parents[node]
    rows = [(node_id, parent, 1, node_id) for node_id, parent in parents.items()]
    nodes_df = spark.createDataFrame(
        rows, "node BIGINT, parent BIGINT, covered BIGINT, weight BIGINT"
    )
    result_df = subtree_sums(nodes_df, ["covered", "weight"])
    assert collect_multiset(result_df) == {
        (node_id, subtree_sizes[node_id], weights[node_id]): 1 for node_id in node_ids
    }


@pytest.mark.parametrize("alphabet, longest", [("ab", 7), ("abcdé😀 ", 14), ("ab", 60)])
def test_fuzzy_join_returns_exactly_the_pairs_within_two_edits(
    spark, alphabet, longest
):
    rng = random.Random(longest)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    right = sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(longest))) for _ in range(50)}
    )
    left = sorted({add_typos(text) for text in right * 3})
    dfs = (
        spark.createDataFrame([(text,) for text in [*side, None]], "text STRING")
        for side in (left, right)
    )
    candidates = (
        (a, b, edit_distance(a, b))
        for a in left
        for b in right
        if abs(len(a) - len(b)) <= 2
    )
    assert collect_multiset(fuzzy_join(*dfs)) == {
        pair: 1 for pair in candidates if pair[2] <= 2
    }


@settings(max_examples=1500, deadline=None, database=None)
@given(TIMES_STRATEGY, TIMES_STRATEGY, st.integers(0, 6), st.data())
def test_matches_resolved_within_a_block_agree_with_global_matching(
    left_times, right_times, tolerance, data
):
    left = list(enumerate(left_times))
    right = [(time, i) for i, time in enumerate(right_times)]
    expected = match_pairs_greedily(left, right, tolerance)
    low = data.draw(st.integers(-8, 12))
    high = data.draw(st.integers(18, 38))
    events = [(time, True, i) for i, time in left] + [
        (time, False, i) for time, i in right
    ]
    block_events = sorted(event for event in events if low < event[0] < high)
    matches = dict(
        match_chain(
            *([event[field] for event in block_events] for field in range(3)),
            tolerance,
            low,
            high,
        )
    )
    for index, (_, is_left, left_id) in enumerate(block_events):
        if is_left and matches.get(index) != index:
            assert expected.get(left_id) == (
                block_events[matches[index]][::2] if index in matches else None
            )


@pytest.mark.parametrize(
    "block_seconds, crowd_size", [(20, 50_000), (10_000, 50_000), (10_000, 2)]
)
def test_closest_pairs_are_independent_of_block_size(spark, block_seconds, crowd_size):
    rng = random.Random(4)

    def timestamp_at(seconds):
        return datetime(1969, 12, 31, 23, 58) + timedelta(seconds=seconds)

    # For key "even", each match depends on the previous one, from the first event to the last.
    left = [("even", i, timestamp_at(4 * i)) for i in range(60)]
    right = [("even", timestamp_at(4 * i + 2), "x") for i in range(60)]
    left += [
        (rng.choice("aab"), i, timestamp_at(rng.randrange(600) / 2))
        for i in rng.sample(range(100, 999), 400)
    ]
    left += [("a", i, timestamp_at(150)) for i in range(1000, 1100)] + [
        ("alone", i, timestamp_at(0)) for i in range(1100, 1110)
    ]
    right += {
        (rng.choice("aab"), timestamp_at(rng.randrange(300)), rng.choice("xyz"))
        for _ in range(450)
    }
    expected = {
        (left_id, key, *right_row): 1
        for key in ("even", "a", "b")
        for left_id, right_row in match_pairs_greedily(
            [row[1:] for row in left if row[0] == key],
            [row[1:] for row in right if row[0] == key],
            timedelta(seconds=5),
        ).items()
    }
    left_df = spark.createDataFrame(left, "key STRING, id BIGINT, time TIMESTAMP_NTZ")
    right_df = spark.createDataFrame(
        right, "key STRING, time TIMESTAMP_NTZ, name STRING"
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert (
            collect_multiset(
                match_closest_pairs(
                    left_df,
                    right_df,
                    ["key"],
                    "id",
                    "time",
                    5,
                    block_seconds,
                    crowd_size,
                )
            )
            == expected
        )


def test_long_chain_is_scanned_for_boundaries_only_once(monkeypatch):
    comparison_sizes = []
    original_not_equal = pc.not_equal
    monkeypatch.setattr(
        pc,
        "not_equal",
        lambda left, right: comparison_sizes.append(len(left))
        or original_not_equal(left, right),
    )
    events = pa.table({"key": [0] * 995 + [1] * 5, "_at": [0, *range(5, 1004)]})
    chains = [
        (len(batch), starts.tolist())
        for batch, starts in _rebatch_by_chain(events.to_batches(10), ["key"], reach=1)
    ]
    assert chains == [(1, [0]), (994, [0]), (5, [0])] and sum(comparison_sizes) == 999


def test_exact_sums_assigns_disjoint_subsets_and_leaves_no_matchable_total(spark):
    def build_numbered_rows(group, values):
        return [
            (group, cents, values[: index + 1].count(cents), index)
            for index, cents in enumerate(values)
        ]

    rng = random.Random(6)
    groups = [
        (
            rng.choices([-9, *range(8, 30)], k=rng.randint(1, 4)),
            rng.choices(range(-9, 20), k=REACH),
        )
        for _ in range(150)
    ]
    # Add a long run of duplicate amounts whose sums span slices, and a contiguous run longer than REACH.
    groups += [
        ([20] * 400, [10] * 900),
        ([2**30 - 1], [2**power for power in range(30)]),
    ]
    totals, amounts = (
        [row for entry in enumerate(side) for row in build_numbered_rows(*entry)]
        for side in zip(*groups)
    )
    dfs = (
        spark.createDataFrame(rows, "key INT, cents LONG, no LONG, turn LONG")
        for rows in (totals, amounts)
    )
    matches = exact_sums(*dfs, ["key"]).collect()

    usage_counts = Counter((row.key, row.cents, row.no) for row in matches)
    matched_sums = Counter()
    for row in matches:
        matched_sums[row.key, *row.total] += row.cents
    assert set(usage_counts.values()) == {1} and usage_counts.keys() <= {
        row[:3] for row in amounts
    }
    assert matched_sums.items() <= {row[:3]: row[1] for row in totals}.items()
    for group, total, occurrence, _ in totals:
        if (group, total, occurrence) not in matched_sums:
            unused = [
                row[1]
                for row in amounts
                if row[0] == group and row[1] and row[:3] not in usage_counts
            ]
            assert len(unused) <= REACH
            assert all(
                sum(subset) != total
                for size in range(2, len(unused) + 1)
                for subset in combinations(unused, size)
            )


def brute_force_unmatched(totals, amounts):
    pairs = list(search_subsets(totals, amounts))
    sums = Counter()
    for total_index, amount_index in pairs:
        sums[total_index] += amounts[amount_index]
    used_indices = {amount_index for _, amount_index in pairs}
    assert len(used_indices) == len(pairs) and all(
        totals[total_index] == subset_sum for total_index, subset_sum in sums.items()
    )
    unmatched_totals = [
        total for index, total in enumerate(totals) if index not in sums
    ]
    return unmatched_totals, [
        amount for index, amount in enumerate(amounts) if index not in used_indices
    ]


@pytest.mark.parametrize("largest", [5, 60, 5000, 10**18])
def test_subset_search_leaves_no_total_reachable_from_unused_amounts(largest):
    rng = random.Random(largest)
    for _ in range(500):
        amounts = [
            rng.randint(-largest // 2, largest) or 1 for _ in range(rng.randint(0, 12))
        ]
        subset_sums = [
            sum(amount for amount in amounts if rng.random() < 0.4)
            for _ in range(rng.randint(1, 3))
        ]
        unmatched_totals, unused = brute_force_unmatched(
            [total + rng.choice([0, 0, 1]) or 1 for total in subset_sums], amounts
        )
        reachable = {0}
        for amount in unused:
            reachable |= {partial + amount for partial in reachable}
        assert reachable.isdisjoint(unmatched_totals)


def test_subset_search_finds_large_noncontiguous_subsets_and_prefers_a_contiguous_run():
    rng = random.Random(8)
    amounts = [100 * rng.randrange(100, 3000) for _ in range(5000)] + [49_937]
    assert brute_force_unmatched([sum(amounts[::2]), sum(amounts[::2]) + 1], amounts)[
        0
    ] == [sum(amounts[::2]) + 1]
    assert [
        amount_index
        for _, amount_index in search_subsets([sum(amounts[-300:])], amounts)
    ] == list(range(4701, 5001))
