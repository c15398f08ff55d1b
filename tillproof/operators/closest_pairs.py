"""Greedy one-to-one matching of two sets of events, closest in time first.

The result is equivalent to sorting all candidate pairs and accepting each pair whose events are both unmatched.
That list is never materialised, because the closest unmatched pair is always adjacent in time order.

A hot key's events can form one unbroken chain, so time is partitioned into blocks that are matched in parallel,
each with a margin overlapping the adjacent blocks. A block emits the pairs that no event beyond its margin can
affect. The few unresolved events are retried with the block size doubled.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions import epoch_micros, named, union_all, with_columns
from tillproof.operators.skew import find_hot_keys, lookup, repartition_across_cores
from tillproof.operators.slices import explode_buckets, bucket_start
from tillproof.session import checkpoint, staged

_MICROS_PER_SECOND = 1_000_000
_NUM_SALTS = 4096


def match_closest_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    time: str,
    reach_seconds: int,
    block_seconds: int | None = None,
    hot_key_threshold: int = 50_000,
) -> DataFrame:
    """Return the matched rows of ``right``, each with the ``left_id`` of its match.

    Matched rows have equal ``keys`` and ``time`` values at most ``reach_seconds`` apart. Ties are broken by
    ``left_id``, a unique integer, then by the right row's time and then by its other columns. The rows of
    ``right`` must be distinct, and neither side may contain nulls. ``block_seconds`` (by default four times
    ``reach_seconds``) and ``hot_key_threshold`` affect how the work is partitioned, never the result.
    """
    left = left.select(*keys, time, left_id)
    hot_keys = checkpoint(find_hot_keys(left, [*keys, time], hot_key_threshold))
    if not hot_keys.isEmpty():
        left = _prune_unmatchable_duplicates(
            left, right, hot_keys, left_id, reach_seconds
        )
    reach = reach_seconds * _MICROS_PER_SECOND
    block = (block_seconds or 4 * reach_seconds or 1) * _MICROS_PER_SECOND
    matches = []
    while True:
        result = staged(
            _match_in_blocks(left, right, keys, left_id, time, reach, block).drop(
                "_at", "_block"
            )
        )
        matches.append(result.filter("_settled").select(left_id, *right.columns))
        left = result.filter("NOT _settled").select(*left.columns)
        if left.isEmpty():
            return union_all(matches)
        buckets = (
            _explode_candidate_buckets(left, time, reach)
            .select(*keys, "_slice")
            .distinct()
        )
        candidates = lookup(
            _with_time_bucket(right, time, reach),
            buckets,
            [*keys, "_slice"],
            "left_semi",
        )
        right = candidates.join(matches[-1], right.columns, "left_anti").select(
            *right.columns
        )
        block *= 2


def _with_time_bucket(events: DataFrame, time: str, reach: int) -> DataFrame:
    return with_columns(events, _slice=bucket_start(epoch_micros(time), reach + 1))


def _explode_candidate_buckets(events: DataFrame, time: str, reach: int) -> DataFrame:
    """Explode each event into the time buckets, at most three, that can contain a match."""
    micros_expr = epoch_micros(time)
    return explode_buckets(
        events,
        f"{micros_expr} - {reach}",
        f"{micros_expr} + {reach}",
        reach + 1,
        "_slice",
    )


def _prune_unmatchable_duplicates(
    left: DataFrame,
    right: DataFrame,
    hot_keys: DataFrame,
    left_id: str,
    reach_seconds: int,
) -> DataFrame:
    """Keep the first n left events per hot key and timestamp, where n is the number of right events in range.

    Events with the same key and timestamp are matched in id order, so the rest can never match.
    """
    *keys, time = group_cols = hot_keys.columns
    reach = reach_seconds * _MICROS_PER_SECOND
    right_counts = _with_time_bucket(
        right.groupBy(*group_cols).agg(*named(_partners="count(*)")), time, reach
    )
    capacity_expr = f"sum(if(abs({time} - _partner_time) <= INTERVAL {reach_seconds} SECONDS, _partners, 0))"
    capacities = (
        _explode_candidate_buckets(hot_keys, time, reach)
        .join(
            right_counts.withColumnRenamed(time, "_partner_time"),
            [*keys, "_slice"],
            "left",
        )
        .groupBy(*group_cols)
        .agg(*named(_room=capacity_expr))
    )
    with_capacity = lookup(left, capacities, group_cols)
    duplicates = with_capacity.filter("_room IS NOT NULL")
    for partition_by in (
        [*group_cols, f"pmod(hash({left_id}), {_NUM_SALTS})"],
        group_cols,
    ):
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {left_id})"
        duplicates = with_columns(duplicates, _place=rank_expr).filter(
            "_place <= _room"
        )
    return (
        with_capacity.filter("_room IS NULL")
        .select(*left.columns)
        .union(duplicates.select(*left.columns))
    )


def _match_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    time: str,
    reach: int,
    block: int,
) -> DataFrame:
    margin = max(2 * reach, block // 6)
    events = union_all([left, right]).selectExpr("*", f"{epoch_micros(time)} AS _at")
    exploded = explode_buckets(
        events, f"_at - {margin}", f"_at + {margin}", block, "_block"
    )
    tiebreakers = [name for name in right.columns if name not in (*keys, time)]
    # Sorting on the hash first resolves most comparisons without reading the keys.
    group = [*keys, "_block"]
    ordered = repartition_across_cores(exploded, *group).sortWithinPartitions(
        F.xxhash64(*group), *group, "_at", left_id, *tiebreakers
    )
    match_fn = partial(
        _match_partition,
        keys=keys,
        left_id=left_id,
        reach=reach,
        block=block,
        margin=margin,
    )
    return ordered.mapInArrow(
        match_fn, ordered.selectExpr("*", "CAST(NULL AS BOOLEAN) AS _settled").schema
    )


def _match_partition(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    left_id: str,
    reach: int,
    block: int,
    margin: int,
) -> Iterator[pa.RecordBatch]:
    for events, starts in _rebatch_by_chain(batches, [*keys, "_block"], reach):
        times = events["_at"].to_numpy()
        block_start = events["_block"].to_numpy()
        is_left = events[left_id].is_valid().to_numpy()
        ids = events[left_id].fill_null(0).to_numpy()
        sizes = np.diff(starts, append=len(times))
        left_counts = np.add.reduceat(is_left.astype(np.int64), starts)
        has_both_sides = (left_counts > 0) & (left_counts < sizes)

        # For each left event: the row index of its match, its own index if unresolved, or -1 if unmatched.
        match_idx = np.full(len(times), -1)
        pair_starts = starts[has_both_sides & (sizes == 2)]
        match_idx[pair_starts], match_idx[pair_starts + 1] = (
            pair_starts + 1,
            pair_starts,
        )
        for start, size in zip(
            starts[has_both_sides & (sizes > 2)].tolist(),
            sizes[has_both_sides & (sizes > 2)].tolist(),
        ):
            chain = slice(start, start + size)
            bounds = (
                int(block_start[start]) - margin - 1,
                int(block_start[start]) + block + margin,
            )
            matches = match_chain(
                times[chain].tolist(),
                is_left[chain].tolist(),
                ids[chain].tolist(),
                reach,
                *bounds,
            )
            for row, match_row in matches:
                match_idx[start + row] = start + match_row

        output_idx = np.flatnonzero(
            is_left
            & (match_idx >= 0)
            & (times >= block_start)
            & (times < block_start + block)
        )
        columns = dict(
            zip(events.column_names, events.take(match_idx[output_idx]).columns)
        )
        columns |= {
            left_id: events[left_id].take(output_idx),
            "_settled": match_idx[output_idx] != output_idx,
        }
        yield from pa.table(columns).to_batches()


def _rebatch_by_chain(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], reach: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no chain (a run of same-key events with gaps up to ``reach``) is split."""
    pending = []
    for batch in filter(len, batches):
        # The pending chain contains no boundaries, so only its last event needs to be rechecked.
        to_scan = pa.Table.from_batches(
            [*(prev_batch[-1:] for prev_batch in pending[-1:]), batch]
        )
        is_boundary = np.diff(to_scan["_at"].to_numpy()) > reach
        for key in keys:
            is_boundary |= (
                pc.not_equal(to_scan[key][1:], to_scan[key][:-1])
                .to_numpy()
                .astype(bool)
            )
        pending.append(batch)
        if is_boundary.any():
            events = pa.Table.from_batches(pending)
            starts = np.append(
                0, np.flatnonzero(is_boundary) + 1 + len(events) - len(to_scan)
            )
            pending = events.slice(starts[-1]).to_batches()
            yield events.slice(0, starts[-1]), starts[:-1]
    if pending:
        yield pa.Table.from_batches(pending), np.array([0])


def match_chain(
    times: list[int],
    is_left: list[bool],
    ids: list[int],
    reach: int,
    lower_bound: int,
    upper_bound: int,
) -> Iterator[tuple[int, int]]:
    """Match one chain of sorted events, yielding ``(left row, right row)``, or the left row twice if unresolved.

    Only events strictly between ``lower_bound`` and ``upper_bound`` are visible. If a pair is at least as close
    to a bound as its events are to each other, an event out of bounds could be a better match. The pair is then
    left unresolved and the bound is tightened to exclude it.
    """
    # Events with the same side and timestamp form a queue. Non-empty queues form a doubly linked list.
    head = [
        row
        for row in range(len(times))
        if not row or (times[row], is_left[row]) != (times[row - 1], is_left[row - 1])
    ]
    end = [*head[1:], len(times)]
    prev_queue = list(range(-1, len(head) - 1))
    next_queue = list(range(1, len(head) + 1))

    def get_candidate(earlier: int, later: int) -> tuple | None:
        if (
            earlier < 0
            or later >= len(head)
            or head[earlier] == end[earlier]
            or head[later] == end[later]
        ):
            return None
        first, second = head[earlier], head[later]
        if is_left[first] == is_left[second] or times[second] - times[first] > reach:
            return None
        left, right = (first, second) if is_left[first] else (second, first)
        return times[second] - times[first], ids[left], right, left, earlier, later

    heap = sorted(
        filter(None, (get_candidate(queue, queue + 1) for queue in range(len(head))))
    )
    while heap:
        best = heapq.heappop(heap)
        distance, _, right, left, earlier, later = best
        if best == get_candidate(earlier, later):
            first_time = times[head[earlier]]
            second_time = times[head[later]]
            if first_time - lower_bound <= distance:
                lower_bound = max(lower_bound, second_time)
                continue
            if upper_bound - second_time <= distance:
                upper_bound = min(upper_bound, first_time)
                continue
            yield left, right
            head[earlier] += 1
            head[later] += 1
            earlier = prev_queue[earlier] if head[earlier] == end[earlier] else earlier
            later = next_queue[later] if head[later] == end[later] else later
            if earlier >= 0:
                next_queue[earlier] = later
            if later < len(head):
                prev_queue[later] = earlier
        if next_candidate := get_candidate(earlier, later):
            heapq.heappush(heap, next_candidate)

    for queue_head, queue_end in zip(head, end):
        for row in range(queue_head, queue_end):
            if (
                is_left[row]
                and min(times[row] - lower_bound, upper_bound - times[row]) <= reach
            ):
                yield row, row
