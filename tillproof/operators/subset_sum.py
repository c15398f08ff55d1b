"""Two-pass subset-sum matching of amounts to totals, using the same algorithm for groups of any size.

The first pass matches nearby amounts; the second searches each group's unmatched amounts exhaustively. Each total and
amount is shuffled once, by group. The candidate sums, hundreds per amount, stay local to the task.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillproof.functions import union_all
from tillproof.operators.nearby_sums import (
    LONG_REACH,
    REACH,
    SHAPES,
    ItemArrays,
    match_nearby_sums,
)
from tillproof.operators.skew import repartition_across_cores
from tillproof.operators.subset_search import search_subsets
from tillproof.session import staged

__all__ = ["LONG_REACH", "REACH", "SHAPES", "exact_sums"]

# Small groups are batched together until the batch reaches this many rows.
_ROWS_PER_BATCH = 100_000


def exact_sums(totals: DataFrame, amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys, cents, no`` of each matched amount with its ``total``, a struct of ``cents`` and ``no``.

    In both inputs, ``no`` is a consecutive row number within equal keys and cents. Amounts are ordered by the
    integer ``turn``. Each amount and total is used at most once, and no unmatched total equals the sum of any subset
    of its group's unmatched amounts. Matching is greedy: a match is never undone to satisfy another total. Zeros and
    null keys never match.
    """
    columns = [*keys, "bigint(cents) AS cents", "bigint(no) AS no"]
    inputs = [
        totals.selectExpr(*columns, "true AS is_total"),
        amounts.selectExpr(*columns, "false AS is_total", "turn"),
    ]
    items = union_all(inputs).filter("cents <> 0").dropna(subset=list(keys))
    sorted_df = (
        repartition_across_cores(items, *keys)
        .sortWithinPartitions(*keys, "turn", "cents", "no")
        .drop("turn")
    )
    schema = items.selectExpr(
        *keys, "struct(cents, no) AS total", "cents", "no"
    ).schema.toNullable()
    return staged(sorted_df.mapInArrow(partial(_match_groups, keys=list(keys)), schema))


def _match_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_group(batches, keys):
        columns = (
            _group_ids(table, keys),
            table["cents"].to_numpy(),
            table["no"].to_numpy(),
        )
        is_total = table["is_total"].to_numpy()
        totals, amounts = (
            ItemArrays(*(column[mask] for column in columns))
            for mask in (is_total, ~is_total)
        )
        assignments = _match_remaining_amounts(
            totals, amounts, match_nearby_sums(totals, amounts)
        )
        matched = table.take(np.flatnonzero(~is_total)[assignments >= 0])
        assignments = assignments[assignments >= 0]
        total_struct = pa.StructArray.from_arrays(
            [totals.cents[assignments], totals.no[assignments]], ["cents", "no"]
        )
        yield from matched.select([*keys, "cents", "no"]).add_column(
            len(keys), "total", total_struct
        ).to_batches()


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by ``keys`` so that no group spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH and (
            split_idx := _group_ids(batch, keys).argmax()
        ):
            yield pa.Table.from_batches([*buffer, batch.slice(0, split_idx)])
            buffer, batch = [], batch.slice(split_idx)
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _group_ids(batch: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.cumsum(np.append(False, np.any(key_changes, axis=0)))


def _match_remaining_amounts(
    totals: ItemArrays, amounts: ItemArrays, assignments: np.ndarray
) -> np.ndarray:
    """Assign unmatched amounts to unmatched totals, with no limit on subset size or distance between amounts."""
    assignments = assignments.copy()
    unmatched_totals = np.setdiff1d(np.arange(len(totals.cents)), assignments)
    unmatched_amounts = np.flatnonzero(assignments < 0)
    group_ids = totals.group[unmatched_totals], amounts.group[unmatched_amounts]
    common_ids = np.intersect1d(*group_ids)
    slices = (
        map(
            slice,
            np.searchsorted(ids, common_ids),
            np.searchsorted(ids, common_ids, "right"),
        )
        for ids in group_ids
    )
    for total_slice, amount_slice in zip(*slices):
        total_indices = unmatched_totals[total_slice]
        amount_indices = unmatched_amounts[amount_slice]
        for i, j in search_subsets(
            totals.cents[total_indices].tolist(), amounts.cents[amount_indices].tolist()
        ):
            assignments[amount_indices[j]] = total_indices[i]
    return assignments
