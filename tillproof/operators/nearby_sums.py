"""Sums of amounts that lie close together, worked out for many groups at once.

Each amount starts a fixed number of sums with those that follow it, so the work grows in step with the amounts.
In a busy group very many of these sums meet a total by chance. Each is kept as no more than two positions.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

# A nearby sum takes any of this many consecutive amounts; a pair or an unbroken run may stretch over the longer reach.
REACH, LONG_REACH = 9, 32

# The offsets of a sum's parts from its first. Unbroken runs are the likeliest, then those with the fewest parts.
SHAPES = sorted(
    {
        (0, *others)
        for count in range(1, REACH)
        for others in combinations(range(1, REACH), count)
    }
    | {
        shape
        for last in range(1, LONG_REACH)
        for shape in [(0, last), tuple(range(last + 1))]
    },
    key=lambda shape: (shape[-1] >= len(shape), len(shape), shape[-1], shape),
)

_MAGNITUDE_BOUNDS = 2 * 4 ** np.arange(31, dtype=np.int64)


class ItemArrays(NamedTuple):
    """Totals or amounts, column by column. The items of a group follow each other."""

    group: np.ndarray
    cents: np.ndarray
    no: np.ndarray


def match_nearby_sums(totals: ItemArrays, amounts: ItemArrays) -> np.ndarray:
    """For each amount, the position of the total that it helps to make up in one of the ``SHAPES``, or -1.

    Within a group, totals are sorted by ``cents`` and ``no``, and amounts stand in line. A sum is accepted once it
    has the best claim on each of its parts, by shape and then by lot, while a total of its value is still free.
    """
    new_value = (np.diff(totals.group, prepend=-1) != 0) | (
        np.diff(totals.cents, prepend=0) != 0
    )
    next_free = np.flatnonzero(new_value)
    ends = np.append(next_free[1:], len(new_value))
    served = np.full(len(amounts.cents), -1)
    if not len(next_free) or not len(served):
        return served
    wanted = ItemArrays(*(column[next_free] for column in totals))
    lined_up, lines = _bucket_by_magnitude(wanted, amounts)
    fitting = list(_find_candidate_sums(wanted, amounts.cents[lined_up], lines))
    while fitting:
        is_free, is_wanted = served < 0, next_free < ends
        unclaimed, still_possible = is_free.copy(), []
        for offsets, starts, values in fitting:
            starts = starts[is_wanted[values]]
            values = values[is_wanted[values]]
            parts = lined_up[offsets + starts]
            if not (possible := is_free[parts].all(0)).any():
                continue
            starts = starts[possible]
            values = values[possible]
            parts = parts[:, possible]
            still_possible.append((offsets, starts, values))
            if len(holders := _resolve_conflicts(parts, unclaimed, amounts)):
                holders = holders[np.argsort(values[holders], kind="stable")]
                queue = values[holders]
                total = (
                    next_free[queue]
                    + np.arange(len(queue))
                    - np.searchsorted(queue, queue)
                )
                accepted = total < ends[queue]
                served[parts[:, holders[accepted]]] = total[accepted]
                np.add.at(next_free, queue[accepted], 1)
            unclaimed[parts] = False
        fitting = still_possible
    return served


def _magnitude(cents: np.ndarray) -> np.ndarray:
    return np.searchsorted(_MAGNITUDE_BOUNDS, abs(cents), "right")


def _bucket_key(group: np.ndarray, magnitude: np.ndarray | int) -> np.ndarray:
    return group * (len(_MAGNITUDE_BOUNDS) + 1) + magnitude


def _bucket_by_magnitude(
    wanted: ItemArrays, amounts: ItemArrays
) -> tuple[np.ndarray, np.ndarray]:
    """For each magnitude among a group's totals, the positions of the amounts up to it, and the name of that line.

    Amounts of a higher power of four than a total are passed over for it, so they do not keep its parts apart.
    """
    of_totals = _magnitude(wanted.cents)
    of_amounts = _magnitude(amounts.cents)
    positions, lines = [], []
    for magnitude in np.unique(of_totals):
        asked = np.isin(amounts.group, wanted.group[of_totals == magnitude])
        positions.append(np.flatnonzero(asked & (of_amounts <= magnitude)))
        lines.append(_bucket_key(amounts.group[positions[-1]], magnitude))
    return np.concatenate(positions), np.concatenate(lines)


def _find_candidate_sums(
    wanted: ItemArrays, cents: np.ndarray, lines: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Per shape: its offsets, the places from which it adds up to a total of their line, and which of ``wanted``."""
    if abs(cents).max(initial=0) >= (1 << 63) // LONG_REACH:
        cents = cents.astype(object)
    line_ends = np.flatnonzero(np.diff(lines, append=-1))
    following = np.repeat(line_ends, np.diff(line_ends, prepend=-1)) - np.arange(
        len(lines)
    )
    codes, distinct = pd.Index(wanted.cents).factorize()
    in_line = pd.Index(
        _bucket_key(wanted.group, _magnitude(wanted.cents)) * len(distinct) + codes
    )
    for shape in SHAPES:
        starts = np.flatnonzero(following >= shape[-1])
        codes = distinct.get_indexer(sum(cents[step:][starts] for step in shape))
        starts, codes = starts[codes >= 0], codes[codes >= 0]
        values = in_line.get_indexer(lines[starts] * len(distinct) + codes)
        yield np.array(shape)[:, None], starts[values >= 0].astype(np.int32), values[
            values >= 0
        ].astype(np.int32)


def _resolve_conflicts(
    parts: np.ndarray, unclaimed: np.ndarray, amounts: ItemArrays
) -> np.ndarray:
    """Of sums of one shape, each a column of ``parts``, those with the best claim on all their parts, best first."""
    is_open = unclaimed[parts]
    eligible = is_open.all(0)
    if not eligible.any():
        return np.flatnonzero(eligible)
    rivals = np.flatnonzero(is_open.any(0))
    cents = amounts.cents[parts[:, rivals]]
    no = amounts.no[parts[:, rivals]]
    ascending = np.lexsort((no, cents), axis=0)
    fields = np.stack(
        [np.take_along_axis(field, ascending, 0) for field in (cents, no)], 1
    ).reshape(-1, len(rivals))
    ranked = rivals[np.lexsort((*fields[::-1], _tiebreak_hashes(fields)))]
    beaten = (
        pd.Index(parts[:, ranked].T.ravel())
        .duplicated()
        .reshape(len(ranked), -1)
        .any(1)
    )
    return ranked[eligible[ranked] & ~beaten]


def _tiebreak_hashes(fields: np.ndarray) -> np.ndarray:
    """The 32-bit MurmurHash3 of each column, like SQL's ``hash``. Lots break long chains of rivals into short ones."""

    def rotated(bits: np.ndarray, by: int) -> np.ndarray:
        return bits << by | bits >> (32 - by)

    lots = np.full(fields.shape[1], 42, np.uint32)
    for field in fields:
        for half in (field, field >> 32):
            lots = (
                rotated(
                    lots
                    ^ rotated(half.astype(np.uint32) * 0xCC9E2D51, 15) * 0x1B873593,
                    13,
                )
                * 5
                + 0xE6546B64
            )
        lots ^= 8
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            lots = (lots ^ lots >> shift) * factor
    return lots.view(np.int32)
