"""Exhaustive subset-sum search, with no limit on the number or position of the amounts that make up a total.

Subset sum is NP-hard. Partial sums are deduplicated, so the work for a total is bounded by the number of
amounts times the number of distinct sums, in cents, from which that total is still reachable.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tillproof.operators.sum_sets import SparseBitmap, SortedSums

_CENTS_PER_UNIT = 100


def search_subsets(
    totals: Sequence[int], amounts: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(total index, amount index)`` for each amount matched to a total. Neither input may contain zero.

    Contiguous runs of unmatched amounts are tried first, and smaller totals before larger ones. Each amount is used
    at most once, and no remaining total equals the sum of any subset of the remaining amounts.
    """
    may_overflow = sum(map(abs, amounts)) + max(map(abs, totals), default=0) >= 1 << 61
    values = np.array(amounts, object if may_overflow else np.int64)
    unmatched = np.arange(len(values))
    pending = sorted(range(len(totals)), key=lambda total_idx: abs(totals[total_idx]))
    for search in (_find_shortest_subarray, _find_subset):
        queue, pending, failed_totals = pending, [], set()
        for total_idx in queue:
            subset = (
                None
                if totals[total_idx] in failed_totals
                else search(totals[total_idx], values[unmatched])
            )
            if subset is None:
                failed_totals.add(totals[total_idx])
                pending.append(total_idx)
            else:
                yield from (
                    (total_idx, amount_idx) for amount_idx in unmatched[subset].tolist()
                )
                unmatched = np.delete(unmatched, subset)


def _find_shortest_subarray(total: int, values: np.ndarray) -> np.ndarray | None:
    """Return the indices of the shortest contiguous subarray that sums to ``total``, or None if there is none."""
    prefix_sums = np.cumsum(np.append(0, values))
    is_start = np.isin(prefix_sums + total, prefix_sums)
    is_end = np.isin(prefix_sums - total, prefix_sums)
    last_idx_by_sum, subarrays = {}, []
    for end in np.flatnonzero(is_start | is_end).tolist():
        if (start := last_idx_by_sum.get(prefix_sums[end] - total)) is not None:
            subarrays.append(range(start, end))
        last_idx_by_sum[prefix_sums[end]] = end
    return np.array(min(subarrays, key=len)) if subarrays else None


def _find_subset(total: int, values: np.ndarray) -> np.ndarray | None:
    """Return the indices of a subset that sums to ``total``, or None only if no such subset exists.

    The search starts from the prefix with the closest sum, so a very large subset needs only a small correction.
    A move removes a value from that prefix or adds another; moves nearest the prefix boundary are tried first.
    """
    min_sum = values[values < 0].sum()
    max_sum = values[values > 0].sum()
    candidates = np.flatnonzero(
        np.where(values > 0, values + min_sum <= total, values + max_sum >= total)
    )
    if not min_sum <= total <= max_sum or not len(candidates):
        return None
    prefix_sums = np.cumsum(np.append(0, values[candidates]))
    boundary = np.argmin(abs(prefix_sums - total))
    indices = np.arange(len(candidates))
    is_selected = indices < boundary
    moves = np.where(is_selected, -values[candidates], values[candidates])
    residual = total - int(prefix_sums[boundary])
    order = _prioritise_fractional_moves(
        residual, moves, np.argsort(abs(indices - boundary), kind="stable")
    )
    selected_moves = (
        None if order is None else _meet_in_the_middle(residual, moves[order])
    )
    if selected_moves is None:
        return None
    is_selected[order[selected_moves]] ^= True
    return candidates[is_selected]


def _prioritise_fractional_moves(
    residual: int, moves: np.ndarray, order: np.ndarray
) -> np.ndarray | None:
    """Put moves that can produce the residual's fractional part first, or return None if it is unreachable.

    Most amounts are whole currency units, and would otherwise generate many partial sums before a match is possible.
    """
    reachable, prioritised = {0}, []
    for rank in np.flatnonzero(moves[order] % _CENTS_PER_UNIT):
        if residual % _CENTS_PER_UNIT in reachable:
            break
        remainder = int(moves[order[rank]] % _CENTS_PER_UNIT)
        if (
            new_remainders := {
                (cents + remainder) % _CENTS_PER_UNIT for cents in reachable
            }
            - reachable
        ):
            reachable |= new_remainders
            prioritised.append(rank)
    return (
        np.append(order[prioritised], np.delete(order, prioritised))
        if residual % _CENTS_PER_UNIT in reachable
        else None
    )


class _PartialSums:
    """Subset sums of the moves added so far, recording which move first produced each sum for backtracking."""

    def __init__(self, moves: np.ndarray) -> None:
        self.moves = moves
        self.sums = SortedSums(np.zeros(1, moves.dtype))
        self.steps = []

    def extend(
        self, move_idx: int, low: int, high: int
    ) -> SortedSums | SparseBitmap | None:
        """Add a move and return the newly reachable sums in ``[low, high]``, or None if there are none."""
        move = int(self.moves[move_idx])
        min_sum = self.sums.lowest
        max_sum = self.sums.highest
        low = max(low, min_sum + move)
        high = min(high, max_sum + move)
        if low > high:
            return None
        self.sums, new_sums = self.sums.suited_to(
            max(high, max_sum) - min(low, min_sum)
        ).moved(move, low, high)
        if new_sums:
            self.steps.append((move_idx, new_sums))
        return new_sums

    def parts(self, target: int) -> Iterator[int]:
        for move_idx, new_sums in reversed(self.steps):
            if len(new_sums.between(target, target)):
                yield move_idx
                target -= self.moves[move_idx]


def _meet_in_the_middle(target: int, moves: np.ndarray) -> list[int] | None:
    """Find the indices of moves that sum to ``target`` by growing two sets of partial sums until a pair matches."""
    if not target:
        return []
    sides = _PartialSums(moves), _PartialSums(moves)
    min_remaining = int(moves[moves < 0].sum())
    max_remaining = int(moves[moves > 0].sum())
    for move_idx, move in enumerate(map(int, moves)):
        min_remaining = min_remaining - min(move, 0)
        max_remaining = max_remaining - max(move, 0)
        smaller, larger = sorted(sides, key=lambda side: side.sums.size)
        low = target - larger.sums.highest
        high = target - larger.sums.lowest
        if new_sums := smaller.extend(
            move_idx, low - max_remaining, high - min_remaining
        ):
            candidates = new_sums.between(low, high)
            if len(matches := candidates[larger.sums.holds(target - candidates)]):
                return [*smaller.parts(matches[0]), *larger.parts(target - matches[0])]
    return None
