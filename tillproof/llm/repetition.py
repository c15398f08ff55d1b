"""Quality filters that reject repetitive text, using a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array and form an interval of its longest-common-prefix
(LCP) array. The prefix is a maximal repeat if its occurrences do not all follow the same word (Abouelhoda et al.,
"Replacing suffix trees with enhanced suffix arrays", 2004). Texts are evaluated within their partition, without a
shuffle, and a text of n words takes O(n) memory regardless of how repetitive it is.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.llm.batches import (
    to_list_array,
    offsets_to_parent_indices,
    records,
    split_words,
    sums,
)
from tillproof.llm.columns import apply_chunked_udf, sanitize_text, with_struct_fields

_METRICS_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_repeat_words BIGINT, repeat_chars BIGINT, longest_repeat BIGINT,
    n_maximal_repeats BIGINT, repeat_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Minimum repeat length and thresholds for the repetition filter. Lengths are in words; limits are inclusive."""

    shortest_repeat: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_char_percent: int = 15
    max_longest_repeat: int = 100


def with_repetition_verdict(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Add repetition metrics for each full text and flag whether it passes the filter.

    Adds the counts ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line). ``repeat_spans`` is the union of all occurrences of the
    ``n_maximal_repeats``, including first and overlapping ones, as zero-based, end-exclusive word offsets. It covers
    ``n_repeat_words`` and ``repeat_chars``; ``longest_repeat`` is 0 if there is no repeat. ``base_failed`` marks
    texts with too few words or too many repeated words. ``kept`` marks texts that pass both of those checks and
    the other two limits.

    Null or empty text has counts of 0 and therefore fails. Rows are evaluated independently, so duplicate rows get
    identical results and empty input returns no rows. Other columns pass through, including nulls, unless
    overwritten by an output column of the same name.
    """
    if limits.shortest_repeat < 1:
        raise ValueError("shortest_repeat must be at least 1")
    sanitized_text = sanitize_text(text_col)
    lines = F.filter(
        F.split(sanitized_text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    metrics = apply_chunked_udf(
        partial(measure_repeats, shortest=limits.shortest_repeat),
        _METRICS_SCHEMA,
        sanitized_text,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_word_percent * n_words
    )
    within_char_limit = 100 * F.col("repeat_chars") <= limits.max_char_percent * F.col(
        "word_chars"
    )
    return with_struct_fields(docs, metrics).withColumns(
        {
            "n_symbols": F.regexp_count(sanitized_text, F.lit("[#*$%&|<>]")).cast(
                "long"
            ),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "long"
            ),
            "base_failed": base_failed,
            "kept": ~base_failed
            & within_char_limit
            & (F.col("longest_repeat") <= limits.max_longest_repeat),
        }
    )


def measure_repeats(texts: pa.Array, shortest: int) -> pa.Array:
    """Compute per-text metrics for repeats of at least ``shortest`` words, using one suffix array for the batch."""
    words, offsets = split_words(texts)
    doc_indices = offsets_to_parent_indices(offsets)
    # Give each document a disjoint symbol range so that matches never cross document boundaries.
    symbols = np.append(
        doc_indices * len(words) + words.dictionary_encode().indices.to_numpy(), -1
    )
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lcp = np.append(np.where(lcp >= shortest, lcp, 0), 0)
    lengths, first_ranks, last_ranks = _find_maximal_intervals(
        lcp, symbols[suffix_array - 1]
    )
    repeat_mask = _flag_repeat_positions(
        suffix_array, lcp, lengths, first_ranks, last_ranks
    )[:-1]

    repeat_doc_indices = doc_indices[suffix_array[first_ranks]]
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, repeat_doc_indices, lengths)
    word_lengths = pc.utf8_length(words).to_numpy()
    return records(
        n_words=np.diff(offsets),
        word_chars=sums(word_lengths, offsets),
        n_repeat_words=sums(repeat_mask, offsets),
        repeat_chars=sums(word_lengths * repeat_mask, offsets),
        longest_repeat=longest,
        n_maximal_repeats=np.bincount(repeat_doc_indices, minlength=len(texts)),
        repeat_spans=_positions_to_spans(
            np.flatnonzero(repeat_mask), doc_indices, offsets
        ),
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a sentinel smaller than all others."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    unsorted_indices = np.arange(size)
    keys = symbols
    step = 1
    while len(unsorted_indices):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[unsorted_indices][sort_order]
        keys = keys[sort_order]
        suffix_array[unsorted_indices] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(unsorted_indices * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted_indices = unsorted_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + step]
        step *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in ``suffix_array``.

    If two adjacent suffixes follow the same symbol, their match ends where the previous position's match did. Only
    the remaining pairs are compared, which is O(n log n) work (Kärkkäinen et al., "Permuted longest-common-prefix
    array", 2009).
    """
    prev_suffix = np.empty_like(suffix_array)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    match_ends = np.arange(len(symbols))
    active_matches = np.flatnonzero(np.roll(symbols, 1) != symbols[prev_suffix - 1])
    width = 1
    while len(active_matches):
        positions = match_ends[active_matches] + np.arange(width)[:, None]
        prev_positions = positions + (prev_suffix[active_matches] - active_matches)
        is_equal = symbols.take(positions, mode="clip") == symbols.take(
            prev_positions, mode="clip"
        )
        all_equal = is_equal.all(axis=0)
        match_ends[active_matches] += np.where(
            all_equal, width, is_equal.argmin(axis=0)
        )
        active_matches = active_matches[all_equal]
        width = 2 * width
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _find_maximal_intervals(
    lcp: np.ndarray, preceding_symbols: np.ndarray
) -> np.ndarray:
    """Return the length, first rank and last rank of each maximal repeat's LCP interval, sorted by those fields."""
    change_points = np.flatnonzero(np.diff(lcp)) + 1
    intervals, stack = [], [(0, 0)]
    for rank, length in zip(change_points.tolist(), lcp[change_points].tolist()):
        first_rank = rank - 1
        while stack[-1][0] > length:
            closed_length, first_rank = stack.pop()
            intervals.append((closed_length, first_rank, rank - 1))
        if stack[-1][0] < length:
            stack.append((length, first_rank))
    sorted_intervals = np.array(sorted(intervals), np.int64).reshape(-1, 3)
    left_contexts = np.cumsum(preceding_symbols != np.roll(preceding_symbols, 1))
    return sorted_intervals[
        left_contexts[sorted_intervals[:, 1]] != left_contexts[sorted_intervals[:, 2]]
    ].T


def _flag_repeat_positions(
    suffix_array: np.ndarray,
    lcp: np.ndarray,
    lengths: np.ndarray,
    first_ranks: np.ndarray,
    last_ranks: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the positions covered by an occurrence of a maximal repeat.

    Only each suffix's innermost interval is checked: enclosing intervals represent shorter repeats, and if the
    innermost is not maximal, a repeat that starts further left covers it.
    """
    size = len(suffix_array)
    innermost_lcp = np.maximum(lcp[:-1], lcp[1:])
    ranks = np.flatnonzero(innermost_lcp)
    interval_idx = (
        np.searchsorted(
            lengths * size + first_ranks,
            innermost_lcp[ranks] * size + ranks,
            side="right",
        )
        - 1
    )
    ranks = ranks[
        (lengths[interval_idx] == innermost_lcp[ranks])
        & (first_ranks[interval_idx] <= ranks)
        & (ranks <= last_ranks[interval_idx])
    ]
    span_ends = np.zeros(size, np.int64)
    span_ends[suffix_array[ranks]] = suffix_array[ranks] + innermost_lcp[ranks]
    return np.maximum.accumulate(span_ends) > np.arange(size)


def _positions_to_spans(
    positions: np.ndarray, doc_indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Merge consecutive ``positions`` into spans per document, relative to the document's first word."""
    shifted_positions = positions + doc_indices[positions]
    starts = positions[np.diff(shifted_positions, prepend=-2) != 1]
    ends = positions[np.diff(shifted_positions, append=-2) != 1] + 1
    doc_starts = offsets[doc_indices[starts]]
    return to_list_array(
        records(start=starts - doc_starts, end=ends - doc_starts),
        np.searchsorted(starts, offsets),
    )
