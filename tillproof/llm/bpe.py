"""Vectorized byte-level BPE encoding and decoding.

Each chunk of texts is pretokenized into pieces. The distinct pieces are bucketed by length, and each bucket becomes
a padded matrix of ids. Every pass merges the leftmost lowest-rank pair in each row, shrinks the matrix by one column
and removes finished rows. Encoding needs no shuffle. The vocabulary is serialized with the tasks; its size is fixed
by the rank file, at about 8 MB for 50,000 tokens.

Merging a row is quadratic in its width, so long pieces are split across rows and re-encoded at the boundaries.
"""

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    offsets_to_parent_indices,
    sums,
)
from tillproof.llm.columns import (
    column,
    apply_chunked_udf,
    sanitize_text,
    with_struct_fields,
)
from tillproof.llm.vocabulary import NO_TOKEN, PairRankTable, Vocabulary, pretokenize

# Maximum row length of each bucket, in bytes.
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_MATRIX_CELLS = 1 << 19
_BOUNDARY_CACHE_SIZE = 4096


def with_token_ids(
    docs_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add the ``token_ids`` of each full text, matching tiktoken without special tokens.

    Null or empty text yields no ids. Rank ties merge the leftmost pair first. Duplicate rows get identical ids, and
    an empty table stays empty. Other columns pass through, including nulls, unless named ``token_ids``.
    """
    ids = apply_chunked_udf(
        partial(encode, vocabulary=vocabulary), "ARRAY<INT>", sanitize_text(text)
    )
    return with_struct_fields(docs_df, F.struct(ids.alias("token_ids")))


def with_token_count(
    docs_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Like ``with_token_ids``, but add only the token count, ``n_tokens``."""
    count = apply_chunked_udf(
        partial(_count_tokens, vocabulary=vocabulary), "BIGINT", sanitize_text(text)
    )
    return with_struct_fields(docs_df, F.struct(count.alias("n_tokens")))


def with_decoded_bytes(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing any column of that name.

    The result is binary because a slice of ids may end mid-character. A null or empty list yields empty bytes. A list
    with a null or out-of-vocabulary id yields null. Rows and other columns pass through.
    """
    id_lists = F.coalesce(column(ids), F.array())
    decoded = apply_chunked_udf(
        partial(decode, tokens=vocabulary.tokens), "BINARY", id_lists
    )
    return with_struct_fields(df, F.struct(decoded.alias("decoded")))


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token ids."""
    encoded, piece_indices, offsets = _encode_distinct_pieces(texts, vocabulary)
    ordered_pieces = encoded.take(piece_indices)
    return to_list_array(
        ordered_pieces.values, ordered_pieces.offsets.to_numpy()[offsets]
    )


def decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
    is_unknown = (ids < 0) | (ids >= len(tokens))
    data, token_offsets = flatten_bytes(tokens.take(np.where(is_unknown, 0, ids)))
    return pc.if_else(
        sums(is_unknown, offsets) == 0,
        to_binary_array(data, token_offsets[offsets]),
        None,
    )


def _count_tokens(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    encoded, piece_indices, offsets = _encode_distinct_pieces(texts, vocabulary)
    return pa.array(
        sums(pc.list_value_length(encoded).take(piece_indices).to_numpy(), offsets)
    )


def _encode_distinct_pieces(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the token ids of each distinct piece, the dictionary index of each occurrence, and per-text offsets."""
    pieces, text_offsets = pretokenize(texts, vocabulary.classes)
    distinct = pieces.dictionary_encode()
    data, offsets = flatten_bytes(distinct.dictionary)
    starts, lengths = offsets[:-1], np.diff(offsets)
    byte_ids = vocabulary.byte_ids[data]

    # Store each piece's ids at the start of its byte range. Pieces already in the vocabulary need no merging.
    ids = np.full(len(data), NO_TOKEN, np.int32)
    ids[starts] = (
        pc.index_in(distinct.dictionary, vocabulary.tokens)
        .fill_null(NO_TOKEN)
        .to_numpy()
    )
    max_width = _BUCKET_WIDTHS[-1]
    row_offsets = sizes_to_offsets(
        np.where(ids[starts] == NO_TOKEN, (lengths + max_width - 1) // max_width, 0)
    )
    row_to_piece = offsets_to_parent_indices(row_offsets)
    row_starts = starts[row_to_piece] + max_width * (
        np.arange(len(row_to_piece)) - row_offsets[row_to_piece]
    )
    row_lengths = np.minimum(offsets[row_to_piece + 1] - row_starts, max_width)
    for rows in _bucket_by_length(row_lengths):
        columns = np.arange(row_lengths[rows].max() + 1)
        positions = row_starts[rows, None] + columns
        is_valid = columns < row_lengths[rows, None]
        matrix = np.where(is_valid, byte_ids.take(positions, mode="clip"), NO_TOKEN)
        ids[positions[is_valid]] = _merge_rows(matrix, vocabulary.pairs)[is_valid]

    reencode = lru_cache(_BOUNDARY_CACHE_SIZE)(
        partial(_reencode_tokens, vocabulary=vocabulary)
    )
    for piece in np.flatnonzero(np.diff(row_offsets) > 1):
        piece_slice = slice(offsets[piece], offsets[piece + 1])
        ids[piece_slice] = _merge_chunk_boundaries(
            ids[piece_slice], max_width, reencode
        )

    is_token = ids != NO_TOKEN
    return (
        to_list_array(ids[is_token], sizes_to_offsets(is_token)[offsets]),
        distinct.indices,
        text_offsets,
    )


def _bucket_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of rows with similar lengths, in batches that fit in one matrix."""
    bucket_ids = np.searchsorted(_BUCKET_WIDTHS, lengths)
    for bucket, width in enumerate(_BUCKET_WIDTHS):
        rows = np.flatnonzero(bucket_ids == bucket)
        batch_size = _MATRIX_CELLS // width
        for start in range(0, len(rows), batch_size):
            yield rows[start : start + batch_size]


def _merge_rows(ids: np.ndarray, pairs: PairRankTable) -> np.ndarray:
    """Apply BPE merges to each matrix row until none remain. The last column must be padding."""
    merged = np.full_like(ids, NO_TOKEN)
    source_rows = np.arange(len(ids))
    ranks = pairs.lookup(ids, np.roll(ids, -1, axis=1))
    while len(ids):
        merge_pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(ids)), merge_pos]
        finished, active = np.flatnonzero(min_rank == NO_TOKEN), np.flatnonzero(
            min_rank != NO_TOKEN
        )
        merged[source_rows[finished], : ids.shape[1]] = ids[finished]
        ids, ranks, source_rows, merge_pos, min_rank = (
            values.take(active, axis=0)
            for values in (ids, ranks, source_rows, merge_pos, min_rank)
        )

        is_unshifted = np.arange(ids.shape[1] - 1) <= merge_pos[:, None]
        ids, ranks = (
            np.where(is_unshifted, values[:, :-1], values[:, 1:])
            for values in (ids, ranks)
        )
        # Only the two pairs adjacent to a merge change. At the first column, index -1 wraps to the padding.
        rows = np.arange(len(ids))
        ids[rows, merge_pos] = min_rank
        ranks[rows, merge_pos] = pairs.lookup(min_rank, ids[rows, merge_pos + 1])
        ranks[rows, merge_pos - 1] = pairs.lookup(ids[rows, merge_pos - 1], min_rank)
    return merged


def _merge_chunk_boundaries(
    ids: np.ndarray, width: int, reencode: Callable[[tuple[int, ...]], list[int]]
) -> np.ndarray:
    """Combine the separately merged, padded rows of one piece into its full, right-padded encoding.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is: the first merge across
    a token boundary would also occur for that pair in isolation. So re-encode a window around each row boundary,
    doubling it until its outermost tokens are unchanged and therefore still compatible with their neighbours.
    """
    merged = array("i")
    for row in np.split(ids, range(width, len(ids), width)):
        row_tokens = row[row != NO_TOKEN].tolist()
        radius = 2
        while True:
            window = (*merged[-radius:], *row_tokens[:radius])
            reencoded = reencode(window)
            if (radius >= len(merged) or reencoded[0] == window[0]) and (
                radius >= len(row_tokens) or reencoded[-1] == window[-1]
            ):
                break
            radius *= 2
        merged[-radius:] = array("i", reencoded + row_tokens[radius:])
    return np.pad(merged, (0, len(ids) - len(merged)), constant_values=NO_TOKEN)


def _reencode_tokens(ids: tuple[int, ...], vocabulary: Vocabulary) -> list[int]:
    """Decode tokens to bytes and re-encode them as a single row."""
    data = np.frombuffer(
        b"".join(vocabulary.tokens[token].as_py() for token in ids), np.uint8
    )
    merged = _merge_rows(
        np.append(vocabulary.byte_ids[data], NO_TOKEN)[None], vocabulary.pairs
    )
    return merged[merged != NO_TOKEN].tolist()
