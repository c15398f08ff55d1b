"""Helpers for working with flattened Arrow batches within a task.

Multiple texts share one flat array of words, bytes or ids. ``offsets`` holds the start of each text, followed by
the end of the last one.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_SIZE = 1 << 21


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Split texts or lists into chunks of one value plus at most ``chunk_size`` additional bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // chunk_size
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(values)]):
        yield values[start:end]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment; empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), returning the words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
