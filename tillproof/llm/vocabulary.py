r"""A byte-level BPE vocabulary stored as flat lookup tables, and the pre-tokenizer applied before merging.

Pre-tokenization splits text into matches of the pattern that these vocabularies are trained with::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import base64
import os
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from tillproof.errors import InputError
from tillproof.filesystem import read_text
from tillproof.llm.batches import to_binary_array, flatten_bytes

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Sentinel rank for token pairs that do not merge. Also used to pad rows of ids, since it never merges.
NO_TOKEN = np.iinfo(np.int32).max

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class PairRankTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = (4 * len(merged) + 1).bit_length()
        self.keys = np.full(1 << self.bits, _EMPTY_SLOT, np.int64)
        self.ranks = np.full(1 << self.bits, NO_TOKEN, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self.keys[slots] == _EMPTY_SLOT
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_TOKEN`` if the pair does not merge."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self.keys)
            stored_keys = self.keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
        return self.ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _FIBONACCI_MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for ``tokens`` by id, the 256 byte ids, merge ranks, and each code point's character class."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: PairRankTable
    classes: np.ndarray


def read_vocabulary(spark: SparkSession, rank_file: str | None = None) -> Vocabulary:
    """Read a tiktoken rank file, defaulting to the multilingual one in the local directory ``$TOKENIZER_DIR``."""
    if rank_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "Name a rank file, or set TOKENIZER_DIR to the folder that holds the default one."
            )
        rank_file = "file://" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
    fields = read_text(spark, rank_file).split()
    tokens_by_rank = dict(
        zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]))
    )
    if sorted(tokens_by_rank) != list(range(len(fields) // 2)):
        raise InputError(f"The ranks in {rank_file} do not count up from 0.")
    return build_vocabulary(
        [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
    )


def build_vocabulary(tokens: list[bytes]) -> Vocabulary:
    """Build the lookup tables from tokens in rank order. Two tokens merge if their concatenation is also a token."""
    ids = {token: rank for rank, token in enumerate(tokens)}
    if any(bytes([byte]) not in ids for byte in range(256)):
        raise InputError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    merges = [
        (ids[token[:split_index]], ids[token[split_index:]], rank)
        for token, rank in ids.items()
        for split_index in range(1, len(token))
        if token[:split_index] in ids and token[split_index:] in ids
    ]
    return Vocabulary(
        tokens=pa.array(tokens, pa.large_binary()),
        byte_ids=np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        pairs=PairRankTable(*np.array(merges, np.int32).reshape(-1, 3).T),
        classes=_classify_code_points(),
    )


def pretokenize(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of split pattern matches and each text's offsets into it.

    The pattern splits wherever the character class changes, with two exceptions that depend only on nearby bytes.
    """
    content, text_offsets = flatten_bytes(texts)
    byte_classes = _classify_bytes(content, classes)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. If it is an ASCII space, attach it to the word.
    is_boundary[text_offsets] = False
    last_whitespace = np.flatnonzero(is_boundary[1:] & (byte_classes == _SPACE))
    is_boundary[last_whitespace + 1] = content[last_whitespace] != ord(" ")
    while (is_continuation := content[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = is_boundary[text_offsets] = True

    # When an apostrophe starts a piece, keep its contraction suffix in the same piece.
    apostrophes = np.flatnonzero(is_boundary[:-1] & (content == ord("'")))
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, side="right")]
        - apostrophes
    )
    for suffix in _CONTRACTIONS:
        starts = apostrophes[remaining_bytes > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            starts = starts[content[starts + offset] == letter]
        is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True

    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(content, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def _classify_bytes(content: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    byte_classes = classes.take(content)
    non_ascii_indices = np.flatnonzero(content >= 0x80)
    encoded = content[non_ascii_indices]
    byte_classes[non_ascii_indices] = classes[_decode_code_points(encoded.tobytes())][
        np.cumsum(encoded >= 0xC0) - 1
    ]
    return byte_classes


def _classify_code_points() -> np.ndarray:
    """Classify all code points with tiktoken's regex engine, since other engines use different Unicode versions.

    Encoding with one token per byte and a character class as the split pattern yields the matching characters' bytes.
    """
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_decode_code_points(bytes(matcher.encode_ordinary(characters)))] = (
            char_class
        )
    return classes


def _decode_code_points(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded.decode().encode("utf-32-le"), "<u4")
