"""Near-duplicate detection using SimHash fingerprints and pivot-based pruning.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any pivot. A candidate pair is pruned if that difference exceeds the maximum distance for any pivot,
and the exact distance is computed only for the remaining pairs.

To avoid a cross join, fingerprints are deduplicated and assigned to size-bounded LSH buckets keyed on a subset of
their bits. Buckets are chosen so that every similar pair shares at least one (Manku et al., "Detecting
near-duplicates for web crawling", 2007). No matching pair is missed and results are never truncated.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillproof.llm.batches import flatten_bytes, offsets_to_parent_indices, split_words
from tillproof.llm.columns import apply_chunked_udf, sanitize_text
from tillproof.operators.components import connected_components
from tillproof.operators.skew import lookup
from tillproof.session import staged

_SHINGLE_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle length and maximum Hamming distance. ``pivots`` and ``cell_size`` affect only performance."""

    shingle_words: int = 3
    max_distance: int = 2
    pivots: int = 16
    cell_size: int = 512

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.pivots < 2
            or not 1 <= 2**self.max_distance <= self.cell_size
        ):
            raise ValueError(
                "need shingle_words >= 1, pivots >= 2 and 1 <= 2 ** max_distance <= cell_size"
            )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, the 64-bit ``fingerprint`` of its ``text``, and its ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Shingles cover the full text with A-Z
    lowercased; a text shorter than the shingle length is a single shingle. Null texts and texts with no words have
    fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with null ids are also matched, and a
    component with only null ids has a null ``component_id``. Other columns are ignored; empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(docs, settings)
    grouped_df = lookup(
        fingerprints_df,
        _get_group_representatives(fingerprints_df, settings),
        ["fingerprint"],
        "inner",
    )
    return grouped_df.select(
        "row.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with all its columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text, and any
    remaining ties arbitrarily.
    """

    def get_join_keys(row_key: Column) -> list[Column]:
        """Flatten the row key into non-null columns so the window and the join share one shuffle of the texts."""
        return [
            row_key.unnamed.alias("unnamed"),
            F.coalesce(row_key.doc_id, F.lit(0)).alias("id"),
            row_key.text_hash.alias("hash"),
        ]

    representatives_df = _get_group_representatives(
        _compute_fingerprints(docs, settings), settings
    ).filter("leader = first_row")
    keep_keys_df = representatives_df.select(*get_join_keys(F.col("leader")))
    keyed_df = docs.select(*get_join_keys(_row_key()), F.struct("*").alias("document"))
    row_number = F.row_number().over(
        Window.partitionBy(*keep_keys_df.columns).orderBy("id")
    )
    deduplicated_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    return deduplicated_df.join(keep_keys_df, keep_keys_df.columns, "left_semi").select(
        "document.*"
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words, text_offsets = split_words(pc.ascii_lower(texts).cast(pa.string()))
    word_bytes, word_offsets = flatten_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    text_indices, shingle_starts = offsets_to_parent_indices(text_offsets), np.arange(
        len(words)
    )
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, text_offsets[text_indices + 1]
    )
    is_shingle = (shingle_ends - shingle_starts == shingle_words) | (
        shingle_starts == text_offsets[text_indices]
    )
    text_indices, content = text_indices[is_shingle], word_bytes.tobytes()
    byte_ranges = zip(
        word_offsets[shingle_starts[is_shingle]].tolist(),
        (word_offsets[shingle_ends[is_shingle]] - 1).tolist(),
    )
    hashes = np.array(
        [
            xxh64_intdigest(content[start:end], _SHINGLE_SEED)
            for start, end in byte_ranges
        ],
        "<u8",
    )

    # Counting byte values takes an eighth as many passes as counting individual bits.
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_similar_pairs(
    distinct_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return all ``low < high`` pairs of distinct ``fingerprint`` values within ``max_distance``; pairs may repeat."""
    pivots = [F.xxhash64(F.lit(i)) for i in range(settings.pivots)]
    distances = F.array(
        *(
            _hamming_distance(F.col("fingerprint"), pivot).cast("tinyint")
            for pivot in pivots
        )
    )
    bucketed_df = _assign_lsh_buckets(distinct_df, settings).withColumn(
        "distances", distances
    )
    low_df = bucketed_df.toDF("mask", "bits", "low", "low_distances")
    high_df = bucketed_df.toDF("mask", "bits", "high", "high_distances")
    lower_bounds = [
        F.abs(F.col("low_distances")[i] - F.col("high_distances")[i])
        for i in range(settings.pivots)
    ]
    candidates_df = (
        low_df.join(high_df, ["mask", "bits"])
        .filter("low < high")
        .filter(F.greatest(*lower_bounds) <= settings.max_distance)
    )
    return candidates_df.filter(
        _hamming_distance(F.col("low"), F.col("high")) <= settings.max_distance
    ).select("low", "high")


def _hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _row_key() -> Column:
    """Build a sort key that distinguishes rows in a group even when ids are null or duplicated."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint = apply_chunked_udf(
        partial(fingerprints, shingle_words=settings.shingle_words),
        "BIGINT",
        sanitize_text("text"),
    )
    return staged(
        docs.select(_row_key().alias("row"), fingerprint.alias("fingerprint"))
    )


def _get_group_representatives(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the minimum row key of each distinct ``fingerprint`` (``first_row``) and of its group (``leader``)."""
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min("row").alias("first_row"))
    )
    components_df = connected_components(
        find_similar_pairs(distinct_df, settings)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives_df = members_df.groupBy("root").agg(
        F.min("first_row").alias("leader")
    )
    return lookup(members_df, representatives_df, ["root"], "inner").drop("root")


def _assign_lsh_buckets(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign each ``fingerprint`` to buckets keyed by ``mask`` and masked ``bits``, dropping singleton buckets.

    Fingerprints within distance d agree on at least two of d + 2 bit blocks, so each pair of blocks forms a mask.
    Oversized buckets are split by the same pigeonhole argument: at least one of d + 1 blocks of the remaining bits
    must match. Fingerprints are distinct, so a bucket with few unmasked bits cannot be oversized and the loop ends.
    """
    blocks = _partition_unmasked_bits(F.lit(0).cast("long"), settings.max_distance + 2)
    block_masks = distinct_df.sparkSession.range(1).select(blocks).first()[0]
    masks = F.array(
        *(
            F.lit(left | right).cast("long")
            for left, right in combinations(block_masks, 2)
        )
    )
    is_oversized = F.col("count") > settings.cell_size
    mask = F.col("mask")
    refined_masks = F.transform(
        _partition_unmasked_bits(mask, settings.max_distance + 1),
        lambda block: block.bitwiseOR(mask),
    )

    pending_df = distinct_df.select(F.explode(masks).alias("mask"), "fingerprint")
    finalized_dfs = []
    while True:
        members_df = pending_df.select(
            "mask", mask.bitwiseAND(F.col("fingerprint")).alias("bits"), "fingerprint"
        )
        bucket_sizes_df = members_df.groupBy("mask", "bits").count().filter("count > 1")
        buckets_df = bucket_sizes_df.select(
            "mask", "bits", F.when(is_oversized, refined_masks).alias("finer")
        )
        assigned_df = staged(lookup(members_df, buckets_df, ["mask", "bits"], "inner"))
        finalized_dfs.append(assigned_df.filter("finer IS NULL").drop("finer"))
        if assigned_df.filter("finer IS NOT NULL").isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs)
        pending_df = assigned_df.select(
            F.explode("finer").alias("mask"), "fingerprint"
        ).distinct()


def _partition_unmasked_bits(mask: Column, num_blocks: int) -> Column:
    """Distribute the bits outside ``mask`` round-robin into an array of ``num_blocks`` masks."""
    all_bits = F.expr("transform(sequence(0, 63), position -> shiftleft(1L, position))")
    unmasked_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(unmasked_bits, lambda _, i: i % num_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_block_mask)
