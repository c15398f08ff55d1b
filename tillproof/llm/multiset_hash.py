"""Incremental document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a vector of 64 lanes, and a fingerprint is the sum of these vectors modulo 2 ** 32
(Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997). The hash therefore depends on paragraph
multiplicity but not order, and inserting or deleting a paragraph is a vector addition or subtraction.

A paragraph's lane values are small and zero-centred, so the sum is also a random projection that can be used to
estimate the overlap of two documents. Different multisets collide by chance with a probability near 2 ** -256,
but the hash is not designed to resist collision attacks.

All operations are row-level Spark SQL expressions, so there is no shuffle and no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillproof.llm.columns import sanitize_text, with_struct_fields

LANES = 64
MODULUS = 1 << 32


def split_paragraphs(text: Column) -> Column:
    """Split text into its non-empty lines. Null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def compute_fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text. All lanes are 0 for null or empty text."""
    return add_paragraphs(
        F.array_repeat(F.lit(0).cast("long"), LANES), split_paragraphs(text)
    )


def add_paragraphs(fingerprint: Column, paragraphs: Column) -> Column:
    """Add an array of paragraphs to a fingerprint without rehashing the rest of the text."""
    return _update_lanes(fingerprint, paragraphs, 1)


def remove_paragraphs(fingerprint: Column, paragraphs: Column) -> Column:
    """Remove an array of paragraphs from a fingerprint, once per occurrence in the array."""
    return _update_lanes(fingerprint, paragraphs, -1)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of two texts."""
    return F.zip_with(left, right, lambda x, y: (x + y) % MODULUS)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of all paragraphs that two texts share (Jaccard similarity) from their fingerprints.

    Only equal fingerprints score 1. Unrelated texts score near 0, with a standard deviation of about 0.06.
    """
    dot_product = _array_sum(
        F.zip_with(left, right, lambda x, y: _to_signed(x) * _to_signed(y))
    )
    squared_distance = _array_sum(
        F.zip_with(left, right, lambda x, y: F.pow(_to_signed(x) - _to_signed(y), 2))
    )
    return (
        F.when(left == right, 1.0)
        .when(dot_product > 0, 1 / (1 + squared_distance / dot_product))
        .otherwise(0.0)
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with eight lower-case hex digits per lane."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda lane: F.lpad(F.hex(lane), 8, "0")), ""
        )
    )


def with_fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``fingerprint`` of each full text, overwriting any existing column of that name.

    Null and empty texts get the all-zero fingerprint. Duplicate rows get identical fingerprints and empty input
    returns no rows. Other columns pass through, including nulls.
    """
    return with_struct_fields(
        docs,
        F.struct(compute_fingerprint(sanitize_text(text_col)).alias("fingerprint")),
    )


def with_revision_similarity(
    revisions: DataFrame,
    text_col: str = "text",
    edited_col: str = "edited_text",
    other_col: str = "other_text",
) -> DataFrame:
    """Compare each text with its edited version and, as a baseline, with another text.

    Adds ``fingerprint``, ``edited_fingerprint``, ``other_fingerprint``, ``near_edited`` and ``near_other``.
    ``edited_fingerprint`` is computed incrementally: paragraphs before the first change are not rehashed. Edge
    cases and column name collisions are handled as in ``with_fingerprint``.
    """
    old_paragraphs = split_paragraphs(sanitize_text(text_col))
    new_paragraphs = split_paragraphs(sanitize_text(edited_col))
    unchanged = F.zip_with(
        old_paragraphs, new_paragraphs, lambda old, new: old.eqNullSafe(new)
    )
    first_change = F.array_position(F.array_append(unchanged, False), False).cast("int")
    removed, added = (
        F.slice(paragraphs, first_change, F.size(paragraphs))
        for paragraphs in (old_paragraphs, new_paragraphs)
    )
    fingerprint = F.col("fingerprint")
    comparison_fingerprints = F.struct(
        add_paragraphs(remove_paragraphs(fingerprint, removed), added).alias(
            "edited_fingerprint"
        ),
        compute_fingerprint(sanitize_text(other_col)).alias("other_fingerprint"),
    )
    return with_struct_fields(
        with_fingerprint(revisions, text_col), comparison_fingerprints
    ).withColumns(
        {
            "near_edited": estimate_similarity(
                fingerprint, F.col("edited_fingerprint")
            ),
            "near_other": estimate_similarity(fingerprint, F.col("other_fingerprint")),
        }
    )


def _update_lanes(fingerprint: Column, paragraphs: Column, sign: int) -> Column:
    """Add or subtract each paragraph's hash vector, whose lanes are odd integers from -127 to 127."""

    def accumulate_digest(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc, lambda total, lane_idx: total + sign * _lane_value(digest, lane_idx)
        )

    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return F.transform(
        F.aggregate(digests, fingerprint, accumulate_digest),
        lambda total: F.pmod(total, F.lit(MODULUS)),
    )


def _lane_value(digest: Column, lane_idx: Column) -> Column:
    return F.shiftright(F.xxhash64(lane_idx, digest), 56).bitwiseOR(1)


def _to_signed(lane: Column) -> Column:
    return ((lane + MODULUS // 2) % MODULUS - MODULUS // 2).cast("double")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
