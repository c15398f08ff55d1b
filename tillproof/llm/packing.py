"""Best-fit packing of documents into training sequences, with source and duplicate constraints.

Only documents longer than the context are split (Ding et al., "Fewer truncations improve language modeling", 2024).
A model should not see two copies of a text in one context, nor a context filled from one source, so each bin
keeps one bitmap of its duplicate clusters and another of the sources that have reached their per-bin limit.

The pieces that are hardest to place are packed first, ranked by size and conflict rate (Muritiba et al.,
"Algorithms for the bin packing problem with conflicts", 2010). If sorted by size alone, the short pieces of a hot
source would come last and need their own bins.

Pieces are hash-partitioned into shards of a target size, so the shard count grows with the corpus. Each piece is
hashed independently, which spreads a hot source or cluster across all shards and avoids skew. Planning shuffles
only lengths and ids, not text.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.llm.bpe import with_token_count, with_token_ids
from tillproof.llm.vocabulary import Vocabulary
from tillproof.operators.skew import lookup
from tillproof.operators.slices import explode_range
from tillproof.session import staged

_PIECE_COLUMNS = ("doc_id", "source", "cluster_id", "token_start", "n_tokens")
_PACKING_SORT_KEYS = [
    ("difficulty", "descending"),
    *((name, "ascending") for name in ("lot", *_PIECE_COLUMNS)),
]
_BIN_NUMBER_BITS = 32


@dataclass(frozen=True)
class PackingSettings:
    """Bin capacity in tokens, maximum pieces per source in a bin, and average pieces per shard."""

    context_tokens: int = 2048
    max_per_source: int = 1
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if min(self.context_tokens, self.max_per_source, self.shard_pieces) < 1:
            raise ValueError("all packing settings must be at least 1")


@dataclass
class _Bin:
    number: int
    room: int
    full_sources: int = 0
    clusters: int = 0


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Run ``pack`` on the BPE token count of each full ``text``, treating identical texts as a duplicate cluster."""
    token_counts_df = with_token_count(
        docs.select("doc_id", "source", "text"), vocabulary
    )
    return pack(token_counts_df.withColumn("cluster_id", F.xxhash64("text")), settings)


def materialize_bins(
    plan: DataFrame, docs: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build the ``token_ids`` and ``piece_starts`` offsets for each ``bin_id`` in a ``pack_texts`` plan.

    Each distinct document is tokenized once and sliced within its partition, so only its pieces are shuffled
    afterwards. Bin capacity bounds the data collected per bin. Rows without tokens contribute nothing, and
    duplicate rows fill each of their assigned positions.
    """
    join_key = F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "cluster_id").alias(
        "document"
    )
    assignments_df = plan.dropna(subset="bin_id").select(
        join_key, F.struct("token_start", "n_tokens").alias("cut"), "*"
    )
    slices_df = assignments_df.groupBy("document").agg(
        F.collect_set("cut").alias("cuts")
    )
    texts_df = (
        docs.withColumn("cluster_id", F.xxhash64("text"))
        .select(join_key, "text")
        .distinct()
    )
    pieces_df = with_token_ids(
        texts_df.join(slices_df, "document"), vocabulary
    ).selectExpr(
        "document",
        "inline(transform(cuts, cut -> (cut, slice(token_ids, cut.token_start + 1, cut.n_tokens) AS ids)))",
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("bin_offset", "ids"))).alias(
        "pieces"
    )
    bins_df = (
        lookup(assignments_df, pieces_df, ["document", "cut"], "inner")
        .groupBy("bin_id")
        .agg(sorted_pieces)
    )
    return bins_df.selectExpr(
        "bin_id",
        "flatten(pieces.ids) AS token_ids",
        "pieces.bin_offset AS piece_starts",
    )


def pack(docs: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``source``, ``cluster_id``, ``n_tokens``) to exactly one bin.

    Returns one row per piece with those columns, where ``n_tokens`` is the piece length, plus its ``token_start``
    in the document and its assigned ``bin_id`` and ``bin_offset``. The result does not depend on partitioning or
    row order; ties between pieces are broken by a hash.

    A null source or cluster never conflicts, and a null id is packed like any other. A document with a zero, null
    or negative token count gets one empty piece with a null bin. Duplicate rows are packed once per occurrence.
    Other columns are ignored, and empty input returns no rows.
    """
    context_tokens = settings.context_tokens
    length = F.greatest("n_tokens", F.lit(0)).cast("long").alias("length")
    doc_counts_df = staged(
        docs.groupBy("doc_id", "source", "cluster_id", length).count()
    )
    last_piece_expr = f"greatest(length - 1, 0) DIV {context_tokens}"
    n_pieces = doc_counts_df.selectExpr(
        f"coalesce(sum(count * ({last_piece_expr} + 1)), 0)"
    ).first()[0]
    n_shards = n_pieces // settings.shard_pieces + 1

    copies_df = explode_range(doc_counts_df, "1L", "count", "copy")
    pieces_df = explode_range(copies_df, "0L", last_piece_expr, "piece").selectExpr(
        "doc_id",
        "source",
        "cluster_id",
        f"piece * {context_tokens} AS token_start",
        f"least(length - piece * {context_tokens}, {context_tokens}) AS n_tokens",
        "xxhash64(doc_id, source, cluster_id, length, copy, piece) AS lot",
    )
    null_long = F.lit(None).cast("long")
    unassigned_df = pieces_df.select(
        *_PIECE_COLUMNS, null_long.alias("bin_id"), null_long.alias("bin_offset")
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        difficulty = (
            shard["n_tokens"].to_numpy() / context_tokens
            + _compute_conflict_rates(shard["source"])
            + _compute_conflict_rates(shard["cluster_id"])
        )
        sorted_pieces = (
            shard.append_column("difficulty", [difficulty])
            .sort_by(_PACKING_SORT_KEYS)
            .select(_PIECE_COLUMNS)
        )
        items = zip(
            sorted_pieces["n_tokens"].to_pylist(),
            _assign_bitmasks(sorted_pieces["source"]),
            _assign_bitmasks(sorted_pieces["cluster_id"]),
        )
        bin_numbers, offsets = zip(
            *best_fit(items, context_tokens, settings.max_per_source)
        )
        base_bin_id = key[0].as_py() << _BIN_NUMBER_BITS
        bin_ids = [base_bin_id + bin_number for bin_number in bin_numbers]
        return pa.table(
            [*sorted_pieces.columns, bin_ids, offsets],
            [*_PIECE_COLUMNS, "bin_id", "bin_offset"],
        )

    sharded_df = pieces_df.filter("n_tokens > 0").withColumn(
        "shard", F.pmod("lot", F.lit(n_shards))
    )
    return (
        sharded_df.groupBy("shard")
        .applyInArrow(pack_shard, unassigned_df.schema)
        .unionByName(unassigned_df.filter("n_tokens = 0"))
    )


def best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each (size, source bit, cluster bit) item, in input order.

    Open bins are sorted by remaining capacity. The search starts at the first bin that fits the item and scans
    forward until one has no conflict. This selects the tightest feasible bin, with ties going to the oldest.
    """
    sort_key = attrgetter("room", "number")
    open_bins: list[_Bin] = []
    n_bins, source_counts = 0, Counter()
    for size, source_bit, cluster_bit in items:
        for idx in range(
            bisect_left(open_bins, (size, 0), key=sort_key), len(open_bins)
        ):
            target_bin = open_bins[idx]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                del open_bins[idx]
                break
        else:
            target_bin = _Bin(n_bins, capacity)
            n_bins += 1
        yield target_bin.number, capacity - target_bin.room
        target_bin.room -= size
        target_bin.clusters |= cluster_bit
        source_counts[target_bin.number, source_bit] += 1
        if source_counts[target_bin.number, source_bit] == max_per_source:
            target_bin.full_sources |= source_bit
        if target_bin.room:
            insort(open_bins, target_bin, key=sort_key)


def _compute_conflict_rates(values: pa.ChunkedArray) -> np.ndarray:
    """Return, for each piece, the fraction of the shard that conflicts with it by having the same value."""
    value_list = values.to_pylist()
    counts = Counter(value_list)
    return np.array(
        [0 if value is None else counts[value] - 1 for value in value_list]
    ) / len(value_list)


def _assign_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Assign a unique bit to each distinct value in a shard, so bitmaps have no collisions. Null maps to 0."""
    indices = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if idx is None else 1 << idx for idx in indices]
