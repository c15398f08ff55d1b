"""Running aggregates (sum, min, max) and lag/lead lookups for groups too large for one window partition."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame

from tillproof.functions import named, with_columns
from tillproof.session import checkpoint

_MERGE_TEMPLATES = {
    "sum": "coalesce({earlier}, 0) + coalesce({inside}, 0)",
    "min": "least({earlier}, {inside})",
    "max": "greatest({earlier}, {inside})",
}
_NEIGHBOUR_DIRECTIONS = (("before", "lag", "max"), ("after", "lead", "min"))


def with_running_aggregate(
    df: DataFrame,
    agg_func: str,
    value_exprs: Mapping[str, str],
    position: str,
    slice_bits: Sequence[int],
    keys: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add a running aggregate, including the current row, for each ``name: expression`` in ``value_exprs``.

    Rows are grouped by the non-null ``keys`` and ordered by the integer ``position``, then by ``ties``. Each
    group is split into buckets of ``2 ** slice_bits[0]`` positions. Each bucket is scanned independently and
    merged with the running aggregate of the preceding buckets. Additional ``slice_bits`` recursively bucket
    the per-bucket aggregates, so that no window partition holds an entire group.

    A running ``min`` or ``max`` over a struct whose first field is the position acts as an as-of join.
    ``df`` is read twice; checkpoint it first if it is expensive to compute.
    """
    return _prefix_scan(
        df, agg_func, value_exprs, position, slice_bits, keys, ties, "CURRENT ROW"
    )


def _prefix_scan(
    df: DataFrame,
    agg_func: str,
    value_exprs: Mapping[str, str],
    position: str,
    slice_bits: Sequence[int],
    keys: Sequence[str],
    ties: Sequence[str],
    frame_end: str,
) -> DataFrame:
    def window_agg(expr: str, partition_cols: Sequence[str]) -> str:
        partition_by = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        return f"""{agg_func}({expr}) OVER ({partition_by} ORDER BY {', '.join([position, *ties])}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"""

    if not slice_bits:
        return with_columns(
            df, **{name: window_agg(expr, keys) for name, expr in value_exprs.items()}
        )

    bucket_col = f"_slice_{len(slice_bits)}"
    bucket_keys = [*keys, bucket_col]
    prefix_cols = {name: f"_before_{name}" for name in value_exprs}
    bucketed = with_columns(
        df, **{bucket_col: f"shiftright(CAST({position} AS BIGINT), {slice_bits[0]})"}
    )
    bucket_aggs = bucketed.groupBy(*bucket_keys).agg(
        *named(**{name: f"{agg_func}({expr})" for name, expr in value_exprs.items()})
    )
    prefix_exprs = {prefix_cols[name]: name for name in value_exprs}
    prefixes = _prefix_scan(
        bucket_aggs,
        agg_func,
        prefix_exprs,
        bucket_col,
        slice_bits[1:],
        keys,
        (),
        "1 PRECEDING",
    )
    result_exprs = {
        name: _MERGE_TEMPLATES[agg_func].format(
            earlier=prefix_cols[name], inside=window_agg(expr, bucket_keys)
        )
        for name, expr in value_exprs.items()
    }
    joined = bucketed.join(
        prefixes.select(*bucket_keys, *prefix_cols.values()), bucket_keys, "left"
    )
    return with_columns(joined, **result_exprs).drop(bucket_col, *prefix_cols.values())


def with_neighbours(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    position: str,
    slice_bits: int | None,
    keys: Sequence[str],
    ties: str,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_after``: the nearest non-null values in preceding and following rows.

    Each of ``value_exprs`` must sort in the same order as ``position`` and ``ties``. If a bucket has no such value,
    it is taken from the other buckets' aggregates, so neighbours are found at any distance. ``df`` is read twice.

    If ``slice_bits`` is None, each group is one window partition and ``df`` is read once. This suits small groups,
    where pre-aggregation would not reduce the row count. Rows with a null key or position are dropped in both modes.
    """

    def neighbour_expr(
        offset_func: str, expr: str, partition_cols: Sequence[str], order_by: str
    ) -> str:
        return f"{offset_func}({expr}) IGNORE NULLS OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by})"

    if slice_bits is None:
        non_null = df.filter(
            " AND ".join(f"({column}) IS NOT NULL" for column in [*keys, position])
        )
        group_exprs = {
            f"{name}_{side}": neighbour_expr(
                offset_func, expr, keys, f"{position}, {ties}"
            )
            for (name, expr), (side, offset_func, _) in product(
                value_exprs.items(), _NEIGHBOUR_DIRECTIONS
            )
        }
        return with_columns(non_null, **group_exprs)

    bucket_keys = [*keys, "_slice"]
    boundary_exprs = {}
    fallback_exprs = {}
    results = {}
    for (name, expr), (side, offset_func, agg_func) in product(
        value_exprs.items(), _NEIGHBOUR_DIRECTIONS
    ):
        fallback_col = f"_{name}_{side}"
        boundary_exprs[fallback_col] = f"{agg_func}({expr})"
        fallback_exprs[fallback_col] = neighbour_expr(
            offset_func, fallback_col, keys, "_slice"
        )
        results[f"{name}_{side}"] = (
            f"coalesce({neighbour_expr(offset_func, expr, bucket_keys, f'{position}, {ties}')}, {fallback_col})"
        )
    bucketed = with_columns(df, _slice=f"shiftright({position}, {slice_bits})")
    bucket_aggs = with_columns(
        bucketed.groupBy(*bucket_keys).agg(*named(**boundary_exprs)), **fallback_exprs
    )
    return with_columns(bucketed.join(bucket_aggs, bucket_keys), **results).drop(
        "_slice", *boundary_exprs
    )


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a global 1-based row number in the given order, without moving all rows to a single partition."""
    # The upper 31 bits of each ID hold the index of the row's range partition after the sort.
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*", "monotonically_increasing_id() AS _position"
        )
    )
    return with_running_aggregate(
        sorted_df, "sum", {output_col: "1L"}, position="_position", slice_bits=[33]
    ).drop("_position")
