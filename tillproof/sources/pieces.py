"""Split text files that are too large for one task into chunks aligned to record boundaries.

Spark reads these files in parallel, line by line. Quoted fields may contain line breaks, and a task cannot
tell whether its split starts inside one. Each block of lines is therefore scanned for both starting states,
the quote state is propagated through the file, and blocks are merged where a boundary falls inside quotes.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillproof.functions import named, with_columns
from tillproof.operators.skew import lookup
from tillproof.session import staged
from tillproof.sources.delimited import ends_inside_quotes_sql, header_lines_sql
from tillproof.sources.layouts import Layout

# Spark reads Parquet in batches of several thousand rows, so each row has to stay small.
_BLOCK_BYTES = 32 << 10
_BLOCKS_PER_BATCH = 100

_BLOCK_KEYS = ["file_path", "split_start", "run_no"]
_SCHEMA = pa.schema(
    dict(
        file_path=pa.string(),
        feed=pa.string(),
        split_start=pa.int64(),
        run_no=pa.int64(),
        text=pa.string(),
    )
)


def split_into_chunks(lines_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Group the lines of large files into ``file_path, piece, content`` chunks, numbered from 0.

    Each chunk can be parsed independently: it holds the header lines and complete records. ``lines_df`` has
    ``file_path, feed, split_start`` and the binary ``line``, in scan order.
    """
    blocks_df = staged(
        with_columns(
            lines_df.mapInArrow(_to_block_batches, from_arrow_schema(_SCHEMA)),
            opens=ends_inside_quotes_sql("text", layouts),
            stays_open=ends_inside_quotes_sql("""concat('"', text)""", layouts),
            header=f"if(split_start = 0 AND run_no = 0, {header_lines_sql('text', layouts)}, NULL)",
        )
    )
    # Materialize both so that Spark sees how small they are and avoids shuffling the text for the joins.
    chunk_numbers_df = staged(_assign_chunk_numbers(blocks_df))
    headers_df = staged(blocks_df.select("file_path", "header").dropna())
    chunks_df = (
        blocks_df.select(*_BLOCK_KEYS, "text")
        .join(chunk_numbers_df, _BLOCK_KEYS)
        .groupBy("file_path", "piece")
        .agg(
            *named(
                text=r"array_join(sort_array(collect_list(struct(split_start, run_no, text))).text, '\n')"
            )
        )
    )
    return lookup(chunks_df, headers_df, ["file_path"]).selectExpr(
        "file_path",
        "piece",
        r"encode(if(piece = 0, text, concat(header, '\n', text)), 'ISO-8859-1') AS content",
    )


def _to_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (
        line
        for batch in batches
        for line in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    blocks = _group_lines_into_blocks(lines)
    while rows := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*rows)], schema=_SCHEMA)


def _group_lines_into_blocks(lines: Iterator[tuple]) -> Iterator[tuple]:
    """Group consecutive lines into blocks. Decoding as ISO-8859-1 preserves the bytes of any encoding."""
    for split_key, split_lines in groupby(lines, key=itemgetter(0, 1, 2)):
        block_no, block, block_bytes = 0, [], 0
        for *_, line in split_lines:
            # Require two lines so that a file's title and header stay in one block, regardless of size.
            if block_bytes > _BLOCK_BYTES and len(block) > 1:
                yield *split_key, block_no, b"\n".join(block).decode("ISO-8859-1")
                block_no, block, block_bytes = block_no + 1, [], 0
            block.append(line)
            block_bytes += len(line) + 1
        yield *split_key, block_no, b"\n".join(block).decode("ISO-8859-1")


def _assign_chunk_numbers(blocks_df: DataFrame) -> DataFrame:
    """Assign blocks to chunks by tracking the quote state, which each block preserves, toggles or overrides."""
    window_spec = "PARTITION BY file_path ORDER BY split_start, run_no"
    toggle_counts_df = with_columns(
        blocks_df, flips=f"count_if(opens AND NOT stays_open) OVER ({window_spec})"
    )
    state_offset = f"coalesce(last(if(opens = stays_open, int(opens) - flips, NULL), true) OVER ({window_spec}), 0)"
    boundaries_df = with_columns(
        toggle_counts_df, ends_record=f"pmod({state_offset} + flips, 2) = 0"
    )
    return boundaries_df.selectExpr(
        *_BLOCK_KEYS,
        f"count_if(ends_record) OVER ({window_spec}) - int(ends_record) AS piece",
    )
