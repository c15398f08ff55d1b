"""Helpers for adding computed columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.llm.batches import CHUNK_SIZE, iter_chunks

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name), F.lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any with the same names.

    The struct passes through a generator, so it is evaluated once however often downstream filters use its fields.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in field_names),
        fields
    )


def apply_chunked_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to non-null texts or lists, in chunks of a few megabytes of whole values.

    Unless the session already sets it, this also lowers the Arrow batch limit from 64 MB to a similar size,
    since both the executor and its Python worker hold each batch in memory.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 2 * CHUNK_SIZE)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    return F.arrow_udf(apply, result_type)(values)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
