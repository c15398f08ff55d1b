"""Helpers to start a streaming query and await its termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillproof.filesystem import scratch_space
from tillproof.sources.tables import stream_table


def stream_tables(
    spark: SparkSession, data_dir: str, files_per_batch: int | None, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables as file streams."""
    return {
        name: stream_table(spark, data_dir, name, files_per_batch) for name in names
    }


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every_seconds: int | None,
) -> None:
    """Run ``process_batch`` on each available micro-batch, or indefinitely if ``every_seconds`` is set.

    Data staged during a batch is deleted when the batch ends.
    """

    def process_in_scratch_space(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_in_scratch_space)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
