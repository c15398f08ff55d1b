"""Incremental ingestion of files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.filesystem import staging_folder
from tillproof.functions import named, one_of
from tillproof.plans.loads import FileStore
from tillproof.session import new_shared_dir
from tillproof.sources.landing import (
    is_table_location,
    landed_files,
    as_single_chunk_files,
)
from tillproof.sources.tables import stream_table
from tillproof.streaming.runner import run_stream


def stream_file_intake(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Validate each new file, load its records once, and count files and records per feed and day.

    ``output_dir`` holds one table of typed records per feed, plus a ``files`` table with each file's finding.

    Spark's file source would skip empty and hidden files and fail on very large ones. For a landing folder, each
    trigger therefore compares the listing used by the batch jobs with ``files``, which also tracks progress.
    """
    output_dir = output_dir or new_shared_dir(spark, "intake")
    file_store = FileStore(spark, output_dir)

    def load_from_table(files_df: DataFrame, batch_id: int) -> None:
        batch_store = FileStore(files_df.sparkSession, output_dir)
        batch_store.load(
            files_df.join(
                batch_store.register(before=batch_id), "file_path", "left_anti"
            ),
            batch_id=batch_id,
        )

    def load_from_folder(_trigger_df: DataFrame, _batch_id: int) -> None:
        while not (
            new_files_df := landed_files(spark, landing_dir, skip=file_store.register())
        ).isEmpty():
            if not files_per_batch:
                file_store.load(new_files_df)
                break
            batch_files = (
                new_files_df.filter("piece = 0")
                .select("file_path")
                .take(files_per_batch)
            )
            file_store.load(
                new_files_df.filter(
                    one_of("file_path", [file.file_path for file in batch_files])
                )
            )

    if is_table_location(spark, landing_dir):
        stream_df = as_single_chunk_files(
            stream_table(spark, landing_dir, "landing_files", files_per_batch)
        )
        run_stream(stream_df, load_from_table, output_dir, every_seconds)
    else:
        trigger_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        with staging_folder(spark) as checkpoint_dir:
            run_stream(trigger_df, load_from_folder, checkpoint_dir, every_seconds)
    aggregations = named(
        files="count(*)",
        accepted_files="count_if(finding = 'ok')",
        records="sum(records)",
    )
    return file_store.register().groupBy("feed", "file_day").agg(*aggregations)
