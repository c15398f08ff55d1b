"""Parquet output tables: fully overwritten, partitioned by day, or written incrementally in batches."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillproof.filesystem import list_directory, exists
from tillproof.session import checkpoint


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a job's output table with ``rows`` and return a DataFrame backed by the written files.

    Raises ``FileExistsError`` without writing if the directory contains anything other than previous table output.
    """
    prefixes = (
        "part-",
        "_SUCCESS",
        "_temporary",
        ".part-",
        "._SUCCESS",
        *(f"{column}=" for column in partition_by),
    )
    if not all(
        name.startswith(prefixes) for name in list_directory(rows.sparkSession, path)
    ):
        raise FileExistsError(f"{path} holds files that this job did not write")
    rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, "overwrite")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
    rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, "overwrite")


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable = ()
) -> None:
    """Overwrite the partitions present in ``rows``, and truncate any other partitions listed in ``values``."""
    spark = rows.sparkSession
    stale_partitions = set(list_partition_values(spark, path, column)).intersection(
        map(str, values)
    )
    if stale_partitions:
        rows = checkpoint(rows)
        stale_partitions.difference_update(
            map(str, rows.agg(F.collect_set(column)).first()[0])
        )
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    overwrite_partitions(rows.hint("rebalance", column), path, column)
    for value in stale_partitions:
        _empty_dataframe(spark, rows.drop(column).schema).write.parquet(
            f"{path}/{column}={value}", "overwrite"
        )


def write_partitioned_batch(
    rows: DataFrame, path: str, column: str, batch_id: int
) -> None:
    """Write ``rows`` under ``<column>=.../batch_id=...``, overwriting any previous attempt at that batch."""
    batch_df = rows.withColumn("batch_id", F.lit(batch_id))
    overwrite_partitions(batch_df.hint("rebalance", column), path, column, "batch_id")


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter("false")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of a table's first partition column, as they appear in the directory names."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_directory(spark, path)
        if name.startswith(prefix)
    ]


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable
) -> DataFrame:
    """Read the specified partitions of a table without listing any others."""
    partition_dirs = [f"{path}/{column}={value}" for value in values]
    if not partition_dirs:
        return _empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_dirs)
        .select(*schema.names)
    )


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by day. Reads and writes access only the relevant partitions."""

    spark: SparkSession
    path: str
    day_column: str = "business_day"

    def days(self) -> set[date]:
        """Return the days that have a partition."""
        return set(
            map(
                date.fromisoformat,
                list_partition_values(self.spark, self.path, self.day_column),
            )
        )

    def read(self, schema: StructType, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all partitions by default."""
        selected_days = self.days() if days is None else self.days().intersection(days)
        return read_partitions(
            self.spark, self.path, schema, self.day_column, sorted(selected_days)
        )

    def replace(self, rows: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any other partitions listed in ``days``."""
        replace_partitions(rows, self.path, self.day_column, days)

    def add_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` to their day partitions under ``batch_id``. Rewriting the same batch is idempotent."""
        write_partitioned_batch(rows, self.path, self.day_column, batch_id)

    def read_before(
        self, schema: StructType, days: Iterable[date], batch_id: int
    ) -> DataFrame:
        """Read the rows for ``days`` that were written by batches before ``batch_id``."""
        batch_schema = StructType(list(schema.fields)).add("batch_id", "long")
        return (
            self.read(batch_schema, days)
            .filter(f"batch_id < {batch_id}")
            .drop("batch_id")
        )


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by batch ID, so that retrying a batch overwrites the previous attempt."""

    spark: SparkSession
    path: str

    def batches(self) -> list[int]:
        """Return the IDs of completed batches in ascending order."""
        batch_ids = sorted(
            map(int, list_partition_values(self.spark, self.path, "batch_id"))
        )
        if batch_ids and not exists(
            self.spark, f"{self.path}/batch_id={batch_ids[-1]}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def add_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``rows``."""
        rows.write.parquet(f"{self.path}/batch_id={batch_id}", "overwrite")

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Read all completed batches, or only those with an ID below ``before``."""
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]
        return read_partitions(self.spark, self.path, schema, "batch_id", batch_ids)
