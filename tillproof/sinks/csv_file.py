"""Single-file CSV reports that round-trip without changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillproof.filesystem import list_directory, staging_folder, write_file

# RFC 4180 quoting, without the trimming that Spark's writer applies by default.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_file(df: DataFrame, path: str, order_by: str) -> None:
    """Write ``df`` as a single UTF-8 CSV file with a header, atomically replacing any existing file.

    Executors sort and format range partitions in parallel; the part files are then concatenated in order.
    """
    spark = df.sparkSession
    with staging_folder(spark) as staging_dir:
        df.orderBy(order_by).write.options(**_CSV_OPTIONS).csv(
            staging_dir, compression="none"
        )
        part_files = [
            name
            for name in list_directory(spark, staging_dir)
            if name.startswith("part-")
        ]
        part_files.sort(key=lambda name: int(name.split("-")[1]))
        write_file(
            spark,
            path,
            ",".join(df.columns) + "\n",
            [f"{staging_dir}/{name}" for name in part_files],
        )


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published CSV file, adding each record's 1-based position as ``record_no``.

    Reports contain no nulls, so empty fields are read as empty strings. Multiline mode reads the file as a
    single split, so the generated row IDs are consecutive.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(
        path, header=True, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.fillna("").selectExpr(
        "*", "monotonically_increasing_id() + 1 AS record_no"
    )
