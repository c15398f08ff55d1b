"""File I/O and directory listing helpers for any file system that Spark supports."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillproof.session import SCRATCH_DIR, new_shared_dir, staged

_COPY_BUFFER_BYTES = 1 << 20
_SMALL_VIEW_FILES = 256


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_files(spark: SparkSession, directory: str, name_glob: str) -> Iterator[str]:
    """Yield the relative paths of files under ``directory`` where any path component matches the glob."""
    fs, root = _locate(spark, qualify_path(spark, directory))
    glob_prefix = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", root.toString())
    while fs.globStatus(_locate(spark, f"{glob_prefix}/*")[1]):
        for match in fs.globStatus(_locate(spark, f"{glob_prefix}/{name_glob}")[1]):
            file_iterator = fs.listFiles(match.getPath(), True)
            while file_iterator.hasNext():
                yield file_iterator.next().getPath().toString().removeprefix(
                    f"{root.toString()}/"
                )
        glob_prefix += "/*"


def list_scanned_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, reusing Spark's file listing without leaving the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def build_viewfs_aliases(
    spark: SparkSession, directory: str, paths: Sequence[str]
) -> tuple[list[str], dict[str, str]]:
    """Return ViewFs URIs for files under ``directory`` and the reader options that tasks need to open them.

    Each file is mounted under its hex-encoded path. Nothing is copied or written.
    """
    mount_table = uuid.uuid4().hex
    base_uri = (
        _locate(spark, qualify_path(spark, directory))[1].toUri().toString().rstrip("/")
    )
    targets = {path.encode().hex(): f"{base_uri}/{quote(path)}" for path in paths}
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": target
        for name, target in targets.items()
    }
    # Hadoop never evicts cached ViewFs instances, so don't cache small ones: a long-running stream creates many.
    options["fs.viewfs.impl.disable.cache"] = str(
        len(paths) <= _SMALL_VIEW_FILES
    ).lower()
    options["fs.viewfs.enable.inner.cache"] = "false"
    return [f"viewfs://{mount_table}/{name}" for name in targets], options


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file(
    spark: SparkSession, path: str, text: str, part_paths: Iterable[str] = ()
) -> None:
    """Write ``text`` followed by the contents of the files in ``part_paths`` to a single file.

    The data is written to a hidden temporary file and then renamed, so readers never see a partial write.
    """
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    fs, target = _locate(spark, path)
    target = fs.makeQualified(target)
    temp_path = hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    try:
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
            for part_path in part_paths:
                _copy_to_stream(spark, part_path, stream)
        finally:
            stream.close()
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop.fs.Options.Rename, 1
        )
        rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
        hadoop.fs.FileContext.getFileContext(target.toUri(), hadoop_conf).rename(
            temp_path, target, rename_options
        )
    finally:
        fs.delete(temp_path, False)


def _copy_to_stream(spark: SparkSession, path: str, output_stream: JavaObject) -> None:
    fs, hadoop_path = _locate(spark, path)
    input_stream = fs.open(hadoop_path)
    try:
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            input_stream, output_stream, _COPY_BUFFER_BYTES
        )
    finally:
        input_stream.close()


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in the shared scratch space and delete it on exit."""
    staging_dir = new_shared_dir(spark, "staging")
    fs, hadoop_path = _locate(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged inside the block on exit. DataFrames that read them must be consumed first."""
    with staging_folder(spark) as staging_dir:
        token = SCRATCH_DIR.set(staging_dir)
        try:
            yield
        finally:
            SCRATCH_DIR.reset(token)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete its intermediate staged tables."""
    outer_context = copy_context()
    with scratch_space(spark):
        return outer_context.run(staged, compute())
