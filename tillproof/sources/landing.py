"""Landing file discovery.

Files come from either the rows of a ``landing_files`` table or a landing directory laid out as
``<feed>/<sender>/[<day>/]<name>``. Both sources return that table's columns plus ``size_bytes`` and ``piece``.
Each file is one row with ``piece`` 0, except that large text files in a directory are split into several chunks.
Directory scans include every file, regardless of name or size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillproof.errors import InputError
from tillproof.filesystem import (
    build_viewfs_aliases,
    exists,
    glob_files,
    qualify_path,
    list_scanned_files,
)
from tillproof.functions import day_in_name, named, one_of, union_all, with_columns
from tillproof.operators.skew import lookup
from tillproof.session import staged
from tillproof.sources.layouts import TEXT_LAYOUTS
from tillproof.sources.pieces import split_into_chunks
from tillproof.sources.tables import read_table, require_columns

_FEED_EXPR = r"regexp_extract(file_path, r'\A([^/]+)/')"
_FOLDER_DAY_EXPR = r"try_cast(regexp_extract(file_path, r'.*[/=]([0-9]{4}-[0-9]{2}-[0-9]{2})/') AS DATE)"

# File names that Spark's readers ignore, as a glob and as a regex for paths containing such a name.
_HIDDEN_GLOB = "{[_.]*,*._COPYING_}"
_HIDDEN_PATH_PATTERN = r"(?:\A|/)[_.]|\._COPYING_(?:/|\z)"

# Text files above this size are split across multiple tasks.
LARGE_FILE_BYTES = 128 << 20

# Maximum number of files to select with an explicit path filter before falling back to a semi join.
FEW_FILES = 10_000


def landed_files(
    spark: SparkSession,
    location: str,
    feeds: Sequence[str] | None = None,
    skip: DataFrame | None = None,
    file_days: str | None = None,
    days_from_names: bool = True,
) -> DataFrame:
    """Read files from the ``landing_files`` table at ``location``, or from the directory itself if there is none.

    ``feeds`` filters by feed, and ``skip`` excludes the paths in its ``file_path`` column. In order of precedence,
    ``file_day`` comes from the ``file_days`` manifest, then the table or the file's day directory, and finally
    the file name (only for directory sources with ``days_from_names`` enabled).
    """
    if is_table_location(spark, location):
        files = _filter_files(
            as_single_chunk_files(read_table(spark, location, "landing_files")),
            feeds,
            skip,
        )
    else:
        root = qualify_path(spark, location)
        scans = [_read_folder_files(spark, root, feeds, skip)]
        if hidden := _list_hidden_paths(spark, root, feeds, skip):
            scans.append(
                _read_folder_files(spark, root, feeds=None, skip=None, hidden=hidden)
            )
        files = _with_file_metadata(union_all(scans), days_from_names)
    if not file_days:
        return files
    with_manifest = files.join(
        _read_day_manifest(spark, file_days), "file_path", "left"
    )
    return with_columns(with_manifest, file_day="coalesce(stated_day, file_day)").drop(
        "stated_day"
    )


def is_table_location(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains a ``landing_files`` table."""
    return exists(spark, f"{location}/landing_files.parquet")


def as_single_chunk_files(table: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``piece`` to a ``landing_files`` table, treating each file as a single chunk."""
    return table.selectExpr(
        "*", "bigint(length(file_bytes)) AS size_bytes", "0L AS piece"
    )


def _read_folder_files(
    spark: SparkSession,
    root: str,
    feeds: Sequence[str] | None,
    skip: DataFrame | None,
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Read the files visible to Spark under ``root`` or, if given, the ``hidden`` files through ViewFs aliases."""
    aliased = bool(hidden)
    source, options = (
        build_viewfs_aliases(spark, root, hidden) if aliased else (root, {})
    )
    scan = spark.read.options(**options).load(
        source, "binaryFile", recursiveFileLookup=True
    )
    scanned = _filter_files(
        _with_path_and_feed(
            with_columns(scan, length="_metadata.file_size"), root, aliased
        ),
        feeds,
        skip,
    )
    # Spark lists zero-byte files but returns no rows for them, and empty deliveries must still be reported.
    listed = _filter_files(
        _with_path_and_feed(list_scanned_files(scan), root, aliased, "uri"), feeds, skip
    )
    empty_files = listed.join(scanned.select("file_path"), "file_path", "left_anti")

    is_large = f"length > {LARGE_FILE_BYTES} AND {one_of('feed', [layout.feed for layout in TEXT_LAYOUTS])}"
    files = with_columns(
        union_all([scanned.filter(f"NOT ({is_large})"), empty_files]), piece="0L"
    )
    large_files = scanned.filter(is_large).drop("content")
    if large_files.isEmpty():
        return files
    text_scan = spark.read.options(**options).text(
        source, lineSep="\n", recursiveFileLookup=True
    )
    with_metadata = with_columns(
        text_scan,
        length="_metadata.file_size",
        split_start="_metadata.file_block_start",
    )
    lines = _filter_by_file_paths(
        _with_path_and_feed(with_metadata, root, aliased).filter(is_large), large_files
    )
    large_lines = lines.selectExpr(
        "file_path", "feed", "split_start", "binary(value) AS line"
    )
    return union_all(
        [
            files,
            lookup(
                split_into_chunks(large_lines, TEXT_LAYOUTS),
                staged(large_files),
                ["file_path"],
                "inner",
            ),
        ]
    )


def _list_hidden_paths(
    spark: SparkSession, root: str, feeds: Sequence[str] | None, skip: DataFrame | None
) -> list[str]:
    """List the files that Spark treats as hidden and cannot open directly, filtered by ``feeds`` and ``skip``."""
    paths = [(path,) for path in glob_files(spark, root, _HIDDEN_GLOB)]
    if not paths:
        return []
    hidden = with_columns(
        spark.createDataFrame(paths, "file_path STRING"), feed=_FEED_EXPR
    )
    return sorted(
        {row.file_path for row in _filter_files(hidden, feeds, skip).collect()}
    )


def _filter_files(
    files: DataFrame, feeds: Sequence[str] | None, skip: DataFrame | None
) -> DataFrame:
    if feeds:
        files = files.filter(one_of("feed", feeds))
    if skip is None or skip.isEmpty():
        return files
    return _filter_by_file_paths(files, files.join(skip, "file_path", "left_anti"))


def _filter_by_file_paths(df: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Keep the rows from ``selected_files``. Small sets use a pushed-down path filter, so no other file is opened."""
    paths = [
        row.file_path for row in selected_files.select("file_path").take(FEW_FILES + 1)
    ]
    if len(paths) > FEW_FILES:
        return df.join(selected_files.select("file_path"), "file_path", "left_semi")
    return df.filter(one_of("file_path", paths))


def _with_path_and_feed(
    df: DataFrame, root: str, aliased: bool, uri: str = "_metadata.file_path"
) -> DataFrame:
    """Add each file's feed and its path relative to the landing directory.

    Both are derived from file metadata, so Spark applies filters on them before opening a file.
    """
    root_depth = len([segment for segment in root.split("/") if segment])
    rel_uri = rf"regexp_replace({uri}, r'\A(?:[^/]++/++){{{root_depth}}}', '')"
    path = (
        f"string(unhex(substring_index({uri}, '/', -1)))"
        if aliased
        else f"url_decode(replace({rel_uri}, '+', '%2B'))"
    )
    with_paths = df.selectExpr("*", f"{path} AS file_path")
    filtered = (
        with_paths
        if aliased
        else with_paths.filter(f"file_path NOT RLIKE r'{_HIDDEN_PATH_PATTERN}'")
    )
    return with_columns(filtered, feed=_FEED_EXPR)


def _with_file_metadata(files: DataFrame, days_from_names: bool) -> DataFrame:
    day_expr = (
        f"coalesce({_FOLDER_DAY_EXPR}, {day_in_name('file_path')})"
        if days_from_names
        else _FOLDER_DAY_EXPR
    )
    return files.select(
        "file_path",
        "feed",
        "piece",
        *named(
            sender=r"regexp_extract(file_path, r'\A[^/]+/([^/]+)/')",
            file_day=f"if(startswith(file_path, 'master/'), NULL, {day_expr})",
            received_at="CAST(modificationTime AS TIMESTAMP_NTZ)",
            file_bytes="coalesce(content, X'')",
            size_bytes="coalesce(length, 0)",
        ),
    )


def _read_day_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest mapping ``file_path`` to ``business_day`` from a CSV file with a header or a Parquet table."""
    manifest = (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    file_days = staged(
        require_columns(manifest, path, ["file_path", "business_day"])
        .filter("business_day IS NOT NULL")
        .selectExpr("file_path", "try_cast(business_day AS DATE) AS day")
        .groupBy("file_path")
        .agg(
            *named(
                stated_day="if(count(day) = count(*) AND min(day) = max(day), min(day), NULL)"
            )
        )
    )
    if invalid_row := file_days.filter("stated_day IS NULL").first():
        raise InputError(
            f"{path} must state one day, as YYYY-MM-DD, for {invalid_row.file_path}"
        )
    return file_days
