"""Parse delivered files into validation findings and records.

``read_files`` opens every file once and returns its *contents*: one row per file plus one per data row.
``get_file_findings`` and ``records`` select the file-level and record-level views of that result.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillproof.functions import (
    is_blank,
    literal,
    named,
    one_of,
    union_all,
    with_columns,
)
from tillproof.sources.delimited import check_delimited, read_delimited
from tillproof.sources.layouts import CELL_COLUMNS, FILE_COLUMNS, LAYOUTS, LIST_SUFFIX
from tillproof.sources.workbooks import read_workbooks

_VALID_EXTENSION_CONDITION = " OR ".join(
    f"feed = {literal(feed)} AND endswith(file_path, {literal(extension)})"
    for feed, layout in LAYOUTS.items()
    for extension in layout.extensions
)


def read_files(
    files_df: DataFrame,
    feeds: Iterable[str] | None = None,
    rows_of: str | None = "true",
) -> DataFrame:
    """Read the files of ``feeds``. By default, read all files, including those of unknown feeds.

    Rows are extracted from files that match the SQL predicate ``rows_of``. Other files are only validated.
    """
    layouts = [LAYOUTS[feed] for feed in feeds or LAYOUTS]
    delimited_layouts = [layout for layout in layouts if layout.separator]
    workbook_layouts = [layout for layout in layouts if not layout.separator]
    if feeds:
        files_df = files_df.filter(one_of("feed", [layout.feed for layout in layouts]))
    # Files with an invalid extension are reported without being parsed.
    files_df = with_columns(
        files_df, file_bytes=f"if({_VALID_EXTENSION_CONDITION}, file_bytes, X'')"
    )
    is_workbook = one_of("feed", [layout.feed for layout in workbook_layouts])
    content_dfs = []
    if delimited_layouts:
        text_files_df = files_df.filter(f"NOT {is_workbook}")
        if rows_of:
            parsed_df = read_delimited(
                text_files_df, delimited_layouts, rows_of=rows_of
            )
        else:
            parsed_df = with_columns(
                check_delimited(text_files_df, delimited_layouts),
                section="CAST(NULL AS STRING)",
            )
        content_dfs.append(with_columns(parsed_df, damage="CAST(NULL AS STRING)"))
    if workbook_layouts:
        content_dfs.append(
            read_workbooks(
                files_df.filter(is_workbook), workbook_layouts, rows_of or "false"
            )
        )
    return union_all(content_dfs)


def get_file_findings(contents_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``finding``, ``severity``, ``missing_headers`` and ``message``."""
    findings_df = with_columns(
        contents_df.filter("section IS NULL"),
        absent="array_join(sort_array(missing), '|')",
        finding=f"""CASE WHEN NOT ({_VALID_EXTENSION_CONDITION}) THEN 'bad_extension'
                         WHEN damage IS NOT NULL THEN 'unreadable'
                         WHEN size(missing) > 0 THEN 'missing_headers'
                         ELSE 'ok' END""",
    )
    return findings_df.select(
        *FILE_COLUMNS,
        *named(
            severity="if(finding = 'ok', 'success', 'error')",
            finding="finding",
            missing_headers="if(finding = 'missing_headers', absent, NULL)",
            message="""CASE finding
                WHEN 'bad_extension' THEN concat('This extension is not accepted for feed ', feed, '.')
                WHEN 'unreadable' THEN concat('Not a readable xlsx workbook: ', damage, '.')
                WHEN 'missing_headers' THEN concat('Required header(s) not found: ', absent, '.')
                ELSE 'Accepted.' END""",
        ),
    )


def audit_files(files_df: DataFrame, feeds: Iterable[str] | None = None) -> DataFrame:
    """Validate files and return their findings without extracting records."""
    return get_file_findings(read_files(files_df, feeds, rows_of=None))


def get_accepted_records(contents_df: DataFrame) -> DataFrame:
    """Return the rows from accepted files that have at least one non-blank required field."""
    return contents_df.filter(
        f"section IS NOT NULL AND NOT ({' AND '.join(map(is_blank, CELL_COLUMNS))})"
    )


def records(contents_df: DataFrame, feed: str) -> DataFrame:
    """Return one feed's records as raw strings, using the column names of the feed's input table.

    ``file_path``, ``file_day`` and ``row_no`` give each record's lineage. For ``master`` workbooks,
    ``feed`` identifies the provider whose terminal list contains the record.
    """
    sections = LAYOUTS[feed].sections
    return get_accepted_records(
        contents_df.filter(one_of("section", [section.name for section in sections]))
    ).selectExpr(
        "file_path",
        "file_day",
        "row_no",
        f"replace(section, {literal(LIST_SUFFIX)}) AS feed",
        *(
            f"{cell} AS {name}"
            for cell, name in zip(CELL_COLUMNS, sections[0].columns.values())
        ),
    )
