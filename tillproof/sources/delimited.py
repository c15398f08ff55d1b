"""Parse delimited text from a binary column using only built-in expressions.

Spark's CSV source maps columns by position and uses one header for all files, but each delivered file has
its own column order, and some start with a title line. This module maps each file's columns by its own header,
splits it into blocks of complete records and repartitions them, so that a very large file is parsed by many tasks.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillproof.functions import computed_once, literal, one_of
from tillproof.sources.layouts import CELL_COLUMNS, FILE_COLUMNS, Layout

RECORDS_PER_BLOCK = 10_000

# All quantifiers are possessive to avoid backtracking, so fields and files of any length are safe.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_LINE_END_PATTERN = r"\r?+(?:\n|\z)"


def _field_pattern(layout: Layout) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^{layout.separator}\r\n]++|\r(?!\n|\z))*+'


def _record_pattern(layout: Layout) -> str:
    """Return a regex for one record (group 1) and its line ending. The first alternative is an unquoted fast path."""
    field = _field_pattern(layout)
    return rf'(?!\z)([^"\r\n]*+(?={_LINE_END_PATTERN})|{field}(?:{layout.separator}{field})*+){_LINE_END_PATTERN}'


def _decode_sql(layout: Layout) -> str:
    if layout.encoding != "UTF-8":
        return f"decode(file_bytes, {literal(layout.encoding)})"
    without_bom = (
        "if(startswith(file_bytes, X'EFBBBF'), substring(file_bytes, 4), file_bytes)"
    )
    return f"make_valid_utf8(CAST({without_bom} AS STRING))"


def _header_pattern(layout: Layout) -> str:
    """Return a regex for all lines up to and including the header. Group 1 captures the header."""
    return rf"\A(?:{_record_pattern(layout)}){{{layout.sections[0].header_row}}}+"


def _header_line_sql(layout: Layout) -> str:
    return f"regexp_extract(text, r'{_header_pattern(layout)}', 1)"


def _split_fields_sql(layout: Layout) -> str:
    separator = literal(layout.separator)
    field_regex = f"r'{layout.separator}({_field_pattern(layout)})'"
    quote_aware_split = (
        f"regexp_extract_all(concat({separator}, line), {field_regex}, 1)"
    )
    return f"""if(contains(line, '"'), {quote_aware_split}, split(line, {separator}))"""


def _unquote_sql(field: str) -> str:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
    content, suffix = (
        f"regexp_extract({field}, r'{pattern}', {group})" for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), concat(replace({content}, '""', '"'), {suffix}), {field})"""


def _required_headers_sql(layout: Layout) -> str:
    return f"array({', '.join(map(literal, layout.sections[0].columns))})"


def _case_by_feed(layouts: Sequence[Layout], build_sql: Callable[[Layout], str]) -> str:
    """Build SQL that selects each row's expression by feed, so that all feeds are processed in one scan."""
    feeds_by_sql = defaultdict(list)
    for layout in layouts:
        feeds_by_sql[build_sql(layout)].append(layout.feed)
    if len(feeds_by_sql) == 1:
        return next(iter(feeds_by_sql))
    branches = (
        f"WHEN {one_of('feed', feeds)} THEN {sql}"
        for sql, feeds in feeds_by_sql.items()
    )
    return f"CASE {' '.join(branches)} END"


def header_lines_sql(text: str, layouts: Sequence[Layout]) -> str:
    """Build SQL that extracts the lines of a file's text up to and including its header."""
    return _case_by_feed(
        layouts,
        lambda layout: f"regexp_extract({text}, r'{_header_pattern(layout)}', 0)",
    )


def ends_inside_quotes_sql(text: str, layouts: Sequence[Layout]) -> str:
    """Build SQL that checks whether text starting at a record boundary ends inside a quoted field."""

    def predicate_sql(layout: Layout) -> str:
        complete_field = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{layout.separator}\n]*+[{layout.separator}\n]'
        return (
            rf"""{text} RLIKE r'\A(?:{complete_field})*+"{_QUOTED_CONTENT_PATTERN}\z'"""
        )

    return _case_by_feed(layouts, predicate_sql)


def _with_headers(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    required_headers = _case_by_feed(layouts, _required_headers_sql)
    decoded = files.selectExpr(
        *FILE_COLUMNS, "piece", f"{_case_by_feed(layouts, _decode_sql)} AS text"
    )
    header_lines = decoded.selectExpr(
        "*", f"{_case_by_feed(layouts, _header_line_sql)} AS line"
    )
    headers = f"transform({_case_by_feed(layouts, _split_fields_sql)}, field -> {_unquote_sql('field')})"
    return header_lines.selectExpr("*", f"{headers} AS headers").selectExpr(
        *FILE_COLUMNS,
        "piece",
        "text",
        f"filter({required_headers}, name -> NOT array_contains(headers, name)) AS missing",
        f"transform({required_headers}, name -> CAST(array_position(headers, name) AS INT) - 1) AS positions",
    )


def check_delimited(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per file, listing any absent required headers in ``missing``."""
    return _with_headers(files.filter("piece = 0"), layouts).select(
        *FILE_COLUMNS, "missing"
    )


def read_delimited(
    files: DataFrame,
    layouts: Sequence[Layout],
    records_per_block: int = RECORDS_PER_BLOCK,
    rows_of: str = "true",
) -> DataFrame:
    """Return the ``check_delimited`` rows, with a null ``section``, plus the records of files with valid headers.

    Records are parsed only from files that match the SQL predicate ``rows_of``.
    """

    def split_blocks_sql(layout: Layout) -> str:
        return f"regexp_extract_all(text, r'(?:{_record_pattern(layout)}){{1,{records_per_block}}}+', 0)"

    def split_lines_sql(layout: Layout) -> str:
        return f"regexp_extract_all(block, r'{_record_pattern(layout)}', 1)"

    passthrough_columns = (*FILE_COLUMNS, "piece", "missing", "positions")
    should_parse = f"size(missing) = 0 AND ({rows_of})"
    blocks = _with_headers(files, layouts).selectExpr(
        *passthrough_columns,
        f"posexplode_outer(if({should_parse}, {_case_by_feed(layouts, split_blocks_sql)}, NULL)) AS (part, block)",
    )
    lines = blocks.repartition("file_path", "piece", "part").selectExpr(
        *passthrough_columns,
        "part",
        f"posexplode_outer({_case_by_feed(layouts, split_lines_sql)}) AS (line_no, line)",
    )
    header_row = _case_by_feed(
        layouts, lambda layout: str(layout.sections[0].header_row)
    )
    section = _case_by_feed(layouts, lambda layout: literal(layout.sections[0].name))
    # The first line is never a data record, so it serves as the file-level validation row.
    numbered_lines = lines.selectExpr(
        "*", f"coalesce(part * {records_per_block}L + line_no, 0) + 1 AS row_no"
    ).filter(f"piece = 0 AND row_no = 1 OR row_no > {header_row}")
    cells = {
        name: _unquote_sql(f"get(fields, get(positions, {index}))")
        for index, name in enumerate(CELL_COLUMNS)
    }
    return computed_once(
        numbered_lines, "fields", _case_by_feed(layouts, _split_fields_sql)
    ).selectExpr(
        *FILE_COLUMNS,
        "missing",
        f"if(row_no = 1, NULL, {section}) AS section",
        "row_no",
        *(f"{cell} AS {name}" for name, cell in cells.items()),
    )
