"""Read workbooks from a binary column. Spark has no xlsx data source, so tasks parse them in Python."""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillproof.operators.skew import repartition_across_cores
from tillproof.sources.layouts import CELL_COLUMNS, FILE_COLUMNS, Layout
from tillproof.sources.xlsx import Workbook

_ROWS_PER_BATCH = 10_000

# Rows are buffered until the whole workbook is validated. Workbooks over this row limit are read twice instead.
_ROWS_HELD = 100_000

_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "feed": pa.string(),
        "sender": pa.string(),
        "file_day": pa.date32(),
        "damage": pa.string(),
        "missing": pa.list_(pa.string()),
        "section": pa.string(),
        "row_no": pa.int64(),
    }
    | dict.fromkeys(CELL_COLUMNS, pa.string())
)

# Raised by truncated, encrypted or non-xlsx content. Any other error, such as out of memory, fails the task.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    TypeError,
    RuntimeError,
)


def read_workbooks(
    files: DataFrame, layouts: Sequence[Layout], rows_of: str = "true"
) -> DataFrame:
    """Return one row per file, with a null ``section``, any parse error in ``damage`` and its ``missing`` headers.

    Valid workbooks that match the SQL predicate ``rows_of`` also produce their data rows. The required
    sheets are always read in full, because that is the only way to rule out corruption.
    """
    read_batches = partial(
        _read_batches, layouts={layout.feed: layout for layout in layouts}
    )
    repartitioned_df = repartition_across_cores(
        files.selectExpr(
            *FILE_COLUMNS, "file_bytes", f"({rows_of}) IS TRUE AS with_rows"
        ),
        "file_path",
    )
    return repartitioned_df.mapInArrow(read_batches, from_arrow_schema(_SCHEMA))


def _read_batches(
    batches: Iterator[pa.RecordBatch], layouts: dict[str, Layout]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for values in zip(*batch.columns):
                path, feed, sender, file_day, content, with_rows = (
                    value.as_py() for value in values
                )
                for row in _read_file(content, layouts[feed], with_rows):
                    output_row = (path, feed, sender, file_day, *row)
                    yield output_row + (None,) * (len(_SCHEMA) - len(output_row))

    rows = iter_rows()
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=_SCHEMA)


def _read_file(content: bytes, layout: Layout, with_rows: bool) -> Iterator[tuple]:
    """Yield the file's parse error and missing headers, then its data rows if it is valid and ``with_rows`` is set."""
    missing = []
    try:
        workbook = Workbook(content)
        rows = _iter_section_rows(workbook, layout, missing)
        buffered_rows = list(islice(rows, _ROWS_HELD if with_rows else 0))
        remaining_count = sum(1 for _ in rows)
    except _CORRUPT_FILE_ERRORS as error:
        yield str(error) or type(error).__name__, []
        return
    yield None, missing
    if with_rows and not missing:
        yield from (
            _iter_section_rows(workbook, layout, [])
            if remaining_count
            else buffered_rows
        )


def _iter_section_rows(
    workbook: Workbook, layout: Layout, missing: list[str]
) -> Iterator[tuple]:
    """Yield the data rows of each section in order, appending any missing headers to ``missing``."""
    for section in layout.sections:
        if section.sheet > len(workbook.sheets):
            raise LookupError(f"sheet {section.sheet} is absent")
        column_by_header = {}
        for row_no, cells in workbook.rows(section.sheet):
            if row_no == section.header_row:
                for column in sorted(cells):
                    column_by_header.setdefault(workbook.text(cells[column]), column)
            elif row_no > section.header_row:
                values = [
                    workbook.text(
                        cells.get(column_by_header.get(header)),
                        as_date=header == section.date_header,
                    )
                    for header in section.columns
                ]
                yield None, None, section.name, row_no, *values
        missing += [
            header for header in section.columns if header not in column_by_header
        ]
