"""Extract cell text from an xlsx workbook, which is a zip archive of XML parts (ECMA-376)."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

# Spreadsheets store dates as the number of days since this epoch.
SERIAL_EPOCH = date(1899, 12, 30)

_CHUNK_BYTES = 1 << 16
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Workbook:
    """An open workbook. Sheets are streamed row by row; only the shared strings are held in memory."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = fromstring(self._archive.read("xl/_rels/workbook.xml.rels"))
        part_paths = {
            rel.get("Id"): posixpath.join("/xl", rel.get("Target"))
            for rel in relationships
        }
        sheets = fromstring(self._archive.read("xl/workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        )
        self.sheets = [
            part_paths[value]
            for sheet in sheets
            for key, value in sheet.items()
            if key.endswith("}id")
        ]
        self._strings = [
            _parse_rich_text(item)
            for rel in relationships
            if rel.get("Type", "").endswith("/sharedStrings")
            for item in self._children(part_paths[rel.get("Id")], "{*}sst")
        ]

    def rows(self, sheet: int) -> Iterator[tuple[int, dict[int, Element]]]:
        """Yield each stored row's number and its cells keyed by column. Sheets, rows and columns are 1-based."""
        row_no = 0
        for row in self._children(self.sheets[sheet - 1], "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            cells, column = {}, 0
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                cells[column] = cell
            yield row_no, cells

    def text(self, cell: Element | None, as_date: bool = False) -> str | None:
        """Return a cell's text: numbers as plain decimals (day/month/year if ``as_date``), errors as None."""
        if cell is None:
            return None
        namespace = cell.tag.removesuffix("c")
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(f"{namespace}is")
            return None if item is None else _parse_rich_text(item)
        value = cell.findtext(f"{namespace}v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "d" and as_date:
            return _format_day_first(date.fromisoformat(value.partition("T")[0]))
        return _format_numeric_cell(value, as_date) if cell_type == "n" else value

    def _children(self, part_path: str, parent_path: str) -> Iterator[Element]:
        """Parse an XML part incrementally, yielding and then discarding each child of ``parent_path``."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(posixpath.normpath(part_path).lstrip("/")) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    # The last child may be only partially parsed.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")


def _parse_rich_text(item: Element) -> str:
    """Concatenate a string's rich text runs, excluding phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(address: str) -> int:
    column = 0
    for letter in address.rstrip("0123456789"):
        column = column * 26 + ord(letter) - ord("A") + 1
    return column


def _format_numeric_cell(value: str, as_date: bool) -> str:
    """Format a number or serial date. Invalid values are returned unchanged and fail parsing downstream."""
    if value.isdecimal() and not value.startswith("0") and not as_date:
        return value
    try:
        serial_days = math.floor(float(value))
        if as_date:
            return _format_day_first(SERIAL_EPOCH + timedelta(days=serial_days))
    except (ValueError, OverflowError):
        return value
    text = f"{Decimal(value):f}" if float(value) else "0"
    return text.rstrip("0").rstrip(".") if "." in text else text


def _format_day_first(day: date) -> str:
    return f"{day.day}/{day.month}/{day.year}"
