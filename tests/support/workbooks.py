"""Helpers for building xlsx workbooks in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """The XML of a cell from its attributes on, such as ``t="e"><v>#N/A</v>``."""


ERROR_CELL = RawCell('t="e"><v>#N/A</v>')


def build_workbook(*sheets, shared_strings=True, cut_sheet=None):
    """Build an xlsx workbook from the given sheets, each a list of rows. Empty rows and None cells are omitted.

    Worksheet parts are numbered in reverse tab order, so a reader must resolve them through the relationships.
    """
    string_indices = {}

    def render_cell(value, address):
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{string_indices.setdefault(value, len(string_indices))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    def render_row(values, row_number):
        cells = (
            render_cell(value, f"{_column_letters(index)}{row_number}")
            for index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    parts = {}
    sheets_xml = ""
    relationships_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/text.xml"/>'
    for sheet_number, rows in enumerate(sheets, start=1):
        part_path = f"worksheets/sheet{len(sheets) + 1 - sheet_number}.xml"
        rows_xml = "".join(
            render_row(values, row_number)
            for row_number, values in enumerate(rows, start=1)
        )
        xml = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        parts[f"xl/{part_path}"] = xml[:-30] if sheet_number == cut_sheet else xml
        sheets_xml += f'<sheet name="Tab {sheet_number}" sheetId="{100 - sheet_number}" r:id="r{sheet_number}"/>'
        relationships_xml += f'<Relationship Id="r{sheet_number}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{part_path}"/>'
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in string_indices
    )
    parts["xl/text.xml"] = f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>"
    parts["xl/workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_master_workbook(
    wallet=(), card_split=(), card_net=(), finance=(), sheet_count=15
):
    """Build a master workbook with the given ``(terminal, store)`` rows on the four providers' sheets."""
    sheets = [[["TID", "LOCATION NAME"], ["decoy", "DECOY"]] for _ in range(15)]
    sheets[3] = [["Merchant list"], ["Production Mid", "LOCATION"], *wallet]
    sheets[4] = [["HDFC TID", "Store Locations"], *card_split]
    sheets[11] = [["TID", "LOCATION NAME"], *card_net]
    sheets[14] = [["BFL\nDEALER CODE", "Store name"], *finance]
    return build_workbook(*sheets[:sheet_count])


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
