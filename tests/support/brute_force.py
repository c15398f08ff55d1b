"""Brute-force reference implementations used to verify the library's optimised algorithms."""

import csv
import io
import re
import zipfile
from datetime import date, timedelta
from html import unescape

from tillproof.functions.text import NULL_MARKERS


def match_pairs_greedily(left_rows, right_rows, reach):
    """Match ``(id, time)`` rows one-to-one to ``(time, ...)`` rows at most ``reach`` apart, closest pairs first."""
    candidates = sorted(
        (abs(time - right[0]), left_id, right)
        for left_id, time in left_rows
        for right in right_rows
    )
    matches, matched_right_rows = {}, set()
    for distance, left_id, right in candidates:
        if (
            distance <= reach
            and left_id not in matches
            and right not in matched_right_rows
        ):
            matches[left_id] = right
            matched_right_rows.add(right)
    return matches


def edit_distance(source, target):
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def parse_file_records(layout, content):
    """Parse a file into ``(section, cells)`` records. Missing cells are empty; a rejected file yields no records."""
    if layout.separator:
        text = content.decode(
            "utf-8-sig" if layout.encoding == "UTF-8" else layout.encoding, "replace"
        )
        lines = csv.reader(io.StringIO(text, newline=""), delimiter=layout.separator)
        sheets = [
            {
                row_number: dict(enumerate(line))
                for row_number, line in enumerate(lines, start=1)
            }
        ]
    else:
        sheets = (
            list(_parse_sheets(content))
            if zipfile.is_zipfile(io.BytesIO(content))
            else []
        )
    records = []
    for section in layout.sections:
        rows = sheets[section.sheet - 1] if section.sheet <= len(sheets) else {}
        column_by_header = {
            name: column
            for column, name in reversed(rows.get(section.header_row, {}).items())
        }
        if not section.columns.keys() <= column_by_header.keys():
            return []
        for row_number, row in rows.items():
            cells = [
                _format_cell(
                    row.get(column_by_header[name], ""), name == section.date_header
                )
                for name in section.columns
            ]
            if row_number > section.header_row and any(
                cell not in NULL_MARKERS for cell in cells
            ):
                records.append((section, cells))
    return records


def _parse_sheets(content):
    """Yield each sheet's cells by row and column. Uses regexes, not an XML parser, so handles only simple workbooks."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        r"(?s)<si><t[^>]*>(.*?)</t></si>", parts.get("xl/sharedStrings.xml", "")
    )
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]+)"',
            parts["xl/_rels/workbook.xml.rels"],
        )
    )
    for relationship_id in re.findall(r'r:id="(\w+)"', parts["xl/workbook.xml"]):
        rows = {}
        xml = parts[f"xl/{targets[relationship_id]}"]
        for column, row, attributes, inner_xml in re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', xml
        ):
            value = re.sub("<[^>]*>", "", inner_xml)
            if 't="s"' in attributes:
                value = shared_strings[int(value)]
            if 't="e"' not in attributes:
                rows.setdefault(int(row), {})[column] = (
                    unescape(value) if " t=" in attributes else float(value)
                )
        yield rows


def _format_cell(value, is_date):
    if isinstance(value, str):
        return value
    if is_date:
        return (date(1899, 12, 30) + timedelta(days=int(value))).strftime("%-d/%-m/%Y")
    return str(value).removesuffix(".0")
