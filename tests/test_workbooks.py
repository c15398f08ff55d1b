"""Test workbooks with more rows than a task buffers in memory. The truncated workbook is synthetic."""

import tracemalloc

import pytest

from tests.support.workbooks import build_workbook
from tillproof.sources import workbooks
from tillproof.sources.layouts import LAYOUTS

HEADER = ["Supplier ID", "Invoice Date", "Invoice Amt"]


def build_invoice_workbook(row_count, **options):
    return build_workbook(
        [HEADER, *([number, "28/12/2023", number] for number in range(row_count))],
        **options
    )


def read(content):
    return workbooks._read_file(content, LAYOUTS["finance"], with_rows=True)


@pytest.mark.parametrize("held", [1, 4, 5, 6])
def test_read_returns_all_rows_or_none_regardless_of_buffer_size(monkeypatch, held):
    monkeypatch.setattr(workbooks, "_ROWS_HELD", held)
    finding, *rows = read(build_invoice_workbook(5))
    assert finding == (None, [])
    assert [row[3:] for row in rows] == [
        (number + 2, str(number), "28/12/2023", str(number)) for number in range(5)
    ]
    [(error, _)] = read(build_invoice_workbook(5, cut_sheet=1))
    assert error


def test_peak_memory_does_not_grow_with_row_count(monkeypatch):
    def measure_peak_bytes(row_count):
        content = build_invoice_workbook(row_count)
        tracemalloc.start()
        try:
            assert sum(1 for _ in read(content)) == row_count + 1
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(workbooks, "_ROWS_HELD", 100)
    assert measure_peak_bytes(8000) < 1.5 * measure_peak_bytes(2000)
