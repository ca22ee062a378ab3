"""Tests for decoding the cell types and formats found in XLSX workbooks."""

import pyarrow as pa
import pytest

from plantlake.sources import xlsx
from tests.support.compare import to_records
from tests.support.workbooks import RawCell, build_workbook

CELL_CASES = [
    (" padded <&> é😀\n", " padded <&> é😀\n"),
    ("", None),
    (
        RawCell(
            't="inlineStr"',
            "<is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>no</t></rPh></is>",
        ),
        "rich",
    ),
    (RawCell("", "<f>1+1</f><v>2.0</v>"), "2"),
    (RawCell('t="str"', "<f>A1</f><v>12.50</v>"), "12.50"),
    (RawCell("", "<f>NOW()</f>"), None),
    (RawCell('t="e"', "<v>#DIV/0!</v>"), None),
    (RawCell('t="b"', "<v>1</v>"), "True"),
    (RawCell('t="d"', "<v>2026-04-03T08:05:00.000</v>"), "2026-04-03 08:05:00"),
    (RawCell('t="d"', "<v>2026-04-03T07:59:59.999Z</v>"), "2026-04-03 08:00:00"),
    (RawCell('t="d"', "<v>2026-04-03</v>"), "2026-04-03 00:00:00"),
    (RawCell('t="d"', "<v>2026-02-30T08:00:00.250</v>"), "2026-02-30T08:00:00.250"),
    (RawCell('s="1"', "<v>46115.336805555</v>"), "2026-04-03 08:05:00"),
    (RawCell('s="2"', "<v>46114.999999999</v>"), "2026-04-03 00:00:00"),
    (RawCell('s="1"', "<v>1</v>"), "1900-01-01 00:00:00"),
    (RawCell('s="1"', "<v>20260105</v>"), "20260105"),
    (RawCell('s="1"', "<v>1e30</v>"), "1" + "0" * 30),
    (RawCell('s="3"', "<v>46115.5</v>"), "46115.5"),
    (RawCell("", "<v>0.10000000000000001</v>"), "0.1"),
    (RawCell("", "<v>-0</v>"), "0"),
    (1.5e-7, "0.00000015"),
    (2e21, "2000000000000000000000"),
]


@pytest.fixture
def decode(spark):
    def read_chunks(content: bytes, sheets=("S",), **options) -> list[dict]:
        files = pa.table(
            {"filename": ["f.xlsx"], "file_hash": ["h"], "content": [content]}
        )
        return to_records(
            xlsx.read_workbooks(spark.createDataFrame(files), sheets, **options)
        )

    return read_chunks


@pytest.mark.parametrize("inline", [False, True])
def test_decodes_each_cell_type_as_text(decode, inline):
    cells, expected = map(list, zip(*CELL_CASES))
    (chunk,) = decode(build_workbook({"S": [["header"], cells]}, inline=inline))
    assert chunk["headers"] == ["header"]
    assert chunk["rows"] == [{"row_no": 2, "cells": expected}]


def test_supports_1904_date_system(decode):
    sheets = {"S": [[RawCell('s="1"', "<v>1.5</v>")]]}
    (chunk,) = decode(build_workbook(sheets, settings='<workbookPr date1904="1"/>'))
    assert chunk["headers"] == ["1904-01-02 12:00:00"]


def test_sparse_sheet_preserves_row_and_column_positions(decode):
    (chunk,) = decode(build_workbook({"S": [[], [], [None] * 27 + ["far"]]}))
    assert chunk["headers"] == []
    assert chunk["rows"] == [{"row_no": 3, "cells": [None] * 27 + ["far"]}]


@pytest.fixture(params=["held in memory", "read twice"])
def any_size(request, monkeypatch):
    if request.param == "read twice":
        monkeypatch.setattr(xlsx, "CHUNKS_PER_BATCH", 1)
        monkeypatch.setattr(xlsx, "MAX_HELD_BYTES", 10)


def test_large_sheet_is_fully_read_in_bounded_chunks(decode, any_size):
    texts = [f"text number {n}" for n in range(5 * xlsx.ROWS_PER_CHUNK)]
    chunks = decode(build_workbook({"S": [["header"], *([text] for text in texts)]}))
    assert [chunk["chunk_no"] for chunk in chunks] == list(range(6))
    assert all(len(chunk["rows"]) <= xlsx.ROWS_PER_CHUNK for chunk in chunks)
    assert [row["cells"][0] for chunk in chunks for row in chunk["rows"]] == texts


def test_corruption_in_later_sheet_fails_entire_file(decode, any_size):
    # The second sheet's XML is corrupted on purpose.
    chunks = decode(
        build_workbook({"S": [["a"], [1]], "T": [[RawCell("", "<v>")]]}),
        sheets=("S", "T"),
    )
    assert [(chunk["sheet_name"], chunk["rows"]) for chunk in chunks] == [
        ("S", []),
        ("T", []),
    ]
    assert all("ParseError" in chunk["error"] for chunk in chunks)


def test_missing_sheet_fails_file_unless_allowed(decode):
    content = build_workbook({"S": [["a"], [1]]})
    assert all(
        "no sheet named T" in chunk["error"] for chunk in decode(content, ("S", "T"))
    )
    chunks = decode(content, ("S", "T"), allow_missing_sheets=True)
    assert [(len(chunk["rows"]), chunk["error"]) for chunk in chunks] == [
        (1, None),
        (0, None),
    ]
