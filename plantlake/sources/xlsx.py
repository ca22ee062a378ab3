"""Read ``.xlsx`` files into a DataFrame of string cells.

Python only unzips the XML and converts each cell to a string. All data-specific logic (headers,
missing values, types) is applied afterwards with Spark expressions.
"""

import io
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import islice
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from plantlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_CHUNK = 200
CHUNKS_PER_BATCH = 64
XML_BYTES_PER_READ = 1 << 16
MAX_HELD_BYTES = 64 << 20

# From the XLSX spec: the built-in date/time number format IDs and the column limit.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
MAX_COLUMNS = 16_384

_STRING_LIST_TYPE = pa.list_(pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "file_hash": pa.string(),
        "sheet_name": pa.string(),
        "chunk_no": pa.int32(),
        "error": pa.string(),
        "headers": _STRING_LIST_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _STRING_LIST_TYPE})),
    }
)


def read_workbooks(
    files: DataFrame, sheet_names: Sequence[str], allow_missing_sheets: bool = False
) -> DataFrame:
    """Decode ``(filename, file_hash, content)`` rows into chunks of each requested sheet.

    A chunk has row 1 as ``headers`` and up to ``ROWS_PER_CHUNK`` data ``rows``, so Spark row size
    is independent of sheet size. Every file yields at least one chunk per sheet. If the file is
    unreadable or lacks a required sheet, its chunks are empty and ``error`` holds the reason.
    Requires no shuffle.
    """
    decode = partial(
        _decode_files,
        sheets=tuple(sheet_names),
        lenient=allow_missing_sheets,
        max_held_bytes=MAX_HELD_BYTES,
    )
    input_df = files.select("filename", "file_hash", "content")
    return input_df.mapInArrow(decode, from_arrow_schema(_CHUNK_SCHEMA))


def _decode_files(
    batches: Iterable[pa.RecordBatch],
    sheets: Sequence[str],
    lenient: bool,
    max_held_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Decode each file fully before yielding it, since any corruption invalidates the whole file.

    A file too large to buffer is read twice: once to validate it and once to emit its rows.
    """
    for file in (file for batch in batches for file in batch.to_pylist()):
        decode = partial(_decode_file, file, file.pop("content"), sheets, lenient)
        buffered, n_bytes = [], 0
        try:
            for decoded in decode():
                n_bytes += decoded.nbytes
                if n_bytes <= max_held_bytes:
                    buffered.append(decoded)
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can raise zip, zlib, XML, lookup or conversion errors.
            file |= {"chunk_no": 0, "error": repr(error), "headers": [], "rows": []}
            error_chunks = [file | {"sheet_name": sheet} for sheet in sheets]
            yield pa.RecordBatch.from_pylist(error_chunks, _CHUNK_SCHEMA)
        else:
            yield from buffered if n_bytes <= max_held_bytes else decode()


def _decode_file(
    file: dict, content: bytes, sheets: Sequence[str], lenient: bool
) -> Iterator[pa.RecordBatch]:
    chunks = (file | chunk for chunk in _iter_chunks(content, sheets, lenient))
    while batch_chunks := list(islice(chunks, CHUNKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_chunks, _CHUNK_SCHEMA)


def _iter_chunks(
    content: bytes, sheets: Sequence[str], lenient: bool
) -> Iterator[dict]:
    workbook = _Workbook(content)
    missing = [sheet for sheet in sheets if sheet not in workbook.sheet_parts]
    if missing and not lenient:
        raise LookupError(f"no sheet named {', '.join(missing)}")
    for sheet in sheets:
        rows = iter(()) if sheet in missing else workbook.rows(sheet)
        chunk = list(islice(rows, ROWS_PER_CHUNK))
        headers = chunk.pop(0)[1] if chunk and chunk[0][0] == 1 else []
        chunk_no = 0
        while chunk or chunk_no == 0:
            yield {
                "sheet_name": sheet,
                "chunk_no": chunk_no,
                "headers": headers,
                "rows": chunk,
            }
            chunk = list(islice(rows, ROWS_PER_CHUNK))
            chunk_no = chunk_no + 1


class _Workbook:
    """An open workbook, with the shared strings and date styles that its cells reference."""

    def __init__(self, content: bytes) -> None:
        self.archive = ZipFile(io.BytesIO(content))
        parts = {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
                "/"
            )
            parts[rel.get("Id")] = parts[rel.get("Type").rpartition("/")[2]] = part

        root = self._xml("xl/workbook.xml")
        self.ns = ns = root.tag.removesuffix("workbook")
        self.value_tag, self.text_tag = f"{ns}v", f"{ns}t"
        self.sheet_parts = {
            sheet.get("name"): parts[value]
            for sheet in root.iter(f"{ns}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        settings = root.iter(f"{ns}workbookPr")
        self.from_1904 = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        shared = (
            self._stream(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self.strings = [self._rich_text(item) for item in shared]
        self.date_styles = (
            self._date_styles(parts["styles"]) if "styles" in parts else set()
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield ``(row_no, cells)``. Omitted cells become ``None``; omitted rows are skipped."""
        row_no = 0
        cell_tag = f"{self.ns}c"
        column_numbers = {}
        for row in self._stream(self.sheet_parts[sheet], f"*/{self.ns}sheetData"):
            row_no, cells = int(row.get("r", row_no + 1)), []
            for cell in row.findall(cell_tag):
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = _parse_column_number(letters)
                column = column_numbers[letters] or len(cells) + 1
                cells += [None] * (column - len(cells))
                cells[column - 1] = self._text(cell) or None
            yield row_no, cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return self._rich_text(cell[-1]) if len(cell) else None
        value = cell.findtext(self.value_tag)
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self.date_styles
            return (
                self._date_text(float(value))
                if is_date
                else _format_number(float(value))
            )
        if cell_type == "d":
            return _format_iso_date(value)
        return str(value == "1") if cell_type == "b" else value

    def _date_text(self, days: float) -> str:
        """Format an Excel serial date, rounded to the nearest second.

        Out-of-range values stay numeric so that downstream casting can count them as failures.
        """
        # The 1900 system wrongly includes 29 February 1900, so days 1-59 use an epoch a day later.
        epoch = datetime(1899, 12, 31 if 1 <= days < 60 else 30)
        if self.from_1904:
            epoch = datetime(1904, 1, 1)
        try:
            return str(epoch + timedelta(seconds=(days * 86_400 + 0.5) // 1))
        except (OverflowError, ValueError):
            return _format_number(days)

    def _rich_text(self, element: ElementTree.Element) -> str:
        return element.findtext(self.text_tag) or "".join(
            run.findtext(self.text_tag, "") for run in element.findall(f"{self.ns}r")
        )

    def _date_styles(self, part: str) -> set[str]:
        styles = self._xml(part)
        is_date = dict.fromkeys(map(str, DATE_FORMAT_IDS), True)
        for num_fmt in styles.iterfind(f"{self.ns}numFmts/{self.ns}numFmt"):
            placeholders = re.sub(
                r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", num_fmt.get("formatCode")
            )
            is_date[num_fmt.get("numFmtId")] = bool(
                re.search("(?i)[dmyhs]", placeholders)
            )
        formats = enumerate(styles.iterfind(f"{self.ns}cellXfs/{self.ns}xf"))
        return {
            str(index) for index, style in formats if is_date.get(style.get("numFmtId"))
        }

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _stream(self, part: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Yield the children of ``parent_path`` without loading the whole XML part into memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as source:
            while block := source.read(XML_BYTES_PER_READ):
                parser.feed(block)
                for parent in document.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")


def _format_iso_date(value: str) -> str:
    """Round an ISO timestamp to the nearest second and drop its time zone without converting.

    Unparseable values are returned unchanged.
    """
    try:
        timestamp = datetime.fromisoformat(value.removesuffix("Z")) + timedelta(
            seconds=0.5
        )
    except (OverflowError, ValueError):
        return value
    return str(timestamp.replace(microsecond=0, tzinfo=None))


def _format_number(number: float) -> str:
    """Return the shortest plain decimal string that round-trips to the same double."""
    text = repr(number + 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def _parse_column_number(letters: str) -> int:
    """Convert column letters to a 1-based index (``C`` is 3). Return 0 for an empty string."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number
