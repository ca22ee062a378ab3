"""Sequential pure-Python reference implementation of ingestion, independent of the Spark logic."""

import hashlib
import io
import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import numpy as np
import pyarrow.parquet as pq

from plantlake.functions.cells import HEADER_ALIASES, NULL_TOKENS
from plantlake.runs import DEFAULT_RUN
from plantlake.schemas import AMOUNT, COUNT, SHEETS, SPEED, TEXT, TIME, Sheet

OVERFLOW = object()
_DATE_FORMATS = [
    day + time
    for day in ("%d/%m/%Y", "%Y-%m-%d")
    for time in ("", " %H:%M", " %H:%M:%S")
]


@dataclass
class IngestionResult:
    """Parsed cells, diagnostics and Bronze rows from ingesting an extract's workbooks."""

    cells: list[dict] = field(default_factory=list)
    headers: list[dict] = field(default_factory=list)
    losses: list[dict] = field(default_factory=list)
    report: list[dict] = field(default_factory=list)
    bronze: dict[Sheet, list[dict]] = field(
        default_factory=lambda: {s: [] for s in SHEETS}
    )


def ingest(data_dir: str) -> IngestionResult:
    def read_table(table: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

    result = IngestionResult()
    ingested = {
        (row["file_hash"], row["sheet_name"]) for row in read_table("ingestion_log")
    }
    last_ids = {
        s: max((row["_id"] for row in read_table(s.table)), default=0) for s in SHEETS
    }
    files = {row["file_path"]: row["file_bytes"] for row in read_table("workbooks")}
    for name in sorted(
        name for name in files if "/" not in name and name.endswith(".xlsx")
    ):
        file_hash = hashlib.sha256(files[name]).hexdigest()
        grids = _read_cell_grids(files[name])
        status = "failed" if grids is None else None
        for sheet in SHEETS:
            sheet_key = {"filename": name, "sheet_name": sheet.name}
            rows, is_valid = (
                _parse_sheet(grids[sheet], sheet, sheet_key, result)
                if grids
                else ([], False)
            )
            if status != "failed":
                status = _status(rows, (file_hash, sheet.name) in ingested, is_valid)
            loaded_rows = rows if status == "loaded" else []
            for row in loaded_rows:
                ingested.add((file_hash, sheet.name))
                last_ids[sheet] += 1
                lineage = [last_ids[sheet], name, DEFAULT_RUN.now, DEFAULT_RUN.id]
                result.bronze[sheet].append(
                    dict(zip(sheet.bronze_columns, lineage)) | row
                )
            outcome = {
                "file_hash": file_hash,
                "status": status,
                "rows_ingested": len(loaded_rows),
            }
            result.report.append(sheet_key | outcome)
    return result


def _status(rows: list[dict], is_duplicate: bool, is_valid: bool) -> str:
    if not rows:
        return "empty"
    if is_duplicate:
        return "duplicate"
    return "loaded" if is_valid else "failed"


def _parse_sheet(
    grid: dict, sheet: Sheet, sheet_key: dict, result: IngestionResult
) -> tuple[list, bool]:
    headers = {column: text for (row, column), text in grid.items() if row == 1}
    names = {column: _normalize_header(text) for column, text in headers.items()}
    unique_names = {
        c: n for c, n in names.items() if list(names.values()).count(n) == 1
    }
    accepted = {
        column: name for column, name in unique_names.items() if name in sheet.columns
    }
    for column, header in headers.items():
        record = {"column_no": column, "header": header, "column_name": names[column]}
        result.headers.append(sheet_key | record | {"accepted": column in accepted})

    rows = {}
    casts_by_column = {}
    is_valid = len(accepted) == len(headers)
    for (row, column), text in sorted(grid.items()):
        if row == 1 or text in NULL_TOKENS:
            continue
        record = {"row_no": row, "column_no": column, "header": headers.get(column)}
        result.cells.append(sheet_key | record | {"cell_text": text})
        values = rows.setdefault(row, dict.fromkeys(sheet.columns))
        name = accepted.get(column)
        if name:
            values[name] = _cast_value(text, sheet.columns[name])
            casts_by_column.setdefault(name, []).append((text, values[name]))
        is_valid = is_valid and name is not None and values[name] is not OVERFLOW

    for name, casts in casts_by_column.items():
        if sheet.columns[name] != TEXT:
            unparseable = [text for text, value in casts if value is None]
            counts = {
                "column_name": name,
                "n_cells": len(casts),
                "n_lost": len(unparseable),
            }
            counts["n_overflow"] = sum(value is OVERFLOW for _, value in casts)
            result.losses.append(
                sheet_key | counts | {"example_lost": min(unparseable, default=None)}
            )
    return list(rows.values()), is_valid


def _normalize_header(header: str) -> str:
    accent_map = dict(zip("éèêàâùûîïôö", "eeeaauuiioo"))
    letters = (
        accent_map.get(letter, letter) for letter in "_".join(header.lower().split())
    )
    name = "".join(letter if letter.isalnum() else "_" for letter in letters).strip("_")
    return HEADER_ALIASES.get(name, name)


def _cast_value(text: str, data_type: str):
    if data_type == TEXT:
        return text
    text = text.strip(" ")
    if data_type == TIME:
        for pattern in _DATE_FORMATS:
            try:
                return datetime.strptime(text, pattern)
            except ValueError:
                continue
        return None
    if not re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text):
        return None
    step, limit = {
        COUNT: ("1", 2**31),
        AMOUNT: ("0.01", 10**8),
        SPEED: ("0.0001", 10**6),
    }[data_type]
    number = max(min(Decimal(text), 10**12), -(10**12))
    number = Decimal(number).quantize(Decimal(step), ROUND_HALF_UP)
    if data_type == COUNT:
        return int(number) if -limit <= number < limit else OVERFLOW
    return number if abs(number) < limit else OVERFLOW


def _read_cell_grids(content: bytes) -> dict[Sheet, dict[tuple[int, int], str]] | None:
    """Return each sheet's non-empty cell text by (row, column), or ``None`` for an invalid file."""
    try:
        archive = ZipFile(io.BytesIO(content))
        xml = {name: ElementTree.XML(archive.read(name)) for name in archive.namelist()}
    except (BadZipFile, ElementTree.ParseError):
        return None
    targets = {
        rel.get("Id"): rel.get("Target") for rel in xml["xl/_rels/workbook.xml.rels"]
    }
    sheet_attrs = {
        s.get("name"): s.attrib for s in xml["xl/workbook.xml"].iterfind(".//{*}sheet")
    }
    if any(sheet.name not in sheet_attrs for sheet in SHEETS):
        return None
    shared_strings = [
        "".join(item.itertext()) for item in xml.get("xl/sharedStrings.xml", [])
    ]
    grids = {}
    for sheet in SHEETS:
        target = next(
            targets[value]
            for value in sheet_attrs[sheet.name].values()
            if value in targets
        )
        cells = xml["xl/" + target.removeprefix("/xl/")].iterfind(".//{*}c")
        texts = {
            _parse_cell_address(cell.get("r")): _text(cell, shared_strings)
            for cell in cells
        }
        grids[sheet] = {position: text for position, text in texts.items() if text}
    return grids


def _parse_cell_address(address: str) -> tuple[int, int]:
    letters, row = re.fullmatch(r"([A-Z]+)(\d+)", address).groups()
    return int(row), sum(
        (ord(letter) - 64) * 26**n for n, letter in enumerate(reversed(letters))
    )


def _text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(cell.itertext())
    if cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    # Both the sample and test workbooks use styles 1 and 2 for date formats.
    if cell.get("s") in ("1", "2"):
        return str(
            datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
        )
    return np.format_float_positional(float(value), trim="-")
