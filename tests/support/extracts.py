"""Small synthetic extracts for tests, written with Arrow."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plantlake import schemas
from plantlake.schemas import SHEETS, Sheet

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(20,2)": pa.decimal128(20, 2),
}


def at(text: str) -> datetime:
    """Parse ``MM-DD`` or ``MM-DD HH:MM`` as a datetime in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    columns = {}
    for name, dtype in (field.split() for field in schema.split(", ")):
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def bronze(sheet: Sheet, rows: list[dict]) -> pa.Table:
    """Build a Bronze table, adding 1-based IDs and default lineage values where missing."""
    lineage = {
        "_source_file": "old.xlsx",
        "_ingested_at": at("02-01"),
        "_dag_run_id": "earlier",
    }
    bronze_rows = [
        {"_id": row_id, **lineage, **row} for row_id, row in enumerate(rows, 1)
    ]
    return table(sheet.bronze_schema, bronze_rows)


def write(
    folder: Path, rows: dict[Sheet, list[dict]], ledger=(), files=None, rules=()
) -> str:
    """Write a complete extract, using empty tables for omitted inputs."""
    workbooks = [
        {
            "file_path": path,
            "modified_at": at("05-20") + timedelta(hours=n),
            "file_bytes": content,
        }
        for n, (path, content) in enumerate((files or {}).items())
    ]
    tables = {sheet.table: bronze(sheet, rows.get(sheet, [])) for sheet in SHEETS} | {
        schemas.LEDGER_TABLE: table(schemas.LEDGER_SCHEMA, list(ledger)),
        "workbooks": table(schemas.WORKBOOKS_SCHEMA, workbooks),
        "site_rules": table(schemas.SITE_RULES_SCHEMA, list(rules)),
    }
    folder.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read(data_dir: str) -> dict[Sheet, list[dict]]:
    """Read an extract's Bronze rows, keyed by sheet."""
    return {
        s: pq.read_table(f"{data_dir}/{s.table}.parquet").to_pylist() for s in SHEETS
    }


def make_ledger_row(
    log_id: int, filename: str, file_hash: str, sheet: Sheet, rows_ingested: int = 1
) -> dict:
    return {
        "log_id": log_id,
        "filename": filename,
        "file_hash": file_hash,
        "sheet_name": sheet.name,
        "rows_ingested": rows_ingested,
        "ingested_at": at("02-01"),
        "dag_run_id": "earlier",
    }


def write_edge_case_extract(folder: Path, seed: int = 7, n_rows: int = 400) -> str:
    """Write an extract with many nulls, blanks, ties, boundary values, duplicates and hot keys."""
    rng = random.Random(seed)
    rows = {sheet: generate_edge_case_rows(sheet, rng, n_rows) for sheet in SHEETS}
    ledger = [
        make_ledger_row(
            n,
            f"export {n % 7}.xlsx",
            f"hash {n}",
            rng.choice(SHEETS),
            rng.randrange(80),
        )
        for n in range(30)
    ]
    return write(
        folder, rows, ledger, {"export 1.xlsx": b"", "same.xlsx": b"", "a/b.xlsx": b"x"}
    )


def generate_edge_case_rows(
    sheet: Sheet, rng: random.Random, n_rows: int
) -> list[dict]:
    rows = []
    for i in range(n_rows):
        row = {
            name: _generate_edge_case_value(name, dtype, rng)
            for name, dtype in sheet.columns.items()
        }
        if row.get("date_debut") and row["date_fin"] and rng.random() < 0.9:
            minutes = rng.choice([0, 30, 30, 60, 90.5, 600, 1440, 4000])
            row["date_fin"] = row["date_debut"] + timedelta(minutes=minutes)
        if rows and rng.random() < 0.15:
            row = dict(rng.choice(rows[:20]))
        row["_id"] = 3 * i + 5_000_000_000
        row["_source_file"] = f"export {rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 9])}.xlsx"
        row["_ingested_at"] = at("03-01") + timedelta(days=rng.randrange(80))
        rows.append(row)
    return rows


_EDGE_CASE_STRINGS = [None, "", "   ", "\t", "NON_RENSEIGNE", "é😀'\"\n", "～"]
_PRODUCTS = [
    *["[P1] - Gel"] * 6,
    *[
        "[P2] - Old",
        "[P2] - New",
        "[ P2 ]-New",
        "[P3] Bare",
        "[ ] - Empty",
        "Last [P4]",
        "[] [P5]",
    ],
    "No code",
]
_STOP_TYPES = [
    "Panne",
    "Panne",
    " Panne",
    "Micro-arrêt",
    "Non planifié",
    "CHANGEMENT de format",
]


def _generate_edge_case_value(name: str, dtype: str, rng: random.Random):
    is_edge_case = rng.random() < 0.06
    if dtype == schemas.TEXT:
        return (
            rng.choice(_EDGE_CASE_STRINGS)
            if is_edge_case
            else _generate_realistic_text(name, rng)
        )
    if dtype == schemas.TIME:
        # This date range covers the Europe/Paris DST gap and the default cutoff.
        timestamp = at("03-28") + timedelta(minutes=30 * rng.randrange(280))
        edge_cases = [
            None,
            datetime(2019, 12, 31),
            datetime(2025, 12, 29),
            at("03-29 02:30"),
        ]
        return (
            rng.choice([*edge_cases, timestamp + timedelta(microseconds=1)])
            if is_edge_case
            else timestamp
        )
    if dtype == schemas.COUNT:
        typical = (
            rng.choice([0, 1, 3, 9])
            if "rebut" in name
            else rng.choice([32, 40, 64, 96])
        )
        return (
            rng.choice([None, None, 0, -1, 999_999_999, 2**31 - 1])
            if is_edge_case
            else typical
        )
    if is_edge_case:
        return rng.choice(
            [None, None, -0.01, 0, 150.01, 480.01, 1440, 1440.01, 999999.99]
        )
    return rng.choice(
        [60, 60.01, 79.99, 80, 95, 100, 100.01, 150, rng.randrange(12_000) / 100]
    )


def _generate_realistic_text(name: str, rng: random.Random) -> str:
    if name == "produit":
        return rng.choice(_PRODUCTS)
    if name == "type_arret":
        return rng.choice(_STOP_TYPES)
    prefix, cardinality = {"code_of": ("OF", 150), "machine": ("M", 6)}.get(
        name, (name, 5)
    )
    if name.startswith("of_"):
        prefix, cardinality = "OF", 260
    is_hot_key = rng.random() < 1 / 3 and name != "of_suivant"
    return (
        f"{prefix}-{0 if is_hot_key else rng.randrange(1, cardinality)}"
        + rng.choice(["", "", " "])
    )
