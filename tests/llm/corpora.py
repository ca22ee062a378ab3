"""Small synthetic corpora for tests."""

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Column names that the operators use for output or intermediate results.
CLASHING_COLUMNS = (
    "row key_id key_hash size group draw copies kept n_words N_HIT words votes matches score "
    "labels result hits spans fingerprint signals ids payload digest original base document count"
).split()

_SYLLABLES = "an ble do en fi gor hu is jo ka lu mer no pe qui ra sto tu vel wo".split()
_FUNCTION_WORDS = "the of and to in is".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences and lines of pseudo-words that resemble high-quality text."""
    rng, words = Random(seed), []
    for i in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.25 else pseudo_word
        word = word.capitalize() if i % 10 == 0 else word
        words.append(word + (".\n" if i % 40 == 39 else ". " if i % 10 == 9 else " "))
    return "".join(words).rstrip()


def make_df(
    spark: SparkSession, rows: list[tuple], table: str = "documents"
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(_table(rows, SCHEMAS[table]))


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write a corpus as three files per table, with extra columns to test name collisions."""
    for name, schema in SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            table = _table(tables.get(name, [])[part::3], schema)
            for column in CLASHING_COLUMNS + ["text"] * (name == "pages"):
                table = table.append_column(
                    column, pa.array(["extra"] * len(table), pa.string())
                )
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def write_edge_case_corpus(folder: Path) -> str:
    """Write edge cases: nulls in every column, empty and huge texts, ties, duplicate IDs and rows."""
    question = generate_prose(900, 25)
    passage = generate_prose(901, 70)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two WORDS",
        "ÉTÉ été K \u212a İ ß x\xa0😀 é \u0301a \x00 \x1f\x85 it's <|endoftext|> 12.5 ΟΔΟΣ 字字",
        "again " * 3_000,
        "tick tock tack " * 400,
        "x" * 30_000,
        generate_prose(1, 200_000),
        "same line here\nsame line here\n\n \n \nsame line here\r\n# * $ % & | < >",
        f"{generate_prose(2, 60)} {question.upper()} {passage}",
        f"{passage} {generate_prose(3, 60)} Yes, sir! Under the MIT licence, UNDER the mit\nlicense",
        "cc by nc cc-by-nc; Apache License, Version 2.0 under the MIT",
    ]
    documents = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    documents += [
        (20 + n, generate_prose(20 + n % 24, 90), "fr", "éZa"[n % 3]) for n in range(30)
    ]
    documents += [
        (-5, generate_prose(4, 80), None, None),
        (None, generate_prose(5, 80), "en", None),
        (None, generate_prose(6, 80), None, "web"),
        (None, generate_prose(4, 80), "en", "web"),
        *[(60, generate_prose(7, 80), "en", "web")] * 3,
        (61, generate_prose(8, 80), "en", "web"),
        (61, generate_prose(9, 80), "en", "web"),
        (62, None, "de", "silent"),
        (2**62, generate_prose(7, 80), "en", "web"),
        (None, None, None, None),
    ]
    article = f"<nav><a href=/>Home</a></nav><article><h1>Été</h1><p>{generate_prose(10, 30)}</article>"
    pages = [
        (5, "http://example.org/a", article),
        (3, "http://example.org/b\r\n\r\nWARC-Type: made-up", article),
        (3, None, article),
        (9, "http://example.org/é", article),
        (None, "http://example.org/c", article),
        (10, None, None),
        (11, "", ""),
        *[(page_id, None, "é" * 49 + "x") for page_id in (12, 13)],
        *[(page_id, None, "é" * 50) for page_id in (14, 15)],
        *[(None, None, "y" * 100)] * 2,
        (16, None, "<p>" + generate_prose(11, 100_000).replace("\n", "<p>")),
    ]
    items = [(10, question), (9, question), (9, "yes sir"), (None, "TWO words")]
    items += [(3, None), (4, "?")]
    return write(folder, documents=documents, pages=pages, benchmark=items)


def read(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run DuckDB SQL on the tables of a corpus."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            rows = pq.read_table(
                f"{data_dir}/{table}.parquet", columns=SCHEMAS[table].names
            )
            connection.register(table, rows)
        return pa.table(connection.sql(sql)).to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def collect_concurrently(*jobs: Callable[[], DataFrame]) -> list[list[dict]]:
    """Collect each job's rows concurrently; one job on so little data leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return list(pool.map(lambda job: job().toArrow().to_pylist(), jobs))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
