"""Spark expressions shared by the corpus operators: word splitting, row keys and text UDFs."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from plantlake.llm.words import as_bytes, chunk_by_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

ROW_KEY = ["key_id", "key_hash"]
_MAX_ID = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def alphanumeric_words(text: Column | str = "text") -> Column:
    """Extract runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    lowercased = translate(text_or_empty(text), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(ALPHANUMERIC_WORD_PATTERN), 0)


def row_key(*extra_cols: Column | str) -> list[Column]:
    """Build the ``ROW_KEY`` columns used to join results from narrow rows back to their documents.

    The keys are never null, sort by ``doc_id`` with nulls last, and distinguish rows that share an
    id but differ in their text or ``extra_cols``.
    """
    return [
        coalesce(F.col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("key_id"),
        xxhash64("text", *extra_cols).alias("key_hash"),
    ]


def pack_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest each full document in a ``row`` struct to avoid name clashes."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, result_col: str) -> DataFrame:
    """Flatten the ``row`` and ``result_col`` structs. Result fields replace same-named columns."""
    result_names = {name.lower() for name in df.schema[result_col].dataType.names}
    cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in cols), f"{result_col}.*"
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded chunks of whole texts.

    ``func`` receives a list of valid UTF-8 byte strings (empty for nulls), plus one list per column
    in ``extra_cols``. It must return one value per text.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extras = batch.flatten()
            for chunk in chunk_by_bytes(texts):
                yield func(
                    as_bytes(texts[chunk]), *(col[chunk].to_pylist() for col in extras)
                )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    text_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return text_udf(struct(make_valid_utf8(text), *extra_cols))
