"""Corpus table readers and settings for preparing training data."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from plantlake.llm.decontamination import Benchmark
from plantlake.llm.mixing import Mix
from plantlake.llm.token_shards import read_shards, write_shards
from plantlake.llm.tokenization import tokenize
from plantlake.sources.folders import Folder

TRAINING_MIX = Mix(weights=(3, 1, 2), budget=1.5, max_epochs=2)

# This tokenizer discards whitespace, so it can be applied word by word.
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


@dataclass(frozen=True)
class Corpus:
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def benchmark(self) -> Benchmark:
        """Read the benchmark items that must be excluded from training data."""
        return Benchmark(self._read("benchmark"))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def export_tokens(
    docs: DataFrame, folder: Folder, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a new folder as token shards, then read back a summary.

    Returns each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. The tokenizer is
    loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_shards(tokenize(docs, tokenizer_file, END_OF_DOCUMENT, by_word=True), folder)
    return read_shards(folder).withColumn("ids_crc32", crc32("ids")).drop("ids")
