"""Convert raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the corpus directory. Its result is
materialized as Parquet before the next stage starts, so losing an executor recomputes at most part
of one stage. Every stage handles nulls, duplicate rows and empty input, and all but the last pass
their input columns through unchanged.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plantlake.llm.corpus import TRAINING_MIX, Corpus, export_tokens
from plantlake.llm.decontamination import drop_contaminated
from plantlake.llm.mixing import mix_documents
from plantlake.llm.quality_rules import drop_rejected
from plantlake.llm.simhash import drop_near_duplicates
from plantlake.session import (
    build_session,
    materialize,
    release_scratch,
    new_scratch_folder,
)
from plantlake.sources.folders import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, or outliers for their language and source."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. Copies of an upsampled document share the same id."""
    return mix_documents(docs, TRAINING_MIX)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards, then read them back to return each row's position and checksum."""
    return export_tokens(docs, new_scratch_folder(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus documents and return the final stage's result."""
    return _apply_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus for training and write its token shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help="holds the documents and the benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    parser.add_argument(
        "--tokenizer-dir", help="default: the environment's TOKENIZER_DIR"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    try:
        mixed_docs = _apply_stages(STAGES[:-1], spark, options.corpus)
        exported = export_tokens(
            mixed_docs, Folder(spark, options.output), options.tokenizer_dir
        )
        exported.selectExpr("count(*) AS n_docs", "sum(n_tokens) AS n_tokens").show()
    finally:
        release_scratch()


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
