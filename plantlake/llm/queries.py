"""Named queries that apply each corpus operator to a full :class:`Corpus` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from plantlake.llm import mixing, quality_model, quality_rules, simhash, warc
from plantlake.llm.corpus import TRAINING_MIX, Corpus, export_tokens
from plantlake.llm.decontamination import find_contamination
from plantlake.llm.html_extraction import extract_main_text
from plantlake.llm.license_templates import BASE_TEMPLATES, TEMPLATES
from plantlake.llm.licenses import scan_licenses
from plantlake.llm.suffix_dedup import remove_duplicate_spans
from plantlake.runs import DEFAULT_RUN
from plantlake.session import new_scratch_folder


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    articles = extract_main_text(Corpus(spark, data_dir).pages())
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to the training mixture and its source's target."""
    return mixing.allocate_samples(Corpus(spark, data_dir).documents(), TRAINING_MIX)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, and read them back."""
    warc_dir = new_scratch_folder(spark, "warc")
    warc.write_pages(Corpus(spark, data_dir).pages(), warc_dir, DEFAULT_RUN.now)
    return warc.read_pages(warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on weak labels and return each document's score and ``kept`` flag."""
    docs = Corpus(spark, data_dir).documents()
    scored = quality_model.classify(docs, quality_model.fit(docs))
    return scored.select("doc_id", "quality_score", "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 50 or more words from documents, keeping the first occurrence."""
    deduplicated = remove_duplicate_spans(Corpus(spark, data_dir).documents())
    return deduplicated.withColumn("has_repeat", col("n_repeated_words") > 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes its language and source's cutoffs."""
    return quality_rules.evaluate_quality(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, reporting base template matches and positions separately."""
    base_indices = [TEMPLATES.index(template) for template in BASE_TEMPLATES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_indices)
    )
    scanned = scan_licenses(Corpus(spark, data_dir).documents()).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to Huffman-coded shards and return the read-back results."""
    return export_tokens(
        Corpus(spark, data_dir).documents(), new_scratch_folder(spark, "tokens")
    )
