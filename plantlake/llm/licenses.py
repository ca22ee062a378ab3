"""Licence detection with a positional inverted index, using only built-in Spark functions.

Each template is indexed by the key-phrase words with the lowest document frequency. Every
occurrence of an indexed word votes for the template start position it implies. Positions that
receive all of a template's votes become candidates, and only those are verified word by word.
Indexed words are required, so this prefilter has no false negatives, and extra templates are cheap.

The index size depends on the templates rather than the corpus, so it is embedded in the query plan.
One scan computes document frequencies, and a second scan finds matches without a shuffle.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    coalesce,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    lit,
    lower,
    pmod,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from plantlake.llm.columns import pack_rows, text_or_empty, unpack_rows
from plantlake.llm.license_templates import TEMPLATES, Template
from plantlake.llm.words import ALPHANUMERIC_TABLE, NOT_ALPHANUMERIC

INDEXED_WORDS = 3

_ENTRIES_SCHEMA = (
    "array<struct<label string, n_votes int, "
    "words array<struct<word string, offset int, is_key boolean, share double>>>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Detect licence statements in each row's text and add the following columns.

    ``n_words``  number of runs of letters, digits and non-ASCII characters; 0 for null text
    ``matches``  all matches in text order, including overlaps: the ``template`` index, its
                 ``label``, the zero-based ``start`` word position, and a ``score`` giving the
                 fraction of template words matched, weighted by inverse document frequency
    ``labels``   sorted distinct labels
    ``score``    highest match score, or 0 if there are no matches

    Duplicate rows get the same result. Existing columns with these names are overwritten.
    """
    postings, entries = _build_inverted_index(
        templates, inverse_document_frequencies(docs, templates)
    )

    # Encode each vote as start * len(templates) + template, so sorting groups identical votes.
    def encode_votes(word: Column, position: Column) -> Column:
        base = position.cast("bigint") * len(templates)
        posting_list = _nested_literal(postings, "map<string, array<bigint>>")[word]
        return when(
            word.isin(*postings),
            transform(posting_list, lambda posting: base + posting),
        )

    def get_template_index(vote: Column) -> Column:
        return pmod(vote, lit(len(templates))).cast("int")

    def get_entry(vote: Column) -> Column:
        return _nested_literal(entries, _ENTRIES_SCHEMA)[get_template_index(vote)]

    def has_all_votes(vote: Column, index: Column) -> Column:
        return get("votes", index + get_entry(vote)["n_votes"] - 1) == vote

    def verify_candidate(vote: Column) -> Column:
        start = floor(vote / len(templates))
        expected = get_entry(vote)["words"]

        def is_present(word: Column) -> Column:
            return get("words", (start + word["offset"]).cast("int")).eqNullSafe(
                word["word"]
            )

        missing = F.filter(expected, lambda word: ~is_present(word))
        score = aggregate(missing, lit(1.0), lambda acc, word: acc - word["share"])
        match = struct(
            get_template_index(vote).alias("template"),
            get_entry(vote)["label"].alias("label"),
            start.alias("start"),
            score.alias("score"),
        )
        return when(~exists(missing, lambda word: word["is_key"]), match)

    result = struct(
        size("words").cast("bigint").alias("n_words"),
        "matches",
        sort_array(array_distinct("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )
    candidates = F.filter("votes", has_all_votes)
    scanned = (
        pack_rows(docs, _text_words().alias("words"))
        .withColumn(
            "votes",
            sort_array(flatten(array_compact(transform("words", encode_votes)))),
        )
        .withColumn("matches", array_compact(transform(candidates, verify_candidate)))
    )
    return unpack_rows(scanned.select("row", result.alias("result")), "result")


def inverse_document_frequencies(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Return the smoothed inverse document frequency (IDF) of each template word in ``docs``."""
    vocabulary = sorted(
        {word for template in templates for word, _ in _parse_template_words(template)}
    )
    present_words = array_intersect(
        _text_words(), _nested_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to every document; its count is the total document count.
    grouped = docs.select(
        explode(array_append(present_words, "")).alias("word")
    ).groupBy("word")
    doc_counts = defaultdict(int, grouped.count().collect())
    return {
        word: log((doc_counts[""] + 2) / (doc_counts[word] + 1)) for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> tuple[dict[str, list[int]], list[dict]]:
    """Return each indexed word's postings (its votes at position 0) and per-template metadata."""
    postings, entries = defaultdict(list), []
    for template_index, template in enumerate(templates):
        total_idf = sum(idf[word] for word, _ in _parse_template_words(template))
        words = [
            {
                "word": word,
                "offset": offset,
                "is_key": is_key,
                "share": idf[word] / total_idf,
            }
            for offset, (word, is_key) in enumerate(_parse_template_words(template))
        ]
        required_words = [word for word in words if word["is_key"]]
        if not required_words:
            raise ValueError(f"the template {template.wording!r} has no key phrase")
        indexed_words = sorted(required_words, key=lambda word: -word["share"])[
            :INDEXED_WORDS
        ]
        for word in indexed_words:
            postings[word["word"]].append(
                template_index - word["offset"] * len(templates)
            )
        entries.append(
            {"label": template.label, "n_votes": len(indexed_words), "words": words}
        )
    return postings, entries


def _text_words() -> Column:
    """Split text into lowercase words. Java regex matches character lists much faster than ranges."""
    separators = "".join(f"\\x{byte:02x}" for byte in NOT_ALPHANUMERIC)
    # The Kelvin sign lowercases to ASCII "k", so replace it with another non-ASCII letter first.
    text = replace(
        text_or_empty(), lit("\N{KELVIN SIGN}"), lit("\N{LATIN SMALL LETTER KRA}")
    )
    return array_remove(split(lower(text), f"[{separators}]+"), "")


def _parse_template_words(template: Template) -> list[tuple[str, bool]]:
    """Split a template into ``(word, is_key)`` pairs, where ``is_key`` marks key-phrase words."""
    return [
        (word.decode(), index % 2 == 1)
        for index, part in enumerate(re.split(r"[\[\]]", template.wording))
        for word in part.lower().encode().translate(ALPHANUMERIC_TABLE).split()
    ]


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
