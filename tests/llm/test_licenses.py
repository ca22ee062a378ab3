import pytest

from plantlake.llm import queries
from plantlake.llm.license_templates import TEMPLATES, Template
from plantlake.llm.licenses import inverse_document_frequencies, scan_licenses
from tests.llm.corpora import alphanumeric_words_of, make_df, read
from tests.support.compare import to_records, values

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def searched(doc):
    words = alphanumeric_words_of(doc["text"])
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_base_license_phrases_match_brute_force_search(result_of, corpus_dir):
    actual = result_of(queries.license_scan, corpus_dir)
    columns = list(searched({"doc_id": 0, "text": ""}))
    assert values(actual, *columns) == values(map(searched, read(corpus_dir)), *columns)
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_every_template_matches_its_own_text_without_python_udf_or_shuffle(spark):
    docs = make_df(
        spark,
        [(n, f"Two words {template.wording}") for n, template in enumerate(TEMPLATES)],
    )
    scanned = scan_licenses(docs)
    for row in to_records(scanned):
        expected_match = {
            "template": row["doc_id"],
            "label": TEMPLATES[row["doc_id"]].label,
        }
        assert expected_match | {"start": 2, "score": 1.0} in row["matches"]
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    templates = [Template("open", "you may [copy it] at will [free of any charge]")]
    texts = [
        "You may copy it at will, free of any charge.",
        "copy it right now free of any charge",
        "you may copy it at will free from any charge",
        "you may copy it free of any charge",
        "you may copy it at will free of",
    ]
    docs = make_df(spark, list(enumerate(texts)))
    scores = values(scan_licenses(docs, templates), "doc_id", "score")
    assert [score for _, score in scores] == [1, pytest.approx(0.4, abs=0.2), 0, 0, 0]


def test_matching_ignores_case_without_folding_unicode_to_ascii(spark):
    texts = ["ŒUVRE KIT", "œuvre \N{KELVIN SIGN}it", "œuvre KİT"]
    scanned = scan_licenses(
        make_df(spark, list(enumerate(texts))), [Template("a", "[Œuvre kit]")]
    )
    assert values(scanned, "doc_id", "labels") == [(0, ["a"]), (1, []), (2, [])]


def test_idf_counts_documents_not_occurrences(spark):
    docs = make_df(spark, [(1, "rare rare rare common"), (2, "common"), (3, None)])
    idf = inverse_document_frequencies(docs, [Template("any", "[common rare absent]")])
    assert 0 < idf["common"] < idf["rare"] < idf["absent"]
