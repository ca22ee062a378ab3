import re
from collections import Counter

import numpy as np
import pytest

from plantlake.llm import queries
from plantlake.llm.corpus import Corpus
from plantlake.llm.quality_rules import (
    Policy,
    Rule,
    drop_rejected,
    evaluate_quality,
    build_sketches,
    compute_thresholds,
)
from tests.llm.corpora import (
    make_df,
    generate_prose,
    read,
    collect_concurrently,
    words_of,
)
from tests.support.compare import values


def counted(doc):
    text = doc["text"] or ""
    words = words_of(doc["text"])
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def test_counts_match_python_reference(result_of, corpus_dir):
    actual = result_of(queries.quality_verdicts, corpus_dir)
    columns = list(counted({"doc_id": 0, "text": ""}))
    assert values(actual, *columns) == values(map(counted, read(corpus_dir)), *columns)
    assert all(
        row["kept"] != bool(row["base_failed"] or row["failed_rules"]) for row in actual
    )


def test_keeps_high_quality_and_rejects_low_quality_documents(result_of, sample_dir):
    labels = dict(values(read(sample_dir, "labels"), "doc_id", "quality"))
    results = result_of(queries.quality_verdicts, sample_dir)
    eligible = [row for row in results if row["n_words"] >= 50]
    for quality in (0, 1):
        kept_flags = [
            row["kept"] for row in eligible if labels.get(row["doc_id"]) == quality
        ]
        assert np.mean(kept_flags) == pytest.approx(quality, abs=0.03)


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark, at_scale):
    def make_math_text(seed):
        return generate_prose(seed, 60).replace(" ", "* ", 30)

    rows = [(n, generate_prose(n, 60), "en", None) for n in range(60)]
    rows += [(100 + n, make_math_text(n), "de", "maths") for n in range(12)]
    rows += [
        (200, make_math_text(200), "en", None),
        (201, make_math_text(201), "de", "small source"),
        (201, make_math_text(201), "en", "small source"),
        (202, make_math_text(202), None, "small language"),
    ]
    docs = make_df(spark, rows)
    policy = Policy(min_documents=12)
    results, accepted = collect_concurrently(
        lambda: evaluate_quality(docs, policy), lambda: drop_rejected(docs, policy)
    )
    rejected = [row for row in results if not row["kept"]]
    assert values(rejected, "doc_id", "lang") == [(200, "en"), (201, "en"), (202, None)]
    assert values(rejected, "failed_rules") == [["symbols"]] * 3
    assert values(accepted + rejected, "doc_id", "lang") == values(
        results, "doc_id", "lang"
    )


def test_filter_plan_has_no_hash_shuffle_and_one_python_udf(spark, sample_dir):
    accepted = drop_rejected(Corpus(spark, sample_dir).documents())
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and plan.count("EvalPython") == 1


def test_merged_sketches_approximate_quartiles_of_full_dataset(spark):
    policy = Policy([Rule("length", "n_words", min_spread=0, also_low=True)], reach=0)
    signals = spark.range(1, 4_001).selectExpr(
        "'en' AS lang", "'web' AS source", "id AS n_words"
    )
    sketches = (
        build_sketches(signals.filter(f"n_words {op} 500"), policy.rules)
        for op in ("<", ">=")
    )
    (actual,) = compute_thresholds(
        next(sketches).union(next(sketches)), policy
    ).collect()
    assert tuple(actual.cutoffs.length) == pytest.approx((1_000, 3_000), rel=0.01)
