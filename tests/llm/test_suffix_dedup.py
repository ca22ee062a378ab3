from collections import defaultdict
from random import Random

import pytest

from plantlake.llm import queries, suffix_dedup
from plantlake.llm.suffix_dedup import remove_duplicate_spans
from tests.llm.corpora import (
    make_df,
    generate_prose,
    read,
    collect_concurrently,
    words_of,
)
from tests.support.compare import values

COLUMNS = "doc_id", "n_words", "n_repeated_words", "n_removed_words", "left"


def brute_force_dedup(docs, window_size):
    """Yield each document's duplicate counts and remaining words by indexing every window."""
    window_index = defaultdict(list)
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)):
        words = words_of(doc[1])
        for start in range(len(words) - window_size + 1):
            window_index[hash(tuple(words[start : start + window_size]))].append(
                (doc, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for matches in (matches for matches in window_index.values() if len(matches) > 1):
        for rank, (doc, start) in enumerate(matches):
            repeated[doc].update(range(start, start + window_size))
            removed[doc].update(range(start, start + window_size) if rank else ())
    for doc in docs:
        words = words_of(doc[1])
        remaining = [
            word for position, word in enumerate(words) if position not in removed[doc]
        ]
        yield dict(
            zip(
                COLUMNS,
                (doc[0], len(words), len(repeated[doc]), len(removed[doc]), remaining),
            )
        )


def assert_matches_brute_force(actual, docs, window_size):
    with_words = (row | {"left": words_of(row["text"])} for row in actual)
    assert values(with_words, *COLUMNS) == values(
        brute_force_dedup(docs, window_size), *COLUMNS
    )


def test_deduplication_matches_brute_force(result_of, corpus_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read(corpus_dir)]
    assert_matches_brute_force(
        result_of(queries.repeated_passages, corpus_dir), docs, 50
    )


def test_salting_frequent_anchors_preserves_results(spark, at_scale, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MIN_SUFFIXES_PER_SALT", 7)
    rng = Random(3)
    docs = [(n, " ".join(rng.choices("aaab" + "c" * (n % 2), k=n))) for n in range(60)]
    docs += [docs[40], (-1, docs[50][1]), (70, "a b " * 30)]
    df = make_df(spark, docs)
    settings = [(12, 3), (9, 1), (10, 10)]
    results = collect_concurrently(
        *(lambda s=s: remove_duplicate_spans(df, *s) for s in settings)
    )
    for actual, (window_size, _) in zip(results, settings):
        assert_matches_brute_force(actual, docs, window_size)


def test_remaining_text_is_preserved_and_shuffle_is_reused(spark, at_scale):
    passage = generate_prose(1, 50)
    short_passage = generate_prose(2, 49)
    docs = [
        (2, f"Kept\tas  it is.\n{passage}\nÉnd. {short_passage}"),
        (1, f"{passage} Other {short_passage}"),
    ]
    cleaned = remove_duplicate_spans(make_df(spark, docs))
    assert sorted(row[:2] for row in cleaned.collect()) == [
        docs[1],
        (2, f"Kept\tas  it is.\nÉnd. {short_passage}"),
    ]
    assert (
        "ReusedExchange [doc_id"
        in cleaned._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor_words"):
        remove_duplicate_spans(make_df(spark, []), min_words=5)
