from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from plantlake.llm import queries
from plantlake.llm.mixing import Mix, allocate_samples, mix_documents
from tests.llm.corpora import make_df, read, collect_concurrently, words_of
from tests.support.compare import values


def compute_reference_allocation(sizes, weights, budget):
    """Allocate the budget by weight, capping sources at twice their size and redistributing."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining, total_weight = budget - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        targets = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_sources_reach_target_sizes(result_of, corpus_dir):
    docs = read(corpus_dir)
    actual = result_of(queries.source_mix, corpus_dir)
    expected = [doc | {"size": len(words_of(doc["text"]))} for doc in docs]
    assert values(actual, "doc_id", "source", "size") == values(
        expected, "doc_id", "source", "size"
    )

    by_source = defaultdict(list)
    for row in actual:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = compute_reference_allocation(sizes, weights, 1.5 * sum(sizes.values()))
    for source, rows in by_source.items():
        epochs = targets[source] // max(sizes[source], 1)
        for row in rows:
            assert row["source_size"] == sizes[source]
            assert row["target"] == pytest.approx(targets[source])
            assert epochs <= row["copies"] <= min(epochs + 1, 2)
            assert row["taken"] == row["copies"] * row["size"]
        deviation = sum(row["taken"] for row in rows) - targets[source]
        assert abs(deviation) <= max(row["size"] for row in rows) / 2


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark, at_scale):
    rows = [(n, "two words", "good" if n % 2 else "poor", "big") for n in range(600)]
    docs = make_df(
        spark, [*rows, (600, "one", "good", None), (601, "unwanted", "good", "other")]
    )
    mix = Mix(
        {"big": 1, None: 1}, budget=0.1, quality=lambda: expr("if(lang = 'good', 9, 1)")
    )
    allocations, sampled = collect_concurrently(
        lambda: allocate_samples(docs, mix),
        lambda: mix_documents(docs.repartition(7), mix),
    )

    counts = Counter(row["doc_id"] for row in sampled)
    assert counts == {
        row["doc_id"]: row["copies"] for row in allocations if row["copies"]
    }
    assert (counts.pop(600), counts[601], counts.total()) == (2, 0, 59)
    assert 0.8 < sum(doc_id % 2 for doc_id in counts) / 59 < 0.97
    assert list(sampled[0]) == docs.columns
