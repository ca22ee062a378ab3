import numpy as np
import pytest

from plantlake.llm import queries
from plantlake.llm.corpus import Corpus
from plantlake.llm.quality_model import classify, estimate_accuracies, fit
from tests.llm.corpora import read
from tests.support.compare import to_records, values


def test_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(patterns, counts) == pytest.approx(accuracies, abs=0.02)


def test_held_out_predictions_match_labels(spark, sample_dir):
    docs = Corpus(spark, sample_dir).documents()
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    model = fit(docs.join(labels, "doc_id", "left_anti"), max_training_texts=500)
    predictions = to_records(classify(docs.join(labels, "doc_id"), model))
    for quality, min_recall in ((1, 0.97), (0, 0.9)):
        correct = [
            row["kept"] == quality for row in predictions if row["quality"] == quality
        ]
        assert np.mean(correct) > min_recall
    assert min(model.accuracies.values()) > 0.5


def test_every_row_is_scored_and_blank_texts_score_zero(result_of, corpus_dir):
    docs = read(corpus_dir)
    actual = result_of(queries.quality_scores, corpus_dir)
    assert values(actual, "doc_id") == values(docs, "doc_id")
    assert all(row["kept"] == (0.5 <= row["quality_score"] <= 1) for row in actual)
    blank_docs = [doc for doc in docs if not (doc["text"] or "").strip()]
    zero_score_rows = [row for row in actual if row["quality_score"] == 0]
    assert values(zero_score_rows, "doc_id") == values(blank_docs, "doc_id")
