"""A weakly supervised document quality classifier.

Labelling functions vote on each document or abstain. Their accuracies are estimated from their
agreement by running expectation-maximisation (EM) on the vote pattern counts (Dawid and Skene,
1979; Ratner et al., "Data Programming", 2016). The posterior probabilities are soft labels for a
logistic regression on hashed features, which can also score texts on which all functions abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    exp,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from plantlake.llm.columns import pack_rows, apply_text_udf, unpack_rows
from plantlake.llm.signals import in_repeated_trigram, text_signals
from plantlake.llm.words import Words
from plantlake.session import materialize

FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS

# Each task fits a model on about this many texts, and the model weights are averaged.
TEXTS_PER_FIT = 1_000
GRADIENT_STEPS = 200
L2_PENALTY = 1e-4

# Prior accuracy of a labelling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10


@dataclass(frozen=True)
class LabelingFunction:
    """SQL predicates on :func:`text_signals` that vote bad or good. Abstains if neither is true."""

    name: str
    bad: str = "false"
    good: str = "false"


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", bad="n_symbols > 0.1 * n_words + 2"),
    LabelingFunction("shouting", bad="n_upper_words > 0.3 * n_words + 2"),
    LabelingFunction("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    LabelingFunction("repeated_lines", bad="n_dup_lines > 0.35 * n_lines"),
    LabelingFunction(
        "function_words",
        bad="n_words >= 30 AND n_stop_words < 0.03 * n_words",
        good="n_stop_words >= 0.1 * n_words AND n_repeat_words <= 0.3 * n_words",
    ),
    LabelingFunction(
        "sentences",
        bad="n_words >= 30 AND n_words NOT BETWEEN 2 * n_sentences AND 100 * (n_sentences + 1)",
        good=(
            "n_words BETWEEN 4 * n_sentences AND 40 * n_sentences "
            "AND n_dup_lines <= 0.25 * n_lines AND n_symbols <= 0.05 * n_words"
        ),
    ),
    LabelingFunction(
        "plain_words",
        bad="n_words = 0 OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
        good="n_symbols + n_upper_words + n_repeat_words <= 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """Estimated labelling function accuracies and logistic regression feature weights."""

    accuracies: dict[str, float]
    weights: np.ndarray


def fit(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_texts: int = 16_000,
) -> QualityModel:
    """Train a quality model using only the ``text`` column.

    Labelling function accuracies are estimated on all rows. The classifier is trained on the
    ``max_training_texts`` distinct texts with the lowest hashes, so the sample is deduplicated and
    training is deterministic. Null text is treated as empty. Empty input produces all-zero weights.
    """
    text_hash = xxhash64("text").alias("text_hash")
    votes = array(*map(_vote, labellers)).alias("votes")
    signals = docs.select(text_hash, text_signals().alias("signals"))
    doc_votes = materialize(
        signals.select("text_hash", "signals.*").select("text_hash", votes)
    )

    # Collects at most 3 ** len(labellers) rows to the driver.
    patterns = doc_votes.groupBy("votes").count().orderBy("votes").collect()
    accuracies = estimate_accuracies(
        np.array([row["votes"] for row in patterns]).reshape(-1, len(labellers)),
        np.array([row["count"] for row in patterns]),
    )

    training_sample = materialize(_sample_by_lowest_hash(doc_votes, max_training_texts))
    labelled = (
        docs.select(text_hash, "text")
        .join(broadcast(training_sample), "text_hash")
        .dropDuplicates(["text_hash"])
        .select("text_hash", "text", _posterior("votes", accuracies).alias("label"))
    )
    weights = _train(labelled, n_fits=max(training_sample.count() // TEXTS_PER_FIT, 1))
    return QualityModel(
        {
            labeller.name: float(accuracy)
            for labeller, accuracy in zip(labellers, accuracies)
        },
        weights,
    )


def classify(docs: DataFrame, model: QualityModel, min_score: float = 0.5) -> DataFrame:
    """Add a ``quality_score`` in [0, 1] and a ``kept`` flag to every row, without a shuffle.

    Null texts and texts with no words score 0. The ``min_score`` threshold is inclusive.
    Identical texts get the same score. Existing columns with either name are overwritten.
    """
    score = apply_text_udf(
        partial(_score_batch, model.weights), "double", "text"
    ).alias("quality_score")
    prediction = struct(
        "quality_score", (col("quality_score") >= min_score).alias("kept")
    )
    return unpack_rows(
        pack_rows(docs, score).withColumn("verdict", prediction), "verdict"
    )


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labelling function accuracies, excluding abstentions, by EM on vote pattern counts.

    Votes are 1 (good), -1 (bad) or 0 (abstain). The class prior is fixed as uniform, because a
    fitted prior would treat a function that only casts negative votes as always wrong.
    """
    accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
    n_votes = counts @ (patterns != 0)
    while True:
        p_good = _sigmoid(patterns @ _log_odds(accuracies))
        n_correct = (counts * p_good) @ (patterns > 0) + (counts * (1 - p_good)) @ (
            patterns < 0
        )
        updated = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES)
        if np.allclose(updated, accuracies, rtol=0, atol=1e-9):
            return updated
        accuracies = updated


def _sample_by_lowest_hash(doc_votes: DataFrame, n_texts: int) -> DataFrame:
    """Select the ``n_texts`` distinct rows with the lowest text hashes.

    Hashes are uniformly distributed, so a threshold prefilters to about twice the sample size.
    A plain top-k would send ``n_texts`` rows from every partition to a single task.
    """
    n_distinct = doc_votes.agg(approx_count_distinct("text_hash")).first()[0]
    fraction = (2 * n_texts + 100) / max(n_distinct, 1)
    candidates = doc_votes.filter(
        col("text_hash") <= 2.0**64 * (fraction - 0.5)
    ).distinct()
    return candidates.orderBy("text_hash").limit(n_texts)


def _vote(labeller: LabelingFunction) -> Column:
    return when(expr(labeller.bad), -1).when(expr(labeller.good), 1).otherwise(0)


def _posterior(votes_col: str, accuracies: np.ndarray) -> Column:
    logit = sum(
        col(votes_col)[i] * log_odds
        for i, log_odds in enumerate(_log_odds(accuracies).tolist())
    )
    return 1 / (1 + exp(-logit))


def _train(labelled: DataFrame, n_fits: int) -> np.ndarray:
    """Fit one model per hash partition of the training data in parallel and average the weights."""
    features = apply_text_udf(
        _extract_feature_lists, "array<struct<feature int, value double>>", "text"
    )
    mean_weights = (
        labelled.select("text_hash", "label", features.alias("features"))
        .groupBy(pmod("text_hash", lit(n_fits)))
        .applyInArrow(_fit_partition, "feature bigint, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / n_fits).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(N_FEATURES, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return weights


def _fit_partition(part: pa.Table) -> pa.Table:
    """Fit a logistic regression to soft labels using Nesterov accelerated gradient descent."""
    part = part.sort_by("text_hash")
    feature_lists = part["features"].combine_chunks()
    labels = part["label"].to_numpy()
    doc_indices = feature_lists.value_parent_indices().to_numpy()
    feature_hashes, values = (
        field.to_numpy() for field in feature_lists.flatten().flatten()
    )
    unique_hashes, features = np.unique(feature_hashes, return_inverse=True)

    weights = lookahead = np.zeros(len(unique_hashes))
    for step in range(GRADIENT_STEPS):
        errors = (
            _sigmoid(np.bincount(doc_indices, lookahead[features] * values, len(part)))
            - labels
        )
        gradient = np.bincount(
            features, errors[doc_indices] * values, len(unique_hashes)
        ) / len(part)
        # Unit-norm feature vectors bound the loss curvature by 0.25, which sets the step size.
        previous = weights
        weights = lookahead - (gradient + L2_PENALTY * lookahead) / (0.25 + L2_PENALTY)
        lookahead = weights + step / (step + 3) * (weights - previous)
    return pa.table({"feature": unique_hashes.astype(np.int64), "weight": weights})


def _score_batch(weights: np.ndarray, texts: Sequence[bytes]) -> pa.Array:
    doc_indices, features, values = _extract_features(texts)
    scores = _sigmoid(np.bincount(doc_indices, weights[features] * values, len(texts)))
    return pa.array(
        np.where(np.bincount(doc_indices, minlength=len(texts)), scores, 0.0)
    )


def _extract_feature_lists(texts: Sequence[bytes]) -> pa.Array:
    doc_indices, features, values = _extract_features(texts)
    entries = pa.StructArray.from_arrays(
        [features.astype(np.int32), values], ["feature", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), entries
    )


def _extract_features(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse vectors in COO format: document indices, features and values.

    Each word contributes two hashed features: the word itself and its shape. The shape encodes the
    classes of its first and last characters and whether it is in a trigram repeated in its text.
    """
    words = Words(texts)
    char_classes = np.frombuffer(words.spaced.translate(_CHARACTER_CLASSES), np.uint8)
    first = char_classes[words.offsets[:-1]]
    last = char_classes[words.offsets[1:] - 2]
    is_repeated = in_repeated_trigram(words, words.numbered()[0])
    shapes = first.astype(np.uint64) << 16 | last.astype(np.uint64) << 8 | is_repeated
    hashes = np.stack([words.hashes(), shapes * _GOLDEN_RATIO]) >> (64 - FEATURE_BITS)
    entries, counts = np.unique(
        words.owners() * N_FEATURES + hashes.astype(np.int64), return_counts=True
    )
    doc_indices, features = np.divmod(entries, N_FEATURES)
    return (
        doc_indices,
        features,
        np.sqrt(counts / (len(hashes) * words.counts[doc_indices])),
    )


def _character_class(byte: int) -> int:
    character = bytes([byte])
    if character.isupper():
        return ord("A")
    if character.isdigit():
        return ord("0")
    return ord("a") if character.islower() or byte > 127 else byte


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


_CHARACTER_CLASSES = bytes(map(_character_class, range(256)))
# Multiplier for Fibonacci hashing.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
