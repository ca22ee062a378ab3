"""Quality rules with adaptive thresholds per language and source.

German has longer words than English, and a maths forum more symbols than a newspaper, so fixed
thresholds do not generalise. A document fails a rule when it is far outside the interquartile range
(IQR) of its language and source. Unlike a percentile cutoff, this rejects nothing if there are no
outliers.

Quartiles are estimated from logarithmic histograms (Masson, Rim and Lee, "DDSketch", 2019). These
merge by addition, so tasks pre-aggregate even the largest source, small groups fall back to their
language's merged sketch, and the result is independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    max_by,
    struct,
    when,
)

from plantlake.llm.columns import pack_rows
from plantlake.llm.signals import text_signals
from plantlake.operators.joins import join_lookups
from plantlake.session import materialize

# Rejects documents that are too short or too repetitive, regardless of source.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Bucket boundaries grow by 2%, which limits a sketch to about 2,000 buckets.
BUCKET_GROWTH = 1.02
ZERO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """An outlier check on a metric, defined as a SQL expression over :func:`text_signals`.

    High outliers fail, as do low ones if ``also_low`` is set. ``min_spread`` is a floor on the IQR.
    Without it, a single symbol would fail a document in a source where most documents have none.
    """

    name: str
    measure: str
    min_spread: float
    also_low: bool = False


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 0.5, also_low=True),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    Rule("capitals", "try_divide(n_upper_words, n_words)", 0.08),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    Rule("repetition", "try_divide(n_repeat_words, n_words)", 0.12),
)


@dataclass(frozen=True)
class Policy:
    """Outlier detection settings. Cutoffs are ``reach`` times the IQR beyond a group's quartiles.

    Groups with fewer than ``min_documents`` documents fall back to their language's quartiles, or
    to the corpus-wide quartiles if the language is also too small.
    """

    rules: Sequence[Rule] = RULES
    reach: float = 3.0
    min_documents: int = 100


DEFAULT_POLICY = Policy()


def evaluate_quality(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute quality signals and rule results, with one output row per input row.

    Returns ``doc_id``, ``lang``, ``source``, the counts from :func:`text_signals`, ``base_failed``,
    ``failed_rules`` and ``kept``. Null text has no words and fails the base rule. A null language
    or source forms its own group. Values equal to a cutoff pass. Duplicate rows each count towards
    the quartiles and get the same result. Other columns are ignored, and empty input produces
    empty output.
    """
    signals = materialize(_compute_signals(docs, "doc_id", "lang", "source"))
    joined = join_lookups(
        signals.select("*", _group_join_key()),
        "doc_id",
        group=_compute_cutoffs(signals, policy),
    )
    return _with_quality_flags(joined, policy).drop("group", "cutoffs")


def drop_rejected(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged.

    Signals are computed twice: once to build the sketches and once to apply the rules. This avoids
    shuffling the text, which is joined only to the cutoffs rather than to a per-document table.
    """
    cutoffs = _compute_cutoffs(_compute_signals(docs, "lang", "source"), policy)
    joined = join_lookups(
        pack_rows(docs, _group_join_key()), "row.doc_id", group=cutoffs
    )
    signals = _compute_signals(joined, "row", "cutoffs", text="row.text")
    return _with_quality_flags(signals, policy).filter("kept").select("row.*")


def build_sketches(signals: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count documents with at least one word by ``lang``, ``source``, ``rule`` and ``bucket``.

    Sketches from different corpora or days can be merged with a union.
    """
    rule_names = lit([rule.name for rule in rules])
    metrics = map_from_arrays(
        rule_names, array(*(expr(rule.measure) for rule in rules))
    )
    bucket = ceil(log(BUCKET_GROWTH, greatest("value", lit(ZERO_TOLERANCE))))
    return (
        signals.filter("n_words > 0")
        .select("lang", "source", explode(metrics).alias("rule", "value"))
        .groupBy("lang", "source", "rule", bucket.alias("bucket"))
        .agg(count("*").alias("n_docs"))
    )


def compute_thresholds(
    sketches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``cutoffs`` per ``lang`` and ``source``, with ``low`` and ``high`` bounds per rule."""
    scoped_sketches = sketches.withColumn("scope", explode(_scopes()))
    candidate_scopes = scoped_sketches.select("lang", "source", "scope").distinct()
    group_quartiles = (
        join_lookups(
            candidate_scopes,
            _group_join_key(),
            scope=materialize(_compute_quartiles(scoped_sketches)),
        )
        .filter(f"n_docs >= {policy.min_documents} OR scope.detail = 0")
        .groupBy("lang", "source")
        .agg(max_by("quartiles", "scope.detail").alias("quartiles"))
    )

    def build_cutoffs(rule: Rule) -> Column:
        quartiles = col("quartiles")[rule.name]
        q1, q3 = quartiles["lower"], quartiles["upper"]
        margin = policy.reach * greatest(q3 - q1, lit(rule.min_spread))
        low = q1 - margin if rule.also_low else lit(float("-inf"))
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    return group_quartiles.select(
        "lang", "source", struct(*map(build_cutoffs, policy.rules)).alias("cutoffs")
    )


def _compute_signals(docs: DataFrame, *keep_cols: str, text: str = "text") -> DataFrame:
    return docs.select(*keep_cols, text_signals(text).alias("signals")).select(
        *keep_cols, "signals.*"
    )


def _compute_cutoffs(signals: DataFrame, policy: Policy) -> DataFrame:
    thresholds = compute_thresholds(
        materialize(build_sketches(signals, policy.rules)), policy
    )
    return materialize(thresholds.select(_group_join_key(), "cutoffs"))


def _with_quality_flags(signals: DataFrame, policy: Policy) -> DataFrame:
    def name_if_failed(rule: Rule) -> Column:
        cutoffs = col("cutoffs")[rule.name]
        return when(
            ~expr(rule.measure).between(cutoffs["low"], cutoffs["high"]), rule.name
        )

    failure_cols = {
        "base_failed": expr(BASE_FAILURE_CONDITION),
        "failed_rules": array_compact(array(*map(name_if_failed, policy.rules))),
    }
    passes_all_rules = expr("NOT base_failed AND size(failed_rules) = 0")
    return signals.withColumns(failure_cols).withColumn("kept", passes_all_rules)


def _compute_quartiles(scoped_sketches: DataFrame) -> DataFrame:
    """Merge sketches by scope and return each scope's document count and per-rule quartiles."""
    merged = scoped_sketches.groupBy("scope", "rule", "bucket").agg(
        F.sum("n_docs").alias("n_docs")
    )
    sketch_window = Window.partitionBy("scope", "rule")
    cdf = F.sum("n_docs").over(sketch_window.orderBy("bucket")) / F.sum("n_docs").over(
        sketch_window
    )
    bucket_value = F.pow(lit(BUCKET_GROWTH), "bucket") * 2 / (1 + BUCKET_GROWTH)
    quartiles = struct(
        F.min(when(col("share") >= 0.25, bucket_value)).alias("lower"),
        F.min(when(col("share") >= 0.75, bucket_value)).alias("upper"),
    )
    return (
        merged.withColumn("share", cdf)
        .groupBy("scope", "rule")
        .agg(F.sum("n_docs").alias("n_docs"), quartiles.alias("quartiles"))
        .groupBy("scope")
        .agg(
            F.max("n_docs").alias("n_docs"),
            map_from_entries(collect_list(struct("rule", "quartiles"))).alias(
                "quartiles"
            ),
        )
    )


def _scopes() -> Column:
    """Return a row's rollup levels by increasing ``detail``: corpus, language, (language, source)."""
    return array(
        *(
            struct(
                lit(level).alias("detail"),
                when(lit(level >= 1), col("lang")).alias("lang"),
                when(lit(level >= 2), col("source")).alias("source"),
            )
            for level in range(3)
        )
    )


def _group_join_key() -> Column:
    """Wrap ``lang`` and ``source`` in a struct to make a null-safe composite join key."""
    return struct("lang", "source").alias("group")
