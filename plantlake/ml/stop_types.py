"""Suggest the type of a stop from its reason, machine and duration.

The model is a lookup table of the most frequent type in each context, backing off from the exact
text and duration band to all stops. Each stop uses the most specific context with enough support.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from plantlake.functions.text import is_not_blank
from plantlake.functions.times import timestamp_literal
from plantlake.ml.evaluation import Backtest, record_evaluation
from plantlake.operators.joins import join_lookups
from plantlake.operators.sets import union_all
from plantlake.session import materialize
from plantlake.sources.folders import Folder

INPUTS = ("motif", "machine", "duree_min")

# Normalize the reason: operators add free-text notes after a colon and vary case and whitespace.
_REASON = r"btrim(lower(substring_index(motif, ':', 1)), ' \t\r\n\u00a0')"
_DURATION_BAND = "floor(1.5 * log2(1 + abs(duree_min)))"

# Key expressions and minimum support (number of stops) for each context, most specific first.
CONTEXTS = {
    "whole_text_and_duration": (("trim(motif)", _DURATION_BAND), 10),
    "reason_and_duration": ((_REASON, _DURATION_BAND), 5),
    "reason": ((_REASON,), 1),
    "machine_and_duration": (("trim(machine)", _DURATION_BAND), 20),
    "any_stop": ((), 1),
}


def fit(training: DataFrame) -> DataFrame:
    """Build the lookup table of suggested type and confidence per ``context`` and ``context_key``."""
    contexts = array(
        *(
            struct(
                lit(name).alias("context"),
                _context_key(name),
                lit(min_support).alias("needed"),
            )
            for name, (_, min_support) in CONTEXTS.items()
        )
    )
    context_cols = ["context", "context_key", "needed"]
    exploded = training.select("type_arret", inline(contexts))
    counts = exploded.groupBy(*context_cols, "type_arret").count()
    top_types = counts.groupBy(*context_cols).agg(
        expr("min(struct(-count, type_arret)).type_arret AS suggested_type"),
        # Add one to the denominator so that a context seen only once does not get 100% confidence.
        expr("max(count) / (sum(count) + 1) AS confidence"),
        expr("sum(count) AS support"),
    )
    return top_types.filter("support >= needed").drop("needed")


def suggest_stop_types(stops: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_type`` and ``confidence``. Returns no rows if the model had no training data."""
    *specific_contexts, fallback_context = CONTEXTS
    suggestion = struct("suggested_type", "confidence")
    fallback = (
        model.filter(col("context") == fallback_context).select(suggestion).scalar()
    )
    lookups = {
        f"{name}_key": model.filter(col("context") == name).select(
            col("context_key").alias(f"{name}_key"), suggestion.alias(name)
        )
        for name in specific_contexts
    }
    keyed = stops.withColumns(
        {f"{name}_key": _context_key(name) for name in specific_contexts}
    )
    joined = join_lookups(keyed, "source_id", **lookups).withColumn(
        "best", coalesce(*specific_contexts, fallback)
    )
    return joined.filter("best IS NOT NULL").select(*stops.columns, "best.*")


def backtest(
    staged: DataFrame, bronze: DataFrame, cutoff: datetime, folder: Folder
) -> Backtest:
    """Train on valid stops before the cutoff, then score the later ones and all unlabeled stops."""
    is_before_cutoff = col("date_debut") < timestamp_literal(cutoff)
    model = (folder / "contexts").store(fit(staged.filter(is_before_cutoff)))
    test_stops = staged.filter(~is_before_cutoff).selectExpr(
        "source_id", "'test' AS subset", "type_arret AS actual_type", *INPUTS
    )
    unlabeled_stops = bronze.filter(~is_not_blank("type_arret")).selectExpr(
        "_id AS source_id", "'missing' AS subset", *INPUTS
    )
    scored = materialize(
        suggest_stop_types(union_all([test_stops, unlabeled_stops]), model).drop(
            *INPUTS
        )
    )

    majority_class = (
        model.filter("context = 'any_stop'").agg(F.min("suggested_type")).first()[0]
    )
    actual = col("actual_type")
    metrics = scored.filter("subset = 'test'").agg(
        avg((actual == col("suggested_type")).cast("int")).alias("value"),
        avg((actual == lit(majority_class)).cast("int")).alias("baseline"),
        count("*").alias("n_test"),
    )
    return Backtest(scored, record_evaluation(metrics, "stop_type", "accuracy", folder))


def _context_key(context: str) -> Column:
    key_exprs, _ = CONTEXTS[context]
    return xxhash64(lit(context), *map(expr, key_exprs)).alias("context_key")
