"""Resample sources to target mixture weights, using only built-in Spark functions.

Each source is allocated a share of the size budget. It contributes as many full epochs as fit, and
the remainder is filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006):
each document's sampling key is an exponential variate divided by its quality, and documents are
selected in ascending key order until their cumulative size fills the remainder.

Only narrow rows are sorted, and a large source spans many tasks. The result is one cutoff per
source, which is applied with a lookup join so that the document text is not shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plantlake.llm.columns import pack_rows, text_or_empty, word_count
from plantlake.operators.joins import join_lookups
from plantlake.operators.ordered import (
    count_before,
    sort_for_running_aggregates,
    with_running_aggregates,
    sum_before,
)
from plantlake.session import materialize

MIN_QUALITY = 1e-3


def prose_share() -> Column:
    """Estimate quality cheaply as the fraction of bytes that are not capitals, digits or symbols."""
    text = text_or_empty()
    prose = regexp_replace(text, r"[A-Z0-9!#$%&*<>|]+", "")
    return try_divide(octet_length(prose), octet_length(text))


@dataclass(frozen=True)
class Mix:
    """Configuration for a data mixture.

    ``weights``     mapping of source to weight, with 0 for unlisted sources; or a sequence assigned
                    round-robin to the sources in code point order, nulls last
    ``budget``      target output size, as a multiple of the corpus size
    ``max_epochs``  caps a source's target at this multiple of its size; the excess is redistributed
                    to the other sources by weight
    ``size``        returns the document size expression, such as a word or token count
    ``quality``     returns the expression used as each document's sampling weight
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    size: Callable[[], Column] = word_count
    quality: Callable[[], Column] = prose_share
    seed: int = 0


def allocate_samples(docs: DataFrame, mix: Mix) -> DataFrame:
    """Compute each document's contribution to the mixture, with one output row per input row.

    Returns ``doc_id``, ``size``, the per-source ``source_size`` and ``target``, ``taken``,
    ``source`` and ``copies``. Documents are never split, so a source deviates from its target by at
    most half a document. Sampling is deterministic. A null text or size counts as size 0, null
    sources form their own group, and quality is clamped to at least ``MIN_QUALITY``, including when
    null. Rows with the same id and text share a sampling key and are sampled together. Other
    columns are ignored, and empty input produces empty output.
    """
    sampling_rows = _prepare_sampling_rows(docs, mix)
    return (
        _with_copy_counts(sampling_rows, _build_sampling_plan(sampling_rows, mix))
        .withColumn("taken", expr("size * copies"))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "group.source", "copies"
        )
    )


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of ``docs`` unchanged, as many times as :func:`allocate_samples` specifies."""
    rows = _with_copy_counts(
        pack_rows(docs, _source_join_key(), _sampling_hash(mix)),
        _build_sampling_plan(_prepare_sampling_rows(docs, mix), mix),
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return rows.select("row", repeats).select("row.*")


def _prepare_sampling_rows(docs: DataFrame, mix: Mix) -> DataFrame:
    size = coalesce(mix.size().cast("bigint"), lit(0)).alias("size")
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        docs.select("doc_id", _source_join_key(), size, _sampling_hash(mix), row_id)
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("group")


def _sampling_hash(mix: Mix) -> Column:
    """Derive the sampling key from a document hash so that task retries are deterministic."""
    bits = shiftrightunsigned(xxhash64(lit(mix.seed), "doc_id", "text"), 12)
    uniform = (bits + 0.5) / 2.0**52
    return (-ln(uniform) / greatest(mix.quality(), lit(MIN_QUALITY))).alias("draw")


def _build_sampling_plan(sampling_rows: DataFrame, mix: Mix) -> DataFrame:
    """Compute each source's target size, full ``epochs`` and inclusive sampling key cutoff."""
    source_sizes = materialize(
        sampling_rows.groupBy("group").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(
        _with_targets(_with_weights(source_sizes, mix.weights), mix)
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", expr("target - epochs * source_size"))
    )
    candidates = join_lookups(sampling_rows, "draw", group=targets).filter("rest > 0")
    # Break ties by row id so that duplicate rows, which share a sampling key, can span partitions.
    sorted_candidates = sort_for_running_aggregates(
        candidates.select("group", "draw", "size", "rest", "row"),
        "group.source",
        "draw",
        "row",
    )
    cutoffs = (
        with_running_aggregates(sorted_candidates, ["group"], before=sum_before("size"))
        .filter("before + size / 2 < rest")
        .groupBy("group")
        .agg(F.max("draw").alias("cutoff"))
    )
    return materialize(targets.join(cutoffs, "group", "left"))


def _with_copy_counts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    copies = expr("epochs + if(draw <= cutoff, 1, 0)")
    return join_lookups(rows, "draw", group=plan).withColumn("copies", copies)


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("group.source")
    if isinstance(weights, Mapping):
        cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return source_sizes.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running_aggregates(
        sort_for_running_aggregates(source_sizes, source.asc_nulls_last()),
        [],
        rank=count_before(),
    )
    weight = lit([float(value) for value in weights])[col("rank") % len(weights)]
    return materialize(ranked.select(*source_sizes.columns, weight.alias("weight")))


def _with_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``min(cap, scale * weight)``.

    As the common scale grows, sources reach their caps in order of ``cap / weight``. Assuming the
    first k sources are capped gives a lower bound on the scale that is exact for some k, so the
    scale is the maximum over all k.
    """
    cap = (col("source_size") * mix.max_epochs).cast("double")
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    sorted_sources = sort_for_running_aggregates(
        sources.filter("weight > 0"), cap / col("weight"), "group"
    )
    running_totals = with_running_aggregates(
        sorted_sources, [], capped=sum_before(cap), capped_weight=sum_before("weight")
    )
    remaining_budget = lit(total_size) * float(mix.budget) - col("capped")
    remaining_weight = lit(total_weight) - col("capped_weight")
    scale = (
        running_totals.agg(
            F.max(try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least(cap, scale * col("weight"))
    return sources.select("group", "source_size", target.alias("target"))
