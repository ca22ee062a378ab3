"""Changeover duration statistics and graph analysis of work order sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from plantlake.functions.numbers import MINUTES_TOTAL
from plantlake.functions.text import product_code
from plantlake.operators.components import connected_components
from plantlake.operators.joins import join_lookups
from plantlake.operators.ordered import (
    sort_for_running_aggregates,
    with_running_aggregates,
    sum_before,
)
from plantlake.operators.paths import compute_distance_from_roots


def summarize_by_product_pair(changeovers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the changeover count and total, exact median and maximum minutes per product pair.

    The median is computed from each pair's histogram, so no task holds all the values of a pair.
    """
    product_lookup = orders.select("code_of", product_code("produit"))
    enriched_df = join_lookups(
        changeovers,
        "source_id",
        of_precedent=product_lookup.toDF("of_precedent", "from_code"),
        of_suivant=product_lookup.toDF("of_suivant", "to_code"),
    ).dropna(subset=["from_code", "to_code"])
    histogram = enriched_df.groupBy(
        struct("from_code", "to_code").alias("pair"), "duree_min"
    ).agg(count("*").alias("n_rows"), count("duree_min").alias("n_values"))

    sorted_df = sort_for_running_aggregates(histogram, "pair", "duree_min")
    pair_counts = sorted_df.groupBy("pair").agg(F.sum("n_values").alias("n"))
    with_pair_counts = join_lookups(sorted_df, "duree_min", pair=pair_counts)
    ranked_df = with_running_aggregates(
        with_pair_counts, ["pair"], below=sum_before("n_values")
    )
    lower_median, upper_median = (
        f"min(if(below + n_values >= {rank}, duree_min, NULL))"
        for rank in ("(n + 1) div 2", "n div 2 + 1")
    )
    metrics = {
        "n_changeovers": F.sum("n_rows"),
        "total_min": expr("sum(duree_min * n_values)").cast(MINUTES_TOTAL),
        "median_min": expr(f"double({lower_median} + {upper_median}) / 2"),
        "max_min": F.max("duree_min"),
    }
    per_pair = ranked_df.groupBy("pair").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return per_pair.select("pair.*", *metrics)


def find_campaigns(changeovers: DataFrame) -> DataFrame:
    """Group orders connected by changeovers into campaigns, identified by their smallest order code."""
    # A sequence runs on one machine, so this sort puts nearly all of its edges in one batch.
    sort_keys = ["machine", "date_debut", "source_id"]
    clustered_df = changeovers.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return connected_components(_build_edges(clustered_df)).selectExpr(
        "node AS code_of", "component AS campaign_id", "size AS campaign_size"
    )


def compute_sequence_depth(changeovers: DataFrame) -> DataFrame:
    """Return each order's nearest upstream root order and the number of changeovers between them."""
    return compute_distance_from_roots(_build_edges(changeovers)).selectExpr(
        "node AS code_of", "int(distance) AS depth", "head AS head_code_of"
    )


def _build_edges(changeovers: DataFrame) -> DataFrame:
    edges = changeovers.selectExpr("of_precedent AS src", "of_suivant AS dst")
    return edges.filter("src <> '' AND dst <> ''")
