"""Anomaly scoring for orders that pass every validation rule but are still outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, struct, when

from plantlake.ml.orders import UNLIMITED_PLAN
from plantlake.operators.joins import join_lookups
from plantlake.operators.ordered import (
    count_before,
    sort_for_running_aggregates,
    with_running_aggregates,
)
from plantlake.session import materialize

# Features used to compare orders. Ratios are log-transformed to make them roughly symmetric, with
# add-one smoothing so that zero output or zero duration gives an extreme but defined value.
# A feature is null when its inputs are missing, such as for an order that is open or has no plan.
_MINUTES = "(duree_of_min + 1)"
_PIECES = "(qte_produite + 1D)"
_HAS_PLAN = f"qte_prevue > 0 AND qte_prevue < {UNLIMITED_PLAN} AND date_fin IS NOT NULL"
ANOMALY_FEATURES = {
    "minutes_per_piece": f"ln({_MINUTES} / {_PIECES})",
    "output_to_plan": f"if({_HAS_PLAN}, ln({_PIECES} / (qte_prevue + 1)), NULL)",
    "scrap_rate": "ln(0.1 + taux_rebut_pct)",
    "stopped_share": f"ln(0.05 + duree_arrets_totale_min / {_MINUTES})",
    "stops_per_hour": f"ln(0.2 + 60 * nb_arrets / {_MINUTES})",
    "availability": "disponibilite_pct",
    "performance": "performance_pct",
}

# Values are clipped to this many standard deviations when estimating the product baselines.
CLIP = 3

# Pseudo-count of average orders that shrinks each product's mean toward the global mean.
PRIOR_ORDERS = 3


def score_orders(orders: DataFrame) -> DataFrame:
    """Rank orders (one row each) by how far their features deviate from their product's mean.

    Deviations are measured in standard deviations. ``anomaly_score`` is the L2 norm of an order's
    deviations, and ``top_trait`` names the feature that deviates most. An order whose features are
    all null scores 0. Rank 1 is the most anomalous.
    """
    order_cols = ["code_of", "machine", "produit"]
    stack_args = ", ".join(
        f"'{name}', CAST({sql} AS decimal(16,6))"
        for name, sql in ANOMALY_FEATURES.items()
    )
    feature_values = materialize(
        orders.selectExpr(
            *order_cols,
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (trait, value)",
        )
    )
    deviations = _standardize_by_product(
        _standardize(feature_values, _compute_moments(feature_values))
    )
    scores = deviations.groupBy(*order_cols).agg(
        expr("sqrt(coalesce(sum(value * value), 0)) AS anomaly_score"),
        expr("max(if(value IS NULL, NULL, struct(abs(value), trait, value))) AS top"),
    )
    ranked = with_running_aggregates(
        sort_for_running_aggregates(scores, desc("anomaly_score"), "code_of"),
        [],
        above=count_before(),
    )
    return ranked.selectExpr(
        *order_cols,
        "above + 1 AS anomaly_rank",
        "anomaly_score",
        "top.trait AS top_trait",
        "double(top.value) AS top_deviation",
    )


def _standardize_by_product(df: DataFrame) -> DataFrame:
    """Center z-scores on their product's smoothed mean and scale by the residual standard deviation."""
    df = df.withColumn("peers", struct("trait", "produit"))
    clipped = expr(
        f"CAST(if(abs(value) > {CLIP}, sign(value) * {CLIP}, value) AS decimal(8,6))"
    )
    sums = df.groupBy("peers").agg(
        count("value").alias("n"),
        F.sum(clipped).alias("total"),
        F.sum(clipped * clipped).alias("squares"),
    )
    smoothed_mean = expr(f"CAST(total / (n + {PRIOR_ORDERS}) AS decimal(8,6))")
    product_stats = materialize(sums.withColumn("norm", smoothed_mean))
    variance = "try_divide(sum(squares - 2 * norm * total + n * norm * norm), sum(n))"
    moments = product_stats.groupBy("peers.trait").agg(
        lit(0.0), expr(f"sqrt(greatest({variance}, 0))")
    )
    residuals = join_lookups(df, "code_of", peers=product_stats.select("peers", "norm"))
    return _standardize(residuals.withColumn("value", expr("value - norm")), moments)


def _compute_moments(df: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation from exact decimal sums."""
    variance = "double(avg(value * value)) - pow(avg(value), 2)"
    return df.groupBy("trait").agg(avg("value"), expr(f"sqrt(greatest({variance}, 0))"))


def _standardize(df: DataFrame, moments: DataFrame) -> DataFrame:
    """Convert ``value`` to a z-score using the (feature, mean, stddev) rows of ``moments``."""
    scaled = lit(None)
    for feature, mean, stddev in moments.collect():
        if stddev is not None and stddev > 1e-4:
            z_score = (col("value") - float(mean)) / stddev
            scaled = when(col("trait") == feature, z_score).otherwise(scaled)
    return df.withColumn("value", scaled.cast("decimal(18,6)"))
