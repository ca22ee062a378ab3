"""Cluster machines by their OEE loss profile: downtime, reduced speed or scrap."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, stddev_pop

from plantlake.functions.numbers import mean
from plantlake.session import run_concurrently, materialize

LOSS_FACTORS = ("disponibilite", "performance", "qualite")
MEANS = tuple(f"{factor}_mean" for factor in LOSS_FACTORS)

# k-means can converge to a poor local optimum, so it is run with several seeds.
SEEDS = (1, 2, 3)
# MLlib requires an iteration limit. Use the maximum so that k-means runs until convergence.
MAX_ITERATIONS = 2**31 - 1
MACHINES_PER_TASK = 500_000

# A standard deviation below this is floating-point noise on a constant feature.
MIN_STDDEV = 1e-9


def build_loss_profiles(orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Average availability, performance and quality for machines with enough orders having all three."""
    rated_orders = orders.dropna(subset=[f"{factor}_pct" for factor in LOSS_FACTORS])
    profiles = rated_orders.groupBy("machine").agg(
        count("*").alias("n_orders"),
        *(mean(f"{factor}_pct").alias(f"{factor}_mean") for factor in LOSS_FACTORS),
    )
    return profiles.filter(col("n_orders") >= min_orders)


def cluster_machines(profiles: DataFrame, groups: int = 4) -> DataFrame:
    """Add ``cluster_id`` using k-means on the standardized means. Cluster 0 has the lowest availability."""
    profiles = materialize(profiles)
    # MLlib fails when k exceeds the number of distinct points.
    groups = (
        profiles.select(*(F.round(name, 6) for name in MEANS))
        .distinct()
        .limit(groups)
        .count()
    )
    if groups < 2:
        return profiles.withColumn("cluster_id", lit(0))

    moments = profiles.agg(count("*"), *(array(F.avg(m), stddev_pop(m)) for m in MEANS))
    n_machines, *feature_stats = moments.first()
    standardized = [
        (
            (col(name) - round(avg, 9)) / round(stddev, 9)
            if stddev >= MIN_STDDEV
            else lit(0.0)
        )
        for name, (avg, stddev) in zip(MEANS, feature_stats)
    ]
    # Initialization samples each partition, so partitioning and row order must depend only on the machines.
    points = (
        profiles.repartition(4 + n_machines // MACHINES_PER_TASK, "machine")
        .sortWithinPartitions("machine")
        .withColumn("features", array_to_vector(array(*standardized)))
    )
    params = {"k": groups, "initSteps": groups, "maxIter": MAX_ITERATIONS, "tol": 1e-3}
    fit_jobs = [partial(KMeans(seed=seed, **params).fit, points) for seed in SEEDS]
    models = run_concurrently(points.sparkSession, fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    centroid_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster_id = centroid_ranks[col("prediction")].alias("cluster_id")
    return best_model.transform(points).select(*profiles.columns, cluster_id)


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's machine count and its centroid in percent."""
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("n_machines"), *(F.avg(name).alias(name) for name in MEANS)
    )
