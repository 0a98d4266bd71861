"""Cluster hosts by memory behaviour so that settings can be tuned per cluster."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from memtide.functions.records import memory_utilisation
from memtide.models.history import assemble_features
from memtide.operators.readings import FREE_MEMORY_SQL, get_free_memory_readings
from memtide.session import checkpointed
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_records

HOST_FEATURES = ("mean_utilisation", "sd_utilisation", "pressure_share")

# K-means can converge to a poor local optimum, so use the best of several initializations.
_KMEANS_STARTS = 3
_FIRST_ITERATIONS = 100


def compute_host_features(
    readings: DataFrame, min_readings: int = 20, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Compute ``HOST_FEATURES`` for each host with at least ``min_readings`` readings."""
    utilisation = memory_utilisation(settings.total_bytes)
    is_under_pressure = col("free_bytes") <= settings.pressure_bytes
    return (
        readings.groupBy("host")
        .agg(
            count("*").alias("readings"),
            avg(utilisation).alias("mean_utilisation"),
            stddev_pop(utilisation).alias("sd_utilisation"),
            (count_if(is_under_pressure) / count("*")).alias("pressure_share"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_hosts(hosts_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a k-means ``cluster_id`` from the unscaled features, numbered by ascending mean utilisation."""
    hosts_df = checkpointed(hosts_df)
    if hosts_df.isEmpty():
        return hosts_df.withColumn("cluster_id", lit(0))
    features_df = assemble_features(hosts_df, HOST_FEATURES)
    models = (
        _fit_until_converged(features_df, n_clusters, seed)
        for seed in range(_KMEANS_STARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = [
        struct(
            sum(
                (col(feature) - value) ** 2
                for feature, value in zip(HOST_FEATURES, centroid)
            ).alias("distance"),
            lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return hosts_df.withColumn("cluster_id", array_min(array(*distances))["number"])


def host_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's memory features and assign the host to one of four clusters."""
    return cluster_hosts(
        compute_host_features(get_free_memory_readings(read_records(spark, data_dir)))
    )


def _fit_until_converged(
    features_df: DataFrame, n_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means to convergence. Spark cannot resume a fit, so restart with a higher limit on hitting ``maxIter``."""
    max_iter = _FIRST_ITERATIONS
    while True:
        model = KMeans(k=n_clusters, seed=seed, maxIter=max_iter).fit(features_df)
        if model.summary.numIter < max_iter:
            return model
        max_iter *= 4


# Equivalent DuckDB SQL, used as the reference implementation in tests.

HOST_TRAITS_SQL = f"""
SELECT host, avg(share) AS mean_utilisation, stddev_pop(share) AS sd_utilisation,
    avg((free_bytes <= 5686245888)::INT) AS pressure_share
FROM (SELECT *, (135199723520 - free_bytes) / 135199723520 AS share FROM ({FREE_MEMORY_SQL}))
GROUP BY host HAVING count(*) >= 20
"""
