"""K-means clustering of zones by their daily congestion profile."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.measures import fixed_point_mean
from roadflow.operators.forecasts import with_plausible_congestion
from roadflow.operators.kpis import mean_congestion, reading_total_aggs
from roadflow.session import materialize

_HOURS = 24
_ZONE_COLUMNS = ("zone", "readings", "avg_congestion")


def daily_profiles(readings: DataFrame, min_readings: int = 100) -> DataFrame:
    """Compute each zone's ``profile``: its mean congestion by hour of day, minus its overall mean.

    Mean-centering isolates the shape of the daily curve. Hours with no readings are imputed with the zone mean.
    """
    zones = (
        with_plausible_congestion(readings)
        .groupBy("zone", F.hour("event_time").alias("hour"))
        .agg(*reading_total_aggs())
        .groupBy("zone")
        .agg(
            F.sum("readings").alias("readings"),
            fixed_point_mean(F.sum("congestion_units"), F.sum("readings")).alias(
                "avg_congestion"
            ),
            F.map_from_entries(
                F.collect_list(F.struct("hour", mean_congestion()))
            ).alias("by_hour"),
        )
        .filter(F.col("readings") >= min_readings)
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(_HOURS - 1)),
        lambda hour: F.coalesce(
            F.try_element_at("by_hour", hour) - F.col("avg_congestion"), F.lit(0.0)
        ),
    )
    return zones.select(*_ZONE_COLUMNS, profile.alias("profile"))


def cluster_zones(
    readings: DataFrame, num_clusters: int = 5, num_restarts: int = 8
) -> DataFrame:
    """Assign each zone to a ``cluster`` of similar profiles, with its ``distance`` from the centroid.

    K-means converges to a local optimum, so ``num_restarts`` models are fitted in parallel and the best is kept.
    """
    profiles = materialize(
        daily_profiles(readings)
        .withColumn("features", array_to_vector("profile"))
        .orderBy("zone")
    )
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.select(
            *_ZONE_COLUMNS, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    @inheritable_thread_target(readings.sparkSession)
    def fit_kmeans(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=0.0,
            maxIter=100,
            solver="row",
            predictionCol="cluster",
        ).fit(profiles)
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        ), model

    # Select the model with the fewest empty clusters, breaking ties by the lowest training cost.
    with ThreadPoolExecutor(num_restarts) as pool:
        _, best_model = min(
            pool.map(fit_kmeans, range(num_restarts)), key=lambda result: result[0]
        )

    assignments = best_model.transform(profiles)
    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in range(_HOURS)])
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        *_ZONE_COLUMNS, "cluster", distance.alias("distance")
    )
