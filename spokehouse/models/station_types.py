"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from spokehouse.functions.dates import hour_of_day
from spokehouse.operators.rows import all_not_null
from spokehouse.schemas import TRIPS
from spokehouse.session import checkpoint, run_concurrently
from spokehouse.sources.snapshot import read_input

# k-means only converges to a local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)


def hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return each station's ``n_trips`` and ``profile``, its share of departures per UTC hour."""
    hourly_counts = map_from_entries(collect_list(struct("hour", "count")))
    hourly_shares = transform(
        sequence(lit(0), lit(23)),
        lambda hour: zeroifnull(try_element_at("hours", hour)) / col("n_trips"),
    )
    return (
        trips.filter(all_not_null("start_time", "start_station_id"))
        .withColumns(
            {"station_id": col("start_station_id"), "hour": hour_of_day("start_time")}
        )
        .groupBy("station_id", "hour")
        .count()
        .groupBy("station_id")
        .agg(F.sum("count").alias("n_trips"), hourly_counts.alias("hours"))
        .filter(col("n_trips") >= min_trips)
        .select("station_id", "n_trips", hourly_shares.alias("profile"))
    )


def cluster_stations(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Return each station's k-means ``cluster`` and its Euclidean ``distance`` to the centroid."""
    profiles = checkpoint(hourly_profiles(trips, min_trips))
    n_clusters = profiles.select("profile").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)}).drop(
            "profile"
        )
    points = profiles.withColumn("features", array_to_vector(col("profile")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, tol=0, maxIter=500, predictionCol="cluster"
        ).fit(points)

    def model_selection_key(model: KMeansModel) -> tuple[int, float]:
        return -sum(map(bool, model.summary.clusterSizes)), model.summary.trainingCost

    model = min(
        run_concurrently(trips.sparkSession, fit, SEEDS), key=model_selection_key
    )
    centroids = array([lit(centroid) for centroid in model.clusterCenters()])
    squared_diffs = zip_with(
        "profile", centroids[col("cluster")], lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    clustered = model.transform(points)
    return clustered.select(
        "station_id", "n_trips", "cluster", distance.alias("distance")
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profiles."""
    return cluster_stations(read_input(spark, data_dir, TRIPS))
