"""Station rankings, clusters and travel times derived from the graph of one-way trips.

Trips are read once and aggregated by route, so the iterative algorithms only process routes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, min_by, struct, when

from spokehouse.network.flows import count_routes
from spokehouse.operators.communities import find_communities
from spokehouse.operators.graphs import (
    get_nodes,
    page_rank,
    label_pointer_components,
    shortest_paths,
)
from spokehouse.operators.ordered import median_bounds_from_counts
from spokehouse.plans.trips import ROUTE, with_route
from spokehouse.schemas import TRIPS
from spokehouse.session import checkpoint
from spokehouse.sources.snapshot import read_input


def _is_one_way() -> Column:
    return col("src") != col("dst")


def _route_edges(trips: DataFrame) -> DataFrame:
    return count_routes(trips).toDF("src", "dst", "weight")


def _label_groups(members: DataFrame, label_col: str, output_col: str) -> DataFrame:
    """Add each group's minimum node ID as ``output_col`` and its size as ``n_stations``."""
    groups = members.groupBy(label_col).agg(
        F.min("node").alias(output_col), count("*").alias("n_stations")
    )
    return members.join(groups, label_col).drop(label_col)


def rank_stations(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each station's one-way arrival count and its PageRank, weighted by trip count."""
    edges = checkpoint(_route_edges(trips).filter(_is_one_way()))
    arrivals = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("n_arrivals")
    )
    return (
        page_rank(edges, damping)
        .join(arrivals, "node", "left")
        .select(col("node").alias("station_id"), "n_arrivals", "score")
        .fillna(0, "n_arrivals")
    )


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank to show where one-way trips tend to move bikes."""
    return rank_stations(read_input(spark, data_dir, TRIPS))


def find_catchments(trips: DataFrame) -> DataFrame:
    """Link each station to its most frequent destination and label the connected components."""
    edges = checkpoint(_route_edges(trips).filter(_is_one_way()))
    destinations = edges.groupBy(col("src").alias("node")).agg(
        min_by("dst", struct(-col("weight"), "dst")).alias("main_destination")
    )
    stations = get_nodes(edges).join(destinations, "node", "left")
    pointers = stations.withColumn("next", coalesce("main_destination", "node"))
    members = label_pointer_components(pointers)
    catchments = _label_groups(members, "component", "catchment_id")
    return stations.join(catchments, "node").withColumnRenamed("node", "station_id")


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas by following each one's main destination."""
    return find_catchments(read_input(spark, data_dir, TRIPS))


def travel_times(trips: DataFrame) -> DataFrame:
    """Return shortest-path minutes from the busiest station, using median route durations."""
    durations = checkpoint(
        with_route(trips.filter(col("duration_minutes") > 0))
        .groupBy(*ROUTE, "duration_minutes")
        .count()
        .toDF("src", "dst", "minutes", "count")
        .filter(_is_one_way())
    )
    departures = durations.groupBy(col("src").alias("node")).agg(
        F.sum("count").alias("n_trips")
    )
    origin = checkpoint(
        departures.orderBy(desc("n_trips"), "node").limit(1).select("node")
    )
    routes = median_bounds_from_counts(durations, ["src", "dst"], "minutes")
    return shortest_paths(routes.withColumnRenamed("lower", "weight"), origin).select(
        col("node").alias("station_id"),
        origin.scalar().alias("origin_id"),
        col("distance").alias("minutes"),
    )


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest riding time from the busiest station to every station it can reach."""
    return travel_times(read_input(spark, data_dir, TRIPS))


def find_districts(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each station's district, identified by its minimum station ID, and the district size.

    ``n_departures`` counts the station's one-way trips and ``n_within`` those that end in the same
    district. A station with only round trips forms its own district.
    """
    one_way_weight = when(_is_one_way(), col("weight")).otherwise(0)
    edges = checkpoint(_route_edges(trips).withColumn("weight", one_way_weight))
    members = find_communities(edges, resolution)
    is_same_district = col("community") == col("reached")
    departures = (
        edges.join(members.select("node", "community").toDF("dst", "reached"), "dst")
        .join(members, col("src") == col("node"))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("n_departures"),
            F.sum(when(is_same_district, col("weight"))).alias("n_within"),
        )
    )
    return (
        _label_groups(members, "community", "district_id")
        .join(departures, "node", "left")
        .fillna(0, ["n_departures", "n_within"])
        .withColumnRenamed("node", "station_id")
    )


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into districts with mostly internal trips, for planning service tours."""
    return find_districts(read_input(spark, data_dir, TRIPS))
