"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import checkpoint

LOOKUP_BYTES = 8 << 20


def connected_components(
    edge_list: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    Edges are read from the first two columns. The minimum nodes themselves are omitted from the
    output. The number of iterations is logarithmic in the longest path, the edge count never
    grows, and adjacency lists are never materialized.
    """
    endpoint_cols = edge_list.columns[:2]
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("lower")
    )
    edges = checkpoint(edges.filter(col("node") != col("lower")), scratch_dir)
    while True:
        min_neighbours = broadcast_if_small(
            _min_neighbours(edges), LOOKUP_BYTES, scratch_dir
        )
        # The graph has converged to stars once every node with a lower neighbour has no others.
        if min_neighbours.filter(col("lowest") < col("highest")).isEmpty():
            return min_neighbours.select("node", col("lowest").alias("component"))
        edges = _large_star(edges, min_neighbours)
        min_neighbours = broadcast_if_small(
            _min_neighbours(edges), LOOKUP_BYTES, scratch_dir
        )
        edges = checkpoint(_small_star(edges, min_neighbours), scratch_dir)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` neighbour of each ``node`` with a lower neighbour."""
    return (
        edges.union(edges.select("lower", "node"))
        .groupBy("node")
        .agg(F.min("lower").alias("lowest"), F.max("lower").alias("highest"))
        .filter(col("lowest") < col("node"))
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect the higher neighbours of every node to its lowest neighbour."""
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", "lower"), "lower", "left"
    )
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect every node and its lower neighbours to the lowest of them."""
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    return edges.join(min_neighbours, "node").select(
        source_node.alias("node"), col("lowest").alias("lower")
    )
