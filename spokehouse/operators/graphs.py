"""Iterative algorithms on directed graphs given as ``src``, ``dst`` and ``weight`` rows.

Each iteration is a join and an aggregation. A checkpoint to shared storage truncates the lineage
every few iterations, and the convergence metric is collected during that write.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    when,
    zeroifnull,
)

from spokehouse.session import checkpoint, checkpoint_and_measure

RANK_ITERATIONS_PER_CHECK = 8
PATH_ITERATIONS_PER_CHECK = 3


def get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop to every node.

    A join along the edges then includes each node's own state, so each iteration reads the state
    only once and the query plan does not double in size.
    """
    self_loops = get_nodes(edges).select("node", "node", lit(0))
    return edges.select("src", "dst", "weight").union(self_loops)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` to within a relative ``tolerance``.

    ``edges`` must not contain self-loops.

    Redistributing dangling nodes' scores uniformly only rescales the solution, so this skips the
    redistribution, adds 1 to every node per iteration, and normalises at the end. In that form the
    maximum change in an iteration bounds every score's relative error; normalising can double it.
    """
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(outflow, "src").withColumn(
        "weight", col("weight") / col("outflow")
    )
    links = checkpoint(with_self_loops(transitions))
    scores = get_nodes(links).withColumn("score", lit(1 / (1 - damping)))
    inflow = F.sum(col("weight") * col("score"))
    previous_score = F.max(when(col("src") == col("dst"), col("score")))
    max_delta = zeroifnull(F.max(F.abs(col("score") - col("before"))))
    delta = 1.0
    while delta > tolerance / (2 + tolerance):
        for _ in range(RANK_ITERATIONS_PER_CHECK):
            scores = (
                links.join(scores, col("src") == col("node"))
                .groupBy(col("dst").alias("node"))
                .agg(
                    (1 + damping * inflow).alias("score"),
                    previous_score.alias("before"),
                )
            )
        scores, delta = checkpoint_and_measure(scores, max_delta)
    total_score = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (col("score") / total_score).alias("score"))


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the shortest-path ``distance`` to each ``node`` reachable from ``origins``.

    Weights must be positive. Paths may be of any length.
    """
    links = checkpoint(with_self_loops(edges.filter(col("src") != col("dst"))))
    distances = origins.select("node", lit(0).alias("distance"))
    previous_distance = F.max(when(col("src") == col("dst"), col("distance")))
    n_improved = 1
    while n_improved:
        for _ in range(PATH_ITERATIONS_PER_CHECK):
            distances = (
                links.join(distances, col("src") == col("node"))
                .groupBy(col("dst").alias("node"))
                .agg(
                    F.min(col("distance") + col("weight")).alias("distance"),
                    previous_distance.alias("before"),
                )
            )
        is_improved = ~col("distance").eqNullSafe(col("before"))
        distances, n_improved = checkpoint_and_measure(distances, count_if(is_improved))
    return distances.drop("before")


def label_pointer_components(pointers: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` of a graph where every node has one ``next`` node.

    Each component contains exactly one cycle. Pointer jumping reaches and traverses that cycle from
    every node in a logarithmic number of iterations, however long the chains are. The label is the
    minimum node ID in the cycle.
    """

    def join_successors(paths: DataFrame) -> DataFrame:
        return paths.join(paths.toDF("next", "beyond", "lowest_ahead"), "next")

    paths, n_nodes = checkpoint_and_measure(
        pointers.select("node", "next", col("node").alias("lowest")), count("*")
    )
    for _ in range(n_nodes.bit_length()):
        doubled = join_successors(paths).select(
            "node", "beyond", least("lowest", "lowest_ahead")
        )
        paths = checkpoint(doubled.toDF(*paths.columns))
    return join_successors(paths).select("node", col("lowest_ahead").alias("component"))
