"""Louvain community detection (Blondel et al., 2008) with parallel node moves."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    greatest,
    least,
    max_by,
    struct,
    when,
)

from spokehouse.operators.graphs import with_self_loops
from spokehouse.session import checkpoint, checkpoint_and_measure


def find_communities(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 0.01
) -> DataFrame:
    """Assign a ``community`` to each ``node``, given ``src``, ``dst`` and ``weight`` edges.

    Edges are treated as undirected. Nodes move between communities until modularity stops
    improving by ``min_gain``. Communities then become the nodes of the next level, until none
    merge. A lower ``resolution`` gives fewer, larger communities. The result is deterministic.
    """
    reversed_edges = edges.select(
        col("dst").alias("src"), col("src").alias("dst"), "weight"
    )
    graph, total_weight = checkpoint_and_measure(
        _sum_edge_weights(with_self_loops(edges).unionByName(reversed_edges)),
        F.sum("weight"),
    )
    members = _init_singleton_communities(graph).drop("degree")
    while (
        total_weight
        and (assignment := _move_nodes(graph, total_weight, resolution, min_gain))
        is not None
    ):
        members = checkpoint(_relabel(members, "community", assignment))
        graph = checkpoint(
            _sum_edge_weights(
                _relabel(_relabel(graph, "src", assignment), "dst", assignment)
            )
        )
    return members


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    degrees = graph.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", col("node"))


def _relabel(rows: DataFrame, column: str, assignment: DataFrame) -> DataFrame:
    labels = assignment.select(
        col("node").alias(column), col("community").alias("_label")
    )
    return (
        rows.join(labels, column).withColumn(column, col("_label")).select(rows.columns)
    )


def _move_nodes(
    graph: DataFrame, total_weight: int, resolution: float, min_gain: float
) -> DataFrame | None:
    """Return the highest-modularity assignment found, or None if none improves on singletons."""
    metrics = struct(
        F.round(F.sum("own_gain") / total_weight, 9), count_if("wants_to_move")
    )
    assignments = [checkpoint(_init_singleton_communities(graph))]
    modularities = []
    for to_lower_label in cycle([True, False]):
        moves = _move_nodes_to_best_community(
            graph, assignments[-1], resolution / total_weight, to_lower_label
        )
        next_assignment, (modularity, n_candidate_moves) = checkpoint_and_measure(
            moves, metrics
        )
        assignments.append(next_assignment)
        modularities.append(modularity)
        stalled = (
            len(modularities) > 2
            and max(modularities[-2:]) <= max(modularities[:-2]) + min_gain
        )
        if stalled or not n_candidate_moves:
            best_index = modularities.index(max(modularities))
            return assignments[best_index] if best_index else None


def _move_nodes_to_best_community(
    graph: DataFrame, assignment: DataFrame, penalty: float, to_lower_label: bool
) -> DataFrame:
    """Move nodes to the neighbouring community with the highest modularity gain.

    Passes alternate between allowing moves to lower and higher labels, so two nodes cannot swap.
    The sum of ``own_gain`` is the modularity before the move, up to an offset and a scale factor.
    """
    is_self_loop = col("src") == col("dst")
    is_current = col("community") == col("own")
    volumes = assignment.groupBy("community").agg(F.sum("degree").alias("volume"))
    community_weights = (
        graph.join(assignment, col("dst") == col("node"))
        .groupBy(col("src").alias("node"), "community")
        .agg(F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("tie"))
    )
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    best_community = max_by(
        "community", struct("gain", is_current, bitwise_not("community"))
    )
    choose_label = least if to_lower_label else greatest
    return (
        community_weights.join(volumes, "community")
        .join(
            assignment.select("node", "degree", col("community").alias("own")), "node"
        )
        .withColumn("gain", col("tie") - penalty * col("degree") * volume_without_node)
        .groupBy("node", "degree", "own")
        .agg(
            best_community.alias("best"),
            F.max(when(is_current, col("gain"))).alias("own_gain"),
        )
        .select(
            "node",
            "degree",
            choose_label("own", "best").alias("community"),
            "own_gain",
            (col("best") != col("own")).alias("wants_to_move"),
        )
    )
