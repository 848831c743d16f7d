"""Community detection on a weighted graph, using a parallel variant of the Louvain method.

In each iteration, nodes move to the neighbouring community with the highest modularity gain. On
convergence, each community is collapsed into one node and the process repeats on the coarsened
graph. See Blondel et al., "Fast unfolding of communities in large networks", 2008.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from spinmart import scratch
from spinmart.operators.graphs import attach_nodes, assign_node_ids
from spinmart.operators.joins import skew_aware_join

# Fraction of nodes allowed to move per iteration; moving all at once would make neighbours swap
# communities indefinitely. The fraction decays whenever an iteration fails to improve modularity.
_FIRST_PACE, _LEAST_PACE = 0.8, 0.01
_EPSILON = 1e-9


def find_communities(edges: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return each ``node``, its ``community`` (its smallest member) and its total edge ``weight``.

    ``edges`` has undirected (source, target, weight) rows. The search converges when the expected
    relative modularity gain of the next moves is below ``tolerance``. An absolute threshold would
    not work, because the first moves in a dense graph yield very small gains.
    """
    both_directions = expr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    arcs = edges.select(both_directions, "weight").groupBy("source", "target")
    arcs, graph_metrics = scratch.materialize_and_measure(
        arcs.agg(F.sum("weight").alias("weight")), "arcs", weight=F.sum("weight")
    )
    degrees = arcs.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    nodes = assign_node_ids(degrees.orderBy("node"))
    arcs = attach_nodes(arcs, nodes)

    members = nodes
    assignments = nodes.selectExpr("id", "weight AS degree", "id AS community")
    while graph_metrics["weight"]:
        arcs = scratch.materialize(_aggregate_arcs_by_id(arcs), "arcs")
        assignments = _optimize_modularity(
            assignments, arcs, graph_metrics["weight"], tolerance
        )
        if assignments is None:
            break
        reassigned = skew_aware_join(members, assignments, ["id"]).withColumn(
            "id", col("community")
        )
        members = scratch.materialize(reassigned.select(*members.columns), "members")
        supernodes = _with_community_volumes(assignments).select(
            "id", "community", "volume"
        )
        arcs = attach_nodes(
            arcs.drop("degree"), supernodes.toDF("node", "id", "weight")
        )
        assignments = _compute_community_volumes(assignments).selectExpr(
            "community AS id", "volume AS degree", "community"
        )

    labels = members.groupBy("id").agg(F.min("node").alias("community"))
    return skew_aware_join(members, labels, ["id"]).select(
        "node", "community", "weight"
    )


def _aggregate_arcs_by_id(arcs: DataFrame) -> DataFrame:
    """Sum arc weights by the ids of the attached nodes, keeping the source's ``degree``."""
    group_exprs = (
        "source.id AS source",
        "source.weight AS degree",
        "target.id AS target",
    )
    return arcs.groupBy(*map(expr, group_exprs)).agg(F.sum("weight").alias("weight"))


def _compute_community_volumes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("community").agg(F.sum("degree").alias("volume"))


def _with_community_volumes(assignments: DataFrame) -> DataFrame:
    return skew_aware_join(
        assignments, _compute_community_volumes(assignments), ["community"]
    )


def _optimize_modularity(
    assignments: DataFrame, arcs: DataFrame, total_weight: int, tolerance: float
) -> DataFrame | None:
    """Update (id, degree, community) assignments until convergence; return None if none improve."""

    def evaluate(assignments: DataFrame) -> tuple[DataFrame, dict[str, float]]:
        scored = checkpointer.store(_with_best_moves(arcs, assignments, total_weight))
        totals = scored.selectExpr(
            "sum(modularity) AS modularity", "sum(gain) AS promise"
        )
        return scored, totals.first().asDict()

    checkpointer = scratch.IterationCheckpointer(arcs.sparkSession, "grouping", kept=2)
    assignments, metrics = evaluate(assignments)
    best_assignments = None
    move_fraction = _FIRST_PACE
    for iteration in itertools.count():
        min_gain = max(tolerance * metrics["modularity"], _EPSILON)
        if metrics["promise"] * move_fraction < min_gain or move_fraction < _LEAST_PACE:
            return best_assignments
        should_move = (
            pmod(xxhash64("id", lit(iteration)), lit(1000)) < 1000 * move_fraction
        )
        community = when(should_move, col("best")).otherwise(col("community"))
        candidate, candidate_metrics = evaluate(
            assignments.select("id", "degree", community.alias("community"))
        )
        if candidate_metrics["modularity"] > metrics["modularity"] + _EPSILON:
            assignments, metrics, best_assignments = (
                candidate,
                candidate_metrics,
                candidate,
            )
        else:
            checkpointer.discard_latest()
            move_fraction *= 0.7


def _with_best_moves(
    arcs: DataFrame, assignments: DataFrame, total_weight: int
) -> DataFrame:
    """Add each node's ``best`` community, the move's ``gain`` and its ``modularity`` term."""
    with_volumes = _with_community_volumes(assignments)
    neighbours = with_volumes.selectExpr("id AS target", "community", "volume")
    candidate_cols = ("id", "degree", "community", "volume")
    neighbour_links = skew_aware_join(
        arcs.withColumnRenamed("source", "id"), neighbours, ["target"]
    ).selectExpr(
        *candidate_cols,
        "if(id <> target, weight, 0) AS tie",
        "if(id = target, weight, 0) AS loop",
    )
    # A node's current community is always a candidate, even if the node has no edge into it.
    current = with_volumes.selectExpr(
        *candidate_cols, "0 AS tie", "0 AS loop", "true AS is_own"
    )
    candidates = (
        neighbour_links.withColumn("is_own", lit(False))
        .unionByName(current)
        .groupBy(*candidate_cols)
        .agg(
            *map(
                expr,
                ["sum(tie) AS tie", "sum(loop) AS loop", "bool_or(is_own) AS is_own"],
            )
        )
    )

    # Score = edge weight to the community's other members minus the weight expected at random.
    degree_share = f"degree / {total_weight}"
    scored = candidates.selectExpr(
        "*",
        f"tie - {degree_share} * (volume - if(is_own, degree, 0)) AS pull",
        f"tie + loop - {degree_share} * volume AS held",
    )
    return scored.groupBy("id", "degree").agg(
        expr("max(community) FILTER (WHERE is_own) AS community"),
        expr("max(struct(pull, is_own, community)).community AS best"),
        expr(
            f"2 * (max(pull) - sum(pull) FILTER (WHERE is_own)) / {total_weight} AS gain"
        ),
        expr(f"sum(held) FILTER (WHERE is_own) / {total_weight} AS modularity"),
    )
