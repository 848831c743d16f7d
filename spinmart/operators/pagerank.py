"""PageRank over weighted edges, with a fixed number of iterations.

The teleport mass and the scores of dangling nodes (those without outgoing edges) are redistributed
uniformly. Summing them would take an extra job in every iteration. Instead they are held by a
virtual node, the pool, which propagates them along each edge as if every node held an equal share.
An iteration is then just a join and a sum, and several iterations run as one query.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spinmart import scratch
from spinmart.frames import is_broadcastable, create_small_df, union_all
from spinmart.operators.graphs import attach_nodes, assign_node_ids

_DANGLING_POOL_ID = -1
_ITERATIONS_PER_QUERY = 5


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_lane: int = 10_000,
) -> DataFrame:
    """Return each ``node`` with its ``score``; scores start uniform and always sum to 1.

    ``edges`` has one row per (source, target) with its ``weight``. Every node must occur as a
    source; a row with a null target declares a node without adding an edge. A high-degree node's
    edges are salted into buckets (lanes) of about ``edges_per_lane`` to spread them across tasks.
    """
    edges = scratch.materialize(edges, "edges")
    has_target = col("target").isNotNull()
    nodes = assign_node_ids(
        edges.groupBy(col("source").alias("node")).agg(
            F.sum(when(has_target, col("weight"))).alias("outflow"),
            (floor(count("target") / edges_per_lane) + 1).alias("lanes"),
        )
    )
    num_nodes = nodes.count()
    pool_lanes = num_nodes // edges_per_lane + 1
    pool = expr(f"struct({_DANGLING_POOL_ID}L AS id, {pool_lanes}L AS lanes)")
    transitions = _build_transitions(
        attach_nodes(edges.filter(has_target), nodes), nodes, num_nodes, pool
    )
    # A shuffle hash join on the scores avoids sorting a large graph's edges in every iteration.
    use_shuffle_hash = not is_broadcastable(transitions)

    def create_pool_df(mass: float) -> DataFrame:
        row = (_DANGLING_POOL_ID, pool_lanes, mass)
        return create_small_df(
            edges.sparkSession, [row], id="bigint", lanes="bigint", held="double"
        )

    scores = create_pool_df(1.0)
    teleport = create_pool_df(1 - damping)
    checkpointer = scratch.IterationCheckpointer(edges.sparkSession, "scores")
    for iteration in range(1, iterations + 1):
        salted = scores.selectExpr(
            "id AS source", "explode(sequence(0, lanes - 1)) AS lane", "held"
        )
        scores = (
            transitions.join(
                salted.hint("shuffle_hash") if use_shuffle_hash else salted,
                ["source", "lane"],
            )
            .selectExpr("id", "lanes", f"held * share * {damping}D AS held")
            .unionByName(teleport)
            .groupBy("id", "lanes")
            .agg(F.sum("held").alias("held"))
        )
        if iteration % _ITERATIONS_PER_QUERY == 0 or iteration == iterations:
            scores = checkpointer.store(scores)

    base_score = scores.filter(col("id") == _DANGLING_POOL_ID).first().held / max(
        num_nodes, 1
    )
    score = coalesce("held", lit(0.0)) + base_score
    return nodes.join(scores, "id", "left").select("node", score.alias("score"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, pool: Column
) -> DataFrame:
    """Return the ``share`` of score each (source, lane) sends to each ``id``, pool included."""

    def select_transitions(
        df: DataFrame, source: Column, target: Column, share: Column
    ) -> DataFrame:
        return df.select(
            source["id"].alias("source"),
            pmod(xxhash64(target["id"]), source["lanes"]).alias("lane"),
            target["id"].alias("id"),
            target["lanes"].alias("lanes"),
            share.alias("share"),
        )

    share = col("weight") / col("source.outflow")
    edge_transitions = scratch.materialize(
        select_transitions(edges, col("source"), col("target"), share), "flows"
    )
    node = struct("id", "lanes")
    inflows = edge_transitions.groupBy("id", "lanes").agg(
        F.sum("share").alias("inflow")
    )
    pool_transitions = [
        select_transitions(inflows, pool, node, col("inflow") / max(num_nodes, 1)),
        select_transitions(nodes.filter(col("outflow").isNull()), node, pool, lit(1.0)),
        select_transitions(
            nodes.agg(count_if(col("outflow").isNull()).alias("dead_ends")),
            pool,
            pool,
            col("dead_ends") / max(num_nodes, 1),
        ),
    ]
    return edge_transitions.unionByName(
        scratch.materialize(union_all(pool_transitions), "pool-flows")
    )
