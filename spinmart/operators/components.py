"""Connected components by alternating large-star and small-star steps.

The number of steps is logarithmic rather than linear in the path length, and the edge list never
grows. See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from spinmart import scratch
from spinmart.operators.joins import skew_aware_join


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the (source, target) edges to ``root``, its component's smallest node.

    Paths may have any length. Nodes that are their own root are omitted from the result.
    """
    links = edges.filter("source <> target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    checkpointer = scratch.IterationCheckpointer(edges.sparkSession, "links")
    links, step = checkpointer.store(links.distinct()), _small_star
    while pending_steps := _get_pending_steps(links):
        step = next(
            (candidate for candidate in pending_steps if candidate is not step), step
        )
        links = checkpointer.store(step(links).distinct())
    return links.selectExpr("high AS node", "low AS root")


def _get_pending_steps(links: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Return the steps that would still change the links; empty once every component is a star."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        count_if("is_high").alias("smaller"),
        bool_or(~col("is_high")).alias("has_greater"),
    )
    flags = nodes.selectExpr(
        "any(smaller > 0 AND has_greater)", "any(smaller > 1)"
    ).first()
    return [
        step for step, is_needed in zip((_large_star, _small_star), flags) if is_needed
    ]


def _find_min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = skew_aware_join(links, _find_min_neighbours(links, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    joined = skew_aware_join(links, _find_min_neighbours(links, "high"), ["high"])
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
