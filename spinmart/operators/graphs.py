"""Helpers that prepare a graph for iterative algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from spinmart import scratch
from spinmart.operators.joins import skew_aware_join


def assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Assign each row a numeric ``id``, so that iterations shuffle integers instead of strings.

    The result is materialized, because recomputing it could produce different ids.
    """
    return scratch.materialize(
        nodes.withColumn("id", monotonically_increasing_id()), "nodes"
    )


def attach_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the ``source`` and ``target`` keys with structs of the matching ``nodes`` row.

    ``nodes`` is keyed by ``node``; the structs contain its remaining columns.
    """
    attributes = struct(*(name for name in nodes.columns if name != "node"))
    enriched = edges
    for endpoint in ("source", "target"):
        lookup = nodes.select(col("node").alias(endpoint), attributes.alias("_node"))
        joined = skew_aware_join(enriched, lookup, [endpoint], counted_in=edges)
        enriched = joined.drop(endpoint).withColumnRenamed("_node", endpoint)
    return enriched
