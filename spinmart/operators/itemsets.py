"""Level-wise mining of frequent itemsets of any size.

Each row holds a frequent ``prefix`` and the ``tail`` of items that follow it in a basket. Each
level counts the extended itemsets first, then stores only the tail items that form a frequent one.
Items are ordered rarest first to limit the rows per prefix. Unlike MLlib's FP-growth, which
recurses once per basket item and overflows the stack on long baskets, this keeps no tree in memory.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    size,
    sort_array,
)

from spinmart import scratch
from spinmart.frames import union_all
from spinmart.operators.graphs import assign_node_ids
from spinmart.operators.joins import skew_aware_join
from spinmart.parallel import get_parallelism

_TAIL_CHUNK_SIZE = 64


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return each frequent set of two or more sorted ``items``, its ``baskets`` and ``support``.

    ``basket_items`` has (basket, item) rows. An itemset is frequent if it occurs in at least
    ``min_baskets`` baskets and in at least a ``min_support`` fraction of all baskets.
    """
    basket_items = scratch.materialize(
        basket_items.select("basket", "item").distinct(), "members"
    )
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    items = assign_node_ids(
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_count)
        .orderBy("count", "item")
    )
    # No basket has more frequent items than the mean basket size divided by min_support.
    projections = (
        skew_aware_join(basket_items, items, ["item"])
        .groupBy("basket")
        .agg(sort_array(collect_list("id")).alias("tail"))
        .selectExpr("CAST(array() AS array<bigint>) AS prefix", "tail", "1L AS baskets")
    )

    levels = []
    checkpointer = scratch.IterationCheckpointer(basket_items.sparkSession, "item-sets")
    projections = checkpointer.store(projections)
    while True:
        extended = _extend_prefixes(projections)
        frequent, metrics = scratch.materialize_and_measure(
            extended.select("prefix", explode("tail").alias("id"), "baskets")
            .groupBy("prefix", "id")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_count),
            "item-sets",
            has_siblings=count("*") > count_distinct("prefix"),
        )
        levels.append(frequent)
        if not metrics["has_siblings"]:
            break
        projections = checkpointer.store(_prune_infrequent_items(extended, frequent))

    itemsets = union_all(levels).select(
        array_append("prefix", col("id")).alias("ids"), "baskets"
    )
    return (
        skew_aware_join(itemsets.withColumn("id", explode("ids")), items, ["id"])
        .groupBy("ids", "baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select(
            "items",
            "baskets",
            (col("baskets") / max(total_baskets, 1)).alias("support"),
        )
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item in turn, keeping the later items as the new tail.

    Long tails are chunked by position and repartitioned, so no single task expands a whole tail.
    """
    chunk_starts = sequence(lit(0), size("tail") - 2, lit(_TAIL_CHUNK_SIZE))
    chunks = projections.filter(size("tail") > 1).withColumn(
        "first", explode(chunk_starts)
    )
    num_partitions = get_parallelism(projections.sparkSession)
    later_chunks = chunks.filter("first > 0").repartition(
        num_partitions, "tail", "first"
    )
    positions = sequence(
        "first", least(col("first") + _TAIL_CHUNK_SIZE, size("tail") - 1) - 1
    )
    return (
        chunks.filter("first = 0")
        .unionByName(later_chunks)
        .withColumn("position", explode(positions))
        .selectExpr(
            "array_append(prefix, tail[position]) AS prefix",
            "slice(tail, position + 2, size(tail)) AS tail",
            "baskets",
        )
    )


def _prune_infrequent_items(projections: DataFrame, frequent: DataFrame) -> DataFrame:
    """Keep only tail items that form a frequent itemset with the prefix, then merge duplicates."""
    extensions = frequent.groupBy("prefix").agg(collect_list("id").alias("allowed"))
    return (
        skew_aware_join(projections, extensions.filter(size("allowed") > 1), ["prefix"])
        .withColumn("tail", array_intersect("tail", "allowed"))
        .filter(size("tail") > 1)
        .groupBy("prefix", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )
