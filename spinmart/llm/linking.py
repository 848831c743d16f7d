"""Shared near-duplicate helpers: tiled comparison, union-find and connected components."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from spinmart import scratch
from spinmart.llm.tasks import ship_library
from spinmart.operators.components import find_component_roots
from spinmart.operators.joins import skew_aware_join


def compare_in_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    strip_size: int,
    compare_fn: Callable[[pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles that together cover every pair of rows in each bucket.

    An oversized bucket is hash-partitioned by ``id`` into strips of about ``strip_size`` rows, and
    each pair of strips forms a tile. This bounds the size of each group without dropping any rows.
    Each tile is sorted by ``id`` and includes the row's ``strip`` and the tile's ``low_strip`` and
    ``high_strip``.
    """
    ship_library(df.sparkSession)
    oversized_df = df.groupBy(*bucket_cols).count().filter(col("count") > strip_size)
    oversized_df = scratch.materialize(oversized_df, "crowded")
    sized_df = skew_aware_join(df, oversized_df, bucket_cols, "left", spread_by=["id"])
    num_strips = coalesce(ceil(col("count") / strip_size), lit(1)).cast("int")
    replicated_df = sized_df.select(
        *df.columns,
        pmod(F.hash("id"), num_strips).alias("strip"),
        explode(sequence(lit(0), num_strips - 1)).alias("partner"),
    )
    tile_keys = {
        "low_strip": least("strip", "partner"),
        "high_strip": greatest("strip", "partner"),
    }
    tiles = (
        replicated_df.withColumns(tile_keys)
        .drop("partner")
        .groupBy(*bucket_cols, *tile_keys)
    )
    return tiles.applyInArrow(
        lambda tile: compare_fn(tile.sort_by("id")), output_schema
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the index pairs in place, so ``roots`` maps each index to the smallest in its set."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left, right = (
            np.minimum(left, right)[is_disjoint],
            np.maximum(left, right)[is_disjoint],
        )
        np.minimum.at(roots, right, left)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id connected to each ``id`` by the (id, root) edges."""
    roots_df = find_component_roots(
        edges_df.selectExpr("id AS source", "root AS target")
    )
    joined_df = nodes_df.join(roots_df.withColumnRenamed("node", "id"), "id", "left")
    return joined_df.select(
        *nodes_df.columns, coalesce("root", "id").alias("component_id")
    )
