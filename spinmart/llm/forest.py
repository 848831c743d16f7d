"""Near-duplicate detection for embeddings using a forest of random projection spill trees.

Each node splits its vectors with a random hyperplane, and vectors close to the hyperplane go to
both children. Vectors in the same leaf are compared by exact cosine similarity. Hyperplanes are
derived from the seed, so any task can route a vector without a stored tree.

Exact duplicates are collapsed first. Each pair is counted only in its first shared leaf, and each
leaf returns link counts and a spanning forest, so a table of pairs is never materialized.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode_outer,
    forall,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from spinmart import scratch
from spinmart.llm.arrays import sizes_to_offsets, mix64
from spinmart.llm.linking import (
    compare_in_tiles,
    union_pairs,
    with_connected_components,
)
from spinmart.llm.lookups import join_lookup
from spinmart.llm.tasks import make_arrow_udf
from spinmart.operators.joins import skew_aware_join

# Nodes share a pool of hyperplanes so that one matrix multiplication computes all projections.
_HYPERPLANE_POOL_SIZE = 2048
_NODE_BITS = 44
_LEAF_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ProjectionForestConfig:
    """Configuration for finding pairs with a cosine similarity of at least ``threshold``.

    Tree depth is chosen to give about ``leaf_size`` vectors per leaf. The number of trees is chosen
    so that a pair exactly at the threshold is missed with probability at most ``miss_rate``, for
    any number of vectors. ``spill`` is the overlap on each side of a hyperplane, in standard
    deviations of a projection. Leaves with more than ``strip_size`` vectors are split across tasks.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-4
    leaf_size: int = 256
    spill: float = 0.15
    strip_size: int = 768
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and 0 <= self.spill <= 0.5
        ):
            raise ValueError(
                "threshold and miss_rate lie between 0 and 1, and spill up to 0.5"
            )

    def shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the tree depth and number of trees needed for ``num_vectors`` vectors."""
        normal = NormalDist()
        depth = math.ceil(
            math.log(num_vectors / self.leaf_size, 1 / normal.cdf(self.spill))
        )
        if depth <= 0:
            return 0, 1
        # A pair is split only if its projections fall on opposite sides of the overlap region.
        distance = max(math.sqrt(2 - 2 * self.threshold), 1e-9)
        overlap = 2 * self.spill / distance
        expected_excess = (
            2 * distance * (normal.pdf(overlap) - overlap * normal.cdf(-overlap))
        )
        split_prob = (
            expected_excess * normal.pdf(0) / math.sqrt((1 + self.threshold) / 2)
        )
        tree_miss_prob = max(1 - (1 - split_prob) ** depth, self.miss_rate)
        return depth, math.ceil(math.log(self.miss_rate, tree_miss_prob))

    def leaves(self, vectors: pa.Array, group_sizes: pa.Array) -> pa.Array:
        """Return the IDs of the leaves that each vector reaches across all trees."""
        group_keys = np.stack([pc.list_value_length(vectors), group_sizes], axis=1)
        row_indices = [np.zeros(0, np.int64)]
        leaves = [np.zeros(0, np.int64)]
        for key in np.unique(group_keys, axis=0):
            group_rows = np.flatnonzero((group_keys == key).all(axis=1))
            rows, leaf_ids = self._descend(
                _l2_normalize(vectors.take(group_rows)), *self.shape(key[1])
            )
            row_indices.append(group_rows[rows])
            leaves.append(leaf_ids)
        row_indices = np.concatenate(row_indices)
        leaves = np.concatenate(leaves)
        offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(vectors)))
        return pa.ListArray.from_arrays(
            offsets, leaves[np.argsort(row_indices, kind="stable")]
        )

    def _descend(
        self, unit_vectors: np.ndarray, depth: int, num_trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        projections = unit_vectors @ _generate_hyperplanes(
            unit_vectors.shape[1], self.seed
        )
        rows, tree = np.divmod(np.arange(len(unit_vectors) * num_trees), num_trees)
        node = np.ones_like(rows)
        for _ in range(depth):
            margin = projections[
                rows, mix64(tree << _NODE_BITS | node) % _HYPERPLANE_POOL_SIZE
            ]
            parent, child = np.nonzero(
                np.stack([margin <= self.spill, margin >= -self.spill], axis=1)
            )
            rows = rows[parent]
            tree = tree[parent]
            node = 2 * node[parent] + child
        return rows, tree << _NODE_BITS | node

    def compare(self, tile: pa.Table) -> pa.Table:
        """Return link counts and minimum connected IDs, skipping pairs seen in an earlier leaf."""
        ids, copy_counts, strips = (
            tile[name].to_numpy() for name in ("id", "copies", "strip")
        )
        low_strip = tile["low_strip"][0].as_py()
        high_strip = tile["high_strip"][0].as_py()
        low_rows = np.flatnonzero(strips == low_strip)
        high_rows = np.flatnonzero(strips == high_strip)
        unit_vectors = _l2_normalize(tile["vector"].combine_chunks())
        is_similar = (
            unit_vectors[low_rows] @ unit_vectors[high_rows].T >= self.threshold
        )
        left, right = np.nonzero(
            np.triu(is_similar, 1) if low_strip == high_strip else is_similar
        )
        left, right = low_rows[left], high_rows[right]
        is_new = ~_shares_earlier_leaf(tile["earlier"].combine_chunks(), left, right)
        left, right = left[is_new], right[is_new]

        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = np.arange(len(ids))
        union_pairs(roots, left, right)
        return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
            link_counts > 0
        )


def link_embeddings(
    embeddings: DataFrame, config: ProjectionForestConfig = ProjectionForestConfig()
) -> DataFrame:
    """Link (vec_id, embedding, label) rows with the same label and dimension by cosine similarity.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum ID in its connected component) and ``kept`` (whether that is its
    own ID). Similarity is computed in double precision. A row has no links if its ID or label is
    null, or if its vector is null, empty, all zeros, or contains a null or non-finite value.
    Duplicate rows are preserved and linked to each other. Other columns are ignored.
    """
    content_hash = unhex(sha2(to_json(struct("label", "embedding")), 256))
    hashed = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        when(_is_valid_embedding(), content_hash).alias("content"),
    )
    hashed = scratch.materialize(hashed, "vectors")
    distinct_vectors = (
        hashed.filter("content IS NOT NULL")
        .groupBy("content", "label", col("embedding").alias("vector"))
        .agg(F.min("vec_id").cast("bigint").alias("id"), count("*").alias("copies"))
    )
    distinct_vectors = scratch.materialize(
        distinct_vectors.withColumn("length", size("vector")), "classes"
    )

    edges = compare_in_tiles(
        _assign_leaves(distinct_vectors, config),
        ["label", "length", "leaf"],
        config.strip_size,
        config.compare,
        "id bigint, root bigint, links bigint",
    )
    edges = scratch.materialize(
        edges.groupBy("id", "root").agg(F.sum("links").alias("n")), "links"
    )
    link_counts = edges.groupBy("id").agg(F.sum("n").alias("n"))
    components = with_connected_components(
        distinct_vectors.select("content", "id", "copies"), edges
    )
    results = components.join(link_counts, "id", "left").selectExpr(
        "content", "coalesce(n, 0) + copies - 1 AS n_links", "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return join_lookup(
        hashed.select("vec_id", "content"), results, content=col("content")
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero


def _assign_leaves(
    distinct_vectors: DataFrame, config: ProjectionForestConfig
) -> DataFrame:
    """Return one row per vector and ``leaf``, with the vector's lower leaf IDs in ``earlier``."""
    group_keys = ["label", "length"]
    group_sizes = distinct_vectors.groupBy(*group_keys).agg(
        count("*").alias("population")
    )
    group_sizes = scratch.materialize(
        group_sizes.filter("population > 1"), "populations"
    )
    with_group_size = skew_aware_join(
        distinct_vectors, group_sizes, group_keys, spread_by=["id"]
    )
    leaves_udf = make_arrow_udf(
        distinct_vectors.sparkSession, config.leaves, "array<bigint>"
    )
    with_leaves = with_group_size.withColumn(
        "leaves", leaves_udf("vector", "population")
    )
    assignments = with_leaves.withColumn("leaf", explode_outer("leaves"))
    earlier_leaves = F.filter("leaves", lambda leaf: leaf < col("leaf")).alias(
        "earlier"
    )
    return assignments.select(
        *group_keys, "leaf", "id", "copies", "vector", earlier_leaves
    )


@lru_cache(maxsize=4)
def _generate_hyperplanes(dim: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dim, _HYPERPLANE_POOL_SIZE))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Rescale first to avoid overflow or underflow when squaring very large or very small values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _shares_earlier_leaf(
    earlier_leaves: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each (left, right) pair of row indices has an earlier leaf in common."""
    unique_rows, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    leaf_lists = earlier_leaves.take(unique_rows)
    row_indices = pc.list_parent_indices(leaf_lists).to_numpy()
    leaves, leaf_indices = np.unique(
        leaf_lists.flatten().to_numpy(), return_inverse=True
    )
    shares_leaf = np.zeros((len(unique_rows), len(unique_rows)), bool)
    for start in range(0, len(leaves), _LEAF_BATCH_SIZE):
        batch_size = min(_LEAF_BATCH_SIZE, len(leaves) - start)
        in_batch = (leaf_indices >= start) & (leaf_indices < start + batch_size)
        membership = np.zeros((len(unique_rows), batch_size), np.float32)
        membership[row_indices[in_batch], leaf_indices[in_batch] - start] = 1
        shares_leaf |= membership @ membership.T > 0
    return shares_leaf[inverse[: len(left)], inverse[len(left) :]]
