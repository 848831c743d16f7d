"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spinmart.llm import jobs
from spinmart.llm.forest import ProjectionForestConfig, link_embeddings
from tests.llm.support import min_reachable_ids
from tests.support import assert_same_rows, read_rows, without_broadcasts

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_clusters(rows, threshold=0.93):
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= threshold) & (labels[:, None] == labels)
    results = zip(
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        min_reachable_ids(ids, adjacency),
    )
    return [
        (vec_id, degree, min_id, vec_id == min_id) for vec_id, degree, min_id in results
    ]


def clustered_rows():
    """Generate loose clusters near the threshold, plus large near- and exact-duplicate clusters."""
    rng = np.random.default_rng(7)
    centroids = rng.standard_normal((150, 24))
    loose_clusters = np.repeat(centroids, 5, axis=0) + 0.27 * rng.standard_normal(
        (750, 24)
    )
    near_duplicates = centroids[0] + 0.2 * rng.standard_normal((300, 24))
    vectors = np.concatenate(
        [loose_clusters, near_duplicates, np.repeat(loose_clusters[7:8], 400, axis=0)]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in zip(ids, vectors)]


def test_deep_trees_and_split_leaves_match_brute_force(spark):
    rows = clustered_rows()
    config = ProjectionForestConfig(leaf_size=60, strip_size=100, miss_rate=1e-6)
    assert config.shape(900)[0] >= 4
    with without_broadcasts(spark):
        result_df = link_embeddings(spark.createDataFrame(rows, SCHEMA), config)
        assert_same_rows(result_df, brute_force_clusters(rows))


@pytest.mark.parametrize("population", [10**3, 10**6])
def test_miss_rate_is_bounded_across_population_sizes(population):
    rng = np.random.default_rng(8)
    planes = np.linalg.qr(rng.standard_normal((1500, 32, 2)))[0]
    left = planes[..., 0]
    right = planes @ [0.93, math.sqrt(1 - 0.93**2)]
    config = ProjectionForestConfig(miss_rate=0.05)
    sizes = pa.array([population] * len(planes))
    leaves = (
        config.leaves(pa.array(vectors.tolist()), sizes).to_pylist()
        for vectors in (left, right)
    )
    assert np.mean([set(a).isdisjoint(b) for a, b in zip(*leaves)]) < 0.065


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in (*rows, [None])]
    rows += [
        (None, [1.0, 0.0], 1),
        (31, [1e300, 0.0], 1),
        *[(30, [1e-300, 0.0], 1)] * 2,
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    result_df = link_embeddings(
        embeddings_df.withColumns({"id": lit(0), "content": lit(0)})
    )
    assert_same_rows(
        result_df, [*singletons, (31, 2, 30, False), *[(30, 2, 30, True)] * 2]
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0, 1.0, 1.0, 1.0], 1)]
    rows.append((3, [0.0, 1.0, 0.0, -0.1], 1))
    result_df = link_embeddings(
        spark.createDataFrame(rows, SCHEMA), ProjectionForestConfig(threshold=0.5)
    )
    assert_same_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sample_data_matches_brute_force(spark, large_dir):
    rows = [tuple(row.values()) for row in read_rows(large_dir, "embeddings")]
    assert_same_rows(
        jobs.group_embeddings(spark, large_dir), brute_force_clusters(rows)
    )
