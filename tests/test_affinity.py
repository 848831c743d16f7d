"""Test graph and similarity jobs against brute-force references or their documented bounds."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from spinmart import scratch
from spinmart.analytics import jobs
from spinmart.operators.communities import find_communities
from spinmart.operators.components import find_component_roots
from spinmart.operators.cooccurrence import find_top_cooccurring_items
from spinmart.operators.itemsets import find_frequent_itemsets
from spinmart.operators.pagerank import pagerank
from spinmart.operators.set_join import find_similar_sets
from tests.support import (
    assert_same_rows,
    read_non_null_plays,
    read_rows,
    without_broadcasts,
)


def reference_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_pagerank(nodes, weights, iterations):
    scores = {node: 1 / len(nodes) for node in nodes}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contribs = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * value for node, value in contribs.items()
        }
    return scores


def reference_modularity(weights, community_by_node):
    total = sum(weights.values())
    internal_weight, volumes = 0, Counter()
    for (left, right), weight in weights.items():
        internal_weight += weight * (
            community_by_node[left] == community_by_node[right]
        )
        volumes[community_by_node[left]] += weight
        volumes[community_by_node[right]] += weight
    return internal_weight / total - sum(
        (volume / total / 2) ** 2 for volume in volumes.values()
    )


def count_transitions(data_dir, *item_cols):
    """Return the distinct items played and the within-session transition counts between them."""
    plays = sorted(
        set(read_non_null_plays(data_dir, "userid", "sessionid", "ts", *item_cols))
    )
    transitions = Counter(
        (a[3:], b[3:]) for a, b in itertools.pairwise(plays) if a[:2] == b[:2]
    )
    return {row[3:] for row in plays}, transitions


def test_identity_clusters_match_brute_force(spark, data_dir):
    songs = [
        row for row in read_rows(data_dir, "song_stg") if row["artist_id"] is not None
    ]
    named = [row for row in songs if row["artist_name"]]
    components = reference_connected_components(
        (("id", row["artist_id"]), ("name", row["artist_name"])) for row in named
    )
    expected = []
    for artist in {row["artist_id"] for row in songs}:
        ids = [
            value
            for kind, value in components.get(("id", artist), [("id", artist)])
            if kind == "id"
        ]
        expected.append((artist, min(ids), len(ids)))
    assert_same_rows(jobs.artist_identity_clusters(spark, data_dir), expected)


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(1000), 400)
    hub_edges = [(5000, leaf) for leaf in range(2000, 2200)]
    edges = [*itertools.pairwise(chain), *hub_edges, (7000, 7000)]
    roots = [
        (node, min(component))
        for node, component in reference_connected_components(edges).items()
        if node != min(component)
    ]
    with without_broadcasts(spark):
        assert_same_rows(
            find_component_roots(spark.createDataFrame(edges, ["source", "target"])),
            roots,
        )


def test_flow_rank_matches_brute_force(spark, data_dir):
    scores = reference_pagerank(
        *count_transitions(data_dir, "artist", "song"), iterations=20
    )
    expected = [(song, artist, score) for (artist, song), score in scores.items()]
    assert_same_rows(jobs.song_flow_rank(spark, data_dir), expected)


def test_pagerank_matches_reference_when_hubs_are_salted(spark):
    rng = random.Random(2)
    weights = Counter(
        (rng.choice([0, rng.randrange(30)]), rng.randrange(40)) for _ in range(150)
    )
    rows = [(*pair, weight) for pair, weight in weights.items()] + [
        (n, None, 1) for n in range(45)
    ]
    edges = spark.createDataFrame(rows, "source int, target int, weight bigint")
    with without_broadcasts(spark):
        result = pagerank(edges, iterations=7, edges_per_lane=4)
        assert_same_rows(result, reference_pagerank(range(45), weights, 7).items())


def test_communities_cover_every_artist_with_an_edge(spark, data_dir):
    _, transitions = count_transitions(data_dir, "artist")
    degrees = Counter()
    for ((left,), (right,)), weight in transitions.items():
        if left != right:
            degrees.update({left: weight, right: weight})
    rows = jobs.artist_communities(spark, data_dir).collect()
    assert_same_rows([(row.artist, row.weight) for row in rows], degrees.items())
    for community in {row.community for row in rows}:
        assert community == min(
            row.artist for row in rows if row.community == community
        )


def test_sample_communities_have_high_modularity(spark, sample_dir):
    _, transitions = count_transitions(sample_dir, "artist")
    weights = {(a, b): weight for ((a,), (b,)), weight in transitions.items() if a != b}
    community_by_node = dict(
        jobs.artist_communities(spark, sample_dir).drop("weight").collect()
    )
    assert reference_modularity(weights, community_by_node) >= 0.6


@pytest.mark.parametrize(
    "pairs",
    [
        [(2 * n, 2 * n + 1) for n in range(2)],
        [(n, (n + 1) % 200) for n in range(200)],
        [(100 * hub, 100 * hub + leaf) for hub in range(4) for leaf in range(1, 30)],
    ],
    ids=["two-couples", "ring", "stars"],
)
def test_communities_do_not_oscillate_on_symmetric_graphs(spark, pairs):
    edges = spark.createDataFrame(
        [(*pair, 1) for pair in pairs], ["source", "target", "weight"]
    )
    community_by_node = {
        row.node: row.community for row in find_communities(edges).collect()
    }
    assert reference_modularity(dict.fromkeys(pairs, 1), community_by_node) >= 0.5


def test_communities_are_detected_in_dense_graph(spark):
    cliques = [range(start, start + 150) for start in (0, 150, 300)]
    pairs = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    pairs += [(node, node + 150) for node in range(0, 300, 7)]
    edges = spark.createDataFrame(
        [(*pair, 1) for pair in pairs], ["source", "target", "weight"]
    )
    community_by_node = {
        row.node: row.community for row in find_communities(edges).collect()
    }
    assert reference_modularity(dict.fromkeys(pairs, 1), community_by_node) >= 0.6


def assert_top_neighbors(spark, baskets, **options):
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[f"item {item}"].add(basket_id)
    expected = []
    for item, ids in baskets_by_item.items():
        candidates = sorted(
            (-len(ids & other_ids) / len(ids | other_ids), other, len(ids & other_ids))
            for other, other_ids in baskets_by_item.items()
            if other != item and len(ids & other_ids) >= 2
        )
        for rank, (neg_jaccard, other, overlap) in enumerate(candidates[:3], 1):
            expected.append((item, rank, other, overlap, -neg_jaccard))
    rows = [
        (basket_id, item) for item, ids in baskets_by_item.items() for basket_id in ids
    ]
    df = spark.createDataFrame(rows * 2, ["basket", "item"])
    assert_same_rows(
        find_top_cooccurring_items(df, 3, min_shared=2, **options), expected
    )


@pytest.mark.parametrize("large_from", [2, 7, 30])
def test_cooccurrence_is_exact_for_any_large_basket_threshold(spark, large_from):
    rng = random.Random(3)
    baskets = [range(70), range(5, 60), range(0, 80, 2)]
    baskets += [rng.sample(range(40), rng.randint(1, 10)) for _ in range(40)]
    assert_top_neighbors(spark, baskets, large_from=large_from)


def test_cooccurrence_is_exact_with_more_large_baskets_than_bitmap_bits(spark):
    rng = random.Random(6)
    assert_top_neighbors(
        spark, [rng.sample(range(150), 12) for _ in range(600)], large_from=12
    )


def test_cooccurrence_does_not_materialize_all_pairs_for_large_baskets(
    spark, monkeypatch
):
    row_counts, materialize = [], scratch.materialize

    def materialize_and_count(df, label):
        materialized = materialize(df, label)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(scratch, "materialize", materialize_and_count)
    rng = random.Random(7)
    assert_top_neighbors(spark, [rng.sample(range(2000), 1000) for _ in range(16)])
    assert max(row_counts) <= 2000 * 64


def test_frequent_itemsets_handle_basket_containing_all_items(spark):
    rng = random.Random(4)
    baskets = [rng.sample(range(9), rng.randint(1, 7)) for _ in range(60)]
    baskets += [[item] for item in range(9, 400) for _ in range(4)] + [range(400)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 10)
        for subset in itertools.combinations(
            sorted(item for item in basket if item < 9), size
        )
    )
    expected = [
        (list(items), n, n / len(baskets)) for items, n in counts.items() if n >= 5
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(rows, ["basket", "item"])
    assert_same_rows(find_frequent_itemsets(df, 2, Fraction(5, len(baskets))), expected)


def assert_similar_pairs(actual, sets):
    """Assert that `actual` is exactly the pairs of sets with 10+ items and Jaccard >= 0.5."""
    expected = {}
    for (a, left), (b, right) in itertools.combinations(sorted(sets.items()), 2):
        overlap = len(left & right)
        similarity = overlap / (len(left) + len(right) - overlap)
        if min(len(left), len(right)) >= 10 and similarity >= 0.5:
            expected[a, b] = (a, b, overlap, similarity)
    assert_same_rows(actual, expected.values())


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_similar_listeners_are_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sets = defaultdict(set)
    for userid, *track in read_non_null_plays(data_dir, "userid", "song", "artist"):
        sets[userid].add(tuple(track))
    assert_similar_pairs(jobs.approx_similar_listeners(spark, data_dir).collect(), sets)


def test_duplicate_sets_have_the_same_neighbors(spark):
    sets = {owner: set(range(20)) for owner in range(0, 60, 2)}
    sets |= {owner: set(range(2, 23)) for owner in (1, 31, 99)}
    sets |= {100: set(range(9)), 101: set(range(9)), 102: set(range(50, 70))}
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    with without_broadcasts(spark):
        actual = find_similar_sets(
            spark.createDataFrame(rows, ["owner", "item"]), 0.5, 10
        ).collect()
    assert_similar_pairs(actual, sets)
    assert len(actual) == 33 * 32 // 2


@pytest.mark.parametrize("unrelated", [0, 1500])
def test_unrelated_sets_do_not_affect_pairs_at_similarity_threshold(spark, unrelated):
    rng = random.Random(5)
    sets = {
        owner: set(rng.sample(range(24), rng.randint(10, 20))) for owner in range(60)
    }
    sets |= {-n: {n % 24, *range(100 * n, 100 * n + 10)} for n in range(1, unrelated)}
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    actual = find_similar_sets(
        spark.createDataFrame(rows, ["owner", "item"]), 0.5, 10
    ).collect()
    assert_similar_pairs(actual, sets)
    assert any(row.similarity == 0.5 for row in actual)
