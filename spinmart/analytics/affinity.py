"""Affinity reports that relate artists, songs and listeners by name or by listening behavior."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from spinmart.analytics.sessions import build_play_sequence
from spinmart.functions.events import SESSION_KEY, TRACK_KEY, is_play, all_not_null
from spinmart.operators.communities import find_communities
from spinmart.operators.components import find_component_roots
from spinmart.operators.cooccurrence import find_top_cooccurring_items
from spinmart.operators.itemsets import find_frequent_itemsets
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.pagerank import pagerank
from spinmart.operators.set_join import find_similar_sets


def get_related_artists(
    events: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the artists that co-occur with each artist in the most sessions.

    ``similarity`` is the Jaccard index: sessions with both artists divided by sessions with either.
    """
    return find_top_cooccurring_items(
        _get_session_baskets(events), top_n, min_shared
    ).selectExpr(
        "item AS artist",
        "place",
        "companion AS related_artist",
        "shared AS shared_sessions",
        "similarity",
    )


def find_frequent_artist_sets(
    events: DataFrame, min_sessions: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find all frequent itemsets of artists within sessions, for use as playlist seeds."""
    return find_frequent_itemsets(
        _get_session_baskets(events), min_sessions, min_support
    ).selectExpr(
        "items AS artists", "size(items) AS set_size", "baskets AS sessions", "support"
    )


def cluster_artist_ids(songs: DataFrame) -> DataFrame:
    """Cluster artist ids that are linked by a shared name, directly or transitively."""
    songs_with_artist = songs.filter(all_not_null("artist_id"))
    name_id_pairs = (
        songs_with_artist.filter("artist_name <> ''")
        .select("artist_name", "artist_id")
        .distinct()
    )
    # Linking each id to the minimum id for its name connects the group with one edge per id.
    min_ids = name_id_pairs.groupBy("artist_name").agg(
        F.min("artist_id").alias("target")
    )
    edges = skew_aware_join(name_id_pairs, min_ids, ["artist_name"]).withColumnRenamed(
        "artist_id", "source"
    )
    roots = find_component_roots(edges).toDF("artistid", "cluster_id")

    cluster_sizes = roots.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        songs_with_artist.select(col("artist_id").alias("artistid"))
        .distinct()
        .join(roots, "artistid", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "artistid"))
    )
    return skew_aware_join(members, cluster_sizes, ["cluster_id"], "left").selectExpr(
        "artistid", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def compute_track_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute track PageRank over the transitions between consecutive plays in a session."""
    next_track = when(
        all_not_null("next"), struct(*(f"next.{name}" for name in TRACK_KEY))
    )
    edges = (
        build_play_sequence(events)
        .groupBy(struct(*TRACK_KEY).alias("source"), next_track.alias("target"))
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges, iterations).select("node.*", "score")


def detect_artist_communities(events: DataFrame) -> DataFrame:
    """Detect communities of consecutively played artists, since the catalog has no genres."""
    edges = build_play_sequence(events, ["artist"]).selectExpr(
        "artist AS source", "next.artist AS target", "1L AS weight"
    )
    return find_communities(edges.filter("source <> target")).withColumnRenamed(
        "node", "artist"
    )


def find_similar_listeners(
    events: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Find all user pairs whose played tracks have Jaccard similarity of at least ``threshold``."""
    user_tracks = events.filter(is_play() & all_not_null("userid", *TRACK_KEY)).select(
        col("userid").alias("owner"), struct(*TRACK_KEY).alias("item")
    )
    return find_similar_sets(user_tracks, threshold, min_songs).selectExpr(
        "left AS userid_a", "right AS userid_b", "shared AS shared_songs", "similarity"
    )


def _get_session_baskets(events: DataFrame) -> DataFrame:
    plays = events.filter(is_play() & all_not_null(*SESSION_KEY, "artist"))
    return plays.select(
        struct(*SESSION_KEY).alias("basket"), col("artist").alias("item")
    )
