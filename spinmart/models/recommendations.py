"""Recommend songs that are popular among listeners in the same taste cluster.

Clusters are learned by label propagation on the listener-artist graph. Each cluster has a chart
ranking all tracks its listeners play. A listener is recommended the top unplayed tracks from their
cluster's chart, falling back to the global chart. The result is exact and needs no predefined
candidate list: if a listener has played n tracks, any chart's top n + 10 includes ten unplayed ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, xxhash64

from spinmart import scratch
from spinmart.functions.events import TRACK_KEY, is_play, all_not_null
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.ranking import top_per_group, with_global_position
from spinmart.parallel import get_parallelism
from spinmart.warehouse.table import Table

RECOMMENDATIONS = Table(
    "song_recommendations",
    {
        "userid": "bigint",
        "place": "int",
        "song": "string",
        "artist": "string",
        "score": "double",
    },
    key=("userid", "place"),
    cluster_by="userid",
)

_POSITIONS_PER_BLOCK = 10_000
_CONVERGENCE_TOLERANCE = 1e-4
_USER_TRACK_KEYS = ["userid", *TRACK_KEY]


def recommend(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend ``top_k`` unplayed tracks per listener, or all of them if fewer are available.

    The integer part of ``score`` is the track's listener count within the user's taste cluster.
    """
    plays = events.filter(is_play() & all_not_null(*_USER_TRACK_KEYS))
    user_tracks = scratch.materialize(
        plays.select(*_USER_TRACK_KEYS).distinct(), "heard"
    )
    listeners = fit_taste_clusters(user_tracks)
    charts = _build_charts(user_tracks, listeners)
    candidates = skew_aware_join(
        _select_candidate_positions(listeners, charts, top_k), charts, ["position"]
    )
    unplayed = candidates.join(user_tracks, _USER_TRACK_KEYS, "left_anti")
    deduplicated = unplayed.groupBy(*_USER_TRACK_KEYS).agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(deduplicated, ["userid"], [desc("score"), *TRACK_KEY], top_k)
    return ranked.select(*RECOMMENDATIONS.columns)


def fit_taste_clusters(user_tracks: DataFrame) -> DataFrame:
    """Return each user's ``tracks`` count and ``taste`` cluster from (userid, song, artist) rows.

    Each artist starts in its own cluster. Updates alternate: listeners join the cluster most
    overrepresented among their artists, then artists do the same among their listeners. The
    objective, within-cluster track count above that expected by chance, never decreases, and
    iteration stops when it converges.
    """
    counts = user_tracks.groupBy("userid", xxhash64("artist").alias("artist")).count()
    counts, total_tracks = scratch.materialize(counts, "ties"), user_tracks.count()

    def count_tracks(node_col: str, output_col: str) -> DataFrame:
        return counts.groupBy(node_col).agg(F.sum("count").alias(output_col))

    edges = counts
    for node_col in ("userid", "artist"):
        edges = skew_aware_join(
            edges,
            count_tracks(node_col, f"{node_col}_tracks"),
            [node_col],
            counted_in=counts,
        )
    edges = scratch.materialize(edges, "ties")

    def propagate_labels(
        node_col: str, neighbour_col: str, labels: DataFrame
    ) -> DataFrame:
        shares = labels.groupBy("taste").agg(
            (F.sum("tracks") / total_tracks).alias("share")
        )
        neighbour_labels = skew_aware_join(
            labels.drop("tracks", "excess"), shares, ["taste"]
        )
        cluster_counts = (
            skew_aware_join(edges, neighbour_labels, [neighbour_col])
            .groupBy(node_col, f"{node_col}_tracks", "taste", "share")
            .agg(F.sum("count").alias("count"))
        )
        return _assign_taste_clusters(cluster_counts, node_col)

    initial_labels = {
        "taste": col("artist"),
        "share": col("artist_tracks") / total_tracks,
    }
    listeners = _assign_taste_clusters(edges.withColumns(initial_labels), "userid")
    prev_objective = 0.0
    while (
        objective := listeners.agg(F.sum("excess")).first()[0] or 0.0
    ) > prev_objective * (1 + _CONVERGENCE_TOLERANCE):
        listeners = propagate_labels(
            "userid", "artist", propagate_labels("artist", "userid", listeners)
        )
        prev_objective = objective
    return listeners.drop("excess")


def _assign_taste_clusters(cluster_counts: DataFrame, node_col: str) -> DataFrame:
    """Assign each node to the cluster with the highest observed minus expected track count.

    Using raw counts would let the largest cluster absorb every node.
    """
    best_cluster = expr(
        f"max(struct(count - {node_col}_tracks * share AS excess, taste)) AS choice"
    )
    assignments = cluster_counts.groupBy(
        node_col, col(f"{node_col}_tracks").alias("tracks")
    ).agg(best_cluster)
    return scratch.materialize(
        assignments.select(node_col, "tracks", "choice.*"), "tastes"
    )


def _build_charts(user_tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """Build all charts, numbered by one ``position`` sequence. The global chart's taste is null."""
    global_counts = user_tracks.groupBy(*TRACK_KEY).agg(count("*").alias("overall"))
    cluster_counts = (
        skew_aware_join(user_tracks, listeners, ["userid"])
        .groupBy("taste", *TRACK_KEY)
        .count()
    )
    entries = skew_aware_join(
        cluster_counts, global_counts, TRACK_KEY, counted_in=user_tracks
    ).unionByName(global_counts.withColumn("count", lit(0)), allowMissingColumns=True)
    scored = entries.selectExpr(
        "taste", *TRACK_KEY, "count + overall / (overall + 1) AS score"
    )
    return scratch.materialize(
        with_global_position(scored, ["taste", desc("score"), *TRACK_KEY]), "charts"
    )


def _select_candidate_positions(
    listeners: DataFrame, charts: DataFrame, top_k: int
) -> DataFrame:
    """Select enough chart positions per listener to include ``top_k`` unplayed tracks.

    The global chart, which starts at position 1, is skipped when the cluster's chart is guaranteed
    to have enough candidates.
    """
    chart_ranges = charts.groupBy("taste").agg(
        F.min("position").alias("top"), count("*").alias("size")
    )
    catalog_size = charts.filter(col("taste").isNull()).count()
    depth = f"tracks + {top_k}"
    cluster_range = f"top, top + least({depth}, size) - 1"
    global_range = f"1L, if(size < {depth}, least({depth}, {catalog_size}), NULL)"
    candidate_ranges = (
        skew_aware_join(listeners, chart_ranges, ["taste"])
        .selectExpr(
            "userid", f"stack(2, {cluster_range}, {global_range}) AS (top, bottom)"
        )
        .dropna()
    )
    # Split ranges into blocks so that a heavy listener's candidates are spread across tasks.
    block_starts = f"sequence(top, bottom, {_POSITIONS_PER_BLOCK})"
    block_end = f"least(block + {_POSITIONS_PER_BLOCK - 1}, bottom)"
    return (
        candidate_ranges.selectExpr("*", f"explode({block_starts}) AS block")
        .repartition(get_parallelism(listeners.sparkSession), "userid", "block")
        .selectExpr("userid", f"explode(sequence(block, {block_end})) AS position")
    )
