"""Segment listeners with k-means on play count, artist variety and subscription level."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from spinmart import scratch
from spinmart.functions.events import is_play, all_not_null
from spinmart.parallel import run_concurrently

FEATURE_COLUMNS = ("log_plays", "variety", "paid_share")


def build_listener_features(events: DataFrame) -> DataFrame:
    """Compute each listener's log play count, distinct artists per play and share of paid plays."""
    play_count = count("*")
    return (
        events.filter(is_play() & all_not_null("userid"))
        .groupBy("userid")
        .agg(
            log(play_count).alias("log_plays"),
            (count_distinct("artist") / play_count).alias("variety"),
            (count_if(col("level") == "paid") / play_count).alias("paid_share"),
        )
    )


def segment_listeners(
    events: DataFrame, num_segments: int = 5, restarts: int = 4
) -> DataFrame:
    """Return each listener's features and zero-based ``segment``.

    Features are standardised first so that they carry equal weight. k-means can converge to a poor
    local optimum, so the model with the lowest training cost out of ``restarts`` runs is used.
    """
    listeners, stats = scratch.materialize_and_measure(
        build_listener_features(events),
        "listener-traits",
        **{name: _feature_stats(name) for name in FEATURE_COLUMNS}
    )
    if not any(col_stats.varies for col_stats in stats.values()):
        return listeners.withColumn("segment", lit(0))

    scaled_features = array(
        *(_standardise(name, stats[name]) for name in FEATURE_COLUMNS)
    )
    features_df = listeners.withColumn("features", array_to_vector(scaled_features))
    # Only the row solver handles fewer distinct points than clusters.
    estimators = (
        KMeans(k=num_segments, seed=seed, solver="row", predictionCol="segment")
        for seed in range(restarts)
    )
    models = run_concurrently(
        events.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _feature_stats(name: str) -> Column:
    return struct(
        avg(name).alias("mean"),
        stddev_pop(name).alias("deviation"),
        (F.min(name) < F.max(name)).alias("varies"),
    )


def _standardise(name: str, stats: Row) -> Column:
    return (col(name) - stats.mean) / stats.deviation if stats.varies else lit(0.0)
