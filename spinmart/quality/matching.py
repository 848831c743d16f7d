"""Reports on plays that the fact join drops or duplicates, and suggestions for unmatched titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from spinmart import scratch
from spinmart.functions.events import TRACK_KEY, is_play, all_not_null
from spinmart.functions.numbers import sum_or_zero
from spinmart.functions.timestamps import utc_date
from spinmart.operators.edit_distance import fuzzy_join
from spinmart.operators.joins import skew_aware_join
from spinmart.parallel import repartition_scan
from spinmart.warehouse.star import select_catalog_entries, is_loadable


def reconcile_daily_events(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Reconcile daily event counts, classifying every play as unmatched, rejected or loaded.

    ``multiplied`` counts the loaded plays with multiple catalog matches, and ``fact_rows`` counts
    the rows produced by all loaded plays. Events without a timestamp are counted under a null day.
    """
    match_counts = (
        select_catalog_entries(songs)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("matches"))
    )
    joined = skew_aware_join(
        events, match_counts, TRACK_KEY, "left", spread_by=["userid", "ts"]
    )
    is_matched = is_play() & all_not_null("matches")
    is_loaded = is_matched & is_loadable()
    return joined.groupBy(utc_date("ts").alias("event_day")).agg(
        count("*").alias("event_count"),
        count_if(is_play()).alias("plays"),
        count_if(is_play() & ~all_not_null("matches")).alias("unmatched"),
        count_if(is_matched & ~is_loadable()).alias("rejected"),
        count_if(is_loaded).alias("loaded"),
        count_if(is_loaded & (col("matches") > 1)).alias("multiplied"),
        sum_or_zero(when(is_loaded, col("matches"))).alias("fact_rows"),
    )


def find_mismatched_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the played tracks that do not match exactly one catalog record, with the cause."""
    catalog = select_catalog_entries(songs)
    play_counts = (
        _filter_plays_with_track(events)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("plays"), count_distinct("userid").alias("listeners"))
    )
    catalog_counts = catalog.groupBy(*TRACK_KEY).agg(
        count("*").alias("catalog_rows"), count_distinct("songid").alias("song_ids")
    )
    mismatched = (
        play_counts.join(catalog_counts, list(TRACK_KEY), "left")
        .fillna(0, ["catalog_rows", "song_ids"])
        .filter(col("catalog_rows") != 1)
    )
    known_artists = songs.selectExpr(
        "artist_name AS artist", "true AS known_artist"
    ).distinct()
    cause = (
        when(col("known_artist").isNull(), "unknown_artist")
        .when(col("catalog_rows") == 0, "unknown_title")
        .when(col("song_ids") > 1, "ambiguous")
        .otherwise("repeated")
    )
    return skew_aware_join(mismatched, known_artists, ["artist"], "left").select(
        *mismatched.columns, cause.alias("cause")
    )


def suggest_titles(
    events: DataFrame, songs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the artist's closest title within ``max_edits``, if any, for each unmatched track."""
    catalog_tracks = select_catalog_entries(songs).select(*TRACK_KEY).distinct()
    play_counts = (
        _filter_plays_with_track(events)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("plays"))
    )
    unmatched = scratch.materialize(
        play_counts.join(catalog_tracks, list(TRACK_KEY), "left_anti"), "unmatched"
    )
    titles = catalog_tracks.withColumnRenamed("song", "suggested_title")
    return (
        fuzzy_join(
            repartition_scan(unmatched),
            titles,
            ["artist"],
            "song",
            "suggested_title",
            max_edits,
        )
        .groupBy(*TRACK_KEY, "plays")
        .agg(F.min(struct("distance", "suggested_title")).alias("nearest"))
        .select(*TRACK_KEY, "plays", "nearest.suggested_title", "nearest.distance")
    )


def _filter_plays_with_track(events: DataFrame) -> DataFrame:
    return events.filter(is_play() & all_not_null(*TRACK_KEY))
