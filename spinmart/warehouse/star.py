"""Transform staged events and catalog records into star schema rows, without writing them.

String comparisons are exact. Dimensions are deduplicated on *all* columns, so a key with
conflicting records, such as a user seen as both free and paid, has multiple rows.

``build_*_rows`` functions return all candidate rows for a table. The other table builders return
only the rows that satisfy its NOT NULL constraints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from spinmart.frames import is_broadcastable
from spinmart.functions.events import TRACK_KEY, is_play, all_not_null
from spinmart.functions.timestamps import (
    calendar_parts,
    from_epoch_seconds,
    is_valid_epoch_ms,
    start_second,
    start_time,
)
from spinmart.operators.codes import TextCodes
from spinmart.operators.joins import skew_aware_join
from spinmart.warehouse.model import ARTISTS, FACT_COLUMNS, SONGPLAYS, SONGS, USERS

COPIES = "copies"


def has_valid_time() -> Column:
    """Check that an event has a valid timestamp. Never null, so it is safe to negate."""
    return all_not_null("ts") & is_valid_epoch_ms("ts")


def is_loadable() -> Column:
    """Check that an event has the timestamp and user ID required by the fact table. Never null."""
    return has_valid_time() & all_not_null("userid")


def select_catalog_entries(songs: DataFrame) -> DataFrame:
    """Return the lookup for matching plays: ``song``, ``artist``, ``songid`` and ``artistid``."""
    catalog_entries = songs.selectExpr(
        "title AS song",
        "artist_name AS artist",
        "song_id AS songid",
        "artist_id AS artistid",
    )
    return catalog_entries.filter(all_not_null(*TRACK_KEY))


def _filter_plays_with_track(events: DataFrame) -> DataFrame:
    return events.filter(is_play() & all_not_null(*TRACK_KEY))


def build_play_codes(events: DataFrame, catalog_entries: DataFrame) -> TextCodes:
    """Build a dictionary encoding of frequent strings in plays; empty for a broadcast join."""
    plays = _filter_plays_with_track(events)
    return (
        TextCodes()
        if is_broadcastable(catalog_entries)
        else TextCodes.learn(plays, SONGPLAYS.repetitive)
    )


def match_plays(
    events: DataFrame, catalog_entries: DataFrame, codes: TextCodes | None = None
) -> DataFrame:
    """Join plays to catalog entries on title and artist name, returning one fact row per match.

    Extra columns in ``catalog_entries`` are passed through. If ``codes`` is given, the result stays
    dictionary-encoded for a downstream shuffle.
    """
    join_codes = codes or build_play_codes(events, catalog_entries)
    encoded_plays = join_codes.shorten(_filter_plays_with_track(events))
    matched_plays = skew_aware_join(
        encoded_plays,
        catalog_entries,
        TRACK_KEY,
        spread_by=["userid", "ts"],
        split_lookup=True,
    )
    if codes is None:
        matched_plays = join_codes.restore(matched_plays)
    extra_cols = [
        name
        for name in catalog_entries.columns
        if name not in (*TRACK_KEY, *FACT_COLUMNS)
    ]
    return matched_plays.withColumn("starttime", start_time("ts")).select(
        *FACT_COLUMNS, *extra_cols
    )


def build_songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return all matched plays. Unmatched plays are dropped; duplicates on either side fan out."""
    return match_plays(events, select_catalog_entries(songs))


def build_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the fact rows. ``songplayid`` is not assigned until they are written."""
    return build_songplay_rows(events.filter(is_loadable()), songs)


def build_weighted_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the fact rows, counting duplicate catalog records in ``copies`` to avoid join fan-out.

    Summing :func:`fact_weight` gives the same results as counting :func:`build_songplays` rows, and
    a popular song with many catalog duplicates costs no more than one with a single record.
    """
    catalog_entries = select_catalog_entries(songs)
    entry_counts = catalog_entries.groupBy(*catalog_entries.columns).agg(
        count("*").alias(COPIES)
    )
    return match_plays(events.filter(is_loadable()), entry_counts)


def fact_weight(facts: DataFrame) -> Column:
    """Return the number of facts each row represents: ``copies`` if the column exists, else 1."""
    return col(COPIES) if COPIES in facts.columns else lit(1).cast("bigint")


def build_users(events: DataFrame) -> DataFrame:
    """Build the users dimension from events on any page. Anonymous events are expected and skipped."""
    return events.filter(all_not_null("userid")).select(*USERS.columns).distinct()


def build_song_rows(songs: DataFrame) -> DataFrame:
    """Return the distinct songs in the catalog, including those with a null ID."""
    return songs.selectExpr(
        "song_id AS songid", "title", "artist_id AS artistid", "year", "duration"
    ).distinct()


def build_songs(songs: DataFrame) -> DataFrame:
    """Build the songs dimension."""
    return build_song_rows(songs).filter(SONGS.is_complete())


def build_artist_rows(songs: DataFrame) -> DataFrame:
    """Return the distinct artists in the catalog, including those with a null ID."""
    return songs.selectExpr(
        "artist_id AS artistid",
        "artist_name AS name",
        "artist_location AS location",
        "artist_latitude AS latitude",
        "artist_longitude AS longitude",
    ).distinct()


def build_artists(songs: DataFrame) -> DataFrame:
    """Build the artists dimension."""
    return build_artist_rows(songs).filter(ARTISTS.is_complete())


def build_time_rows(events: DataFrame) -> DataFrame:
    """Return one row per distinct second with an event on any page.

    Events without a valid timestamp collapse into one null row. Only epoch seconds are shuffled,
    and calendar attributes are derived after deduplication.
    """
    seconds = events.select(start_second("ts").alias("second")).distinct()
    timestamps = seconds.select(from_epoch_seconds(col("second")).alias("starttime"))
    return timestamps.withColumns(calendar_parts(col("starttime")))


def build_time(events: DataFrame) -> DataFrame:
    """Build the time dimension."""
    return build_time_rows(events.filter(has_valid_time()))
