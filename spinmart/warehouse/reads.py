"""Queries that the star schema's table layouts are optimized for, plus the full star join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, struct

from spinmart.functions.events import all_not_null
from spinmart.functions.numbers import sum_or_zero
from spinmart.functions.songs import release_year
from spinmart.functions.timestamps import calendar_parts
from spinmart.operators.joins import join_lookups


def summarize_play_histories(songplays: DataFrame) -> DataFrame:
    """Return each user's play count, first and last start time, and longest gap between starts.

    To limit skew, gaps are computed within each user's days and then between days, so a very
    active user's history is not sorted in a single task.
    """

    def compute_gap(end_col: str, start_col: str, window: Window) -> Column:
        return (col(end_col) - lag(start_col).over(window)).cast("bigint")

    user_day = struct("userid", col("starttime").cast("date").alias("day")).alias(
        "user_day"
    )
    play_counts = songplays.groupBy(user_day, "starttime").count()
    user_day_window = Window.partitionBy("user_day").orderBy("starttime")
    daily_stats = (
        play_counts.withColumn(
            "pause", compute_gap("starttime", "starttime", user_day_window)
        )
        .groupBy("user_day")
        .agg(
            F.sum("count").alias("plays"),
            F.min("starttime").alias("first_start"),
            F.max("starttime").alias("last_start"),
            F.max("pause").alias("pause"),
        )
        .withColumn("userid", col("user_day.userid"))
    )
    user_window = Window.partitionBy("userid").orderBy("first_start")
    return (
        daily_stats.withColumn(
            "overnight", compute_gap("first_start", "last_start", user_window)
        )
        .groupBy("userid")
        .agg(
            F.sum("plays").alias("plays"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.max(greatest("pause", "overnight")).alias("longest_gap_seconds"),
        )
    )


def summarize_discographies(songs: DataFrame) -> DataFrame:
    """Return each artist's row count, distinct song count, and first and last known release year."""
    song_stats = (
        songs.filter(all_not_null("artistid"))
        .groupBy(struct("artistid", "songid").alias("song"))
        .agg(
            count("*").alias("song_rows"),
            F.min(release_year()).alias("first_year"),
            F.max(release_year()).alias("last_year"),
        )
    )
    return song_stats.groupBy("song.artistid").agg(
        F.sum("song_rows").alias("song_rows"),
        count("*").alias("songs"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def summarize_weekly_activity(
    time_dim: DataFrame, plays_per_second: DataFrame
) -> DataFrame:
    """Count seconds with an event, seconds with a play, and plays per calendar year and ISO week.

    ``plays_per_second`` has one (``starttime``, ``plays``) row for each second in the fact table.
    """
    return (
        time_dim.join(plays_per_second, "starttime", "left")
        .groupBy("year", "week")
        .agg(
            count("*").alias("instants"),
            F.min("starttime").alias("first_start"),
            F.max("starttime").alias("last_start"),
            count("plays").alias("instants_played"),
            sum_or_zero("plays").alias("plays"),
        )
    )


def star_join(
    songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Denormalize the fact table with the attributes of all four dimensions for analysis.

    Dimension keys are not unique, so each fact fans out to one row per combination of matches.
    Facts with a null song or artist ID are kept, with nulls for that dimension. Time attributes
    are derived from ``starttime`` to avoid a shuffle. ``songplays`` is read at most twice.
    """
    # Join the dimensions with the highest fan-out last.
    dimensions = {
        "songid": songs.selectExpr("songid", "title", "year AS release_year"),
        "artistid": artists.selectExpr(
            "artistid", "name AS artist_name", "location AS artist_location"
        ),
        "userid": users.withColumnRenamed("level", "user_level"),
    }
    facts = songplays.selectExpr(
        "starttime", "userid", "songid", "artistid", "level AS play_level"
    )
    denormalized_df = join_lookups(facts, dimensions).withColumns(
        calendar_parts(col("starttime"))
    )
    return denormalized_df.select(
        *("starttime", "userid", "songid", "artistid", "play_level"),
        *("firstname", "lastname", "gender", "user_level"),
        *("title", "release_year", "artist_name", "artist_location", "hour", "weekday"),
    )
