"""Popularity charts and play shares computed from the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    grouping_id,
    lit,
    struct,
)

from spinmart import scratch
from spinmart.functions.events import all_not_null
from spinmart.functions.text import parse_platform
from spinmart.functions.timestamps import calendar_parts, month_start, week_start
from spinmart.operators.joins import skew_aware_join, with_share
from spinmart.operators.ranking import top_per_group
from spinmart.warehouse.star import fact_weight


def build_weekly_chart(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top songs with their previous week's rank, even if outside the top N."""
    week = week_start(col("starttime")).alias("week_start")
    counts = scratch.materialize(
        facts.filter(all_not_null("songid"))
        .groupBy(week, "songid")
        .agg(_play_count(facts), _listener_count()),
        "weekly-plays",
    )
    chart = top_per_group(counts, ["week_start"], [desc("plays"), "songid"], top_n)

    # Rank a song by counting the songs that sort at or before it, to avoid sorting a full week.
    previous_week = counts.select(
        date_add("week_start", 7).alias("week_start"),
        "songid",
        struct((-col("plays")).alias("behind"), "songid").alias("standing"),
    )
    # Both broadcasts have at most `top_n` rows per calendar week.
    join_keys = ["week_start", "songid"]
    returning_songs = previous_week.join(broadcast(chart), join_keys, "left_semi")
    previous_ranks = (
        previous_week.selectExpr("week_start", "standing AS rival")
        .join(broadcast(returning_songs), "week_start")
        .filter(col("rival") <= col("standing"))
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return chart.join(previous_ranks, join_keys, "left").select(
        "week_start", "place", "songid", "plays", "listeners", "previous_place"
    )


def get_top_artists_by_location(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most played artists for each listener location.

    ``share`` is the artist's fraction of the location's plays, and ``lift`` is the ratio of that
    share to the artist's share of all plays.
    """
    valid_facts = facts.filter(all_not_null("location", "artistid"))
    counts, totals = scratch.materialize_and_measure(
        valid_facts.groupBy("location", "artistid").agg(_play_count(facts)),
        "local-plays",
        plays=F.sum("plays"),
    )
    by_location = counts.groupBy("location").agg(F.sum("plays").alias("location_plays"))
    by_artist = counts.groupBy("artistid").agg(F.sum("plays").alias("artist_plays"))
    top_artists = top_per_group(
        counts, ["location"], [desc("plays"), "artistid"], top_n
    )
    share = col("plays") / col("location_plays")
    lift = share / (col("artist_plays") / lit(totals["plays"]))
    return (
        skew_aware_join(top_artists, by_artist, ["artistid"])
        .join(by_location, "location")
        .select(
            "location",
            "place",
            "artistid",
            "plays",
            share.alias("share"),
            lift.alias("lift"),
        )
    )


def build_calendar_cube(facts: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday, hour and level, with all subtotals.

    ``rolled_up`` is the grouping id bitmask (weekday = 4, hour = 2, level = 1). It distinguishes a
    subtotal from a group whose level is actually null.
    """
    parts = calendar_parts(col("starttime"))
    dimensions = ("weekday", "hour", "level")
    # The cube expands each input row into eight, so pre-aggregate facts per user and cell.
    per_user = (
        facts.withColumns({"weekday": parts["weekday"], "hour": parts["hour"]})
        .groupBy(struct(*dimensions, "userid").alias("cell"))
        .agg(_play_count(facts))
        .select("cell.*", "plays")
    )
    cube = per_user.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("plays"),
        _listener_count(),
    )
    return cube.select("rolled_up", *dimensions, "plays", "listeners")


def compute_artist_shares(facts: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of listening, as a basis for payouts.

    ``pooled_share`` weights every play equally (pro rata). ``listener_share`` weights every
    listener equally (user-centric), which limits the influence of one very active account.
    """
    monthly_plays = scratch.materialize(
        facts.filter(all_not_null("artistid"))
        .groupBy(struct(_month(), "userid", "artistid").alias("cell"))
        .agg(_play_count(facts))
        .select("cell.*", "plays"),
        "monthly-listening",
    )
    user_month_keys = ["month_start", "userid"]
    user_totals = monthly_plays.groupBy(*user_month_keys).agg(
        F.sum("plays").alias("user_plays")
    )
    month_totals = user_totals.groupBy("month_start").agg(
        F.sum("user_plays").alias("month_plays"), count("*").alias("month_users")
    )
    return (
        skew_aware_join(monthly_plays, user_totals, user_month_keys)
        .groupBy("month_start", "artistid")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("listeners"),
            F.sum(col("plays") / col("user_plays")).alias("user_parts"),
        )
        # Safe to broadcast: one row per calendar month.
        .join(broadcast(month_totals), "month_start")
        .selectExpr(
            "month_start",
            "artistid",
            "plays",
            "listeners",
            "plays / month_plays AS pooled_share",
            "user_parts / month_users AS listener_share",
        )
    )


def compute_platform_shares(facts: DataFrame) -> DataFrame:
    """Compute monthly plays, listeners and play share by platform, parsed from the user agent."""
    counts = facts.groupBy(
        _month(), parse_platform(col("useragent")).alias("platform")
    ).agg(_play_count(facts), _listener_count())
    return with_share(counts, ["month_start"], "plays")


def _month() -> Column:
    return month_start(col("starttime")).alias("month_start")


def _play_count(facts: DataFrame) -> Column:
    return F.sum(fact_weight(facts)).alias("plays")


def _listener_count() -> Column:
    return count_distinct("userid").alias("listeners")
