"""Catalog usage reports by release decade and artist location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, floor, lit

from spinmart.functions.events import all_not_null
from spinmart.functions.numbers import sum_or_zero
from spinmart.functions.songs import artist_coordinates, release_year
from spinmart.operators.joins import skew_aware_join
from spinmart.warehouse.star import fact_weight

UNKNOWN_DECADE = -1


def compute_catalog_usage_by_decade(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Count catalog songs, and those played at least once, per release decade."""
    year = F.max(release_year())
    song_decades = (
        songs.filter(all_not_null("song_id"))
        .groupBy(col("song_id").alias("songid"))
        .agg(coalesce(year - year % 10, lit(UNKNOWN_DECADE)).alias("decade"))
    )
    play_counts = facts.groupBy("songid").agg(F.sum(fact_weight(facts)).alias("plays"))
    return (
        song_decades.join(play_counts, "songid", "left")
        .groupBy("decade")
        .agg(
            count("*").alias("songs"),
            count("plays").alias("played_songs"),
            sum_or_zero("plays").alias("plays"),
        )
        .withColumn("played_share", col("played_songs") / col("songs"))
    )


def aggregate_artists_by_grid_cell(
    facts: DataFrame, songs: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Count artists, plays and listeners per grid cell of artist location.

    A cell is keyed by its south-west corner. An artist with several locations is assigned to the
    one whose coordinates sort first.
    """
    cell_cols = {
        f"cell_{axis}": (floor(col(f"home.{axis}") / cell_degrees) * cell_degrees).cast(
            "int"
        )
        for axis in ("latitude", "longitude")
    }
    artist_cells = (
        songs.select(
            col("artist_id").alias("artistid"), artist_coordinates().alias("home")
        )
        .filter(all_not_null("artistid", "home"))
        .groupBy("artistid")
        .agg(F.min("home").alias("home"))
        .withColumns(cell_cols)
        .drop("home")
    )
    artist_counts = artist_cells.groupBy(*cell_cols).agg(count("*").alias("artists"))
    play_stats = (
        skew_aware_join(facts, artist_cells, ["artistid"], spread_by=["userid"])
        .groupBy(*cell_cols)
        .agg(
            F.sum(fact_weight(facts)).alias("plays"),
            count_distinct("userid").alias("listeners"),
        )
    )
    return artist_counts.join(play_stats, list(cell_cols), "left").fillna(
        0, ["plays", "listeners"]
    )
