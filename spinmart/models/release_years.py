"""Estimate release years for new songs from the known release years of their artists' songs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, percentile_approx

from spinmart.functions.events import all_not_null
from spinmart.functions.songs import release_year
from spinmart.operators.joins import skew_aware_join

# Join keys used to estimate a song's year, most reliable first.
_ARTIST_KEYS = ("artist_id", "artist_name")


def estimate_years(catalog: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return ``stated_year`` and ``estimated_year`` for each delivered song not in the catalog.

    The estimate is the robust mean year for the song's artist ID, falling back to the artist name
    and then to the whole catalog. Years in ``delivery`` are never used for the estimate.
    """
    dated_songs = (
        catalog.filter(release_year().isNotNull())
        .select("song_id", *_ARTIST_KEYS, "year")
        .distinct()
    )
    global_mean_year = dated_songs.agg(_robust_mean_year()).first()[0]

    song_artists = (
        delivery.filter(all_not_null("song_id"))
        .groupBy("song_id", *_ARTIST_KEYS)
        .agg(F.max(release_year()).alias("stated_year"))
    )
    song_artists = skew_aware_join(
        song_artists, catalog.select("song_id").distinct(), ["song_id"], "left_anti"
    )
    for key in _ARTIST_KEYS:
        artist_years = (
            dated_songs.filter(col(key) != "").groupBy(key).agg(_robust_mean_year())
        )
        song_artists = skew_aware_join(
            song_artists, artist_years.toDF(key, f"by_{key}"), [key], "left"
        )

    estimate = coalesce(
        *(avg(f"by_{key}") for key in _ARTIST_KEYS), lit(global_mean_year)
    )
    return song_artists.groupBy(col("song_id").alias("songid")).agg(
        F.max("stated_year").alias("stated_year"), estimate.alias("estimated_year")
    )


def _robust_mean_year() -> Column:
    """Average the middle percentiles of ``year``: almost as precise as a mean, robust to typos."""
    percentiles = [0.2, 0.4, 0.6, 0.8]
    years = percentile_approx(col("year").cast("double"), percentiles)
    return sum(years[i] for i in range(len(percentiles))) / len(percentiles)
