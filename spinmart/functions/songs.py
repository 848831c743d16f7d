"""Column expressions for song catalog records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when


def release_year() -> Column:
    """Return the release year, or null where the catalog uses 0 for unknown."""
    return when(col("year") > 0, col("year"))


def artist_coordinates() -> Column:
    """Return the artist's (latitude, longitude), or null if either is missing or out of range."""
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")
    return when(
        latitude.between(-90, 90) & longitude.between(-180, 180),
        struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )
