"""Column expressions and keys for app events."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, expr, when

from spinmart.functions.timestamps import SECOND_MS

PLAY_PAGE = "NextSong"
CLOSING_PAGE = "CloseAccount"
MAX_TRACK_SECONDS = 86_400

# Session IDs are not unique across users, so sessions need a composite key.
SESSION_KEY = ("userid", "sessionid")
# Events have no song ID, so tracks are identified by title and artist name.
TRACK_KEY = ("song", "artist")


def all_not_null(*columns: str) -> Column:
    """True if none of the columns is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def is_play() -> Column:
    """True for an event that starts a track."""
    return col("page") == PLAY_PAGE


def has_valid_duration() -> Column:
    """True if the track duration is positive and at most one day."""
    return (col("length") > 0) & (col("length") <= MAX_TRACK_SECONDS)


def track_duration_ms() -> Column:
    """Return the track duration in milliseconds, rounded up to whole seconds; null if invalid."""
    return when(has_valid_duration(), ceil("length") * SECOND_MS)
