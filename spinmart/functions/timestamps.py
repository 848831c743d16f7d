"""Convert epoch milliseconds to UTC timestamps and dates, regardless of the session time zone.

Values outside the years 1 to 9999 become null when converted to a date or timestamp.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    month,
    substring,
    trunc,
    try_subtract,
    weekofyear,
    when,
    year,
)

from spinmart.functions.numbers import floor_div, truncating_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive values as UTC."""
    return (_to_naive_utc(dt) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def to_timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC, treating naive values as UTC."""
    return expr(f"TIMESTAMP_NTZ '{_to_naive_utc(dt).isoformat()}'")


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())


def elapsed_ms(start_col: str, end_col: str) -> Column:
    """Return the elapsed milliseconds as a double, avoiding overflow on extreme timestamps."""
    exact_diff = try_subtract(end_col, start_col).cast("double")
    return coalesce(
        exact_diff, col(end_col).cast("double") - col(start_col).cast("double")
    )


def is_valid_epoch_ms(millis: str) -> Column:
    """True if the value is within the years 1 to 9999. Supports Parquet predicate pushdown."""
    return expr(
        f"{millis} >= {epoch_ms(datetime.min)} AND {millis} <= {epoch_ms(datetime.max)}"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to TIMESTAMP_NTZ."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * expr(
        "INTERVAL 1 SECOND"
    )


def from_epoch_hour(hour: Column) -> Column:
    """Return the start of the given epoch hour as TIMESTAMP_NTZ."""
    return from_epoch_seconds(hour * (HOUR_MS // SECOND_MS))


def start_time(millis: str) -> Column:
    """Return the warehouse time key: a TIMESTAMP_NTZ truncated toward zero to whole seconds."""
    return from_epoch_seconds(start_second(millis))


def start_second(millis: str) -> Column:
    """Like :func:`start_time`, but return epoch seconds, which are cheaper to compute."""
    return when(is_valid_epoch_ms(millis), truncating_div(col(millis), SECOND_MS))


def epoch_hour(millis: str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor_div(millis, HOUR_MS)


def epoch_day(millis: str) -> Column:
    """Return the number of UTC days since the Unix epoch, rounded down."""
    return floor_div(millis, DAY_MS)


def utc_date(millis: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return when(
        is_valid_epoch_ms(millis), date_from_unix_date(epoch_day(millis).cast("int"))
    )


def clamped_utc_date(millis: str) -> Column:
    """Like :func:`utc_date`, but clamp out-of-range values to the minimum or maximum date."""
    clamped = (
        f"greatest(least({millis}, {epoch_ms(datetime.max)}), {epoch_ms(datetime.min)})"
    )
    return date_from_unix_date(epoch_day(clamped).cast("int"))


def week_start(column: Column) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the Monday of its week."""
    return trunc(column.cast("date"), "week")


def month_start(column: Column) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return trunc(column.cast("date"), "month")


def month_label(date: Column) -> Column:
    """Format a date as year and month, e.g. ``2020-11``."""
    return substring(date.cast("string"), 1, 7)


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the time dimension attributes from a TIMESTAMP_NTZ.

    ``week`` is the ISO week but ``year`` the calendar year, so 2021-01-03 is in week 53 of 2021.
    ``weekday`` runs from 0 for Sunday to 6 for Saturday.
    """
    parts = {
        "hour": F.hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": dayofweek(timestamp) - 1,
    }
    return {name: part.cast("smallint") for name, part in parts.items()}
