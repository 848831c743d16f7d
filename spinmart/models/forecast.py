"""Forecast next week's hourly plays from historical weekly volume and seasonality."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, pmod, try_divide

from spinmart import scratch
from spinmart.functions.events import is_play
from spinmart.functions.numbers import floor_div
from spinmart.functions.timestamps import (
    HOUR_MS,
    epoch_hour,
    epoch_ms,
    from_epoch_hour,
    is_valid_epoch_ms,
)

DAYS_PER_WEEK, HOURS_PER_DAY = 7, 24
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY

# Exponential decay half-lives, in weeks. Volume changes faster than seasonality.
_VOLUME_HALF_LIFE = 3
_SEASONALITY_HALF_LIFE = 12


def forecast_week(events: DataFrame, start: datetime) -> DataFrame:
    """Forecast plays for the 168 hours from ``start``, using only earlier events.

    ``start`` must be on the hour. ``plays_week_before`` is included as a seasonal naive baseline.
    """
    start_hour, remainder_ms = divmod(epoch_ms(start), HOUR_MS)
    if remainder_ms:
        raise ValueError(f"a forecast starts on a whole hour, not at {start}")
    history = scratch.materialize(
        events.filter(
            is_play() & is_valid_epoch_ms("ts") & (col("ts") < epoch_ms(start))
        )
        .select((epoch_hour("ts") - start_hour).alias("hour"))
        .groupBy(
            (-floor_div("hour", HOURS_PER_WEEK)).alias("weeks_ago"),
            pmod("hour", HOURS_PER_WEEK).alias("slot"),
        )
        .agg(count("*").alias("plays")),
        "hourly-plays",
    )
    hourly_forecast = lit(
        (_estimate_weekly_volume(history) * _estimate_seasonality(history)).tolist()
    )
    last_week = history.filter("weeks_ago = 1").select("slot", "plays")
    slots = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF("slot")
    return slots.join(last_week, "slot", "left").select(
        from_epoch_hour(col("slot") + start_hour).alias("hour_start"),
        coalesce("plays", lit(0)).alias("plays_week_before"),
        get(hourly_forecast, col("slot").cast("int")).alias("forecast"),
    )


def _estimate_weekly_volume(history: DataFrame) -> float:
    """Return the exponentially weighted mean of weekly plays, ignoring weeks with no plays."""
    weight = F.pow(lit(0.5), col("weeks_ago") / _VOLUME_HALF_LIFE)
    weekly_plays = history.groupBy("weeks_ago").agg(F.sum("plays").alias("plays"))
    return (
        weekly_plays.agg(
            try_divide(F.sum(weight * col("plays")), F.sum(weight))
        ).first()[0]
        or 0.0
    )


def _estimate_seasonality(history: DataFrame) -> np.ndarray:
    """Estimate the share of weekly plays in each hour of the week.

    The observed shares are noisy, while a single hourly profile for all days underfits, so the two
    estimates are averaged.
    """
    weight = F.pow(lit(0.5), col("weeks_ago") / _SEASONALITY_HALF_LIFE)
    observed = np.zeros(HOURS_PER_WEEK)
    for slot, plays in (
        history.groupBy("slot").agg(F.sum(weight * col("plays"))).collect()
    ):
        observed[slot] = plays
    if not observed.any():
        return observed
    observed_shares = (observed / observed.sum()).reshape(DAYS_PER_WEEK, HOURS_PER_DAY)
    smoothed_shares = np.outer(observed_shares.sum(axis=1), observed_shares.sum(axis=0))
    return ((observed_shares + smoothed_shares) / 2).ravel()
