"""Detect accounts that appear shared or automated, whose plays distort charts and payouts.

Baselines are computed over all accounts using percentiles, which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from spinmart import scratch
from spinmart.functions.events import TRACK_KEY, is_play, all_not_null
from spinmart.functions.numbers import floor_div
from spinmart.functions.timestamps import MINUTE_MS, epoch_day, epoch_hour

# Minimum scale used to normalise each signal. This stops small deviations from looking extreme
# when nearly all accounts have the same value.
MIN_SIGNAL_SCALES = {
    "peak_daily_plays": 40.0,
    "peak_daily_hours": 3.0,
    "places": 2.0,
    "devices": 2.0,
    "parallel_share": 0.05,
    "repeat_share": 0.1,
}

_TIME_BUCKET_MS = 5 * MINUTE_MS
# Pseudo-count added to each share's denominator so that a few plays cannot produce a high share.
_PRIOR_COUNT = 20


def compute_account_signals(events: DataFrame) -> DataFrame:
    """Compute each listener's ``plays`` and the signals listed in :data:`MIN_SIGNAL_SCALES`.

    The peaks are the maximum daily plays and active hours. ``places`` and ``devices`` count
    distinct locations and user agents. ``parallel_share`` is the fraction of listening time with
    concurrent sessions, and ``repeat_share`` is the most played track's fraction of all plays.
    """
    plays = events.filter(is_play() & all_not_null("userid", "ts"))
    daily_peaks = (
        plays.groupBy("userid", epoch_day("ts"))
        .agg(count("*").alias("plays"), count_distinct(epoch_hour("ts")).alias("hours"))
        .groupBy("userid")
        .agg(
            F.sum("plays").alias("plays"),
            F.max("plays").alias("peak_daily_plays"),
            F.max("hours").alias("peak_daily_hours"),
        )
    )
    client_counts = plays.groupBy("userid").agg(
        count_distinct("location").alias("places"),
        count_distinct("useragent").alias("devices"),
    )
    parallel_shares = (
        plays.groupBy("userid", floor_div("ts", _TIME_BUCKET_MS))
        .agg((F.min("sessionid") < F.max("sessionid")).alias("is_parallel"))
        .groupBy("userid")
        .agg(
            (count_if("is_parallel") / (count("*") + _PRIOR_COUNT)).alias(
                "parallel_share"
            )
        )
    )
    track_plays = when(all_not_null(*TRACK_KEY), col("count")).otherwise(0)
    repeat_shares = (
        plays.groupBy("userid", *TRACK_KEY)
        .count()
        .groupBy("userid")
        .agg(
            (F.max(track_plays) / (F.sum("count") + _PRIOR_COUNT)).alias("repeat_share")
        )
    )
    return (
        daily_peaks.join(client_counts, "userid")
        .join(parallel_shares, "userid")
        .join(repeat_shares, "userid")
    )


def score_accounts(events: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each listener's signals, anomaly ``score``, ``is_unusual`` flag and ``main_signal``.

    Each signal's excess over the median is scaled by the distance from the median to the 95th
    percentile, floored at its minimum scale. The score is the L2 norm of these deviations, so it is
    0 for a typical account and in the low single digits for a heavy listener.
    """
    signals, percentiles = scratch.materialize_and_measure(
        compute_account_signals(events),
        "account-signals",
        **{name: percentile_approx(name, [0.5, 0.95]) for name in MIN_SIGNAL_SCALES},
    )

    def scale_signal(name: str) -> Column:
        median, p95 = percentiles[name] or (0, 0)
        return greatest(col(name) - median, lit(0)) / max(
            p95 - median, MIN_SIGNAL_SCALES[name]
        )

    strongest_signal = greatest(
        *(
            struct(scale_signal(name).alias("steps"), lit(name).alias("name"))
            for name in MIN_SIGNAL_SCALES
        )
    )
    scored = signals.withColumn(
        "score", sqrt(sum(scale_signal(name) ** 2 for name in MIN_SIGNAL_SCALES))
    )
    return scored.withColumns(
        {
            "is_unusual": col("score") >= threshold,
            "main_signal": when(col("score") > 0, strongest_signal["name"]),
        }
    )
