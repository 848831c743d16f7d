"""Operational reports: peak concurrency and error spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spinmart.functions.events import (
    has_valid_duration,
    is_play,
    all_not_null,
    track_duration_ms,
)
from spinmart.functions.timestamps import (
    HOUR_MS,
    epoch_hour,
    from_epoch_hour,
    is_valid_epoch_ms,
    utc_date,
)

MIN_ERROR_STATUS = 400
BASELINE_HOURS = 24


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent plays and when it was first reached.

    Concurrency is a running sum of starts (+1) and ends (-1). Plays are split at hour boundaries so
    the window can be partitioned by hour and run in parallel rather than in a single task.
    """
    plays = events.filter(
        is_play() & is_valid_epoch_ms("ts") & has_valid_duration()
    ).distinct()
    hourly_segments = plays.select(
        "ts", (col("ts") + track_duration_ms() - 1).alias("last_ms")
    ).withColumn("hour", explode(sequence(epoch_hour("ts"), epoch_hour("last_ms"))))

    def build_delta(ts: Column, step: int, is_start: Column) -> Column:
        return struct(
            ts.alias("instant"), lit(step).alias("step"), is_start.alias("starts")
        )

    hour_start = col("hour") * HOUR_MS
    deltas = array(
        build_delta(greatest("ts", hour_start), +1, col("ts") >= hour_start),
        build_delta(least(col("last_ms") + 1, hour_start + HOUR_MS), -1, lit(False)),
    )
    concurrency = F.sum("step").over(Window.partitionBy("hour").orderBy("instant"))
    peak = F.min(struct((-col("load")).alias("below"), "instant"))
    return (
        hourly_segments.select("hour", inline(deltas))
        .groupBy("hour", "instant")
        .agg(F.sum("step").alias("step"), count_if("starts").alias("starts"))
        .withColumn("load", concurrency)
        .filter(col("starts") > 0)
        .groupBy(utc_date("instant").alias("play_day"))
        .agg(
            F.sum("starts").alias("plays"),
            F.max("load").alias("peak_plays"),
            peak["instant"].alias("peak_ts"),
        )
    )


def compute_hourly_error_rates(
    events: DataFrame, min_failures: int = 5, spike_factor: int = 3
) -> DataFrame:
    """Compute each hour's error rate alongside the baseline rate of the preceding 24 hours.

    An hour is a spike if it has at least ``min_failures`` failures and its error rate exceeds
    ``spike_factor`` times the baseline rate.
    """
    hourly_counts = (
        events.filter(is_valid_epoch_ms("ts") & all_not_null("status"))
        .groupBy(epoch_hour("ts").alias("hour"))
        .agg(
            count("*").alias("requests"),
            count_if(col("status") >= MIN_ERROR_STATUS).alias("failures"),
        )
    )
    # Explode each hour into a row for itself and one for each later hour whose baseline includes it.
    is_current_hour = col("ahead") == 0
    count_cols = ("requests", "failures")
    with_baseline = (
        hourly_counts.withColumn(
            "ahead", explode(sequence(lit(0), lit(BASELINE_HOURS)))
        )
        .groupBy((col("hour") + col("ahead")).alias("hour"))
        .agg(
            *(
                F.sum(when(is_current_hour, col(name))).alias(name)
                for name in count_cols
            ),
            *(
                F.sum(when(~is_current_hour, col(name))).alias(f"earlier_{name}")
                for name in count_cols
            ),
        )
        .filter(all_not_null("requests"))
    )

    def multiply_exact(left_col: str, right_col: str) -> Column:
        return col(left_col).cast("decimal(19,0)") * col(right_col)

    # Cross-multiply to compare rates, since floating-point rounding could break a tie either way.
    threshold = spike_factor * multiply_exact("earlier_failures", "requests")
    exceeds_threshold = multiply_exact("failures", "earlier_requests") > threshold
    return with_baseline.select(
        from_epoch_hour(col("hour")).alias("hour_start"),
        "requests",
        "failures",
        (col("failures") / col("requests")).alias("error_rate"),
        (col("earlier_failures") / col("earlier_requests")).alias("baseline_rate"),
        coalesce(
            (col("failures") >= min_failures) & exceeds_threshold, lit(False)
        ).alias("is_spike"),
    )
