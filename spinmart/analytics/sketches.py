"""Approximate aggregations based on sketches, each with a documented error."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    split,
    substr,
)

from spinmart.functions.events import SESSION_KEY, TRACK_KEY, is_play, all_not_null
from spinmart.functions.timestamps import (
    month_label,
    month_start,
    is_valid_epoch_ms,
    utc_date,
)
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

ALL_TIME = "all"

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The rank error of a reported percentile is at most 1/10,000 of the session count.
_PERCENTILE_ACCURACY = 10_000

AUDIENCE_SKETCHES = Table(
    "artist_audience_sketches",
    {"artist": "string", "month": "date", "plays": "bigint", "listeners": "binary"},
    partition_by="month",
    sort_by=("artist",),
    track_loads=True,
)


def store_audience_sketches(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> None:
    """Append a batch's HLL listener sketches per artist and month, mergeable across loads."""
    sketches = (
        events.filter(
            is_play() & all_not_null("artist", "userid") & is_valid_epoch_ms("ts")
        )
        .groupBy("artist", month_start(utc_date("ts")).alias("month"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("userid", _HLL_LG_CONFIG_K).alias("listeners"),
        )
    )
    warehouse.append(AUDIENCE_SKETCHES, sketches, load_id)


def estimate_artist_audience(sketches: DataFrame) -> DataFrame:
    """Merge sketches into monthly and all-time plays and estimated listeners per artist."""
    return (
        sketches.withColumn("period", _explode_periods(col("month")))
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("listeners"),
        )
    )


def compute_session_length_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session length percentiles by session start month and for all time."""
    sessions = (
        events.filter(all_not_null(*SESSION_KEY) & is_valid_epoch_ms("ts"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            (F.max("ts") - F.min("ts")).alias("length_ms"),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    lengths = percentile_approx("length_ms", fractions, _PERCENTILE_ACCURACY)
    length_by_percentile = map_from_arrays(lit(list(percentiles)), "lengths")
    return (
        sessions.withColumn("period", _explode_periods(utc_date("start_ts")))
        .groupBy("period")
        .agg(count("*").alias("sessions"), lengths.alias("lengths"))
        .select(
            "period",
            "sessions",
            explode(length_by_percentile).alias("pct", "length_ms"),
        )
        .select("period", "pct", "sessions", "length_ms")
    )


def find_heavy_hitter_tracks(
    events: DataFrame, min_share: float = 1 / 500
) -> DataFrame:
    """Find tracks with more than ``min_share`` of all plays in one pass, using a fixed-size sketch.

    There are no false negatives, no track with a share below ``min_share / 2`` is reported, and the
    error in ``plays`` is less than ``min_share / 4`` of all plays. These bounds are guaranteed
    regardless of row order.
    """
    # A frequent-items sketch with k counters has a maximum error of 3.5 / k of the row count.
    num_counters = math.ceil(3.5 / (min_share / 4))
    report_threshold = 0.75 * min_share
    # The sketch takes one string per row, so prefix the title length to split off the artist later.
    track_key = concat(length("song").cast("string"), lit(":"), *TRACK_KEY)
    summary = (
        events.filter(is_play() & all_not_null(*TRACK_KEY))
        .select(track_key.alias("track"))
        .agg(
            expr(
                f"approx_top_k(track, {math.ceil(2 / min_share)}, {num_counters})"
            ).alias("heaviest"),
            count("*").alias("total_plays"),
        )
    )
    parts = split("item", ":", 2)
    title_length = parts[0].cast("int")
    title_and_artist = parts[1]
    return (
        summary.select(inline("heaviest"), "total_plays")
        .filter(col("count") > report_threshold * col("total_plays"))
        .select(
            left(title_and_artist, title_length).alias("song"),
            substr(title_and_artist, title_length + 1).alias("artist"),
            col("count").alias("plays"),
            "total_plays",
        )
    )


def _explode_periods(day: Column) -> Column:
    return explode(array(month_label(day), lit(ALL_TIME)))
