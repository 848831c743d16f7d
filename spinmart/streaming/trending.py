"""Streaming ranking of the most played artists over a 24-hour sliding window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, desc, explode, expr
from pyspark.sql.streaming import StreamingQuery

from spinmart.functions.events import is_play, all_not_null
from spinmart.functions.timestamps import HOUR_MS, is_valid_epoch_ms, start_time
from spinmart.operators.ranking import top_per_group
from spinmart.streaming.runner import StreamTarget
from spinmart.warehouse.days import (
    expand_days,
    date_partitioned_table,
    collect_distinct_days,
    build_day_filter,
    with_date_partitions,
)
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

READS = ("page", "artist", "ts")

# Slide interval: each 24-hour window consists of non-overlapping panes of this length.
PANE_HOURS = 6
# Approximate number of pane count rows aggregated per task, to bound task memory.
PANES_PER_TASK = 200_000

WINDOW_PLAYS = Table(
    "artist_window_plays",
    {
        "day": "date",
        "window_start": "timestamp_ntz",
        "artist": "string",
        "plays": "bigint",
    },
    partition_by="day",
)
# Partial counts per micro-batch. Totals are recomputed from these, so batch replays are idempotent.
PANE_PLAYS = date_partitioned_table(
    "artist_pane_plays",
    {"pane": "timestamp_ntz", "artist": "string", "plays": "bigint"},
)


def count_windows(events: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start a query that maintains play counts per artist and window in ``artist_window_plays``."""
    plays = events.filter(
        is_play() & all_not_null("artist") & (col("ts") > 0) & is_valid_epoch_ms("ts")
    )
    target.prepare(WINDOW_PLAYS)
    return target.start(plays.select("ts", "artist"), add_plays)


def add_plays(warehouse: Warehouse, plays: DataFrame, load_id: str) -> None:
    """Append pane counts for a batch of (ts, artist) rows and recompute affected day partitions."""
    pane_counts = (
        plays.groupBy(expr(f"ts - ts % {PANE_HOURS * HOUR_MS} AS pane"), "artist")
        .agg(count("*").alias("plays"))
        .withColumn("pane", start_time("pane"))
    )
    warehouse.append(
        PANE_PLAYS, with_date_partitions(pane_counts, col("pane").cast("date")), load_id
    )

    affected_days = expand_days(
        collect_distinct_days(warehouse.read_load(PANE_PLAYS, load_id)),
        before=1,
        after=0,
    )
    window_panes = warehouse.read(PANE_PLAYS).filter(
        build_day_filter(expand_days(affected_days, before=0, after=1))
    )
    totals = with_date_partitions(
        compute_window_totals(window_panes), col("window_start").cast("date")
    )
    warehouse.replace_partitions(
        WINDOW_PLAYS, totals.filter(build_day_filter(affected_days)).drop("week")
    )


def compute_window_totals(pane_counts: DataFrame) -> DataFrame:
    """Aggregate pane counts into total plays per artist and window.

    Panes are repartitioned by artist before being exploded into their windows. Skew is limited
    because even the most played artist has only one row per pane and batch.
    """
    parallelism = pane_counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, pane_counts.count() // PANES_PER_TASK)
    window_starts = (
        expr(f"pane - INTERVAL {hours} HOURS") for hours in range(0, 24, PANE_HOURS)
    )
    return (
        pane_counts.repartition(num_partitions, "artist")
        .select(explode(array(*window_starts)).alias("window_start"), "artist", "plays")
        .groupBy("window_start", "artist")
        .agg(F.sum("plays").alias("plays"))
    )


def filter_top_candidates(window_plays: DataFrame, places: int) -> DataFrame:
    """Keep only rows with enough plays to rank in the top ``places``, to avoid sorting the rest.

    One threshold per window is broadcast, so the size depends on the time range, not data volume.
    """
    histogram = window_plays.groupBy("window_start", "plays").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("window_start").orderBy(desc("plays"))
    )
    thresholds = (
        histogram.withColumn("ahead", cumulative_count - col("count"))
        .filter(col("ahead") < places)
        .groupBy("window_start")
        .agg(F.min("plays").alias("needed"))
    )
    with_thresholds = window_plays.join(broadcast(thresholds), "window_start")
    return with_thresholds.filter("plays >= needed").select(*window_plays.columns)


def rank_top_artists(window_plays: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` artists by play count for each stored window."""
    candidates = filter_top_candidates(window_plays, places)
    top_artists = top_per_group(
        candidates, ["window_start"], [desc("plays"), "artist"], places
    )
    return top_artists.select("window_start", "place", "artist", "plays")
