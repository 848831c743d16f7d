"""Session reports: summaries, skip rates and page transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
)

from spinmart.functions.events import SESSION_KEY, TRACK_KEY, is_play, all_not_null
from spinmart.functions.timestamps import SECOND_MS, elapsed_ms, epoch_hour
from spinmart.operators.joins import with_share
from spinmart.operators.medians import exact_median
from spinmart.operators.sequences import with_next_row

SKIP_THRESHOLD_MS = 30 * SECOND_MS


def build_play_sequence(
    events: DataFrame, item_cols: Sequence[str] = ("artist", "song")
) -> DataFrame:
    """Return each session's distinct plays with the following play in ``next`` (null for the last).

    Plays are deduplicated and ordered by ``ts``, then by ``item_cols``.
    """
    order_cols = ["ts", *item_cols]
    plays = (
        events.filter(is_play() & all_not_null(*SESSION_KEY, *order_cols))
        .select(*SESSION_KEY, *order_cols)
        .distinct()
    )
    return with_next_row(plays, SESSION_KEY, order_cols, epoch_hour("ts"))


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each signed-in session: time span, events, plays, artists, entry and exit pages."""
    sort_key = struct("ts", "iteminsession", "page")
    return (
        events.filter(all_not_null(*SESSION_KEY, "ts"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("event_count"),
            count_if(is_play()).alias("plays"),
            count_distinct(when(is_play(), col("artist"))).alias("artists"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def compute_skip_rates(
    events: DataFrame, threshold_ms: int = SKIP_THRESHOLD_MS
) -> DataFrame:
    """Compute the skip rate of each track.

    A play is a skip if the session's next play starts less than ``threshold_ms`` after it. A
    session's last play cannot be classified, so the denominator is the ``followed`` play count.
    """
    return (
        build_play_sequence(events)
        .groupBy(*TRACK_KEY)
        .agg(
            count("*").alias("plays"),
            count("next").alias("followed"),
            count_if(elapsed_ms("ts", "next.ts") < threshold_ms).alias("skipped"),
        )
        .withColumn("skip_rate", try_divide("skipped", "followed"))
    )


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency and median duration of each page-to-page transition."""
    order_cols = ["ts", "iteminsession", "page"]
    visits = (
        events.filter(all_not_null(*SESSION_KEY, "ts", "page"))
        .select(*SESSION_KEY, *order_cols)
        .distinct()
    )
    transitions = with_next_row(
        visits, SESSION_KEY, order_cols, epoch_hour("ts")
    ).select(
        col("page").alias("from_page"),
        col("next.page").alias("to_page"),
        elapsed_ms("ts", "next.ts").alias("gap_ms"),
    )
    medians = exact_median(transitions, ["from_page", "to_page"], "gap_ms")
    return with_share(medians, ["from_page"], "count").selectExpr(
        "from_page", "to_page", "count AS moves", "share", "median AS median_gap_ms"
    )
