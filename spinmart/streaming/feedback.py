"""Join likes, dislikes and playlist additions to the plays during which they occur.

Either side may arrive long before the other, so both are persisted. Each micro-batch joins its new
plays to all reactions, and its new reactions to previously loaded plays.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from spinmart.functions.events import (
    SESSION_KEY,
    TRACK_KEY,
    has_valid_duration,
    is_play,
    all_not_null,
    track_duration_ms,
)
from spinmart.functions.numbers import floor_div
from spinmart.functions.timestamps import MINUTE_MS, clamped_utc_date
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.sieves import likely_partners
from spinmart.streaming.runner import StreamTarget
from spinmart.warehouse.days import (
    expand_days,
    date_partitioned_table,
    collect_distinct_days,
    build_day_filter,
    with_date_partitions,
)
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import LOAD_ID, Table

INPUT_COLUMNS = (*SESSION_KEY, *TRACK_KEY, "page", "ts", "length")

REACTION_PAGES = ("Like", "Dislike", "AddToPlaylist")

_SESSION_TRACK_COLUMNS = {
    "userid": "bigint",
    "sessionid": "bigint",
    "song": "string",
    "artist": "string",
}

PLAY_FEEDBACK = Table(
    "play_feedback",
    {
        **_SESSION_TRACK_COLUMNS,
        "play_ts": "bigint",
        "reaction": "string",
        "reaction_ts": "bigint",
    },
    track_loads=True,
)
PLAYS_AND_REACTIONS = date_partitioned_table(
    "plays_and_reactions",
    {
        **_SESSION_TRACK_COLUMNS,
        "page": "string",
        "ts": "bigint",
        "running_ms": "bigint",
    },
)

# The join key includes a time bucket to avoid a Cartesian product within long sessions.
_TIME_BUCKET_MS = 5 * MINUTE_MS


def pair_feedback(events: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Join each reaction to all plays in progress in its session and append to ``play_feedback``."""
    is_play_or_reaction = (is_play() & has_valid_duration()) | col("page").isin(
        *REACTION_PAGES
    )
    valid_events = events.filter(
        is_play_or_reaction & all_not_null(*SESSION_KEY) & (col("ts") > 0)
    )
    duration_ms = track_duration_ms().alias("running_ms")
    target.prepare(PLAY_FEEDBACK)
    return target.start(
        valid_events.select(*_SESSION_TRACK_COLUMNS, "page", "ts", duration_ms),
        add_events,
    )


def add_events(warehouse: Warehouse, batch_df: DataFrame, load_id: str) -> None:
    """Persist a micro-batch of plays and reactions, and append the newly matched pairs."""
    state_table = PLAYS_AND_REACTIONS
    warehouse.append(
        state_table, with_date_partitions(batch_df, clamped_utc_date("ts")), load_id
    )
    new_events = warehouse.read_load(state_table, load_id)
    # Plays last at most a day, so matching events are at most one day apart.
    candidate_events = warehouse.read_loads(state_table).filter(
        build_day_filter(
            expand_days(collect_distinct_days(new_events), before=1, after=1)
        )
    )
    existing_events = candidate_events.filter(col(LOAD_ID) != load_id)

    join_keys = [*SESSION_KEY, "slot"]
    # Most plays have no reaction, so filter those out before the shuffle.
    new_plays = likely_partners(
        _bucket_plays(new_events), _bucket_reactions(candidate_events), join_keys
    )
    existing_plays = likely_partners(
        _bucket_plays(existing_events), _bucket_reactions(new_events), join_keys
    )
    candidate_pairs = skew_aware_join(
        _bucket_reactions(candidate_events), new_plays, join_keys
    ).unionByName(
        skew_aware_join(existing_plays, _bucket_reactions(new_events), join_keys)
    )
    delay_ms = col("reaction_ts") - col("play_ts")
    matched_pairs = candidate_pairs.filter(
        (delay_ms >= 0) & (delay_ms < col("running_ms"))
    )
    warehouse.append(
        PLAY_FEEDBACK, matched_pairs.select(*PLAY_FEEDBACK.columns), load_id
    )


def _bucket_plays(events: DataFrame) -> DataFrame:
    """Explode each play into one row per time bucket that it overlaps."""
    first_bucket = floor_div("ts", _TIME_BUCKET_MS)
    extra_buckets = floor_div(
        f"ts % {_TIME_BUCKET_MS} + running_ms - 1", _TIME_BUCKET_MS
    )
    return events.filter(is_play()).select(
        *SESSION_KEY,
        *TRACK_KEY,
        col("ts").alias("play_ts"),
        "running_ms",
        explode(sequence(first_bucket, first_bucket + extra_buckets)).alias("slot"),
    )


def _bucket_reactions(events: DataFrame) -> DataFrame:
    return events.filter(~is_play()).select(
        *SESSION_KEY,
        col("page").alias("reaction"),
        col("ts").alias("reaction_ts"),
        floor_div("ts", _TIME_BUCKET_MS).alias("slot"),
    )
