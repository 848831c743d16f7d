"""Streaming warehouse loads: event staging, the fact table, the time dimension and user status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from spinmart.functions.events import SESSION_KEY, TRACK_KEY, is_play, all_not_null
from spinmart.incremental.dimensions import extend_dimension
from spinmart.parallel import cached
from spinmart.sources.mapping import KeyMapping
from spinmart.sources.records import parse_records
from spinmart.streaming.runner import StreamTarget
from spinmart.warehouse import staging, star
from spinmart.warehouse.inserts import Staged, insert
from spinmart.warehouse.model import LOAD_ERRORS, SONGPLAYS, TIME
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

# Event columns required by the fact table and user status streams.
SONGPLAYS_INPUT_COLUMNS = (
    *SESSION_KEY,
    *TRACK_KEY,
    "page",
    "ts",
    "level",
    "location",
    "useragent",
)
USERS_INPUT_COLUMNS = ("userid", "page", "ts", "level", "location")

USER_STATUS = Table(
    "user_status",
    {
        "userid": "bigint",
        "level": "string",
        "location": "string",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "plays": "bigint",
        "version": "bigint",
    },
    key=("userid",),
    identity="version",
    cluster_by="userid",
    track_loads=True,
    versioned=True,
)


def ingest_logs(
    lines: DataFrame,
    mapping: KeyMapping,
    target: StreamTarget,
    feed: staging.Feed = staging.LOG_FEED,
) -> StreamingQuery:
    """Stage a stream of raw log lines, routing invalid records to the load error table."""
    target.prepare(feed.table.tracked(), LOAD_ERRORS)
    feed = feed.as_stored(target.warehouse)

    def write_batch(warehouse: Warehouse, records: DataFrame, load_id: str) -> None:
        staging.stage(warehouse, feed, records, load_id)

    return target.start(parse_records(lines, feed.parsed_columns, mapping), write_batch)


def read_ingested_records(warehouse: Warehouse, feed: staging.Feed) -> DataFrame:
    """Return a traced log feed's staged events, plus one row flagged ``is_bad`` per load error."""
    errors = warehouse.read(LOAD_ERRORS).filter(col("source") == feed.source)
    return (
        warehouse.read(feed.table)
        .withColumn("is_bad", lit(False))
        .unionByName(
            errors.selectExpr("file_path", "true AS is_bad"), allowMissingColumns=True
        )
    )


def append_songplays(
    events: DataFrame, songs: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Match incoming plays against the ``songs`` catalog and append them to the fact table."""

    def write_batch(warehouse: Warehouse, plays: DataFrame, load_id: str) -> None:
        insert(warehouse, SONGPLAYS, Staged(plays, songs), load_id)

    target.prepare(SONGPLAYS.tracked())
    # Prune columns here: a micro-batch reads all of the stream's columns, even if its writer does
    # not use them.
    return target.start(
        events.filter(is_play()).select(*SONGPLAYS_INPUT_COLUMNS), write_batch
    )


def extend_time(events: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Insert previously unseen event timestamps into the time dimension, at one-second grain."""

    def write_batch(warehouse: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df) as cached_df:
            extend_dimension(
                warehouse, TIME, Staged(cached_df.select("ts", "untimed.*")), load_id
            )

    target.prepare(TIME.tracked())
    # Only quarantined events need columns other than the timestamp.
    payload = struct(*(name for name in events.columns if name != "ts"))
    quarantine_payload = when(~star.has_valid_time(), payload).alias("untimed")
    return target.start(events.select("ts", quarantine_payload), write_batch)


def track_users(events: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each user's latest level, latest location and play count in ``user_status``.

    Spark maintains the running aggregates and emits a full row for each changed user. These rows
    are appended as new versions, so batch cost scales with the changes rather than the table size.
    """

    def get_latest_non_null(name: str) -> Column:
        return F.max(when(all_not_null(name), struct("ts", name)))[name].alias(name)

    def write_batch(
        warehouse: Warehouse, changed_users: DataFrame, load_id: str
    ) -> None:
        warehouse.append(USER_STATUS, changed_users, load_id)

    user_status = (
        events.filter(all_not_null("userid", "ts"))
        .groupBy("userid")
        .agg(
            get_latest_non_null("level"),
            get_latest_non_null("location"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(is_play()).alias("plays"),
        )
    )
    target.prepare(USER_STATUS)
    return target.start(user_status, write_batch, mode="update")
