"""Jobs that replay a dataset directory through the streaming queries.

Input is delivered in batches. After each batch, the query resumes from its checkpoint, processes
the new data and stops. The job then returns the results from its temporary warehouse.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from spinmart import scratch
from spinmart.functions.events import is_play
from spinmart.schemas import EVENT_COLUMNS
from spinmart.sources import files
from spinmart.sources.archive import LandingZone
from spinmart.sources.dataset import Dataset
from spinmart.streaming import feedback, loads, replay, spells, trending
from spinmart.streaming.runner import StreamTarget, read_event_stream
from spinmart.warehouse.model import SONGPLAYS, TIME
from spinmart.warehouse.staging import LOG_FEED
from spinmart.warehouse.store import Warehouse

REPLAY_BATCHES = 3


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw log files as they arrive and return per-file ingestion statistics."""
    dataset = Dataset(spark, data_dir)
    target = _create_temporary_target(spark)
    landing_zone = LandingZone(scratch.create_folder(spark, "inbox"))
    feed = LOG_FEED.traced()
    lines = files.watch_lines(spark, landing_zone.folder)
    mapping = dataset.log_mapping()
    for _ in replay.replay_log_files(
        dataset.log_archive(), landing_zone, REPLAY_BATCHES
    ):
        loads.ingest_logs(lines, mapping, target, feed).awaitTermination()
    return (
        loads.read_ingested_records(target.warehouse, feed)
        .groupBy(landing_zone.archived_path(col("file_path")).alias("file_path"))
        .agg(
            count_if(~col("is_bad")).alias("rows_staged"),
            count_if("is_bad").alias("rows_quarantined"),
            count_if(is_play()).alias("plays"),
            count_distinct("userid").alias("user_count"),
            F.max("ts").alias("max_ts"),
        )
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the event stream and the stored catalog."""
    dataset = Dataset(spark, data_dir)
    songs = dataset.songs()

    def start_query(events: DataFrame, target: StreamTarget) -> StreamingQuery:
        return loads.append_songplays(events, songs, target)

    return _replay(dataset, start_query, loads.SONGPLAYS_INPUT_COLUMNS).read(SONGPLAYS)


def stream_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the event stream."""
    return _replay(Dataset(spark, data_dir), loads.extend_time, EVENT_COLUMNS).read(
        TIME
    )


def stream_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's current level, location and play count from the event stream."""
    warehouse = _replay(
        Dataset(spark, data_dir), loads.track_users, loads.USERS_INPUT_COLUMNS
    )
    return warehouse.read(loads.USER_STATUS).drop("version")


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most played artists in each one-day sliding window of the event stream."""
    warehouse = _replay(
        Dataset(spark, data_dir), trending.count_windows, trending.READS
    )
    return trending.rank_top_artists(warehouse.read(trending.WINDOW_PLAYS))


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream into per-user spells (periods of continuous listening)."""
    warehouse = _replay(Dataset(spark, data_dir), spells.track_spells, spells.READS)
    return spells.get_current_spells(warehouse.read(spells.SPELLS))


def stream_play_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reactions in the event stream to the plays during which they occur."""
    warehouse = _replay(
        Dataset(spark, data_dir), feedback.pair_feedback, feedback.INPUT_COLUMNS
    )
    return warehouse.read(feedback.PLAY_FEEDBACK)


def _create_temporary_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(
        Warehouse.temporary(spark), scratch.create_folder(spark, "progress")
    )


def _replay(
    dataset: Dataset,
    start_query: Callable[[DataFrame, StreamTarget], StreamingQuery],
    columns: Iterable[str],
) -> Warehouse:
    """Replay all events through a streaming query, copying only the ``columns`` it reads."""
    target = _create_temporary_target(dataset.spark)
    input_dir = scratch.create_folder(dataset.spark, "inbox")
    for _ in replay.replay_events(
        dataset.events().select(*columns), input_dir, REPLAY_BATCHES
    ):
        start_query(
            read_event_stream(dataset.spark, input_dir), target
        ).awaitTermination()
    return target.warehouse
