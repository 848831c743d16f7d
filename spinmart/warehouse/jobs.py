"""Single-table jobs over a dataset directory. Each job that writes uses a temporary warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spinmart.frames import union_all
from spinmart.sources import mapping
from spinmart.sources.dataset import Dataset
from spinmart.warehouse import reads, staging, star
from spinmart.warehouse.inserts import Staged, insert
from spinmart.warehouse.model import (
    ARTISTS,
    EVENT_STG,
    SONG_STG,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import LOAD_ID, Table
from spinmart.warehouse.views import StarView

TIME_RANGES = {
    "evening": (datetime(2020, 12, 31, 18), datetime(2021, 1, 1, 2)),
    "week": (datetime(2020, 12, 28), datetime(2021, 1, 4)),
    "month": (datetime(2020, 11, 1), datetime(2020, 12, 1)),
    "early": (None, datetime(2020, 10, 6)),
}

CLIENT_COLUMNS = {
    "client_build": "bigint",
    "client_flag": "string",
    "offline": "string",
}
CLIENT_PATHS = ("$.client.build", "$.client.flags[0]", "$.offline")


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw event logs using the JSONPath mapping and return the event staging table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    staging.load_event_logs(
        warehouse, dataset.restore_logs().prefix(), dataset.log_mapping()
    )
    return warehouse.read(EVENT_STG)


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw catalog files, mapping fields by name, and return the song staging table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    staging.load_song_files(warehouse, dataset.restore_song_files().prefix())
    return warehouse.read(SONG_STG)


def songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: plays joined to the catalog, each with a surrogate key."""
    return _store_and_read(SONGPLAYS, _read_staged_data(spark, data_dir), spark)


def users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the users dimension."""
    return _store_and_read(
        USERS, Staged(events=Dataset(spark, data_dir).events()), spark
    )


def songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the songs dimension."""
    return _store_and_read(SONGS, Staged(songs=Dataset(spark, data_dir).songs()), spark)


def artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artists dimension."""
    return _store_and_read(
        ARTISTS, Staged(songs=Dataset(spark, data_dir).songs()), spark
    )


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension."""
    return _store_and_read(
        TIME, Staged(events=Dataset(spark, data_dir).events()), spark
    )


def songplay_ids_across_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches to the fact table and return the assigned surrogate keys."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for load_no, events in enumerate([dataset.events(), dataset.new_events()], 1):
        insert(
            warehouse, SONGPLAYS, Staged(events, dataset.songs()), load_id=str(load_no)
        )
    return warehouse.read_loads(SONGPLAYS).select(
        "songplayid",
        col(LOAD_ID).cast("int").alias("load_no"),
        "starttime",
        "userid",
        "songid",
    )


def songplays_by_user_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts bucketed by user and sorted by time, then summarize each user's play history."""
    return reads.summarize_play_histories(songplays_fact(spark, data_dir))


def songs_by_artist_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songs bucketed by artist and sorted by ID, then summarize each artist's discography."""
    return reads.summarize_discographies(songs_dimension(spark, data_dir))


def time_by_year_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension partitioned by year, then report weekly active seconds and plays."""
    facts = StarView(Dataset(spark, data_dir)).weighted_facts()
    plays_per_second = facts.groupBy("starttime").agg(
        F.sum(star.fact_weight(facts)).alias("plays")
    )
    return reads.summarize_weekly_activity(
        time_dimension(spark, data_dir), plays_per_second
    )


def songplays_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to all four dimensions."""
    view = StarView(Dataset(spark, data_dir))
    columns = ("starttime", "userid", "songid", "artistid", "level")
    facts = view.reusable(view.read(SONGPLAYS), *columns)
    return reads.star_join(facts, *map(view.read, (USERS, SONGS, ARTISTS)))


def songplays_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table once and query four time ranges without a full table scan."""
    warehouse = Warehouse.temporary(spark)
    insert(warehouse, SONGPLAYS, _read_staged_data(spark, data_dir))
    return union_all(
        warehouse.read_between(SONGPLAYS, *bounds).select(
            lit(name).alias("range_name"), "*"
        )
        for name, bounds in TIME_RANGES.items()
    )


def staging_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three columns to a populated event staging table, then load logs with the new schema."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.append(EVENT_STG, dataset.events())
    evolved_table = warehouse.add_columns(EVENT_STG, CLIENT_COLUMNS)
    path_mapping = {
        **dataset.log_mapping(),
        **mapping.map_by_paths(CLIENT_PATHS, CLIENT_COLUMNS),
    }
    staging.load_event_logs(warehouse, dataset.restore_logs().prefix(), path_mapping)
    return warehouse.read(evolved_table)


def _read_staged_data(spark: SparkSession, data_dir: str) -> Staged:
    dataset = Dataset(spark, data_dir)
    return Staged(dataset.events(), dataset.songs())


def _store_and_read(table: Table, staged: Staged, spark: SparkSession) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    insert(warehouse, table, staged)
    return warehouse.read(table)
