"""Incremental load jobs over a dataset directory.

Each job loads the staged batch into a temporary warehouse, merges in the next batch, and returns
the result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinmart.frames import create_small_df
from spinmart.incremental import (
    current,
    daily,
    dimensions,
    erasure,
    facts,
    ledger,
    levels,
)
from spinmart.parallel import run_concurrently
from spinmart.schemas import EVENT_COLUMNS
from spinmart.sources.dataset import Dataset
from spinmart.warehouse.inserts import Staged, build_valid_rows
from spinmart.warehouse.model import EVENT_STG, SONGPLAYS, USERS
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import LOAD_ID

FIRST_LOAD, SECOND_LOAD = "1", "2"


def staging_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events, each with the ID of the load that first inserted it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ledger.merge_events(warehouse, data.events(), FIRST_LOAD)
    ledger.merge_events(warehouse, data.new_events(), SECOND_LOAD)
    first_load = col(LOAD_ID).cast("int").alias("first_load")
    return warehouse.read_loads(ledger.EVENTS).select(*EVENT_COLUMNS, first_load)


def songplays_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated fact table, including plays backfilled for late-arriving songs."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    facts.merge_songplays(
        warehouse, Staged(data.events(), data.songs()), FIRST_LOAD, initial=True
    )
    facts.merge_songplays(
        warehouse, Staged(data.new_events(), data.new_songs()), SECOND_LOAD
    )
    return warehouse.read(facts.MERGED_SONGPLAYS)


def dimensions_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new rows into each dimension and report its growth."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    new_batch = Staged(data.new_events(), data.new_songs())
    dimensions.insert_new_dimension_rows(
        warehouse, Staged(data.events(), data.songs()), FIRST_LOAD
    )
    dimensions.insert_new_dimension_rows(warehouse, new_batch, SECOND_LOAD)
    return dimensions.build_growth_report(warehouse, new_batch, SECOND_LOAD)


def users_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users and return each user's current row with its status after the second load."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    current.upsert_users(warehouse, data.events())
    current.upsert_users(warehouse, data.new_events())
    return warehouse.read(current.CURRENT_USERS)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level history as SCD Type 2 validity periods."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    levels.merge_level_history(warehouse, data.events(), FIRST_LOAD)
    levels.merge_level_history(warehouse, data.new_events(), SECOND_LOAD)
    return warehouse.read(levels.LEVEL_HISTORY).select(*levels.PERIOD_COLUMNS)


def songs_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert songs and return one row per song ID with its status after the second load."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    current.upsert_songs(warehouse, data.songs(), FIRST_LOAD)
    current.upsert_songs(warehouse, data.new_songs(), SECOND_LOAD)
    return warehouse.read(current.CURRENT_SONGS)


def artists_one_row_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical row per artist ID, chosen by frequency in the staged catalog."""
    warehouse = Warehouse.temporary(spark)
    current.overwrite_canonical_artists(warehouse, Dataset(spark, data_dir).songs())
    return warehouse.read(current.CANONICAL_ARTISTS)


def daily_plays_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily play summary, showing which days the second load restated."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    daily.restate_daily_plays(warehouse, data.events(), FIRST_LOAD)
    daily.restate_daily_plays(warehouse, data.new_events(), SECOND_LOAD)
    return daily.build_restatement_report(warehouse, SECOND_LOAD)


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts closed in any batch from staging, facts and users, and report the counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    staged = Staged(data.events(), data.songs())
    table_loads = [
        (EVENT_STG, staged.events),
        (SONGPLAYS, build_valid_rows(SONGPLAYS, staged)),
        (USERS, build_valid_rows(USERS, staged)),
    ]
    run_concurrently(spark, (partial(warehouse.append, *load) for load in table_loads))
    results = erasure.erase_closed_accounts(
        warehouse, data.events().unionByName(data.new_events())
    )
    schema = dict.fromkeys(erasure.ErasureResult._fields, "bigint") | {
        "table_name": "string"
    }
    return create_small_df(spark, results, **schema)
