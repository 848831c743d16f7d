"""Incremental daily play summary that handles late-arriving and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from spinmart.functions.events import is_play
from spinmart.functions.timestamps import is_valid_epoch_ms
from spinmart.incremental.ledger import merge_events
from spinmart.schemas import EVENT_COLUMNS
from spinmart.warehouse.days import date_partitioned_table, build_day_filter
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import LOAD_ID, Table

# Distinct listener counts are not additive across loads, so the underlying plays are stored.
COUNTED_PLAYS = date_partitioned_table("counted_plays", EVENT_COLUMNS)

# restated_by is the load that last wrote the day; plays_before is the count excluding that load.
DAILY_PLAYS = Table(
    "daily_plays",
    {
        "play_day": "date",
        "plays": "bigint",
        "paid_plays": "bigint",
        "listeners": "bigint",
        "plays_before": "bigint",
        "restated_by": "string",
    },
    key=("play_day",),
    partition_by="play_day",
)


def restate_daily_plays(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Recompute the days with plays in this batch. No other partitions are read or written."""
    plays = events.filter(is_play() & is_valid_epoch_ms("ts"))
    affected_days = merge_events(warehouse, plays, load_id, COUNTED_PLAYS)
    summary = (
        warehouse.read_loads(COUNTED_PLAYS)
        .filter(build_day_filter(affected_days))
        .groupBy(col("day").alias("play_day"))
        .agg(
            count("*").alias("plays"),
            count_if(col("level") == "paid").alias("paid_plays"),
            count_distinct("userid").alias("listeners"),
            count_if(col(LOAD_ID) != load_id).alias("plays_before"),
            lit(load_id).alias("restated_by"),
        )
    )
    warehouse.replace_partitions(DAILY_PLAYS, summary)


def build_restatement_report(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the summary with previous play counts, flagging days restated by the latest load."""
    is_restated = col("restated_by") == load_id
    return warehouse.read(DAILY_PLAYS).select(
        "play_day",
        "plays",
        "paid_plays",
        "listeners",
        when(is_restated, col("plays_before"))
        .otherwise(col("plays"))
        .alias("plays_before"),
        is_restated.alias("restated"),
    )
