"""Append-only tables that deduplicate rows on insert."""

import math

from pyspark.sql import Column, DataFrame

from spinmart.frames import has_large_input
from spinmart.functions.timestamps import utc_date
from spinmart.operators.joins import find_new_rows
from spinmart.schemas import EVENT_COLUMNS
from spinmart.warehouse.days import (
    Days,
    date_partitioned_table,
    collect_distinct_days,
    build_day_filter,
    with_date_partitions,
)
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

EVENTS = date_partitioned_table("events", EVENT_COLUMNS)

# Target number of full rows that a task compares or sorts for writing, to bound its memory use.
ROWS_PER_TASK = 400_000


def insert_unseen(
    warehouse: Warehouse,
    table: Table,
    offered: DataFrame,
    load_id: str | None = None,
    pruning_filter: Column | None = None,
    offered_count: int = 0,
) -> None:
    """Append the distinct rows of ``offered`` not already in the table, using null-safe equality.

    ``pruning_filter`` limits the comparison to existing rows that could match, so the cost does not
    grow with the table's history. If ``offered_count`` exceeds ``ROWS_PER_TASK``, the number of
    partitions scales with the row count, regardless of the session configuration.
    """
    warehouse.create(table.tracked() if load_id else table)
    existing = (
        warehouse.read_other_loads(table, load_id) if load_id else warehouse.read(table)
    )
    if pruning_filter is not None:
        existing = existing.filter(pruning_filter)
    dedup_partitions = write_partitions = None
    if offered_count > ROWS_PER_TASK:
        cores = warehouse.spark.sparkContext.defaultParallelism
        dedup_partitions = max(
            cores, math.ceil((offered_count + existing.count()) / ROWS_PER_TASK)
        )
        write_partitions = max(cores, math.ceil(offered_count / ROWS_PER_TASK))
    warehouse.append(
        table,
        find_new_rows(offered, existing, dedup_partitions),
        load_id,
        write_partitions,
    )


def merge_events(
    warehouse: Warehouse, events: DataFrame, load_id: str, table: Table = EVENTS
) -> Days:
    """Insert new events, however late they arrive, and return the distinct days in the input.

    Events have no ID, so they are deduplicated on all columns.
    """
    incoming = with_date_partitions(events.select(*EVENT_COLUMNS), utc_date("ts"))
    days = collect_distinct_days(incoming)
    incoming_count = incoming.count() if has_large_input(incoming) else 0
    insert_unseen(
        warehouse, table, incoming, load_id, build_day_filter(days), incoming_count
    )
    return days
