"""Load dimension tables incrementally without inserting duplicate rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from spinmart.frames import union_all
from spinmart.functions.numbers import sum_or_zero
from spinmart.functions.timestamps import start_time
from spinmart.incremental.ledger import insert_unseen
from spinmart.parallel import run_concurrently
from spinmart.warehouse.inserts import Staged, build_valid_rows, quarantine
from spinmart.warehouse.inventory import table_name_column
from spinmart.warehouse.model import DIMENSIONS, TIME
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import LOAD_ID, Table


def extend_dimension(
    warehouse: Warehouse, table: Table, delivery: Staged, load_id: str | None = None
) -> None:
    """Insert the batch's new rows into the dimension and quarantine rows with a null key."""

    def insert_new_rows() -> None:
        pruning_filter = (
            _week_pruning_filter(delivery.events) if table.name == TIME.name else None
        )
        insert_unseen(
            warehouse, table, build_valid_rows(table, delivery), load_id, pruning_filter
        )

    writes = [insert_new_rows, partial(quarantine, warehouse, table, delivery, load_id)]
    run_concurrently(warehouse.spark, writes)


def insert_new_dimension_rows(
    warehouse: Warehouse, delivery: Staged, load_id: str | None = None
) -> None:
    """Insert new rows into all four dimensions. The result matches a rebuild from all batches."""
    load_dimension = partial(
        extend_dimension, warehouse, delivery=delivery, load_id=load_id
    )
    run_concurrently(
        warehouse.spark, (partial(load_dimension, table) for table in DIMENSIONS)
    )


def build_growth_report(
    warehouse: Warehouse, delivery: Staged, load_id: str
) -> DataFrame:
    """Count the latest load's incoming rows, inserted rows and new keys for each dimension."""

    def compute_growth(table: Table) -> DataFrame:
        role = when(col(LOAD_ID) == load_id, "inserted").otherwise("before")
        existing = warehouse.read_loads(table).select(*table.key, role.alias("role"))
        incoming = build_valid_rows(table, delivery).select(
            *table.key, lit("offered").alias("role")
        )
        roles = ("before", "offered", "inserted")
        counts_by_key = (
            existing.unionByName(incoming)
            .groupBy(*table.key)
            .agg(*(count_if(col("role") == name).alias(name) for name in roles))
        )
        return counts_by_key.agg(
            table_name_column(table),
            *(sum_or_zero(name).alias(f"rows_{name}") for name in roles),
            sum_or_zero(col("before") + col("inserted")).alias("rows_after"),
            count_if(col("before") == 0).alias("new_keys"),
        )

    return union_all(map(compute_growth, DIMENSIONS))


def _week_pruning_filter(events: DataFrame) -> Column:
    """Build a filter that prunes the time dimension to the years and weeks in ``events``."""
    days = events.select(start_time("ts").cast("date").alias("day"))
    years, weeks = days.selectExpr(
        "collect_set(year(day))", "collect_set(weekofyear(day))"
    ).first()
    return col("year").isin(years) & col("week").isin(weeks)
